import os
import tempfile

import pytest

from changefold.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="changefold-tests", shuffle_partitions=4)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changefold-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)
