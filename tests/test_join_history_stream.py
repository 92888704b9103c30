"""The streamed join history equals the batch one, however its input is split, stops included."""

from __future__ import annotations

import json
import os
import shutil

import pytest

from changefold import jobs
from changefold.streaming import join_history
from changefold.streaming.join_history import merge_changelog_result, start_merge_changelog
from changefold.streaming.runner import read_record_stream, run_available


def rows(df):
    out = {}
    for r in df.collect():
        position = (r.topic, r.partition, r.offset)
        assert position not in out
        out[position] = (r.key, r.op, None if r.doc is None else json.loads(r.doc))
    return out


@pytest.mark.parametrize("column", ["value", "offset"])
def test_equals_batch_for_any_split(spark, data_root, tmp_path, monkeypatch, column):
    """Files ordered by value hold early and late records of every key alike; by falling offset all come late."""
    tables = os.path.join(data_root, "odd")
    monkeypatch.setattr(join_history, "KEY_FOLDERS", 3)
    log = jobs.records(spark, tables).filter("topic like 'raw.plm.part%'")
    parts = str(tmp_path / "parts")
    log.repartitionByRange(3, log[column].desc()).write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    inbox, out, checkpoint = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    inbox.mkdir()
    for some in (files[:2], files[2:]):
        for k, name in enumerate(some):
            shutil.copy(os.path.join(parts, name), inbox / name)
            os.utime(inbox / name, (10**9 + files.index(name), 10**9 + files.index(name)))
        run_available(start_merge_changelog(read_record_stream(spark, str(inbox), max_files=1), out, checkpoint))
    assert rows(merge_changelog_result(spark, out)) == rows(jobs.merge_changelog(spark, tables))


def test_job_over_given_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert rows(jobs.stream_merge_changelog(spark, tables)) == rows(jobs.merge_changelog(spark, tables))
