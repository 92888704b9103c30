"""Starting, resuming and reading back streaming jobs.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and restarted without loss or duplicates.  Aggregating jobs write
each micro-batch's updated rows to ``<out>/batch_id=<n>`` through
``foreachBatch``.  Each attempt has a folder of its own below that; a batch with
a committed attempt (``_SUCCESS``) is skipped on replay, and readers take
committed attempts only, so the write is idempotent.  Readers take, per key, the
row of the highest batch.  Stopping a query leaves its checkpoint in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefold.records import RECORDS_SCHEMA
from changefold.sinks.files import gathered

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to disk; state never expires here)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def stream_path(path: str) -> str:
    """File-stream sources need a folder or a glob; a single local file becomes a glob."""
    if path.endswith(".parquet") and os.path.isfile(path.removeprefix("file:")):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_record_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The change log as a stream of records, with the record schema enforced."""
    r = spark.readStream.schema(RECORDS_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(stream_path(path))


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a pattern and whose write was completed."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern + "/_SUCCESS")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [str(x.getPath().getParent().toString()) for x in found or []]


class BatchTable:
    """An idempotent per-micro-batch Parquet sink and its latest-row view.

    With ``folders`` (columns) each batch is written in folders by their values,
    so that readers who filter on them open only those files.
    """

    def __init__(self, path: str, folders: tuple[str, ...] = ()):
        self.path, self.folders = path.rstrip("/"), folders

    def write(self, df: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch_id={batch_id}"
        if not _committed(df.sparkSession, target + "/attempt=*"):
            rows = gathered(df, *self.folders) if self.folders else df
            rows.write.partitionBy(*self.folders).parquet(f"{target}/attempt={uuid.uuid4().hex}")

    def read_all(self, spark: SparkSession, schema: str) -> DataFrame:
        done = _committed(spark, self.path + "/batch_id=*/attempt=*")
        if not done:
            return spark.createDataFrame([], schema + ", batch_id long")
        rows = spark.read.schema(schema + ", batch_id long, attempt string").option("basePath", self.path)
        return rows.parquet(*done).drop("attempt")

    def latest(self, spark: SparkSession, schema: str, keys: list[str], before: int | None = None,
               where: Column | None = None) -> DataFrame:
        """Per key, the row of the highest batch that emitted it (of the batches before one, if given)."""
        rows = self.read_all(spark, schema)
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        if where is not None:
            rows = rows.filter(where)
        w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
        return rows.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank", "batch_id")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, then stop it."""
    query.awaitTermination()
    query.stop()
