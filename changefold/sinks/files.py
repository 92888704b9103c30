"""File sinks: a change-log sink with offsets, topic archives, quarantine
tables, compacted logs and bulk search-index files.

Writers never delete: archives append only positions they do not hold yet,
the change-log sink appends after the previous end, and one-off outputs go
to a fresh folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from changefold.records import RECORD_COLUMNS, RECORDS_SCHEMA, distinct_positions
from changefold.session import scratch_dir

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Ranges that an order of records is cut into.
ORDER_RANGES = 16
SINK_SCHEMA = "topic string, partition int, offset bigint, key string, value string"


def _read_or_none(reader, path: str):
    """What a sink holds so far, or None before its first write; any other fault is an error."""
    try:
        return reader(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def gathered(df: DataFrame, *folders: str) -> DataFrame:
    """Bring the rows of each output folder together before a partitioned write.

    Spark then writes few files a folder, and splits folders that are too large for one task.
    """
    return df.hint("rebalance", *folders)


# ---- change-log sink --------------------------------------------------------

def sink_partition(n: int):
    """Partition of a record: a stable hash of its key, so a key always lands in
    one partition; unkeyed records spread by a hash of their value."""
    h = F.when(F.col("key").isNull(), F.xxhash64("value")).otherwise(F.xxhash64("key"))
    return F.pmod(h, F.lit(n)).cast("int")


def assign_offsets(records: DataFrame, previous_end: DataFrame, chunks: int | None = None,
                   order: str | None = None) -> DataFrame:
    """Give records contiguous offsets per (topic, partition), after ``previous_end``.

    Rows of a partition are split into ``chunks`` by a hash of their content;
    each chunk is numbered by its own small window, and chunk sizes are turned
    into starting offsets by a window over the (few) chunk counts.  The
    numbering depends only on the data, so a recomputed task gives the same
    offsets.  By default there are four chunks per core of the cluster.

    With ``order`` (a column of whole numbers) the records of a key get offsets
    in that order: chunks are then ranges of it, each split by key.
    """
    if chunks is None:
        chunks = max(64, 4 * records.sparkSession.sparkContext.defaultParallelism)
    if order is None:
        chunk, by = F.pmod(F.xxhash64("key", "value"), F.lit(chunks)), ["key", "value"]
    else:
        # Any bounds give right offsets; these make the ranges about equal.
        bounds = records.agg(F.percentile_approx(order, [k / ORDER_RANGES for k in range(1, ORDER_RANGES)], 10_000)).first()[0]
        bounds = F.lit(sorted(set(bounds or []))).cast("array<long>")
        per_range = max(1, chunks // ORDER_RANGES)
        own = F.when(F.col("key").isNull(), F.xxhash64("value")).otherwise(F.xxhash64("key"))
        chunk = F.size(F.filter(bounds, lambda b: b < F.col(order))) * per_range + F.pmod(own, F.lit(per_range))
        by = [order, "key", "value"]
    r = records.withColumn("chunk", chunk)
    w = Window.partitionBy("topic", "partition", "chunk").orderBy(*by)
    r = r.withColumn("i", F.row_number().over(w) - 1)
    sizes = r.groupBy("topic", "partition", "chunk").agg(F.count(F.lit(1)).alias("n"))
    wc = Window.partitionBy("topic", "partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("start", F.coalesce(F.sum("n").over(wc), F.lit(0)))
              .join(previous_end, ["topic", "partition"], "left")
              .select("topic", "partition", "chunk", (F.col("start") + F.coalesce("next", F.lit(0))).alias("base")))
    return (r.join(starts, ["topic", "partition", "chunk"])
            .select("topic", "partition", (F.col("base") + F.col("i")).cast("long").alias("offset"), "key", "value"))


def write_changelog(spark: SparkSession, records: DataFrame, path: str, partitions: int = 4,
                    order: str | None = None) -> DataFrame:
    """Append ``topic, key, value`` records to a Parquet change-log sink.

    Every key of a topic goes to ``pmod(xxhash64(key), n)``; offsets continue
    from the sink's previous end of each partition without gaps, and follow the
    ``order`` column for each key if one is given.  Returns the sink read back.
    """
    existing = _read_or_none(lambda p: spark.read.schema(SINK_SCHEMA).parquet(p), path)
    if existing is None:
        prev = spark.createDataFrame([], "topic string, partition int, next bigint")
    else:
        prev = existing.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
    r = records.select("topic", "key", "value", *([order] if order else [])).withColumn("partition", sink_partition(partitions))
    out = assign_offsets(r, prev, order=order)
    gathered(out, "topic").write.mode("append").partitionBy("topic").parquet(path)
    return spark.read.schema(SINK_SCHEMA).parquet(path)


# ---- archives ---------------------------------------------------------------

def _archive_reader(spark: SparkSession, fmt: str):
    if fmt == "json":
        return lambda p: spark.read.schema(RECORDS_SCHEMA).option("timestampFormat", TS_FORMAT).json(p)
    if fmt == "parquet":
        return lambda p: spark.read.schema(RECORDS_SCHEMA).parquet(p)
    raise ValueError("format must be 'json' or 'parquet'")


def archive_topics(spark: SparkSession, records: DataFrame, path: str, fmt: str = "json") -> DataFrame:
    """Append records to an archive in folders by topic and partition.

    Positions already archived are skipped (an anti-join against the archive),
    so a rerun over the same input writes nothing and no position is ever
    written twice.  Returns the archive read back.
    """
    read = _archive_reader(spark, fmt)
    new = distinct_positions(records.select(*RECORD_COLUMNS))
    existing = _read_or_none(read, path)
    if existing is not None:
        new = new.join(existing.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
    writer = gathered(new, "topic", "partition").write.mode("append").partitionBy("topic", "partition")
    if fmt == "json":
        writer.option("timestampFormat", TS_FORMAT).option("ignoreNullFields", "false").json(path)
    else:
        writer.parquet(path)
    return read(path).select(*RECORD_COLUMNS)


# ---- replaced tables ---------------------------------------------------------

def _last_version(spark: SparkSession, path: str):
    versions = _read_or_none(spark.read.schema("version long, folder string").parquet, path + "/versions")
    return versions and versions.agg(F.max(F.struct("version", "folder"))).first()[0]


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole content of a table below ``path``; returns it read back.

    The rows go to a folder of their own, which readers see once it is complete
    and named in ``versions``.  Earlier content stays readable for jobs that
    began with it.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    last = _last_version(spark, path)
    df.write.parquet(f"{path}/data/{folder}")
    spark.createDataFrame([(last.version + 1 if last else 0, folder)], "version long, folder string").coalesce(1) \
        .write.mode("append").parquet(path + "/versions")
    return read_replaced(spark, path)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a table written by :func:`replace_table`."""
    last = _last_version(spark, path)
    if last is None:
        raise ValueError(f"no table below {path}")
    return spark.read.parquet(f"{path}/data/{last.folder}")


# ---- one-off outputs ----------------------------------------------------------

def write_compacted(spark: SparkSession, compacted: DataFrame, path: str | None = None) -> DataFrame:
    """Write a compacted log partitioned by topic; returns it read back."""
    path = path or scratch_dir(spark, "compacted")
    gathered(compacted, "topic").write.mode("errorifexists").partitionBy("topic").parquet(path)
    return spark.read.schema(RECORDS_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def write_quarantine(spark: SparkSession, bad: DataFrame, path: str | None = None) -> DataFrame:
    """Store quarantined records in their own table; returns it read back."""
    path = path or scratch_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_index_actions(spark: SparkSession, actions: DataFrame, path: str | None = None) -> DataFrame:
    """Newline-delimited bulk action files, one folder per index; returns them read back."""
    path = path or scratch_dir(spark, "search-export")
    gathered(actions, "index").write.mode("errorifexists").option("ignoreNullFields", "false").partitionBy("index").json(path)
    return spark.read.schema("key string, action string, doc string, index string").json(path) \
        .select("index", "key", "action", "doc")


def write_index_topics(spark: SparkSession, synced: DataFrame, path: str | None = None) -> DataFrame:
    """One output folder per index (``index=merged.<table>``), tombstones as NULL docs."""
    path = path or scratch_dir(spark, "index-topics")
    gathered(synced, "index").write.mode("errorifexists").partitionBy("index").parquet(path)
    return spark.read.parquet(path).select("index", "key", "doc")
