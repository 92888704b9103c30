"""Rewriting a topic whose partition count has grown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.operators.sequence import with_log_order
from changefold.records import distinct_positions

#: Keys of a new partition are numbered in so many groups side by side.
KEY_GROUPS = 256


def repartition_topic(records: DataFrame, topic: str = "raw.plm.drawing", partitions: int = 6) -> DataFrame:
    """Every distinct record of the topic at a new position, each key in one partition with its changes in order.

    Records are numbered in chunks: a group of keys by a range of offsets (or of time, for keys that lay
    in several partitions). A hot key is thus spread over many chunks, and only chunk sizes, not
    records, are added up in one place. Records without a key are dealt out by their old position.
    """
    r = with_log_order(distinct_positions(records.filter(F.col("topic") == topic)), split_all=True)
    # An old position never repeats, so it spreads even equal records; a key always hashes alike.
    spread = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    r = r.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp", "key", "value", "ord", "bucket",
                 F.pmod(spread, F.lit(partitions)).cast("int").alias("partition"),
                 F.pmod(F.shiftright(spread, 32), F.lit(KEY_GROUPS)).alias("keys"))
    chunk = ["partition", "keys", "bucket"]
    sizes = r.groupBy(*chunk).agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("partition").orderBy("keys", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*chunk, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*chunk).orderBy("ord")) - 1
    return r.withColumn("place", place).join(starts, chunk).select(
        "source_partition", "source_offset", "partition", (F.col("start") + F.col("place")).cast("long").alias("offset"), "timestamp", "key", "value")
