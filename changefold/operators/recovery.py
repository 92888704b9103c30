"""Moving a change log, and taking changes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.order import current_record_aggs, pick_current
from changefold.functions.sizing import sized_broadcast
from changefold.operators.compaction import payload
from changefold.operators.sequence import OFFSET_BUCKET
from changefold.records import DELETE, INVALID, POSITION, RECORD_COLUMNS, UPSERT, distinct_positions, keyed, with_kind


def undo_changes(records: DataFrame, t: str) -> DataFrame:
    """Change records that put every (topic, key) back to its row as of ``t``: ``topic, partition, key, op, doc``.

    Only rows that differ as parsed JSON, or that one of the two states lacks,
    get a record.  ``partition`` is that of the key's latest record, so that the
    new one follows it.  One aggregate finds both states.
    """
    r = with_kind(keyed(records))
    ok, early = F.col("kind") != INVALID, F.col("timestamp") <= F.lit(t).cast("timestamp")
    both = r.groupBy("topic", "key").agg(*current_record_aggs("old", payload(), ok, early), *current_record_aggs("now", payload(), ok))
    both = pick_current(pick_current(both, "old"), "now")
    doc = lambda side: F.when(F.col(f"{side}.kind") == UPSERT, F.col(f"{side}.value"))
    parsed = lambda side: F.to_json(F.try_parse_json(doc(side)))
    return (both.filter(~parsed("old").eqNullSafe(parsed("now")))
            .select("topic", F.col("now.partition").alias("partition"), "key",
                    F.when(doc("old").isNull(), F.lit(DELETE)).otherwise(F.lit(UPSERT)).alias("op"), doc("old").alias("doc")))


def renumbered(records: DataFrame) -> DataFrame:
    """Every distinct record with offsets 0, 1, 2, ... in its partition, in the old order.

    Records are numbered within ranges of old offsets; only the ranges' sizes are added up in one place.
    """
    r = distinct_positions(records).withColumn("range", F.floor(F.col("offset") / OFFSET_BUCKET))
    group = ["topic", "partition", "range"]
    before = Window.partitionBy("topic", "partition").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = r.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select(*group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("offset")) - 1
    return (r.withColumn("place", place).join(starts, group)
            .withColumn("offset", (F.col("start") + F.col("place")).cast("long")).select(*RECORD_COLUMNS))


def translated_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Each consumer group's position in the :func:`renumbered` log: the number of records before the old one."""
    m = marks.select("group_id", "topic", "partition", "next_offset")
    read = (distinct_positions(records.select(*POSITION)).join(sized_broadcast(m, marks.count()), ["topic", "partition"])
            .filter(F.col("offset") < F.col("next_offset"))
            .groupBy("group_id", "topic", "partition", "next_offset").agg(F.count(F.lit(1)).alias("n")))
    return (m.join(read, ["group_id", "topic", "partition", "next_offset"], "left")
            .withColumn("new_next_offset", F.coalesce("n", F.lit(0)).cast("long")).drop("n"))
