"""Compacting a change log to current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.order import current_record_aggs, pick_current, with_spans
from changefold.records import DELETE, INVALID, RECORD_COLUMNS, UPSERT, keyed, with_kind

PAYLOAD_FIELDS = ("partition", "offset", "timestamp", "kind", "value")


def payload(fields: tuple[str, ...] = PAYLOAD_FIELDS):
    return F.struct(*fields)


def current_by_key(records: DataFrame, group=("topic", "key")) -> DataFrame:
    """Per group, the last valid or delete record in log order as ``cur``.

    Invalid records replace nothing; NULL keys are skipped.  Groups whose
    records are all invalid get a NULL ``cur``.
    """
    r = with_kind(with_spans(keyed(records)))
    agg = r.groupBy(*group).agg(*current_record_aggs("cur", payload(), F.col("kind") != INVALID,
                                                     spans=F.col("spans")))
    return pick_current(agg, "cur")


def latest_by_key(records: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """Current row of every (topic, key): ``topic, key, partition, offset, doc``.

    A later upsert revives a deleted key; with ``keep_deletes`` deleted keys
    keep a row with a NULL doc.
    """
    cur = current_by_key(records)
    wanted = F.col("cur.kind") == UPSERT
    if keep_deletes:
        wanted = wanted | (F.col("cur.kind") == DELETE)
    return (cur.filter(wanted)
            .select("topic", "key", F.col("cur.partition").alias("partition"),
                    F.col("cur.offset").alias("offset"),
                    F.when(F.col("cur.kind") == UPSERT, F.col("cur.value")).alias("doc")))


def compact_topic(records: DataFrame) -> DataFrame:
    """Log compaction: the greatest-offset record of every (topic, partition, key).

    Values are not parsed; deletes, invalid text and objects are kept alike.
    """
    rec = F.struct(*RECORD_COLUMNS)
    return (records.filter(F.col("key").isNotNull())
            .groupBy("topic", "partition", "key")
            .agg(F.max_by(rec, F.col("offset")).alias("r"))
            .select(*[F.col("r." + c).alias(c) for c in RECORD_COLUMNS]))


def table_as_of_time(records: DataFrame, t) -> DataFrame:
    """Current rows from the records stamped at or before ``t``."""
    ts = F.lit(t).cast("timestamp") if not hasattr(t, "_jc") else t
    rows = latest_by_key(records.filter(F.col("timestamp") <= ts))
    return rows.select("topic", "key", "offset", "doc")


def table_as_of_offset(records: DataFrame, marks: DataFrame, group_id: str = "index-sync") -> DataFrame:
    """Current rows as a consumer group saw them: records before its marks only.

    Partitions without a mark of the group contribute nothing.  ``marks`` is
    one row per partition, so it is joined without shuffling the log.
    """
    from changefold.operators.offsets import before_marks
    rows = latest_by_key(before_marks(records, marks, group_id))
    return rows.select("topic", "key", "offset", "doc")


# Reference SQL (DuckDB, tables as views under their names).
COMPACT_TOPIC_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM change_log
           WHERE key IS NOT NULL)
SELECT topic, "partition", "offset", "timestamp", key, value FROM d
QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
"""
