"""Per-key and per-partition history: versions, field changes, late stamps, gaps.

All of these are ordered scans (:mod:`changefold.operators.sequence`): no
group, however hot, is processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.operators.sequence import OFFSET_BUCKET, Scan, bucketed_scan, ordered_scan, with_log_order
from changefold.records import DELETE, INVALID, POSITION, UPSERT, distinct_positions, evaluated_once, is_delete, kind

KEY = ["topic", "key"]


def _keyed_distinct(records: DataFrame) -> DataFrame:
    return distinct_positions(records.filter(F.col("key").isNotNull()))


def _partition_order(records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Offset order within a (topic, partition), bucketed by offset range."""
    return (records.withColumn("ord", F.struct(F.col("offset").alias("o")))
            .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket)).cast("long")))


def noop_update_report(records: DataFrame) -> DataFrame:
    """Records whose value repeats, as exact text, the previous record of their key."""
    r = with_log_order(_keyed_distinct(records).select(*POSITION, "timestamp", "key", "value"), records)
    s = ordered_scan(r, KEY, Scan(prev={"prev_value": F.col("value"), "prev_offset": F.col("offset"),
                                        "has_prev": F.lit(True)}))
    return (s.filter(F.coalesce("has_prev", F.lit(False)) & F.col("value").eqNullSafe(F.col("prev_value")))
            .select("topic", "partition", "offset", "key", "prev_offset"))


def change_interval_quantiles(records: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50/p90/p99 of the seconds between consecutive changes of a key, per topic."""
    r = with_log_order(_keyed_distinct(records).select(*POSITION, "timestamp", "key"), records)
    s = ordered_scan(r, KEY, Scan(prev={"prev_us": F.unix_micros("timestamp")}))
    iv = (s.filter(F.col("prev_us").isNotNull())
          .select("topic", ((F.unix_micros("timestamp") - F.col("prev_us")) / F.lit(1e6)).alias("dt")))
    q = F.percentile_approx("dt", [0.5, 0.9, 0.99], accuracy)
    return (iv.groupBy("topic").agg(F.count(F.lit(1)).alias("n_intervals"), q.alias("q"))
            .select("topic", "n_intervals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def _changes(records: DataFrame) -> DataFrame:
    """Distinct keyed valid and delete records with their log order."""
    r = evaluated_once(_keyed_distinct(records), "kind", kind("value"))
    r = with_log_order(r, records)
    return r.filter(F.col("kind") != INVALID)


def document_versions(records: DataFrame) -> DataFrame:
    """Every upsert of a key as a version, valid until the key's next change."""
    s = ordered_scan(_changes(records), KEY,
                     Scan(next={"next_ts": F.col("timestamp"), "has_next": F.lit(True)},
                          count_incl={"version": F.col("kind") == UPSERT}))
    return (s.filter(F.col("kind") == UPSERT)
            .select("topic", "key", F.col("version").cast("int").alias("version"), "offset",
                    F.col("timestamp").alias("valid_from"), F.col("next_ts").alias("valid_to"),
                    F.col("has_next").isNull().alias("is_current"), F.col("value").alias("doc")))


def field_change_audit(records: DataFrame) -> DataFrame:
    """Top-level fields each upsert changed against the key's previous change.

    After a delete, or for a key's first change, the previous object is empty.
    Values are compared as parsed JSON; absent differs from null.
    """
    s = ordered_scan(_changes(records), KEY, Scan(prev={"prev_kind": F.col("kind"), "prev_value": F.col("value")}))
    s = s.filter(F.col("kind") == UPSERT)
    old = F.when(F.col("prev_kind") == UPSERT, D.parsed_map(F.col("prev_value"))) \
        .otherwise(F.create_map().cast(D.DOC_MAP))
    s = s.select("topic", "key", "partition", "offset", old.alias("old"), D.parsed_map(F.col("value")).alias("new"))
    s = s.withColumn("field", F.explode(F.array_distinct(F.concat(F.map_keys("old"), F.map_keys("new")))))
    ov = F.to_json(F.try_element_at("old", F.col("field")))
    nv = F.to_json(F.try_element_at("new", F.col("field")))
    return (s.select("topic", "key", "partition", "offset", "field", ov.alias("old_value"), nv.alias("new_value"))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def late_record_report(records: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Records stamped more than ``threshold`` earlier than a record before them in their partition."""
    r = _partition_order(distinct_positions(records.select(*POSITION, "timestamp", "key")))
    s = bucketed_scan(r, ["topic", "partition"], Scan(max_before={"max_before": F.unix_micros("timestamp")}))
    late_us = F.col("max_before") - F.unix_micros("timestamp")
    return (s.filter(late_us > F.lit(int(threshold_seconds * 1e6)))
            .select("topic", "partition", "offset", "key", "timestamp",
                    F.floor(late_us / F.lit(1000)).cast("long").alias("lateness_ms")))


def offset_gap_report(records: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets between each partition's first and last record."""
    r = _partition_order(distinct_positions(records.select(*POSITION)))
    s = bucketed_scan(r, ["topic", "partition"], Scan(prev={"prev_offset": F.col("offset")}))
    return (s.filter(F.col("offset") - F.col("prev_offset") > 1)
            .select("topic", "partition", (F.col("prev_offset") + 1).alias("first_missing"),
                    (F.col("offset") - 1).alias("last_missing"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("n_missing")))


def effective_times(records: DataFrame) -> DataFrame:
    """Distinct records with ``eff``: the running largest timestamp of their
    (topic, key) in log order; unkeyed records keep their own timestamp."""
    r = with_log_order(distinct_positions(records), records)
    # Every unkeyed record is a group of its own.
    r = r.withColumn("alone", F.when(F.col("key").isNull(), F.concat_ws("-", "partition", "offset")).otherwise(""))
    s = ordered_scan(r, [*KEY, "alone"], Scan(max_incl={"eff_us": F.unix_micros("timestamp")}))
    return s.withColumn("eff", F.timestamp_micros("eff_us")).drop("eff_us", "bucket", "alone")


def running_table_size(records: DataFrame, bucket_micros: int = 86_400_000_000) -> DataFrame:
    """Records read and live keys of each topic at the end of every time bucket.

    A key's state changes only at its own records and effective time never
    decreases along its log, so each (topic, key, bucket) contributes the
    change of its liveness across the bucket; per-topic running sums over the
    (few) buckets give the totals.
    """
    e = effective_times(records.select(*POSITION, "timestamp", "key", is_delete("value").alias("deleted")))
    e = e.withColumn("b", F.floor(F.unix_micros("eff") / F.lit(bucket_micros)).cast("long"))
    per_key = e.groupBy("topic", "key", "b").agg(F.count(F.lit(1)).alias("n"), F.max_by(~F.col("deleted"), F.col("ord")).alias("live"))
    live = F.coalesce(F.col("live") & (F.col("key") != "null"), F.lit(False)).cast("int")
    before = F.coalesce(F.lag(live).over(Window.partitionBy("topic", "key").orderBy("b")), F.lit(0))
    per_bucket = (per_key.withColumn("d_live", live - before)
                  .groupBy("topic", "b").agg(F.sum("n").alias("n"), F.sum("d_live").alias("d_live")))
    wt = Window.partitionBy("topic").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    return per_bucket.select("topic", F.timestamp_micros(F.col("b") * F.lit(bucket_micros)).alias("bucket_start"),
                             F.sum("n").over(wt).cast("long").alias("n_records"), F.sum("d_live").over(wt).cast("long").alias("n_live"))


def merge_changelog(records: DataFrame, main_table: str = "plm.part", ext_table: str = "plm.part_attr",
                    raw_prefix: str = "raw.") -> DataFrame:
    """History of a main/extension join: an upsert or tombstone after each change.

    Each side's changes get their effective time (running largest timestamp
    of the side and key); the two sides interleave by effective time, main
    first on ties, then log order.  After each change, with both sides seen,
    the merged document is emitted when both are live, a tombstone otherwise.
    """
    main_topic, ext_topic = raw_prefix + main_table, raw_prefix + ext_table
    r = records.filter(F.col("topic").isin(main_topic, ext_topic))
    c = _changes(r)
    c = ordered_scan(c, KEY, Scan(max_incl={"eff_us": F.unix_micros("timestamp")}))
    side = F.when(F.col("topic") == main_topic, F.lit(0)).otherwise(F.lit(1))
    c = c.withColumn("side", side)
    c = c.withColumn("ord", F.struct(F.col("eff_us").alias("e"), F.col("side").alias("s"), F.col("ord").alias("l")))
    if "bucket" in c.columns:
        hour = F.floor(F.col("eff_us") / F.lit(3_600_000_000)).cast("long")
        c = c.withColumn("bucket", F.when(F.col("bucket").isNotNull(), hour))
    state = F.struct(F.col("kind").alias("k"), F.col("value").alias("v"))
    s = ordered_scan(c, ["key"], Scan(last_incl={"m": F.when(F.col("side") == 0, state),
                                                 "x": F.when(F.col("side") == 1, state)}))
    s = s.filter(F.col("m").isNotNull() & F.col("x").isNotNull())
    both = (F.col("m.k") == UPSERT) & (F.col("x.k") == UPSERT)
    doc = F.when(both, D.to_text(D.merge(D.as_map(F.col("m.v")), D.as_map(F.col("x.v")))))
    return s.select("key", "topic", "partition", "offset",
                    F.when(both, F.lit(UPSERT)).otherwise(F.lit(DELETE)).alias("op"), doc.alias("doc"))


# Reference SQL (DuckDB, tables as views under their names).
OFFSET_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log),
     l AS (SELECT topic, "partition", "offset",
                  lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS n_missing
FROM l WHERE "offset" - prev > 1
"""

LATE_RECORD_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key FROM change_log),
     l AS (SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM d)
SELECT topic, "partition", "offset", key, "timestamp",
       CAST(floor((hi - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM l WHERE hi - epoch_us("timestamp") > 60000000
"""

NOOP_UPDATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM change_log
           WHERE key IS NOT NULL),
     s AS (SELECT topic, key, count(DISTINCT "partition") > 1 AS spans FROM d GROUP BY ALL),
     o AS (SELECT d.*, lag(d.value) OVER w AS pv, lag(d."offset") OVER w AS po, row_number() OVER w AS rn
           FROM d JOIN s USING (topic, key)
           WINDOW w AS (PARTITION BY d.topic, d.key
                        ORDER BY CASE WHEN s.spans THEN epoch_us(d."timestamp") ELSE 0 END, d."partition", d."offset"))
SELECT topic, "partition", "offset", key, po AS prev_offset FROM o WHERE rn > 1 AND value IS NOT DISTINCT FROM pv
"""


def key_lifecycle_report(records: DataFrame) -> DataFrame:
    """Per topic, how keys lived: seen, live now, deleted now, revived after a
    delete at least once, and never deleted (valid and delete records only).

    A revival is an upsert whose previous change of the key is a delete.
    """
    s = ordered_scan(_changes(records), KEY,
                     Scan(prev={"prev_kind": F.col("kind")}, next={"has_next": F.lit(True)}))
    per_key = (s.groupBy("topic", "key")
               .agg(F.max(F.when(F.col("has_next").isNull(), F.col("kind") == UPSERT)).alias("live"),
                    F.max((F.col("kind") == UPSERT) & F.coalesce(F.col("prev_kind") == DELETE, F.lit(False)))
                    .alias("revived"),
                    F.max(F.col("kind") == DELETE).alias("ever_deleted")))
    return (per_key.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_keys"), F.count_if("live").alias("n_live"),
                 F.count_if(~F.col("live")).alias("n_deleted"), F.count_if("revived").alias("n_revived"),
                 F.count_if(~F.col("ever_deleted")).alias("n_never_deleted")))
