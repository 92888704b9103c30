"""Counts and health reports over a change log.

Every report first drops repeated copies of a position (a shuffle hashed on
the position, so no key can skew it) and keeps only the small columns it
needs; the report's own ``groupBy`` then aggregates partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.order import current_record_aggs, pick_current, with_spans
from changefold.records import INVALID, POSITION, distinct_positions, is_delete, kind


def _distinct(records: DataFrame, *cols) -> DataFrame:
    return distinct_positions(records.select(*POSITION, *cols))


def utc_day(ts="timestamp"):
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts, micros: int):
    """Start of the UTC bucket of ``micros`` microseconds holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / F.lit(micros)).cast("long") * F.lit(micros))


def key_change_counts(records: DataFrame) -> DataFrame:
    """Changes per (topic, key): valid and delete records; invalid ones do not count."""
    r = _distinct(records.filter(F.col("key").isNotNull()).withColumn("kind", kind("value")), "key", "kind")
    return (r.filter(F.col("kind") != INVALID)
            .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_changes")))


def _usable_key():
    return F.col("key").isNotNull() & (F.col("key") != F.lit("null"))


def live_key_count(records: DataFrame) -> DataFrame:
    """Per topic: records read, and distinct keys whose last record is not a delete.

    Values are not parsed (an invalid last record counts as live); NULL keys
    and the key text ``null`` are never live but their records count.
    """
    r = with_spans(_distinct(records, "timestamp", "key", is_delete("value").alias("del")))
    per_key = (r.groupBy("topic", "key")
               .agg(F.count(F.lit(1)).alias("n"),
                    *current_record_aggs("cur", F.col("del"), F.lit(True), spans=F.col("spans"))))
    per_key = pick_current(per_key, "cur")
    return (per_key.groupBy("topic")
            .agg(F.sum("n").alias("n_records"),
                 F.count_if(_usable_key() & ~F.col("cur")).alias("n_live")))


def live_key_count_across_topics(records: DataFrame, pattern: str = r"raw[.]plm[.].*") -> DataFrame:
    """Records and live keys over all topics matching ``pattern``, one key set.

    Equal key texts of different topics are one key; its last record is the
    greatest by (effective time, topic, partition, offset), where a record's
    effective time is the running largest timestamp of its topic and key.  The
    last record of each (topic, key) carries that key's largest timestamp, so
    one aggregate per (topic, key) and one per key text suffice.
    """
    r = records.filter(F.col("topic").rlike(f"^(?:{pattern})$"))
    r = with_spans(_distinct(r, "timestamp", "key", is_delete("value").alias("del")))
    per_topic_key = pick_current(
        r.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("eff"),
                                      *current_record_aggs("cur", F.struct("partition", "offset", "del"),
                                                           F.lit(True), spans=F.col("spans"))), "cur")
    per_key = (per_topic_key.groupBy("key")
               .agg(F.sum("n").alias("n"),
                    F.max_by(F.col("cur.del"), F.struct("eff", "topic", "cur.partition", "cur.offset")).alias("del")))
    return per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_records"),
                       F.count_if(_usable_key() & ~F.col("del")).alias("n_live"))


def partition_report(records: DataFrame) -> DataFrame:
    """Records, keys, unkeyed records and offset range per (topic, partition)."""
    r = _distinct(records, "key")
    return (r.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("key").alias("n_keys"),
                 F.count_if(F.col("key").isNull()).alias("n_null_keys"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")))


def topic_inventory(records: DataFrame, prefix: str = "") -> DataFrame:
    """Topics holding records (optionally by exact name prefix): partitions and records."""
    r = records
    if prefix:
        r = r.filter(F.col("topic").startswith(prefix))
    r = _distinct(r)
    return (r.groupBy("topic")
            .agg(F.count_distinct("partition").alias("n_partitions"), F.count(F.lit(1)).alias("n_records")))


def tombstone_stats(records: DataFrame) -> DataFrame:
    """How each topic's records split into delete forms, invalid values and unkeyed records."""
    r = _distinct(records, "key", F.col("value").isNull().alias("v_null"),
                  (F.col("value") == "null").alias("v_text"), (kind("value") == INVALID).alias("bad"))
    return (r.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if("v_null").alias("n_delete_null"),
                 F.count_if(F.coalesce("v_text", F.lit(False))).alias("n_delete_text"),
                 F.count_if("bad").alias("n_invalid"),
                 F.count_if(F.col("key").isNull()).alias("n_null_key"),
                 F.count_if(F.coalesce(F.col("key") == "null", F.lit(False))).alias("n_null_text_key")))


def value_size_report(records: DataFrame) -> DataFrame:
    """Value sizes per topic in UTF-8 bytes: totals, largest and mean of non-NULL values."""
    r = _distinct(records, F.octet_length("value").alias("bytes"))
    out = (r.groupBy("topic")
           .agg(F.count(F.lit(1)).alias("n_records"),
                F.count_if(F.col("bytes").isNull()).alias("n_null_values"),
                F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"),
                F.coalesce(F.max("bytes"), F.lit(0)).cast("long").alias("max_bytes"),
                F.count("bytes").alias("n_values")))
    return (out.withColumn("mean_bytes", F.when(F.col("n_values") > 0,
                                                F.col("total_bytes") / F.col("n_values")))
            .drop("n_values"))


def key_record_counts(records: DataFrame) -> DataFrame:
    """Distinct records per keyed (topic, key), deletes and invalid records included."""
    r = _distinct(records.filter(F.col("key").isNotNull()), "key")
    return r.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_records"))


def hot_keys_top_k(records: DataFrame, k: int = 20) -> DataFrame:
    """The k (topic, key) pairs with most records, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k: each task keeps k rows.
    """
    top = key_record_counts(records).orderBy(F.desc("n_records"), "topic", "key").limit(k)
    w = Window.orderBy(F.desc("n_records"), "topic", "key")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "topic", "key", "n_records")


def approx_distinct_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys per (topic, UTC day).

    Repeated copies cannot change a distinct count, so no dedupe is needed.
    """
    return (records.filter(F.col("key").isNotNull())
            .groupBy("topic", utc_day().alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("n_keys_est")))


def change_rate_by_hour(records: DataFrame) -> DataFrame:
    """Records, deletes and distinct keys per topic and UTC hour of the timestamp."""
    r = _distinct(records, "timestamp", "key", is_delete("value").alias("del"))
    return (r.groupBy("topic", utc_floor("timestamp", 3_600_000_000).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_if("del").alias("n_deletes"),
                 F.count_distinct("key").alias("n_keys")))


def redelivered_positions(records: DataFrame) -> DataFrame:
    """Positions held more than once, and whether the copies disagree (NULL equals NULL).

    Copies are compared by a 64-bit hash of all other columns (with explicit
    NULL flags, so a NULL never hashes like a value): a fixed-width aggregate
    that shuffles a few bytes per row instead of whole values.
    """
    h = F.xxhash64("timestamp", "key", "value", F.col("key").isNull(), F.col("value").isNull())
    return (records.select(*POSITION, h.alias("h"))
            .groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("h").alias("lo"), F.max("h").alias("hi"))
            .filter(F.col("copies") > 1)
            .select(*POSITION, "copies", (F.col("lo") != F.col("hi")).alias("conflicting")))


def key_partition_violations(records: DataFrame) -> DataFrame:
    """Keys found in more than one partition of their topic."""
    r = _distinct(records.filter(F.col("key").isNotNull()), "key")
    return (r.groupBy("topic", "key")
            .agg(F.array_sort(F.collect_set("partition")).alias("partitions"),
                 F.count(F.lit(1)).alias("n_records"))
            .filter(F.size("partitions") > 1))


def consumer_lag(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Per consumer group and partition: its mark, the partition's end and the
    records not yet read (offsets may have gaps, so records are counted).

    The log is reduced to one summary row per partition, and the marks (one
    row per group and partition, size-checked) are broadcast to the scan that
    counts unread records; the group list is configuration-sized.
    """
    from changefold.plans.specs import sized_broadcast
    r = _distinct(records)
    parts = r.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("max_offset"))
    m = marks.groupBy("group_id", "topic", "partition").agg(F.max("next_offset").alias("next_offset"))
    m = sized_broadcast(m, marks.count())
    unread = (r.join(m, ["topic", "partition"])
              .groupBy("group_id", "topic", "partition")
              .agg(F.count_if(F.col("offset") >= F.col("next_offset")).alias("marked_lag")))
    groups = [row.group_id for row in marks.select("group_id").distinct().collect()]
    grid = parts.withColumn("group_id", F.explode(F.array(*[F.lit(g) for g in sorted(groups)])))
    with_marks = (grid.join(m, ["group_id", "topic", "partition"], "left")
                  .join(unread, ["group_id", "topic", "partition"], "left")
                  .select("group_id", "topic", "partition", "next_offset",
                          (F.col("max_offset") + 1).alias("end_offset"),
                          F.when(F.col("next_offset").isNull(), F.col("n"))
                          .otherwise(F.coalesce("marked_lag", F.lit(0))).cast("long").alias("lag")))
    empty = (m.join(parts, ["topic", "partition"], "left_anti")
             .select("group_id", "topic", "partition", "next_offset",
                     F.lit(None).cast("long").alias("end_offset"), F.lit(0).cast("long").alias("lag")))
    return with_marks.unionByName(empty)


# Reference SQL (DuckDB, tables as views under their names) for the reports above.
PARTITION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM change_log)
SELECT topic, "partition", count(*) AS n_records, count(DISTINCT key) AS n_keys,
       count(*) FILTER (WHERE key IS NULL) AS n_null_keys,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM d GROUP BY topic, "partition"
"""

TOPIC_INVENTORY_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log)
SELECT topic, count(DISTINCT "partition") AS n_partitions, count(*) AS n_records FROM d GROUP BY topic
"""

VALUE_SIZE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", value FROM change_log)
SELECT topic, count(*) AS n_records, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(max(strlen(value)), 0) AS BIGINT) AS max_bytes,
       CAST(sum(strlen(value)) AS DOUBLE) / nullif(count(value), 0) AS mean_bytes
FROM d GROUP BY topic
"""

REDELIVERED_POSITIONS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT row("timestamp", key, value, key IS NULL, value IS NULL)) > 1 AS conflicting
FROM change_log GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

KEY_PARTITION_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM change_log WHERE key IS NOT NULL)
SELECT topic, key, list_sort(list(DISTINCT "partition")) AS partitions, count(*) AS n_records
FROM d GROUP BY topic, key HAVING count(DISTINCT "partition") > 1
"""

HOT_KEYS_TOP_K_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM change_log WHERE key IS NOT NULL),
     c AS (SELECT topic, key, count(*) AS n_records FROM d GROUP BY topic, key)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, topic, key) AS INTEGER) AS rank, topic, key, n_records
FROM c ORDER BY rank LIMIT 20
"""

LIVE_KEY_COUNT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM change_log),
     s AS (SELECT topic, key, count(DISTINCT "partition") > 1 AS spans FROM d WHERE key IS NOT NULL GROUP BY ALL),
     o AS (SELECT d.*, row_number() OVER (PARTITION BY d.topic, d.key
                  ORDER BY CASE WHEN s.spans THEN epoch_us(d."timestamp") ELSE 0 END DESC,
                           d."partition" DESC, d."offset" DESC) AS rn
           FROM d JOIN s USING (topic, key)),
     t AS (SELECT topic, count(*) AS n FROM d GROUP BY topic),
     l AS (SELECT topic, count(*) AS n_live FROM o
           WHERE rn = 1 AND key <> 'null' AND NOT (value IS NULL OR value = 'null') GROUP BY topic)
SELECT t.topic, t.n AS n_records, coalesce(l.n_live, 0) AS n_live FROM t LEFT JOIN l USING (topic)
"""

CONSUMER_LAG_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log),
     p AS (SELECT topic, "partition", count(*) AS n, max("offset") AS mx FROM d GROUP BY ALL),
     m AS (SELECT group_id, topic, "partition", max(next_offset) AS next_offset FROM offset_marks GROUP BY ALL),
     g AS (SELECT DISTINCT group_id FROM offset_marks),
     cells AS (SELECT g.group_id, p.topic, p."partition" FROM g CROSS JOIN p
               UNION SELECT group_id, topic, "partition" FROM m)
SELECT c.group_id, c.topic, c."partition", m.next_offset, p.mx + 1 AS end_offset,
       CAST(CASE WHEN m.next_offset IS NULL THEN coalesce(p.n, 0)
                 ELSE (SELECT count(*) FROM d WHERE d.topic = c.topic AND d."partition" = c."partition"
                       AND d."offset" >= m.next_offset) END AS BIGINT) AS lag
FROM cells c LEFT JOIN m USING (group_id, topic, "partition") LEFT JOIN p USING (topic, "partition")
"""
