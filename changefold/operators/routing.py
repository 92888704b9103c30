"""Spec-driven routing and spec checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.plans.specs import INDEX_PREFIX, RAW_PREFIX, SyncSpec, routes_frame, spec_topics
from changefold.records import POSITION, distinct_positions


def route_topics(spark: SparkSession, records: DataFrame, specs: list[SyncSpec]) -> DataFrame:
    """Every (record position, index) a record feeds, with its side and rule set.

    A shared extension record gives one row per main that uses it; records of
    topics no spec names give nothing; NULL keys are kept.
    """
    r = distinct_positions(records.filter(F.col("topic").isin(spec_topics(specs))).select(*POSITION))
    routes = routes_frame(spark, specs).select("topic", "index", "side", "metadata").distinct()
    return r.join(F.broadcast(routes), "topic").select(*POSITION, "index", "side", "metadata")


def spec_validation_report(sync_specs: DataFrame, records: DataFrame, raw_prefix: str = RAW_PREFIX,
                           index_prefix: str = INDEX_PREFIX) -> DataFrame:
    """One row per distinct spec as written: resolved names, mode, topics,
    how many records those topics hold, and how many spec rows repeat it."""
    s = (sync_specs.select("main_table", "ext_table",
                           F.coalesce("metadata_table", "main_table").alias("metadata"))
         .groupBy("main_table", "ext_table", "metadata").agg(F.count(F.lit(1)).alias("copies")))
    single = F.col("ext_table").isNull() | (F.col("ext_table") == "")
    s = s.select("main_table", "ext_table",
                 F.when(single, F.lit("single")).otherwise(F.lit("merge")).alias("mode"), "metadata",
                 F.concat(F.lit(raw_prefix), "main_table").alias("main_topic"),
                 F.when(~single, F.concat(F.lit(raw_prefix), "ext_table")).alias("ext_topic"),
                 F.concat(F.lit(index_prefix), "main_table").alias("index"), "copies")
    counts = distinct_positions(records.select(*POSITION)).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    mc = counts.select(F.col("topic").alias("main_topic"), F.col("n").alias("main_records"))
    ec = counts.select(F.col("topic").alias("ext_topic"), F.col("n").alias("ext_records"))
    j = s.join(mc, "main_topic", "left").join(ec, "ext_topic", "left")
    return j.select("main_table", "ext_table", "mode", "metadata", "main_topic", "ext_topic", "index",
                    F.coalesce("main_records", F.lit(0)).cast("long").alias("main_records"),
                    F.when(F.col("mode") == "merge", F.coalesce("ext_records", F.lit(0))).cast("long")
                    .alias("ext_records"),
                    F.col("copies").cast("long").alias("copies"))


# Reference SQL (DuckDB, tables as views under their names).
SPEC_VALIDATION_REPORT_SQL = """
WITH s AS (SELECT main_table, ext_table, coalesce(metadata_table, main_table) AS metadata, count(*) AS copies
           FROM sync_specs GROUP BY ALL),
     c AS (SELECT topic, count(*) AS n FROM (SELECT DISTINCT topic, "partition", "offset" FROM change_log)
           GROUP BY topic)
SELECT s.main_table, s.ext_table,
       CASE WHEN coalesce(s.ext_table, '') = '' THEN 'single' ELSE 'merge' END AS mode, s.metadata,
       'raw.' || s.main_table AS main_topic,
       CASE WHEN coalesce(s.ext_table, '') = '' THEN NULL ELSE 'raw.' || s.ext_table END AS ext_topic,
       'merged.' || s.main_table AS "index", coalesce(cm.n, 0) AS main_records,
       CASE WHEN coalesce(s.ext_table, '') = '' THEN NULL ELSE coalesce(ce.n, 0) END AS ext_records,
       s.copies
FROM s LEFT JOIN c cm ON cm.topic = 'raw.' || s.main_table LEFT JOIN c ce ON ce.topic = 'raw.' || s.ext_table
"""
