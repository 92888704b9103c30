"""Reading change logs: by topic list, by topic pattern, from saved positions.

The tested transport is a Parquet log with the record schema, optionally
partitioned on disk by ``topic`` (then topic filters prune whole folders).
A Kafka source gives the same columns through :func:`read_kafka`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.offsets import after_marks
from changefold.records import RECORD_COLUMNS, RECORDS_SCHEMA, distinct_positions


def read_changelog(spark: SparkSession, path: str, topics: list[str], streaming: bool = False) -> DataFrame:
    """Records of the named topics (exact names), with the record schema enforced.

    A stream read gives the same rows once all input is processed.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(RECORDS_SCHEMA).parquet(path).filter(F.col("topic").isin(list(topics)))
    return distinct_positions(df).select(*RECORD_COLUMNS)


def select_topics(records: DataFrame, pattern: str) -> DataFrame:
    """Records of every topic whose whole name matches ``pattern`` (case-sensitive)."""
    return records.filter(F.col("topic").rlike(f"^(?:{pattern})$"))


def read_topic_pattern(records: DataFrame, pattern: str = r"raw[.]plm[.]bom_line_.*") -> DataFrame:
    return distinct_positions(select_topics(records, pattern)).select(*RECORD_COLUMNS)


def read_from_offsets(records: DataFrame, marks: DataFrame, group_id: str = "index-sync",
                      reset: str = "earliest") -> DataFrame:
    """Records a consumer group has not yet processed, from its committed positions."""
    return distinct_positions(after_marks(records, marks, group_id, reset)).select(*RECORD_COLUMNS)


def read_kafka(spark: SparkSession, bootstrap: str, topics: list[str] | None = None, pattern: str | None = None,
               starting: str = "earliest", streaming: bool = False) -> DataFrame:
    """Kafka as a record source (needs the spark-sql-kafka package on the classpath).

    Keys and values are decoded as UTF-8 text; a NULL value stays NULL.  ``starting`` is ``earliest``,
    ``latest`` or the positions of a consumer group from :func:`changefold.sinks.broker.start_positions`.
    """
    reader = (spark.readStream if streaming else spark.read).format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap).option("startingOffsets", starting)
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", ",".join(topics))
    return reader.load().select("topic", "partition", "offset", "timestamp",
                                F.col("key").cast("string").alias("key"),
                                F.col("value").cast("string").alias("value"))


# Reference SQL (DuckDB, tables as views under their names) for the default parameters.
READ_CHANGELOG_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM change_log
WHERE topic IN ('raw.plm.part', 'raw.plm.part_attr')
"""

READ_TOPIC_PATTERN_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM change_log
WHERE regexp_full_match(topic, 'raw[.]plm[.]bom_line_.*')
"""

READ_FROM_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM change_log),
     m AS (SELECT topic, "partition", max(next_offset) AS next_offset FROM offset_marks
           WHERE group_id = 'index-sync' GROUP BY ALL)
SELECT d.topic, d."partition", d."offset", d."timestamp", d.key, d.value
FROM d LEFT JOIN m USING (topic, "partition")
WHERE m.next_offset IS NULL OR d."offset" >= m.next_offset
"""
