"""Date and code conversion of a table's own records, by topic name.

Records of topic ``raw.<m>`` use the rules of metadata table ``m``.  The rule
tables are small configuration, grouped to one row per metadata table and
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.plans.specs import RAW_PREFIX, conversion_rules, sized_broadcast
from changefold.records import POSITION, distinct_positions, is_object


def _valid_by_metadata(records: DataFrame, raw_prefix: str) -> DataFrame:
    r = records.filter(F.col("topic").startswith(raw_prefix))
    r = distinct_positions(r.select(*POSITION, "value")).filter(is_object("value"))
    return r.withColumn("metadata", F.expr(f"substring(topic, {len(raw_prefix) + 1})"))


def format_epoch_dates_by_topic(records: DataFrame, date_fields: DataFrame, zone: str = "UTC",
                                raw_prefix: str = RAW_PREFIX) -> DataFrame:
    """``topic, partition, offset, doc`` with the listed date fields of each record converted."""
    dates = (date_fields.groupBy(F.col("metadata_table").alias("metadata"))
             .agg(F.array_distinct(F.collect_list("field")).alias("dates")))
    j = _valid_by_metadata(records, raw_prefix).join(sized_broadcast(dates, date_fields.count()), "metadata")
    j = j.withColumn("doc", D.as_map(F.col("value")))
    return j.select(*POSITION, D.to_text(D.format_epoch_dates("doc", "dates", zone)).alias("doc"))


def translate_codes_by_topic(records: DataFrame, code_lists: DataFrame, raw_prefix: str = RAW_PREFIX) -> DataFrame:
    """``topic, partition, offset, doc`` with coded fields of each record replaced by their labels."""
    empty_dates = code_lists.sparkSession.createDataFrame([], "metadata_table string, field string")
    codes = conversion_rules(empty_dates, code_lists).select("metadata", "codes").filter(F.col("codes").isNotNull())
    known = code_lists.select(F.col("metadata_table").alias("metadata")).distinct()
    j = _valid_by_metadata(records, raw_prefix).join(sized_broadcast(known, code_lists.count()), "metadata")
    j = j.join(sized_broadcast(codes, code_lists.count()), "metadata", "left")
    j = j.withColumn("doc", D.as_map(F.col("value")))
    return j.select(*POSITION, D.to_text(D.translate_codes("doc", "codes")).alias("doc"))
