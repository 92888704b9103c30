"""Consumer-group read positions applied to a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.plans.specs import sized_broadcast


def group_marks(marks: DataFrame, group_id: str) -> DataFrame:
    """One row per (topic, partition) of a group: its ``next_offset``.

    Marks are one row per partition of the log; the row count is checked
    before they are broadcast to the scan of the log.
    """
    m = (marks.filter(F.col("group_id") == group_id)
         .groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")))
    return sized_broadcast(m, marks.count())


def before_marks(records: DataFrame, marks: DataFrame, group_id: str) -> DataFrame:
    """Records the group has processed: offset < next_offset of their partition."""
    m = group_marks(marks, group_id)
    return (records.join(m, ["topic", "partition"], "inner")
            .filter(F.col("offset") < F.col("next_offset")).drop("next_offset"))


def after_marks(records: DataFrame, marks: DataFrame, group_id: str, reset: str = "earliest") -> DataFrame:
    """Records the group has not yet processed.

    A marked partition gives its records at or after ``next_offset``; an
    unmarked partition gives all of them under ``earliest`` and none under
    ``latest``.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    m = group_marks(marks, group_id)
    j = records.join(m, ["topic", "partition"], "left")
    unmarked = F.lit(reset == "earliest")
    return (j.filter(F.when(F.col("next_offset").isNull(), unmarked)
                     .otherwise(F.col("offset") >= F.col("next_offset")))
            .drop("next_offset"))
