"""Record-level operators: decode, encode, flag and filter change records.

These are narrow transformations (no shuffle) apart from dropping repeated
copies of a position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.records import (DELETE, INVALID, POSITION, RECORD_COLUMNS, UPSERT, distinct_positions,
                                is_delete, kind)


def decode_records(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, key, op, doc``: op is upsert, delete or invalid.

    Deletes stay rows; ``doc`` is the JSON object for upserts, NULL otherwise.
    """
    r = distinct_positions(records).withColumn("op", kind("value"))
    return r.select(*POSITION, "key", "op", F.when(F.col("op") == UPSERT, F.col("value")).alias("doc"))


def encode_records(changes: DataFrame, tombstone: str = "null_value") -> DataFrame:
    """Decoded changes back to keyed records; invalid rows are left out.

    Deletes become a NULL value (``null_value``) or the text ``null``
    (``null_text``).
    """
    if tombstone not in ("null_value", "null_text"):
        raise ValueError("tombstone must be 'null_value' or 'null_text'")
    dead = F.lit(None).cast("string") if tombstone == "null_value" else F.lit("null")
    return (changes.filter(F.col("op").isin(UPSERT, DELETE))
            .select(*POSITION, "key", F.when(F.col("op") == UPSERT, F.col("doc")).otherwise(dead).alias("value")))


def flag_tombstones(records: DataFrame) -> DataFrame:
    """``is_delete`` without parsing: NULL or exactly the four characters null."""
    return distinct_positions(records.select(*POSITION, "value")).select(
        *POSITION, is_delete("value").alias("is_delete"))


def drop_unkeyed(records: DataFrame, null_text: bool = True) -> DataFrame:
    """Drop records whose key is NULL (and, by default, exactly the text null)."""
    ok = F.col("key").isNotNull()
    if null_text:
        ok = ok & (F.col("key") != F.lit("null"))
    return distinct_positions(records.filter(ok)).select(*RECORD_COLUMNS)


__all__ = ["decode_records", "encode_records", "flag_tombstones", "drop_unkeyed", "INVALID"]


# Reference SQL (DuckDB, tables as views under their names).
FLAG_TOMBSTONES_SQL = """
SELECT DISTINCT topic, "partition", "offset", (value IS NULL OR value = 'null') AS is_delete FROM change_log
"""

DROP_UNKEYED_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM change_log
WHERE key IS NOT NULL AND key <> 'null'
"""
