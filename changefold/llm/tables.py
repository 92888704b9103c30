"""Intermediate tables in the shared folder, and ids and splits of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.session import stored

__all__ = ["columns_of", "fold", "stored", "with_row_id"]


def with_row_id(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``row_id``: the doc_id, or a hash of the text where that is null."""
    return docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_id"))


def fold(folds: int = 5) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def columns_of(df: DataFrame) -> str:
    """The columns of a table as a schema text, for functions that keep them."""
    return ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in df.schema)
