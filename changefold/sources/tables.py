"""Turning tables, database reads and text files into change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_json(df: DataFrame, exclude: tuple[str, ...] = ()) -> F.Column:
    """A row as a JSON object of every column by name.

    NULL becomes JSON null, timestamps become epoch milliseconds (integers),
    strings are kept as they are (JSON-escaped).
    """
    cols = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_millis(c.cast("timestamp")) if isinstance(f.dataType, T.TimestampNTZType) else F.unix_millis(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_millis(c.cast("timestamp"))
        cols.append(c.alias(f.name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def publish_table(df: DataFrame, topic: str, key_col: str) -> DataFrame:
    """Rows of a table as keyed JSON messages: ``topic, key, value``.

    The key is the key column as text (decimal for integers).
    """
    return df.select(F.lit(topic).alias("topic"), F.col(key_col).cast("string").alias("key"),
                     row_json(df).alias("value"))


def jdbc_key_bounds(spark: SparkSession, url: str, table: str, key_col: str,
                    properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest key of a database table (one small query).

    The column name is quoted as a standard SQL identifier, so its case is kept.
    """
    col = '"' + key_col.replace('"', '""') + '"'
    q = f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties or {}).collect()[0]
    return int(row[0] or 0), int(row[1] or 0)


def jdbc_snapshot(spark: SparkSession, url: str, table: str, key_col: str, topic: str,
                  num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Seed a change log from a database table read in parallel key ranges.

    Spark splits ``[lo, hi]`` into ``num_partitions`` strides; the first and
    last ranges are open-ended, so no row is lost or read twice at the edges.
    """
    lo, hi = jdbc_key_bounds(spark, url, table, key_col, properties)
    df = spark.read.jdbc(url, table, column=key_col, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, num_partitions), properties=properties or {})
    return publish_table(df, topic, key_col)


def ingest_text_files(spark: SparkSession, path: str, topic: str = "raw.text") -> DataFrame:
    """One unkeyed record per line of every text file under ``path``.

    Lines end at LF, CRLF or CR; the terminator is not part of the value and
    a final terminator adds no empty line.
    """
    return spark.read.text(path).select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                                        F.col("value"))
