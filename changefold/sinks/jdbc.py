"""Database sink: current documents written to a table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_export(df: DataFrame, url: str, table: str, properties: dict | None = None,
                partitions: int = 4) -> None:
    """Replace the content of a database table with ``df``.

    The table is truncated rather than dropped, so its definition and grants
    survive; ``partitions`` bounds the number of concurrent connections.
    """
    (df.coalesce(partitions).write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
