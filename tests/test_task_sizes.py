"""Logs are dealt to many tasks, whatever files they lie in."""

from __future__ import annotations

from contextlib import contextmanager

from changefold.operators import sequence
from changefold.records import RECORDS_SCHEMA, read_records


@contextmanager
def shuffles_of(spark, parts: int):
    """Shuffles make so many tasks, however small."""
    new = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in new}
    try:
        for k, v in new.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _log(spark, files: int):
    rows = spark.range(0, 5_000, 1, files).selectExpr(
        "'t' AS topic", "CAST(id % 3 AS int) AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp",
        "CAST(id % 700 AS string) AS key", "'{}' AS value")
    return rows.selectExpr(*[f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}" for c in RECORDS_SCHEMA.split(", ")])


def test_a_log_of_many_files_is_dealt_to_tasks_of_its_own(spark, tmp_path):
    files = spark.sparkContext.defaultParallelism + 1
    path = str(tmp_path / "log")
    _log(spark, files).write.parquet(path)
    with shuffles_of(spark, 3 * files):
        read = read_records(spark, path)
        assert read.rdd.getNumPartitions() == 3 * files
        assert read.count() == 5_000


def test_keys_in_several_partitions_are_searched_in_many_tasks(spark, monkeypatch):
    seen = []

    def kept(df, name):
        seen.append(df.rdd.getNumPartitions())
        return df

    monkeypatch.setattr(sequence, "stored", kept)
    with shuffles_of(spark, 7):
        assert sequence.with_log_order(_log(spark, 2)).count() == 5_000
    assert seen == [7]
