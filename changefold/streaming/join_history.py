"""The history of a main/extension join, kept current on a stream.

A late record changes rows that were given before: it may enter the middle of
a key's history, move later records of its side, or reveal that a key lies in
several partitions.  So the records of both sides are kept as tables, in
folders by a hash of the key.  Each micro-batch adds its records, builds the
history of the keys it touched anew, and writes only what differs from the
rows given so far: new rows, corrected ones, and withdrawals (no ``op``).

The tables are the state.  Every batch writes to folders of its own and skips
what is already committed, so a batch that is repeated after a stop changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefold.operators.history import merge_changelog
from changefold.records import POSITION, RECORD_COLUMNS, RECORDS_SCHEMA, keyed
from changefold.streaming.runner import BatchTable

#: Folders that keys are dealt to; a batch reads only those of its keys.
KEY_FOLDERS = 256

HISTORY_SCHEMA = "key string, topic string, partition int, offset long, op string, doc string, folder int"


def _tables(out: str) -> tuple[BatchTable, BatchTable]:
    return BatchTable(out.rstrip("/") + "/records", ("folder",)), BatchTable(out.rstrip("/") + "/history", ("folder",))


def start_merge_changelog(records: DataFrame, out: str, checkpoint: str, main_table: str = "plm.part",
                          ext_table: str = "plm.part_attr", raw_prefix: str = "raw.",
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the upserts and tombstones of :func:`merge_changelog` current; read them with
    :func:`merge_changelog_result`."""
    log, history = _tables(out)
    r = keyed(records.filter(F.col("topic").isin(raw_prefix + main_table, raw_prefix + ext_table)))
    r = r.select(*RECORD_COLUMNS, F.pmod(F.xxhash64("key"), F.lit(KEY_FOLDERS)).cast("int").alias("folder"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log.write(batch, batch_id)
        read = log.read_all(spark, RECORDS_SCHEMA + ", folder int").filter(F.col("batch_id") <= batch_id)
        keys = read.filter(F.col("batch_id") == batch_id).select("key", "folder").distinct()
        folders = [x.folder for x in keys.select("folder").distinct().collect()]
        touched = lambda df: df.filter(F.col("folder").isin(folders)).join(keys.select("key"), "key", "left_semi")
        now = merge_changelog(touched(read).select(*RECORD_COLUMNS), main_table, ext_table, raw_prefix)
        given = touched(history.latest(spark, HISTORY_SCHEMA, POSITION, before=batch_id, where=F.col("folder").isin(folders)))
        old, new = F.struct("key", "op", "doc"), F.struct("key", "op", "doc")
        both = (now.select(*POSITION, new.alias("new"))
                .join(given.filter(F.col("op").isNotNull()).select(*POSITION, old.alias("old")), POSITION, "full")
                .filter(~F.col("new").eqNullSafe(F.col("old"))))
        key = F.coalesce("new.key", "old.key")
        history.write(both.select(key.alias("key"), *POSITION, "new.op", "new.doc",
                                  F.pmod(F.xxhash64(key), F.lit(KEY_FOLDERS)).cast("int").alias("folder")), batch_id)

    w = r.writeStream.queryName("merge_changelog").option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).foreachBatch(write).start()


def merge_changelog_result(spark: SparkSession, out: str) -> DataFrame:
    """The history as it stands: ``key, topic, partition, offset, op, doc``."""
    rows = _tables(out)[1].latest(spark, HISTORY_SCHEMA, POSITION)
    return rows.filter(F.col("op").isNotNull()).drop("folder")
