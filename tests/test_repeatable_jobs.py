"""Jobs called again: after the log has grown, after an interrupted write, and on circular renames."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changefold.operators.cdc import cdc_unwrap, key_rename_chains, quarantine_envelopes
from changefold.operators.compaction import latest_by_key
from changefold.operators.joins import merge_documents, orphan_extension_keys
from changefold.plans.specs import SyncSpec
from changefold.plans.sync import resolve_shared
from changefold.records import RECORDS_SCHEMA, read_records
from changefold.sinks.broker import start_positions
from changefold.streaming.runner import BatchTable

T0 = dt.datetime(2026, 1, 1)
ENVELOPES = ("topic string, partition int, offset long, timestamp timestamp, key string, value string, "
             "headers array<struct<key string, value string>>")


def test_current_rows_follow_a_key_to_a_new_partition(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.createDataFrame([("t", 0, 9, T0, "k", '{"v":1}')], RECORDS_SCHEMA).write.parquet(path)
    assert [json.loads(r.doc) for r in latest_by_key(read_records(spark, path)).collect()] == [{"v": 1}]
    later = T0 + dt.timedelta(hours=1)
    spark.createDataFrame([("t", 1, 2, later, "k", '{"v":2}')], RECORDS_SCHEMA).write.mode("append").parquet(path)
    assert [json.loads(r.doc) for r in latest_by_key(read_records(spark, path)).collect()] == [{"v": 2}]


def _renames(spark, links):
    source = {"schema": "s", "table": "t"}
    rows = [("erp", 0, i, T0, json.dumps({"id": new}), json.dumps({"op": "c", "after": {"id": new}, "source": source}),
             [("__connector.oldkey", json.dumps({"id": old}))]) for i, (old, new) in enumerate(links)]
    return spark.createDataFrame(rows, ENVELOPES)


def test_rename_chains_end_despite_circles(spark):
    # 5 and 7 are renamed in a circle, 9 leads into it.
    links = [(1, 2), (2, 3), (3, 4), (5, 7), (7, 5), (9, 5)]
    found = {(r.first_id, r.final_id, r.n_renames) for r in key_rename_chains(_renames(spark, links)).collect()}
    assert found == {(1, 4, 3)}
    assert key_rename_chains(_renames(spark, links).limit(0)).count() == 0


def test_an_update_without_its_row_is_no_delete(spark):
    value = json.dumps({"op": "u", "after": None, "source": {"schema": "s", "table": "t"}})
    env = spark.createDataFrame([("erp", 0, 1, T0, '{"id":1}', value, [])], ENVELOPES)
    assert cdc_unwrap(env).count() == 0
    assert [r.reason for r in quarantine_envelopes(env).collect()] == ["incomplete"]


def test_row_images_keep_their_numbers(spark):
    row = '{"id":1,"at":1767225600000.0,"n":1.50}'
    value = '{"op":"u","before":null,"after":' + row + ',"source":{"schema":"s","table":"t"}}'
    env = spark.createDataFrame([("erp", 0, 1, T0, '{"id":1}', value, [])], ENVELOPES)
    assert cdc_unwrap(env).first().value.replace(" ", "") in (row, '{"at":1767225600000.0,"id":1,"n":1.50}')


def test_half_written_batches_are_not_read(spark, tmp_path):
    table, rows = BatchTable(str(tmp_path / "out")), spark.createDataFrame([("a", 1)], "k string, n long")
    rows.write.parquet(str(tmp_path / "out/batch_id=0/attempt=broken"))
    (tmp_path / "out/batch_id=0/attempt=broken/_SUCCESS").unlink()  # as if the write had been cut off
    table.write(rows, 0)
    table.write(rows, 0)
    assert [(r.k, r.n, r.batch_id) for r in table.read_all(spark, "k string, n long").collect()] == [("a", 1, 0)]


def test_a_rename_chain_starts_where_no_link_leads(spark):
    # 1 was renamed to 2 and later to 3: the last one counts, yet 2 is no start.
    found = {tuple(r)[1:] for r in key_rename_chains(_renames(spark, [(1, 2), (1, 3), (2, 4)])).collect()}
    assert found == {(1, 3, 1)}


def test_an_unnamed_extension_ranks_below_any_other(spark):
    rows = [("i", "k", spec, doc, T0) for spec, doc in (("m||m", "none"), ("m|a|m", "a"), ("m|a.b|m", "a.b"))]
    best = resolve_shared(spark.createDataFrame(rows, "index string, key string, spec string, doc string, changed_at timestamp"))
    assert [r.doc for r in best.collect()] == ["a.b"]


def test_groups_resume_an_empty_log_too(spark):
    marks = spark.createDataFrame([("g", "t", 0, 5)], "group_id string, topic string, partition int, next_offset long")
    assert start_positions(spark.createDataFrame([], RECORDS_SCHEMA), marks).collect() == [("g", "{}")]


@pytest.mark.parametrize("fold", [latest_by_key, merge_documents])
def test_the_log_is_not_dealt_out_by_key_before_the_fold(spark, fold, capsys):
    """A task would get all records of a hot key."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        fold(spark.createDataFrame([("raw.plm.part", 0, 0, T0, "hot", "{}")], RECORDS_SCHEMA)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_documents_are_not_sorted_to_find_orphans(spark, capsys):
    """Whether a key is live is all that the report needs; documents would fill the tasks' memory."""
    log = spark.createDataFrame([("raw.plm.part", 0, 0, T0, "k", "{}")], RECORDS_SCHEMA)
    orphan_extension_keys(spark, log, [SyncSpec("plm.part", "plm.part_attr", "plm.part")]).explain()
    folds = [line for line in capsys.readouterr().out.splitlines() if "max_by" in line]
    assert folds and not any("value" in line for line in folds)


def test_a_longer_log_makes_more_tasks(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.range(40_000).selectExpr("'t' topic", "0 partition", "id offset", "timestamp'2026-01-01' timestamp", "string(id) key",
                                   "repeat(sha2(string(id), 512), 4) value").repartition(3).write.parquet(path)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        tasks = len(read_records(spark, path).groupBy(F.spark_partition_id()).agg(F.max("value")).collect())
    finally:
        spark.conf.unset(size)
    assert tasks > spark.sparkContext.defaultParallelism
