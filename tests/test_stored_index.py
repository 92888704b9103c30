"""A stored index rewrites only the parts that changed keys belong to."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from changefold.plans.index import StoredIndex
from changefold.plans.specs import load_specs, rules_for_join
from changefold.plans.sync import sync_tables
from changefold.records import RECORDS_SCHEMA

AT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def record(offset, key, value):
    """An invented record of the part table."""
    return ("raw.plm.part", 0, offset, AT, key, value if value is None else json.dumps({"name": value}))


def test_small_update_leaves_other_parts(spark, data_root, tmp_path):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    specs = [s for s in load_specs(read("sync_specs")) if s.mode == "single"][:1]
    topic = specs[0].main_topic
    rules = rules_for_join(read("date_fields"), read("code_lists"))
    log = lambda rows: spark.createDataFrame([(topic, *r[1:]) for r in rows], RECORDS_SCHEMA)
    content = lambda df: {(r["index"], r["key"]): r["doc"] for r in df.collect()}

    first = [record(k, str(k), f"part {k}") for k in range(400)]
    index = StoredIndex(spark, str(tmp_path / "index"), specs, rules, part_keys=20)
    index.bootstrap(log(first), index.spark.createDataFrame([("g", topic, 0, 400)], "group_id string, topic string, partition int, next_offset long"))
    before = index._latest().parts
    assert len(before) > 10 and len(set(before)) == 1

    changes = [record(400, "7", "changed"), record(401, "8", None), record(402, "new", "added"), record(403, "9", "ten")]
    index.upsert(log(first + changes), "g")
    after = index._latest().parts
    assert 1 <= sum(a != b for a, b in zip(before, after, strict=True)) <= 4
    assert content(index.documents()) == content(sync_tables(spark, log(first + changes), specs, rules))
    assert [r.next_offset for r in index.marks().collect()] == [404]

    index.upsert(log(first + changes), "g")  # nothing new: every part stays
    assert index._latest().parts == after and index._latest().version == 2


def test_index_without_records_or_marks(spark, data_root, tmp_path):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    specs, rules = load_specs(read("sync_specs")), rules_for_join(read("date_fields"), read("code_lists"))
    nothing = spark.createDataFrame([], RECORDS_SCHEMA)
    index = StoredIndex(spark, str(tmp_path / "index"), specs, rules)
    index.bootstrap(nothing, spark.createDataFrame([], "group_id string, topic string, partition int, next_offset long"))
    index.upsert(nothing, "g")
    assert index.documents().count() == 0 and index.marks().count() == 0
