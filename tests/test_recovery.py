"""Undoing changes, moving a log, graph files and ordered writes."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

import model as M
from changefold import jobs
from changefold.operators.bom import LINE_TOPICS, PART_TOPIC
from changefold.operators.recovery import renumbered, undo_changes
from changefold.records import RECORD_COLUMNS
from changefold.sinks.files import write_changelog

T = datetime(2026, 3, 15, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def recs(tables):
    return M.load_records(tables)


def objects(records):
    return {k: M.parse(r["value"]) for k, r in M.latest(records).items() if r and M.classify(r["value"]) == "upsert"}


def test_undo_changes(spark, tables, recs):
    old, now = objects([r for r in recs if r["timestamp"] <= T]), objects(recs)
    want = {k: old.get(k) for k in old.keys() | now.keys() if k not in old or k not in now or not M.json_equal(old[k], now[k])}
    rows = jobs.undo_changes_since(spark, tables).collect()
    assert len(rows) == len(want) and {(r.topic, r.key): r.doc and json.loads(r.doc) for r in rows} == want
    assert all((r.op == "delete") == (r.doc is None) for r in rows)


def test_nothing_is_left_to_undo_afterwards(spark, data_root):
    log = jobs.records(spark, f"{data_root}/odd")
    undo = undo_changes(log, "2026-03-15 00:00:00+00:00").collect()
    later = datetime(2027, 1, 1, tzinfo=timezone.utc)
    added = [(r.topic, r.partition, 10**9 + k, later + timedelta(seconds=k), r.key, r.doc) for k, r in enumerate(undo)]
    log = log.select(*RECORD_COLUMNS).unionByName(spark.createDataFrame(added, log.select(*RECORD_COLUMNS).schema))
    assert undo and undo_changes(log, "2026-03-15 00:00:00+00:00").count() == 0


def test_migrated_log_keeps_what_is_still_to_read(spark, tables, recs):
    place, log = {}, {}
    for r in sorted(recs, key=lambda r: r["offset"]):
        k = (r["topic"], r["partition"])
        place[k] = place.get(k, -1) + 1
        log[(*k, place[k])] = (r["key"], r["value"], r["offset"])
    got = renumbered(jobs.records(spark, tables)).collect()
    assert len(got) == len(log) and all(log[r.topic, r.partition, r.offset][:2] == (r.key, r.value) for r in got)
    marks = M.load(tables, "offset_marks")
    want = {(m["group_id"], m["topic"], m["partition"]): (m["next_offset"], sum(k[:2] == (m["topic"], m["partition"]) and v[2] < m["next_offset"] for k, v in log.items()))
            for m in marks}
    rows = jobs.migrate_log(spark, tables).collect()
    assert len(rows) == len(marks) and {(r.group_id, r.topic, r.partition): (r.next_offset, r.new_next_offset) for r in rows} == want


def test_graph_files(spark, tables, recs):
    docs = objects(recs)
    nodes = {k for t, k in docs if t == PART_TOPIC}
    want = {("node", k): (None, None, docs[PART_TOPIC, k]) for k in nodes}
    for (t, k), doc in docs.items():
        ends = [str(v) if type(v) is int else None for v in (doc.get("parent_id"), doc.get("child_id"))]
        if t in LINE_TOPICS and nodes.issuperset(ends):
            want["edge", f"{t}/{k}"] = (*ends, doc)
    rows = jobs.graph_bulk_load(spark, tables).collect()
    assert len(rows) == len(want) and {(r.kind, r.id): (r.from_id, r.to_id, json.loads(r.props)) for r in rows} == want


def test_written_log_keeps_the_order_of_each_key(spark, tmp_path):
    rows = [("t", None if k % 50 == 0 else str(k % 7), f"{k:04}", k) for k in range(500)]
    data = spark.createDataFrame(rows, "topic string, key string, value string, at long").repartition(5)
    for turn in (1, 2):
        found = write_changelog(spark, data, str(tmp_path / "log"), 3, order="at").collect()
        assert sorted({r.partition: 0 for r in found}) == [0, 1, 2] and len(found) == 500 * turn
        for p in range(3):
            assert sorted(r.offset for r in found if r.partition == p) == list(range(sum(r.partition == p for r in found)))
    last = {r.key: r.value for r in sorted(found, key=lambda r: r.offset) if r.key}
    assert last == {str(k % 7): f"{k:04}" for k in range(500) if k % 50}
