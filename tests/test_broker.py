"""Messages and start positions for a broker, and topics dealt out anew."""

import json
from collections import defaultdict

import model as M
from changefold import jobs


def test_start_positions_name_every_partition(spark, tables):
    held = {(r["topic"], r["partition"]) for r in M.load_records(tables)}
    want = defaultdict(lambda: defaultdict(dict))
    marks = M.load(tables, "offset_marks")
    for group in {m["group_id"] for m in marks}:
        own = {(m["topic"], m["partition"]): m["next_offset"] for m in marks if m["group_id"] == group}
        for topic, partition in held:
            want[group][topic][str(partition)] = own.get((topic, partition), -2)
    assert {r.group_id: json.loads(r.positions) for r in jobs.broker_start_positions(spark, tables).collect()} == want


def test_repartitioned_topic_keeps_each_key_in_order(spark, tables):
    recs = [r for r in M.load_records(tables) if r["topic"] == "raw.plm.drawing"]
    rows = jobs.repartition_topic(spark, tables).collect()
    new = {(r.source_partition, r.source_offset): r for r in rows}
    assert len(rows) == len(new) == len(recs)
    assert all((new[r["partition"], r["offset"]].key, new[r["partition"], r["offset"]].value) == (r["key"], r["value"]) for r in recs)
    for changes in M.by_key(recs).values():
        placed = [new[r["partition"], r["offset"]] for r in M.in_log_order(changes)]
        assert len({r.partition for r in placed}) == 1
        assert [r.offset for r in placed] == sorted(r.offset for r in placed)
    offsets = defaultdict(list)
    for r in rows:
        offsets[r.partition].append(r.offset)
    assert set(offsets) <= set(range(6))
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())


def test_published_messages_are_the_indexes(spark, tables):
    got = {(r.topic, r.key): None if r.value is None else json.loads(r.value) for r in jobs.broker_publish_indexes(spark, tables).collect()}
    assert got == M.sync_tables(M.load_records(tables), tables)
