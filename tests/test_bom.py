"""Bill-of-material jobs against plain graph searches, on the given tables and on invented lines."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest

import model as M
from changefold import jobs
from changefold.operators import bom
from changefold.records import RECORDS_SCHEMA


def lines_of(records):
    out = []
    for (topic, key), r in M.latest(records, bom.LINE_TOPICS).items():
        if r is not None and M.classify(r["value"]) == "upsert":
            doc = M.parse(r["value"])
            if type(doc.get("parent_id")) is int and type(doc.get("child_id")) is int:
                out.append((topic, key, doc["parent_id"], doc["child_id"], doc.get("qty")))
    return out


def weights_of(records):
    docs = {k: M.parse(r["value"]) for (_, k), r in M.latest(records, {bom.PART_TOPIC}).items() if r and M.classify(r["value"]) == "upsert"}
    return {k: d.get("weight") for k, d in docs.items()}


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def expected_weights(lines, weights):
    """By depth-first search: state and weight of every parent."""
    below = defaultdict(list)
    for _, _, parent, child, qty in lines:
        below[parent].append((child, qty))
    order, seen = [], {}
    for start in below:
        stack = [(start, iter(below[start]))]
        if start in seen:
            continue
        seen[start] = "open"
        while stack:
            part, rest = stack[-1]
            child = next(rest, (None,))[0]
            if child is None:
                stack.pop()
                order.append(part)
                seen[part] = seen[part] if seen[part] == "loop" else "done"
                if stack and seen[part] == "loop":
                    seen[stack[-1][0]] = "loop"
            elif seen.get(child) in ("open", "loop"):
                seen[part] = "loop"
            elif child not in seen and child in below:
                seen[child] = "open"
                stack.append((child, iter(below[child])))
    # A part found before the loop it leads into was closed is marked in further passes.
    changed = True
    while changed:
        changed = False
        for part in order:
            if seen[part] != "loop" and any(seen.get(c) == "loop" for c, _ in below[part]):
                seen[part], changed = "loop", True
    total = {}
    for part in order:
        if seen[part] == "loop":
            continue
        total[part] = 0.0
        for child, qty in below[part]:
            w = total[child] if child in below else weights.get(str(child))
            total[part] = total[part] + qty * w if is_number(qty) and is_number(w) and total[part] is not None else None
    return {p: ("loop", None) if seen[p] == "loop" else ("incomplete", None) if total[p] is None else ("complete", total[p]) for p in below}


def same_weights(rows, want):
    got = {r.part_id: (r.state, r.total_weight) for r in rows}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(v[1] is None if want[k][1] is None else math.isclose(v[1], want[k][1], rel_tol=1e-9) for k, v in got.items())


@pytest.fixture(scope="module")
def recs(tables):
    return M.load_records(tables)


def test_weights_on_given_tables(spark, tables, recs):
    same_weights(jobs.bom_weight_rollup(spark, tables).collect(), expected_weights(lines_of(recs), weights_of(recs)))


def test_change_impact_on_given_tables(spark, tables, recs):
    changed = {r.key for r in jobs.changed_keys_since(spark, tables).collect() if r.topic == bom.PART_TOPIC and r.change != "unchanged"}
    above = defaultdict(set)
    for _, _, parent, child, _ in lines_of(recs):
        above[str(child)].add(parent)
    want, last, level = {}, changed, 0
    while last:
        level += 1
        new = {p for c in last for p in above[c]} - want.keys()
        want |= dict.fromkeys(new, level)
        last = {str(p) for p in new}
    rows = jobs.bom_change_impact(spark, tables).collect()
    assert len(rows) == len(want) and {r.part_id: r.levels for r in rows} == want


def log(spark, lines, parts):
    """An invented log: one record per line and part."""
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(bom.LINE_TOPICS[k % 4], 0, k, at, str(k), json.dumps(doc)) for k, doc in enumerate(lines)]
    return spark.createDataFrame([*rows, *((bom.PART_TOPIC, 0, k, at, key, json.dumps(doc)) for k, (key, doc) in enumerate(parts.items()))], RECORDS_SCHEMA)


def line(parent, child, qty=1):
    return {"parent_id": parent, "child_id": child, "qty": qty}


def test_weights_of_long_chains_loops_and_gaps(spark):
    lines = [line(k, k + 1, 1.5 if k % 10 == 0 else 1) for k in range(60)]            # a chain of 60 levels
    lines += [line(0, 60, 2), line(0, 60, 3)]                                        # several lines with the same ends
    lines += [line(100, 101), line(101, 102), line(102, 100), line(103, 101), line(104, 104), line(102, 60)]
    lines += [line(200, 60, None), line(201, 200), line(202, 999), line(203, 998), line(204, "60"), line(204.0, 60), line(205, 60, "2")]
    parts = {"60": {"weight": 2}, "998": {"weight": "3"}, " 999": {"weight": 1}, "0999": {"weight": 1}, "5": {"weight": 1e9}}
    rows = {r.part_id: (r.state, r.total_weight) for r in bom.bom_weight_rollup(log(spark, lines, parts)).collect()}
    assert rows[59] == ("complete", 2.0) and rows[0][0] == "complete" and math.isclose(rows[0][1], 2 * 1.5**6 + 10)
    assert [rows[k][0] for k in (100, 101, 102, 103, 104)] == ["loop"] * 5
    assert [rows[k] for k in (200, 201, 202, 203, 205)] == [("incomplete", None)] * 5
    assert 204 not in rows and len(rows) == 60 + 5 + 5


def test_containing_parts_end_on_loops(spark):
    lines = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1), (5, 4), (5, 3), (6, 7)], "parent_id long, child_id long")
    found = bom.containing_parts(lines, spark.createDataFrame([(3,), (9,)], "part_id long")).collect()
    assert sorted(map(tuple, found)) == [(1, 2), (2, 1), (3, 3), (4, 3), (5, 1)]


def expected_loops(lines):
    """By searches from every part: each line within a loop, with the loop's least part and size."""
    below, reached = defaultdict(set), {}
    for _, _, parent, child in lines:
        below[parent].add(child)
    for start in list(below):
        reached[start], stack = set(), [start]
        while stack:
            new = below.get(stack.pop(), set()) - reached[start]
            reached[start] |= new
            stack += new
    out = set()
    for topic, key, parent, child in lines:
        if parent in reached.get(child, ()) or parent == child:
            loop = {x for x in reached[parent] if parent in reached.get(x, ())}
            out.add((topic, key, parent, child, min(loop), len(loop)))
    return out


def test_loops_on_given_tables(spark, tables, recs):
    rows = jobs.bom_loop_report(spark, tables).collect()
    want = expected_loops([x[:4] for x in lines_of(recs)])
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_loops_that_touch_follow_and_stand_alone(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 3), (4, 5),       # two loops that share part 3
             (5, 6), (6, 7), (7, 5), (7, 8), (8, 9), (9, 8),       # loops further down
             (10, 10), (2, 2), (10, 1), (9, 11), (11, 12),         # parts with a line to themselves; lines in and out
             (20, 19), (19, 20), (19, 20), (21, 20)]               # two lines between the same parts
    data = log(spark, [line(a, b) for a, b in pairs], {})
    want = expected_loops([(bom.LINE_TOPICS[k % 4], str(k), a, b) for k, (a, b) in enumerate(pairs)])
    assert {x[4:] for x in want} == {(1, 4), (5, 3), (8, 2), (10, 1), (19, 2)}
    assert set(map(tuple, bom.bom_loop_report(data).collect())) == want
    assert bom.bom_loop_report(data.limit(0)).count() == 0
