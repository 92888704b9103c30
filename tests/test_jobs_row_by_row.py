"""Routing, merging, conversion, exports and profiles compared with the sequential model, whole rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import timezone

import pytest

import model as M
from changefold import jobs

PART, PART_ATTR = "raw.plm.part", "raw.plm.part_attr"


@pytest.fixture(scope="module")
def recs(tables):
    return M.load_records(tables)


@pytest.fixture(scope="module")
def current(recs):
    """Current object of every (topic, key); None for a delete."""
    return {k: M.parse(r["value"]) if M.classify(r["value"]) == "upsert" else None for k, r in M.latest(recs).items() if r}


def same(df, want, *json_columns):
    """The rows of a result, JSON parsed, are exactly these."""
    spots = [df.columns.index(c) for c in json_columns]
    canon = lambda row: tuple(repr(M.canon(json.loads(v) if isinstance(v, str) else v)) if k in spots else repr(v) for k, v in enumerate(row))
    assert Counter(canon(r) for r in df.collect()) == Counter(canon(r) for r in want)


def routes(tables):
    for main, ext, meta in M.specs(tables):
        yield "raw." + main, "merged." + main, "main", meta
        if ext:
            yield "raw." + ext, "merged." + main, "ext", meta


def test_route_topics(spark, tables, recs):
    by_topic = defaultdict(set)
    for topic, *route in routes(tables):
        by_topic[topic].add(tuple(route))
    same(jobs.route_topics(spark, tables), [(r["topic"], r["partition"], r["offset"], *x) for r in recs for x in by_topic[r["topic"]]])


def test_convert_documents(spark, tables, recs):
    dates, codes = M.rules(tables)
    metas = defaultdict(set)
    for topic, _, _, meta in routes(tables):
        metas[topic].add(meta)
    want = []
    for r in recs:
        op = M.classify(r["value"])
        for meta in metas[r["topic"]] if op != "invalid" else ():
            doc = M.convert(M.parse(r["value"]), dates[meta], codes[meta]) if op == "upsert" else None
            want.append((r["topic"], r["partition"], r["offset"], meta, r["key"], op, doc))
    same(jobs.convert_documents(spark, tables), want, "doc")


def test_merge_documents(spark, tables, recs, current):
    want = []
    for key in {r["key"] for r in recs if r["topic"] in (PART, PART_ATTR)} - {None}:
        left, right = current.get((PART, key)), current.get((PART_ATTR, key))
        want.append((key, right if left is None else left if right is None else M.merge(left, right)))
    same(jobs.merge_documents(spark, tables), want, "doc")


def test_merge_shared_extension(spark, tables, current):
    want = []
    for main in {m for m, e, _ in M.specs(tables) if e == "plm.bom_line_attr"}:
        for (topic, key), doc in current.items():
            ext = current.get(("raw.plm.bom_line_attr", key))
            if topic == "raw." + main and doc is not None and ext is not None:
                want.append((main, key, M.merge(doc, ext)))
    same(jobs.merge_shared_extension(spark, tables), want, "doc")


def test_search_index_export(spark, tables, recs):
    want = [(i, k, "delete" if doc is None else "index", doc) for (i, k), doc in M.sync_tables(recs, tables).items()]
    same(jobs.search_index_export(spark, tables), want, "doc")


def test_jdbc_export(spark, tables, recs):
    want = [(k, doc) for (i, k), doc in M.sync_tables(recs, tables).items() if i == "merged.plm.part" and doc is not None]
    same(jobs.jdbc_export(spark, tables), want, "doc")


def test_tombstone_stats(spark, tables, recs):
    want = defaultdict(lambda: [0] * 6)
    for r in recs:
        found = (True, r["value"] is None, r["value"] == "null", M.classify(r["value"]) == "invalid", r["key"] is None, r["key"] == "null")
        want[r["topic"]] = [a + b for a, b in zip(want[r["topic"]], found, strict=True)]
    same(jobs.tombstone_stats(spark, tables), [(t, *n) for t, n in want.items()])


def marks(tables):
    return {(m["topic"], m["partition"]): m["next_offset"] for m in M.load(tables, "offset_marks") if m["group_id"] == "index-sync"}


def test_table_as_of_offset(spark, tables, recs):
    read = marks(tables)
    rows = M.latest([r for r in recs if r["offset"] < read.get((r["topic"], r["partition"]), -1)])
    want = [(t, k, r["offset"], M.parse(r["value"])) for (t, k), r in rows.items() if r and M.classify(r["value"]) == "upsert"]
    same(jobs.table_as_of_offset(spark, tables), want, "doc")


def test_changed_keys_since(spark, tables, recs, current):
    read = marks(tables)
    is_new = lambda r: r["offset"] >= read.get((r["topic"], r["partition"]), 0)
    old = {k: M.parse(r["value"]) for k, r in M.latest([r for r in recs if not is_new(r)]).items() if r and M.classify(r["value"]) == "upsert"}
    n_new = Counter((r["topic"], r["key"]) for r in recs if is_new(r) and r["key"] is not None and M.classify(r["value"]) != "invalid")
    want = []
    for k, n in n_new.items():
        before, after = old.get(k), current.get(k)
        change = ("unchanged" if before is None and after is None else "inserted" if before is None else "deleted" if after is None
                  else "unchanged" if M.json_equal(before, after) else "updated")
        want.append((*k, change, n))
    same(jobs.changed_keys_since(spark, tables), want)


def test_field_presence_by_day(spark, tables, recs):
    docs, fields = Counter(), Counter()
    for r in recs:
        if M.classify(r["value"]) == "upsert":
            day = (r["topic"], r["timestamp"].astimezone(timezone.utc).date())
            docs[day] += 1
            fields.update((*day, f) for f in M.parse(r["value"]))
    same(jobs.field_presence_by_day(spark, tables), [(*k, n, docs[k[:2]]) for k, n in fields.items()])


def test_document_field_profile(spark, tables, recs):
    names = {dict: "object", list: "array", bool: "boolean", type(None): "null", str: "string", int: "integer", float: "fraction"}
    kinds = defaultdict(Counter)
    for r in recs:
        if M.classify(r["value"]) == "upsert":
            for f, v in M.parse(r["value"]).items():
                kinds[r["topic"], f][names[type(v)]] += 1
    same(jobs.document_field_profile(spark, tables), [(*k, c.total(), c["null"], sorted(c)) for k, c in kinds.items()])
