"""Typed tables, documents with references, schema drift and orphan keys against the sequential model."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import date

import pytest

import model as M
from changefold import jobs
from changefold.operators.typed import PART_COLUMNS, typed_rows
from changefold.plans.enrich import with_references
from changefold.sinks.files import read_replaced, replace_table


@pytest.fixture(scope="module")
def recs(tables):
    return M.load_records(tables)


@pytest.fixture(scope="module")
def synced(recs, tables):
    return M.sync_tables(recs, tables)


def typed(doc):
    row, bad = {}, []
    for field, kind in PART_COLUMNS.items():
        v, out = doc.get(field), None
        if kind == "string" and isinstance(v, str):
            out = v
        elif kind == "double" and isinstance(v, (int, float)) and not isinstance(v, bool):
            out = float(v)
        elif kind == "date" and isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            try:
                out = date.fromisoformat(v)
            except ValueError:
                pass
        if v is not None and out is None:
            bad.append(field)
        row[field] = out
    return row | {"bad_fields": sorted(bad)}


def test_typed_table(spark, tables, synced):
    want = {k: typed(doc) for (index, k), doc in synced.items() if index == "merged.plm.part" and doc is not None}
    rows = [r.asDict() for r in jobs.load_typed_table(spark, tables).collect()]
    assert len(rows) == len(want) and {r.pop("key"): r for r in rows} == want


def test_values_that_do_not_fit_are_named(spark):
    doc = {"part_no": 5, "name": "", "weight": "7", "created_at": "2026-02-30", "valid_from": "20260101", "checked_at": 1, "remark": None, "note": [], "other": 1}
    r = typed_rows(spark.createDataFrame([("k", json.dumps(doc)), ("e", "{}")], "key string, doc string"), PART_COLUMNS).collect()
    assert r[0].bad_fields == ["checked_at", "created_at", "note", "part_no", "valid_from", "weight"] and r[0].name == ""
    assert r[1].bad_fields == [] and r[1].weight is None


def test_a_rerun_replaces_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    old = replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path)
    assert replace_table(old.filter("k = 2"), path).collect() == [(2, "b")]
    assert read_replaced(spark, path).count() == 1 and old.count() == 2


def test_line_documents_show_their_parts(spark, tables, synced):
    def shown(v):
        part = synced.get(("merged.plm.part", str(v))) if type(v) is int else None
        return part and {f: part[f] for f in ("part_no", "name", "status") if f in part}
    want = {(i, k): doc and doc | {"parent_part": shown(doc.get("parent_id")), "child_part": shown(doc.get("child_id"))}
            for (i, k), doc in synced.items() if i.startswith("merged.plm.bom_line_")}
    rows = jobs.bom_line_search_documents(spark, tables).collect()
    assert len(rows) == len(want) and {(r["index"], r["key"]): r.doc and json.loads(r.doc) for r in rows} == want


def test_references_of_odd_lines(spark):
    lines = [("i", "1", '{"p":7,"n":1.50}'), ("i", "2", '{"p":"7","part":"old"}'), ("i", "3", '{"p":8}'), ("i", "4", None), ("i", "5", '{"p":7.0}')]
    found = with_references(spark.createDataFrame(lines, "index string, key string, doc string"),
                            spark.createDataFrame([("7", '{"no":1.0,"x":2}'), ("8", None)], "key string, doc string"), {"part": "p"}, ("no", "name"))
    docs = {r.key: r.doc for r in found.collect()}
    assert json.loads(docs["1"]) == {"p": 7, "n": 1.5, "part": {"no": 1.0}} and '"no":1.0' in docs["1"] and "1.50" in docs["1"]
    assert [docs[k] and json.loads(docs[k])["part"] for k in "2345"] == [None] * 4


def test_schema_version_drift(spark, tables, recs):
    versions = {(r["topic"], r["schema_id"]): r for r in M.load(tables, "schema_versions")}
    ids = {(r["topic"], r["partition"], r["offset"]): r["schema_id"] for r in M.load(tables, "record_schemas")}
    want = defaultdict(lambda: [None, 0, 0, 0, None, None, None])
    for r in recs:
        schema_id = ids.get((r["topic"], r["partition"], r["offset"]))
        row, v = want[r["topic"], schema_id], versions.get((r["topic"], schema_id))
        row[1] += 1
        if v is None:
            continue
        others = [x for (t, _), x in versions.items() if t == r["topic"]]
        fields = {f["name"]: f["type"] for f in v["fields"]}
        row[2] += any(x["version"] > v["version"] and x["registered_at"] <= r["timestamp"] for x in others)
        row[3] += M.classify(r["value"]) == "upsert" and not M.parse(r["value"]).keys() <= fields.keys()
        lower = max((x for x in others if x["version"] < v["version"]), key=lambda x: (x["version"], x["schema_id"]), default=None)
        old = {f["name"]: f["type"] for f in lower["fields"]} if lower else fields
        row[0], row[4:] = v["version"], [sorted(fields.keys() - old.keys()), sorted(old.keys() - fields.keys()), sorted(f for f in fields.keys() & old.keys() if fields[f] != old[f])]
    rows = jobs.schema_version_drift(spark, tables).collect()
    assert len(rows) == len(want) and {(r.topic, r.schema_id): list(r[2:]) for r in rows} == dict(want)


def test_orphan_extension_keys(spark, tables, recs):
    live = {k for k, r in M.latest(recs).items() if r is not None and M.classify(r["value"]) == "upsert"}
    want = set()
    for main, ext in {(m, e) for m, e, _ in M.specs(tables) if e}:
        on = {side: {k for t, k in live if t == "raw." + table} for side, table in (("main", main), ("ext", ext))}
        want |= {(main, ext, k, "main") for k in on["main"] - on["ext"]} | {(main, ext, k, "ext") for k in on["ext"] - on["main"]}
    rows = jobs.orphan_extension_keys(spark, tables).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
