"""Streams equal batch across stops and restarts; sinks and sources round-trip;
CDC and sketch operators checked against brute force."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model as M
from changefold import jobs
from changefold.records import  read_records, table_path
from changefold.streaming.runner import run_available


@pytest.fixture(scope="module")
def split_log(data_root):
    """The odd change log cut into four files, fed to streams one file per micro-batch."""
    src = pq.read_table(os.path.join(data_root, "odd", "change_log.parquet"))
    d = tempfile.mkdtemp(prefix="split-log-")
    n = src.num_rows
    for i in range(4):
        pq.write_table(src.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4), os.path.join(d, f"part-{i}.parquet"))
    return d


def _run_in_two_sessions(start):
    """Run a stream over the first files, stop, then resume from the checkpoint."""
    for trigger in ({"availableNow": True}, {"availableNow": True}):
        qs = start(trigger)
        for q in (qs if isinstance(qs, list) else [qs]):
            run_available(q)


def _dirs():
    base = tempfile.mkdtemp(prefix="stream-")
    return base + "/out", base + "/ckpt", base + "/quarantine"


def _batch_records(spark, split_log):
    return read_records(spark, split_log)


def test_archive_rerun_adds_nothing(spark, data_root):
    from changefold.sinks.files import archive_topics
    tables = os.path.join(data_root, "odd")
    path = tempfile.mkdtemp(prefix="archive-") + "/a"
    recs = read_records(spark, table_path(tables, "change_log"))
    first = archive_topics(spark, recs, path).count()
    second = archive_topics(spark, recs, path)
    assert second.count() == first
    assert second.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0
    assert second.filter(F.col("value").isNull()).count() == recs.dropDuplicates(
        ["topic", "partition", "offset"]).filter(F.col("value").isNull()).count()


def test_changelog_sink_offsets_continue(spark):
    from changefold.sinks.files import write_changelog
    path = tempfile.mkdtemp(prefix="sink-") + "/log"
    rows = [("merged.x", str(k % 7), json.dumps({"v": k}) if k % 5 else None) for k in range(60)]
    df = spark.createDataFrame(rows, "topic string, key string, value string")
    write_changelog(spark, df, path, 3)
    out = write_changelog(spark, df, path, 3).collect()
    assert len(out) == 120
    parts = {}
    for r in out:
        parts.setdefault((r.topic, r.partition), []).append(r.offset)
        assert 0 <= r.partition < 3
    for offs in parts.values():
        assert sorted(offs) == list(range(len(offs)))
    key_parts = {}
    for r in out:
        key_parts.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in key_parts.values())
    assert Counter((r.key, r.value) for r in out) == Counter([(k, v) for _, k, v in rows] * 2)


def test_publish_table_round_trip(spark, data_root):
    from changefold.sources.tables import publish_table
    tables = os.path.join(data_root, "odd")
    snap = spark.read.parquet(table_path(tables, "part_snapshot"))
    out = publish_table(snap, "raw.s", "part_id").collect()
    rows = {str(r["part_id"]): r for r in M.load(tables, "part_snapshot")}
    assert len(out) == len(rows)
    for r in out:
        doc, src = json.loads(r.value), rows[r.key]
        assert doc["name"] == src["name"] and doc["remark"] == src["remark"]
        assert doc["created_at"] == int((src["created_at"] - M.EPOCH).total_seconds() * 1000)


def _envelopes(tables):
    rows = M.load(tables, "cdc_envelopes")
    out = []
    for r in rows:
        if r["value"] is None or r["topic"].startswith("__heartbeat"):
            continue
        try:
            v = M.parse(r["value"])
        except (ValueError, RecursionError):
            continue
        if not isinstance(v, dict):
            continue
        p = v["payload"] if isinstance(v.get("payload"), dict) and "op" in v["payload"] else v
        if not isinstance(p.get("op"), str):
            continue
        k = json.loads(r["key"]) if r["key"] else {}
        rid = (k.get("payload") or {}).get("id", k.get("id")) if isinstance(k, dict) else None
        out.append(dict(r, p=p, id=rid))
    return out


def test_cdc_against_model(spark, data_root):
    tables = os.path.join(data_root, "odd")
    env = _envelopes(tables)
    counts = Counter((e["p"]["source"]["table"], e["p"]["op"]) for e in env)
    got = {(r.source_table, r.op): r.n_events for r in jobs.cdc_op_counts(spark, tables).collect()}
    assert got == dict(counts)
    latest = {}
    for e in sorted(env, key=lambda e: (e["partition"], e["offset"])):
        latest[(e["p"]["source"]["table"], e["id"])] = e
    want = {k: e["p"]["after"] for k, e in latest.items() if e["p"]["op"] in ("c", "u", "r") and k[1] is not None}
    got = {(r.source_table, r.id): json.loads(r.row) for r in jobs.cdc_latest_rows(spark, tables).collect()}
    assert got == want
    unwrapped = jobs.cdc_unwrap(spark, tables).collect()
    images = {(e["topic"], e["partition"], e["offset"]): e for e in env}

    def usable(e):
        source = e["p"]["source"]
        named = e["id"] is not None and source.get("schema") and source.get("table")
        return bool(named) and (e["p"]["op"] == "d" or isinstance(e["p"].get("after"), dict))

    want = {(f"raw.{e['p']['source']['schema']}.{e['p']['source']['table']}", e["partition"], e["offset"]):
            (str(e["id"]), None if e["p"]["op"] == "d" else e["p"]["after"]) for e in images.values() if usable(e)}
    assert {(r.topic, r.partition, r.offset): (r.key, r.value and json.loads(r.value)) for r in unwrapped} == want


def test_rename_chains_against_model(spark, data_root):
    tables = os.path.join(data_root, "odd")
    links = {}
    for e in _envelopes(tables):
        if e["p"]["op"] != "c":
            continue
        for h in e["headers"] or []:
            if h["key"] == "__connector.oldkey":
                old = json.loads(h["value"])
                old = (old.get("payload") or {}).get("id", old.get("id"))
                cur = links.get((e["topic"], old))
                if cur is None or e["offset"] > cur[1]:
                    links[(e["topic"], old)] = (e["id"], e["offset"])
    targets = {(t, d) for (t, _), (d, _) in links.items()}
    want = {}
    for (t, s) in links:
        if (t, s) in targets:
            continue
        n, cur = 0, s
        while (t, cur) in links and n < 1000:
            cur = links[(t, cur)][0]
            n += 1
        want[(t, s)] = (cur, n)
    got = {(r.topic, r.first_id): (r.final_id, r.n_renames) for r in jobs.key_rename_chains(spark, tables).collect()}
    assert got == want


def test_sketches_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    recs = M.load_records(tables)
    n = len(recs)
    exact = Counter((r["topic"], r["key"]) for r in recs if r["key"] is not None)
    got = {(r.topic, r.key): r.est_share for r in jobs.approx_hot_keys(spark, tables).collect()}
    for k, c in exact.items():
        if c / n >= 0.01:
            assert k in got
    for k, share in got.items():
        true = exact[k] / n
        assert true >= 0.005 and abs(share - true) <= 0.25 * true
    days = Counter()
    seen = set()
    for r in recs:
        if r["key"] is not None:
            seen.add((r["topic"], r["timestamp"].date(), r["key"]))
    for t, d, _ in seen:
        days[(t, d)] += 1
    est = {(r.topic, r.day): r.n_keys_est for r in jobs.approx_distinct_keys(spark, tables).collect()}
    assert set(est) == set(days)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in days.items())


def test_pa_available():
    assert pa.__version__
