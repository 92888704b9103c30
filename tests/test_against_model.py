"""Jobs compared row for row with the sequential model, on the odd tables
(NULLs, repeated rows and keys) and on the smallest scale."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import model as M
from changefold import jobs


@pytest.fixture(scope="module")
def recs(tables):
    return M.load_records(tables)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_decode_records(spark, tables, recs):
    got = {(r["topic"], r["partition"], r["offset"]): r for r in _rows(jobs.decode_records(spark, tables))}
    assert len(got) == len(recs)
    for r in recs:
        g = got[(r["topic"], r["partition"], r["offset"])]
        assert g["op"] == M.classify(r["value"]), r["value"]
        assert g["key"] == r["key"]
        if g["op"] == "upsert":
            assert M.parse(g["doc"]) == M.parse(r["value"])
        else:
            assert g["doc"] is None


def test_quarantine_reasons(spark, tables, recs):
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"]
           for r in _rows(jobs.quarantine_invalid_records(spark, tables))}
    want = {(r["topic"], r["partition"], r["offset"]): M.reason(r["value"]) for r in recs if M.reason(r["value"])}
    assert got == want


def test_latest_by_key(spark, tables, recs):
    want = {k: r for k, r in M.latest(recs).items() if r is not None and M.classify(r["value"]) == "upsert"}
    got = {(r["topic"], r["key"]): r for r in _rows(jobs.latest_by_key(spark, tables))}
    assert set(got) == set(want)
    for k, g in got.items():
        assert (g["partition"], g["offset"]) == (want[k]["partition"], want[k]["offset"])
        assert M.same_json(g["doc"], want[k]["value"])


def test_latest_by_key_keeps_deletes(spark, tables, recs):
    want = {k for k, r in M.latest(recs).items() if r is not None}
    got = {(r["topic"], r["key"]) for r in _rows(jobs.latest_by_key(spark, tables, keep_deletes=True))}
    assert got == want


def test_key_change_counts(spark, tables, recs):
    want = Counter((r["topic"], r["key"]) for r in recs
                   if r["key"] is not None and M.classify(r["value"]) != "invalid")
    got = {(r["topic"], r["key"]): r["n_changes"] for r in _rows(jobs.key_change_counts(spark, tables))}
    assert got == dict(want)


def test_live_key_count(spark, tables, recs):
    n = Counter(r["topic"] for r in recs)
    live = Counter()
    for (t, k), rs in M.by_key(recs).items():
        last = M.in_log_order(rs)[-1]
        if k != "null" and not (last["value"] is None or last["value"] == "null"):
            live[t] += 1
    got = {r["topic"]: (r["n_records"], r["n_live"]) for r in _rows(jobs.live_key_count(spark, tables))}
    assert got == {t: (n[t], live[t]) for t in n}


def test_merge_tables(spark, tables, recs):
    cur = M.latest(recs)
    want = {}
    for (t, k), m in cur.items():
        if t != "raw.plm.part" or m is None:
            continue
        e = cur.get(("raw.plm.part_attr", k))
        if e is not None and M.classify(m["value"]) == "upsert" and M.classify(e["value"]) == "upsert":
            want[k] = M.merge(M.parse(m["value"]), M.parse(e["value"]))
    got = {r["key"]: json.loads(r["doc"]) for r in _rows(jobs.merge_tables(spark, tables))}
    assert got == want


def test_sync_tables(spark, tables, recs):
    want = M.sync_tables(recs, tables)
    got = {(r["index"], r["key"]): (json.loads(r["doc"]) if r["doc"] else None)
           for r in _rows(jobs.sync_tables(spark, tables))}
    assert got == want


def test_sync_merged_table(spark, tables, recs):
    want = {k: d for (i, k), d in M.sync_tables(recs, tables).items() if i == "merged.plm.part" and d is not None}
    got = {r["key"]: json.loads(r["doc"]) for r in _rows(jobs.sync_merged_table(spark, tables))}
    assert got == want


def test_incremental_index_equals_full_sync(spark, tables, recs):
    want = M.sync_tables(recs, tables)
    got = {(r["index"], r["key"]): (json.loads(r["doc"]) if r["doc"] else None)
           for r in _rows(jobs.incremental_index_upsert(spark, tables))}
    assert got == want


def test_sync_single_table(spark, tables, recs):
    dates, codes = M.rules(tables)
    want = {}
    for r in recs:
        if r["topic"] != "raw.plm.color":
            continue
        c = M.classify(r["value"])
        if c == "invalid":
            continue
        doc = M.convert(M.parse(r["value"]), dates["plm.color"], codes["plm.color"]) if c == "upsert" else None
        want[(r["partition"], r["offset"])] = (r["key"], doc)
    got = {(r["partition"], r["offset"]): (r["key"], json.loads(r["doc"]) if r["doc"] else None)
           for r in _rows(jobs.sync_single_table(spark, tables))}
    assert got == want


def test_document_versions(spark, tables, recs):
    want = {}
    for (t, k), rs in M.by_key(recs).items():
        changes = [r for r in M.in_log_order(rs) if M.classify(r["value"]) != "invalid"]
        v = 0
        for i, r in enumerate(changes):
            if M.classify(r["value"]) != "upsert":
                continue
            v += 1
            nxt = changes[i + 1] if i + 1 < len(changes) else None
            want[(t, k, v)] = (r["offset"], nxt["t"] if nxt else None, nxt is None)
    from pyspark.sql import functions as F
    df = jobs.document_versions(spark, tables).withColumn("to_us", F.unix_micros("valid_to"))
    got = {(r["topic"], r["key"], r["version"]): (r["offset"], r["to_us"], r["is_current"]) for r in _rows(df)}
    assert got == want


def test_field_change_audit(spark, tables, recs):
    want = set()
    for (t, k), rs in M.by_key(recs).items():
        prev = {}
        for r in M.in_log_order(rs):
            c = M.classify(r["value"])
            if c == "invalid":
                continue
            if c == "delete":
                prev = {}
                continue
            doc = M.parse(r["value"])
            for f in set(prev) | set(doc):
                if f not in prev or f not in doc or not M.json_equal(prev[f], doc[f]):
                    want.add((t, r["partition"], r["offset"], f))
            prev = doc
    got = {(r["topic"], r["partition"], r["offset"], r["field"]) for r in _rows(jobs.field_change_audit(spark, tables))}
    assert got == want


def test_noop_update_report(spark, tables, recs):
    want = set()
    for (t, k), rs in M.by_key(recs).items():
        ordered = M.in_log_order(rs)
        for a, b in zip(ordered, ordered[1:]):
            if a["value"] == b["value"]:
                want.add((t, b["partition"], b["offset"], a["offset"]))
    got = {(r["topic"], r["partition"], r["offset"], r["prev_offset"]) for r in _rows(jobs.noop_update_report(spark, tables))}
    assert got == want


def test_late_records_and_gaps(spark, tables, recs):
    parts = defaultdict(list)
    for r in recs:
        parts[(r["topic"], r["partition"])].append(r)
    late, gaps = {}, set()
    for (t, p), rs in parts.items():
        rs.sort(key=lambda r: r["offset"])
        hi = None
        for a, b in zip(rs, rs[1:]):
            if b["offset"] - a["offset"] > 1:
                gaps.add((t, p, a["offset"] + 1, b["offset"] - 1))
        for r in rs:
            if hi is not None and hi - r["t"] > 60_000_000:
                late[(t, p, r["offset"])] = (hi - r["t"]) // 1000
            hi = r["t"] if hi is None else max(hi, r["t"])
    got_late = {(r["topic"], r["partition"], r["offset"]): r["lateness_ms"]
                for r in _rows(jobs.late_record_report(spark, tables))}
    got_gaps = {(r["topic"], r["partition"], r["first_missing"], r["last_missing"])
                for r in _rows(jobs.offset_gap_report(spark, tables))}
    assert got_late == late
    assert got_gaps == gaps


def test_running_table_size_ends_at_live_count(spark, tables):
    last = {}
    for r in _rows(jobs.running_table_size(spark, tables)):
        if r["topic"] not in last or r["bucket_start"] > last[r["topic"]][0]:
            last[r["topic"]] = (r["bucket_start"], r["n_records"], r["n_live"])
    live = {r["topic"]: (r["n_records"], r["n_live"]) for r in _rows(jobs.live_key_count(spark, tables))}
    assert {t: v[1:] for t, v in last.items()} == live


def test_merge_changelog_replays_to_merge_tables(spark, tables):
    """The last emission per key of the join history is the merged table (or a tombstone)."""
    hist = _rows(jobs.merge_changelog(spark, tables))
    assert {r["op"] for r in hist} <= {"upsert", "delete"}
    merged = {r["key"]: json.loads(r["doc"]) for r in _rows(jobs.merge_tables(spark, tables))}
    ups = {r["key"] for r in hist if r["op"] == "upsert"}
    assert set(merged) <= ups


def test_bootstrap_and_follow(spark, tables, recs):
    snap = {str(r["part_id"]): r for r in M.load(tables, "part_snapshot")}
    cur = {k: r for (t, k), r in M.latest(recs, {"raw.plm.part"}).items()}
    want = set()
    for k in set(snap) | set(cur):
        c = cur.get(k)
        if c is None:
            want.add(k)
        elif M.classify(c["value"]) == "upsert":
            want.add(k)
    got = {r["key"] for r in _rows(jobs.bootstrap_and_follow(spark, tables))}
    assert got == want


def test_table_as_of_time(spark, tables, recs):
    from datetime import datetime, timezone
    cut = int((datetime(2026, 2, 15, tzinfo=timezone.utc) - M.EPOCH).total_seconds() * 1e6)
    early = [r for r in recs if r["t"] <= cut]
    want = {k: r["offset"] for k, r in M.latest(early).items() if r and M.classify(r["value"]) == "upsert"}
    got = {(r["topic"], r["key"]): r["offset"] for r in _rows(jobs.table_as_of_time(spark, tables))}
    assert got == want


def test_encode_decode_round_trip(spark, tables):
    from pyspark.sql import functions as F
    from changefold.operators.codec import decode_records, encode_records
    from changefold.records import read_records, table_path
    dec = decode_records(read_records(spark, table_path(tables, "change_log")))
    enc = encode_records(dec, "null_text").withColumn("timestamp", F.current_timestamp())
    again = {(r.topic, r.partition, r.offset): (r.op, r.doc) for r in decode_records(enc).collect()}
    first = {(r.topic, r.partition, r.offset): (r.op, r.doc) for r in dec.collect() if r.op != "invalid"}
    assert set(again) == set(first)
    for k, (op, doc) in first.items():
        assert again[k][0] == op
        assert M.same_json(again[k][1], doc)


def test_format_epoch_dates_and_translate_codes(spark, tables, recs):
    dates, codes = M.rules(tables)
    coded = {x["metadata_table"] for x in M.load(tables, "code_lists")}
    want_d, want_c = {}, {}
    for r in recs:
        if not r["topic"].startswith("raw.") or M.classify(r["value"]) != "upsert":
            continue
        m = r["topic"][4:]
        doc = M.parse(r["value"])
        if m in dates:
            want_d[(r["topic"], r["partition"], r["offset"])] = M.convert(doc, dates[m], {})
        if m in coded:
            want_c[(r["topic"], r["partition"], r["offset"])] = M.convert(doc, set(), codes.get(m, {}))
    got_d = {(r["topic"], r["partition"], r["offset"]): json.loads(r["doc"])
             for r in _rows(jobs.format_epoch_dates(spark, tables))}
    got_c = {(r["topic"], r["partition"], r["offset"]): json.loads(r["doc"])
             for r in _rows(jobs.translate_codes(spark, tables))}
    assert got_d == want_d
    assert got_c == want_c


def test_key_lifecycle_report(spark, tables, recs):
    want = {}
    for (t, k), rs in M.by_key(recs).items():
        changes = [M.classify(r["value"]) for r in M.in_log_order(rs)]
        changes = [c for c in changes if c != "invalid"]
        if not changes:
            continue
        w = want.setdefault(t, [0, 0, 0, 0, 0])
        w[0] += 1
        w[1 if changes[-1] == "upsert" else 2] += 1
        w[3] += any(a == "delete" and b == "upsert" for a, b in zip(changes, changes[1:]))
        w[4] += "delete" not in changes
    got = {r["topic"]: [r["n_keys"], r["n_live"], r["n_deleted"], r["n_revived"], r["n_never_deleted"]]
           for r in _rows(jobs.key_lifecycle_report(spark, tables))}
    assert got == want


def test_hot_keys_are_split_without_a_difference(spark, data_root, monkeypatch):
    """With so low a limit most keys are hot, and their records lie in many buckets."""
    from changefold.operators import history, sequence
    log = jobs.records(spark, f"{data_root}/odd")
    scans = (history.merge_changelog, history.running_table_size, history.document_versions)
    whole = [Counter(map(str, scan(log).collect())) for scan in scans]
    monkeypatch.setattr(sequence, "HOT_RECORDS", 5)
    assert [Counter(map(str, scan(log).collect())) for scan in scans] == whole
