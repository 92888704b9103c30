"""A sequential, single-machine model of the change-log semantics.

It replays records one by one with plain Python dictionaries and the
standard ``json`` module; the Spark jobs are checked against it.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class Repeated(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Repeated("repeated field name")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def parse(text):
    return json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)


def classify(value):
    if value is None or value == "null":
        return "delete"
    try:
        v = parse(value)
    except (ValueError, RecursionError):
        return "invalid"
    return "upsert" if isinstance(v, dict) else "invalid"


def reason(value):
    if value is None or value == "null":
        return None
    try:
        v = parse(value)
    except Repeated:
        return "repeated_field" if isinstance(json.loads(value), dict) else "not_object"
    except (ValueError, RecursionError):
        return "malformed"
    return None if isinstance(v, dict) else "not_object"


def load_records(tables_dir):
    """Distinct records as dicts, with ``t`` the timestamp in microseconds."""
    t = pq.read_table(f"{tables_dir}/change_log.parquet").to_pylist()
    seen, out = set(), []
    for r in t:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        ts = r["timestamp"]
        r["t"] = int((ts - EPOCH) / timedelta(microseconds=1))
        out.append(r)
    return out


def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def by_key(records, topics=None):
    groups = defaultdict(list)
    for r in records:
        if r["key"] is None or (topics is not None and r["topic"] not in topics):
            continue
        groups[(r["topic"], r["key"])].append(r)
    return groups


def in_log_order(recs):
    """A key's records: offset order, or (timestamp, partition, offset) across partitions."""
    if len({r["partition"] for r in recs}) > 1:
        return sorted(recs, key=lambda r: (r["t"], r["partition"], r["offset"]))
    return sorted(recs, key=lambda r: r["offset"])


def current(recs):
    """Last valid or delete record in log order, or None."""
    last = None
    for r in in_log_order(recs):
        if classify(r["value"]) != "invalid":
            last = r
    return last


def latest(records, topics=None):
    return {k: current(v) for k, v in by_key(records, topics).items()}


def merge(a, b):
    out = dict(a)
    out.update(b)
    return out


def _date(v, zone_offset_ms=0):
    if isinstance(v, bool) or not isinstance(v, int):
        return v
    if -2147483648 <= v <= 2147483647 or not (-(2 ** 63) <= v < 2 ** 63):
        return v
    try:
        d = EPOCH + timedelta(milliseconds=v + zone_offset_ms)
    except OverflowError:
        return v
    if not 1583 <= d.year <= 9999:
        return v
    return d.strftime("%Y-%m-%d")


def code_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ""
    return json.dumps(v)


def convert(doc, dates, codes):
    out = {}
    for k, v in doc.items():
        if k in dates:
            v = _date(v)
        if k in codes and v is not None:
            label = codes[k].get(code_text(v))
            if label:
                v = label
        out[k] = v
    return out


def rules(tables_dir):
    dates, codes = defaultdict(set), defaultdict(lambda: defaultdict(dict))
    for r in load(tables_dir, "date_fields"):
        dates[r["metadata_table"]].add(r["field"])
    for r in load(tables_dir, "code_lists"):
        if r["label"]:
            codes[r["metadata_table"]][r["field"]][r["code"]] = r["label"]
    return dates, codes


def specs(tables_dir):
    out = set()
    for r in load(tables_dir, "sync_specs"):
        ext = r["ext_table"] or None
        out.add((r["main_table"], ext, r["metadata_table"] or r["main_table"]))
    return sorted(out, key=lambda s: (s[0], s[1] or "", s[2]))


def sync_tables(records, tables_dir):
    """Per (index, key) the converted document (None for a tombstone).

    When several specs feed one index, the spec whose current rows carry the
    newest timestamp wins (ties: the greater extension, then metadata table).
    """
    dates, codes = rules(tables_dir)
    best = {}
    cur = latest(records)
    for main, ext, meta in specs(tables_dir):
        index = "merged." + main
        names = (ext or "", meta)
        mt = "raw." + main
        keys = {k for (t, k) in cur if t == mt} | ({k for (t, k) in cur if t == "raw." + ext} if ext else set())
        for k in keys:
            m = cur.get((mt, k))
            if ext:
                e = cur.get(("raw." + ext, k))
                if m is None or e is None:
                    continue
                if classify(m["value"]) == "upsert" and classify(e["value"]) == "upsert":
                    doc = convert(merge(parse(m["value"]), parse(e["value"])), dates[meta], codes[meta])
                else:
                    doc = None
                changed = max(m["t"], e["t"])
            else:
                if m is None:
                    continue
                doc = convert(parse(m["value"]), dates[meta], codes[meta]) if classify(m["value"]) == "upsert" else None
                changed = m["t"]
            rank = (changed, names)
            if (index, k) not in best or rank > best[(index, k)][0]:
                best[(index, k)] = (rank, doc)
    return {k: v[1] for k, v in best.items()}


def same_json(a, b):
    if a is None or b is None:
        return a is None and b is None
    return json.loads(a) == json.loads(b)


def canon(v):
    """A comparable form of a JSON value: booleans differ from numbers, 1 equals 1.0."""
    from decimal import Decimal
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return (type(v).__name__, v)
    if isinstance(v, (int, float)):
        return ("num", Decimal(repr(v)).normalize())
    if isinstance(v, list):
        return ("list", tuple(canon(x) for x in v))
    return ("obj", tuple(sorted((k, canon(x)) for k, x in v.items())))


def json_equal(a, b):
    return canon(a) == canon(b)
