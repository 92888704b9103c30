"""Jobs compared with their DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from changefold import jobs
from changefold.operators import audit, codec, compaction, history, routing
from changefold.sources import changelog

CASES = {
    "partition_report": (jobs.partition_report, audit.PARTITION_REPORT_SQL),
    "topic_inventory": (jobs.topic_inventory, audit.TOPIC_INVENTORY_SQL),
    "value_size_report": (jobs.value_size_report, audit.VALUE_SIZE_REPORT_SQL),
    "redelivered_positions": (jobs.redelivered_positions, audit.REDELIVERED_POSITIONS_SQL),
    "key_partition_violations": (jobs.key_partition_violations, audit.KEY_PARTITION_VIOLATIONS_SQL),
    "hot_keys_top_k": (jobs.hot_keys_top_k, audit.HOT_KEYS_TOP_K_SQL),
    "live_key_count": (jobs.live_key_count, audit.LIVE_KEY_COUNT_SQL),
    "consumer_lag": (jobs.consumer_lag, audit.CONSUMER_LAG_SQL),
    "offset_gap_report": (jobs.offset_gap_report, history.OFFSET_GAP_REPORT_SQL),
    "late_record_report": (jobs.late_record_report, history.LATE_RECORD_REPORT_SQL),
    "noop_update_report": (jobs.noop_update_report, history.NOOP_UPDATE_REPORT_SQL),
    "flag_tombstones": (jobs.flag_tombstones, codec.FLAG_TOMBSTONES_SQL),
    "drop_unkeyed": (jobs.drop_unkeyed, codec.DROP_UNKEYED_SQL),
    "read_changelog": (jobs.read_changelog, changelog.READ_CHANGELOG_SQL),
    "read_topic_pattern": (jobs.read_topic_pattern, changelog.READ_TOPIC_PATTERN_SQL),
    "read_from_offsets": (jobs.read_from_offsets, changelog.READ_FROM_OFFSETS_SQL),
    "compact_topic": (jobs.compact_topic, compaction.COMPACT_TOPIC_SQL),
    "spec_validation_report": (jobs.spec_validation_report, routing.SPEC_VALIDATION_REPORT_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def duck(tables: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    job, sql = CASES[name]
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, tables).collect())
    assert got == duck(tables, sql)
