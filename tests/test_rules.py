"""Edge cases of the record rules on small hand-built rows."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.operators import audit, codec, compaction, history, joins
from changefold.operators.profile import json_kind
from changefold.plans import specs as S
from changefold.plans import sync
from changefold.records import RECORDS_SCHEMA, invalid_reason, kind

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def records(spark, rows):
    """rows: (topic, partition, offset, key, value); timestamps follow the offsets."""
    data = [(t, p, o, T0 + timedelta(seconds=o), k, v) for t, p, o, k, v in rows]
    return spark.createDataFrame(data, RECORDS_SCHEMA)


# Made-up join trace: main and extension changes of four keys, in log order.
TRACE = [
    ("raw.m", 0, 1, "1", '{"id":1,"spec":{"x":1},"note":"m"}'),
    ("raw.e", 0, 2, "1", '{"spec":{"y":2},"note":null,"color":"红"}'),
    ("raw.e", 0, 3, "1", '{"color":"蓝"}'),
    ("raw.e", 0, 4, "2", '{"w":5}'),
    ("raw.m", 0, 5, "2", '{"id":2}'),
    ("raw.m", 0, 6, "2", None),
    ("raw.e", 0, 7, "2", '{"w":6}'),
    ("raw.m", 0, 8, "2", '{"id":2}'),
    ("raw.m", 0, 9, "3", '{"id":3}'),
    ("raw.m", 0, 10, "3", None),
    ("raw.m", 0, 11, "4", '{"id":4}'),
    ("raw.e", 0, 12, "4", "{}"),
    ("raw.e", 0, 13, "4", "null"),
    ("raw.m", 0, 14, None, '{"id":5}'),
]


def test_join_trace_history(spark):
    hist = history.merge_changelog(records(spark, TRACE), "m", "e").collect()
    got = {r.offset: (r.op, json.loads(r.doc) if r.doc else None) for r in hist}
    assert got == {
        2: ("upsert", {"id": 1, "spec": {"y": 2}, "note": None, "color": "红"}),
        3: ("upsert", {"id": 1, "spec": {"x": 1}, "note": "m", "color": "蓝"}),
        5: ("upsert", {"id": 2, "w": 5}),
        6: ("delete", None),
        7: ("delete", None),
        8: ("upsert", {"id": 2, "w": 6}),
        12: ("upsert", {"id": 4}),
        13: ("delete", None),
    }


def test_join_trace_tables_and_counts(spark):
    r = records(spark, TRACE)
    merged = {x.key: json.loads(x.doc) for x in joins.merge_tables(r, "m", "e").collect()}
    assert merged == {"1": {"id": 1, "spec": {"x": 1}, "note": "m", "color": "蓝"}, "2": {"id": 2, "w": 6}}
    counts = {x.key: x.n_changes for x in audit.key_change_counts(r).collect() if x.topic == "raw.m"}
    assert counts == {"1": 1, "2": 3, "3": 2, "4": 1}
    live = {x.topic: (x.n_records, x.n_live) for x in audit.live_key_count(r).collect()}
    assert live == {"raw.m": (8, 3), "raw.e": (6, 2)}
    across = audit.live_key_count_across_topics(r, "raw[.].*").collect()[0]
    assert (across.n_records, across.n_live) == (14, 2)


def test_revival_and_invalid_records_replace_nothing(spark):
    r = records(spark, [
        ("raw.m", 0, 1, "k", '{"a":1}'),
        ("raw.m", 0, 2, "k", None),
        ("raw.m", 0, 3, "k", '{"a":2}'),
        ("raw.m", 0, 4, "k", "{bad"),
        ("raw.m", 0, 5, "k", '{"a":1,"a":2}'),
        ("raw.m", 0, 6, "j", '{"b":1}'),
        ("raw.m", 0, 7, "j", "[1]"),
    ])
    got = {x.key: json.loads(x.doc) for x in compaction.latest_by_key(r).collect()}
    assert got == {"k": {"a": 2}, "j": {"b": 1}}


def test_keys_spanning_partitions_follow_time(spark):
    # Offsets of different partitions do not compare: partition 5's offset 1 is later in time.
    rows = [("raw.d", 2, 50, "k", '{"v":"old"}'), ("raw.d", 5, 1, "k", '{"v":"new"}')]
    data = [("raw.d", 2, 50, T0, "k", rows[0][4]), ("raw.d", 5, 1, T0 + timedelta(days=1), "k", rows[1][4])]
    r = spark.createDataFrame(data, RECORDS_SCHEMA)
    assert json.loads(compaction.latest_by_key(r).collect()[0].doc) == {"v": "new"}


def test_decoding_classes(spark):
    values = [None, "null", "{}", '{"a":null}', '"null"', "[1]", "5", "{bad", '{"a":1,"a":2}',
              '{"id": 7} trailing', '{"a":1}}', " NULL", "NULL", '{"a":{"b":1,"b":2}}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [(r.k, r.why) for r in df.select(kind("value").alias("k"), invalid_reason("value").alias("why")).collect()]
    assert got == [
        ("delete", None), ("delete", None), ("upsert", None), ("upsert", None),
        ("invalid", "not_object"), ("invalid", "not_object"), ("invalid", "not_object"),
        ("invalid", "malformed"), ("invalid", "repeated_field"), ("invalid", "malformed"),
        ("invalid", "malformed"), ("invalid", "malformed"), ("invalid", "malformed"),
        ("invalid", "repeated_field"),
    ]


def test_flag_tombstones_does_not_parse(spark):
    r = records(spark, [("t", 0, i, "k", v) for i, v in enumerate([None, "null", "NULL", " null", '"null"', "{x"])])
    got = [x.is_delete for x in codec.flag_tombstones(r).orderBy("offset").collect()]
    assert got == [True, True, False, False, False, False]


def test_drop_unkeyed_keeps_odd_key_texts(spark):
    r = records(spark, [("t", 0, i, k, "{}") for i, k in enumerate([None, "null", "NULL", " null", " 123"])])
    assert sorted(x.key for x in codec.drop_unkeyed(r).collect()) == [" 123", " null", "NULL"]
    assert len(codec.drop_unkeyed(r, null_text=False).collect()) == 4


@pytest.mark.parametrize("value,zone,expected", [
    ("1565049599000", "UTC", "2019-08-05"),
    ("1565049599000", "Asia/Shanghai", "2019-08-06"),
    ("2147483647", "UTC", 2147483647),
    ("2147483648", "UTC", "1970-01-25"),
    ("-2147483649", "UTC", "1969-12-07"),
    ('"1565049599000"', "UTC", "1565049599000"),
    ("1565049599000.5", "UTC", 1565049599000.5),
    ("99999999999999999999", "UTC", 99999999999999999999),
    ("null", "UTC", None),
    ("1565000000000000000", "UTC", 1565000000000000000),
    ("true", "UTC", True),
])
def test_epoch_dates(spark, value, zone, expected):
    df = spark.createDataFrame([(f'{{"d":{value},"x":1565049599000}}',)], "v string")
    df = df.select(D.as_map(F.col("v")).alias("doc"), F.array(F.lit("d")).alias("dates"))
    out = json.loads(df.select(D.to_text(D.format_epoch_dates("doc", "dates", zone))).first()[0])
    assert out == {"d": expected, "x": 1565049599000}


@pytest.mark.parametrize("value,expected", [
    ('"A"', "Active"), ('"a"', "a"), ("1", "One"), ('"1"', "One"), ("2", 2), ("true", "Yes"),
    ('"E"', "E"), ('"N"', "N"), ("null", None), ('["A"]', ["A"]), ('"A "', "A "),
    ("1.0", "One point nought"), ("1e2", "Hundred"), ("100.0", 100.0), ("-0", "Minus nought"),
])
def test_code_labels(spark, value, expected):
    codes = spark.createDataFrame(
        [("m", "c", "A", "Active"), ("m", "c", "1", "One"), ("m", "c", "true", "Yes"), ("m", "c", "E", ""),
         ("m", "c", "N", None), ("m", "c", "A", "Active"), ("m", "c", "1.0", "One point nought"),
         ("m", "c", "1e2", "Hundred"), ("m", "c", "-0", "Minus nought")],
        "metadata_table string, field string, code string, label string")
    dates = spark.createDataFrame([("m", "none")], "metadata_table string, field string")
    rules = S.conversion_rules(dates, codes)
    df = spark.createDataFrame([("m", f'{{"c":{value}}}')], "metadata string, v string") \
        .select("metadata", D.as_map(F.col("v")).alias("doc"))
    out = sync.convert(df, "doc", rules).select(D.to_text(F.col("doc"))).first()[0]
    assert json.loads(out) == {"c": expected}


def test_absent_fields_stay_absent(spark):
    codes = spark.createDataFrame([("m", "c", "A", "Active")], "metadata_table string, field string, code string, label string")
    dates = spark.createDataFrame([("m", "d")], "metadata_table string, field string")
    rules = S.conversion_rules(dates, codes)
    df = spark.createDataFrame([("m", '{"z":1}')], "metadata string, v string") \
        .select("metadata", D.as_map(F.col("v")).alias("doc"))
    assert json.loads(sync.convert(df, "doc", rules).select(D.to_text(F.col("doc"))).first()[0]) == {"z": 1}


def test_shallow_merge_right_wins(spark):
    df = spark.createDataFrame([('{"a":1,"n":{"x":1},"k":2}', '{"n":{"y":2},"k":null,"b":[1]}')], "l string, r string")
    out = df.select(D.to_text(D.merge(D.as_map(F.col("l")), D.as_map(F.col("r"))))).first()[0]
    assert json.loads(out) == {"a": 1, "n": {"y": 2}, "k": None, "b": [1]}


def test_numbers_stay_as_written(spark):
    text = (r'{"a":1.0,"b":-1e2,"c":"x\"1.0 -5e3中","d":{"k":[1.50,2,-0]},"e":null,'
            r'"f":123456789012345678901234567890123456789012,"g":true,"h":1767225600000.0,"i":"","j":[]}')
    out = spark.createDataFrame([(text,), ("{}",)], "v string").select(D.to_text(D.as_map(F.col("v")))).collect()
    assert [r[0] for r in out] == [text, "{}"]


def test_long_texts_are_searched_for_numbers(spark):
    text = '{"a":"' + 'x\\n 1.5 ' * 200_000 + '","b":[' + "7,1.0," * 50_000 + "7]}"
    assert spark.createDataFrame([(text,)], "v string").select(D.to_text(D.as_map(F.col("v")))).first()[0] == text


def test_kinds_of_numbers(spark):
    values = ["1", "1.0", "1e2", "123456789012345678901.0", "1" * 42, "9223372036854775808", '"1.0"', "null", "false", "[1.5]", "{}"]
    docs = spark.createDataFrame([(i, f'{{"a":{v}}}') for i, v in enumerate(values)], "i int, v string")
    got = docs.select("i", json_kind(F.try_element_at(D.as_map(F.col("v")), F.lit("a")))).orderBy("i").collect()
    assert [r[1] for r in got] == ["integer", "fraction", "fraction", "fraction", "integer", "integer", "string", "null", "boolean", "array", "object"]


def test_long_code_lists_do_not_slow_each_record(spark):
    codes = spark.range(100_000).selectExpr("'m' AS metadata_table", "'c' AS field", "string(id) AS code", "'label ' || id AS label")
    rules = S.rules_for_join(spark.createDataFrame([("m", "d")], "metadata_table string, field string"), codes)
    assert rules.select(F.size(F.try_element_at("codes", F.lit("c")))).first()[0] == 12_500
    docs = spark.range(50_000).select("id", F.lit("m").alias("metadata"), D.as_map(F.concat(F.lit('{"c":'), F.col("id") * 3, F.lit("}"))).alias("doc"))
    code = F.col("id") * 3
    want = F.concat(F.lit('{"c":'), F.when(code < 100_000, F.concat(F.lit('"label '), code, F.lit('"'))).otherwise(code.cast("string")), F.lit("}"))
    assert sync.convert(docs, "doc", rules).filter(D.to_text(F.col("doc")) == want).count() == 50_000
