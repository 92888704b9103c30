"""Document profiling, conversion-rule coverage and reconciliation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.functions.order import current_record_aggs, pick_current, with_spans
from changefold.operators.audit import utc_day
from changefold.operators.offsets import group_marks
from changefold.records import INVALID, POSITION, UPSERT, distinct_positions, is_object, with_kind


def json_kind(v: Column) -> Column:
    """JSON kind of a variant: array, boolean, fraction, integer, null, object or string.

    Integers are numbers written without fraction or exponent.
    """
    t = F.schema_of_variant(v)
    text = F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
    number = F.coalesce(text.startswith(D.NUMBER_MARK), F.lit(False))
    return (F.when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t == "VOID", F.lit("null"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when((t == "STRING") & ~number, F.lit("string"))
            .when((t == "BIGINT") | ~text.rlike("[.eE]"), F.lit("integer"))
            .otherwise(F.lit("fraction")))


def _valid_docs(records: DataFrame) -> DataFrame:
    """Distinct records whose value is a valid JSON object, with ``doc`` as a map."""
    r = distinct_positions(records).filter(is_object("value"))
    return r.withColumn("doc", D.as_map(F.col("value")))


def document_field_profile(records: DataFrame) -> DataFrame:
    """Per (topic, top-level field): documents having it, JSON nulls, kinds seen."""
    fields = _valid_docs(records).select("topic", F.explode("doc").alias("field", "v"))
    return (fields.groupBy("topic", "field")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(F.is_variant_null("v")).alias("n_null"),
                 F.array_sort(F.collect_set(json_kind(F.col("v")))).alias("types")))


def field_presence_by_day(records: DataFrame) -> DataFrame:
    """Per (topic, UTC day, field): documents carrying the field and all valid documents."""
    d = _valid_docs(records).select("topic", utc_day().alias("day"), F.map_keys("doc").alias("fields"))
    per_day = d.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n_docs"))
    per_field = (d.select("topic", "day", F.explode("fields").alias("field"))
                 .groupBy("topic", "day", "field").agg(F.count(F.lit(1)).alias("n_with")))
    return per_field.join(per_day, ["topic", "day"]).select("topic", "day", "field", "n_with", "n_docs")


def _spec_topic_docs(spark: SparkSession, records: DataFrame, specs) -> DataFrame:
    """Distinct valid records of spec topics with their metadata table."""
    from changefold.plans.specs import metadata_routes, spec_topics
    r = records.filter(F.col("topic").isin(spec_topics(specs)))
    return _valid_docs(r).join(F.broadcast(metadata_routes(spark, specs)), "topic")


def unknown_code_report(spark: SparkSession, records: DataFrame, specs, code_lists: DataFrame) -> DataFrame:
    """Coded values without a usable label, per (metadata table, field, code)."""
    from changefold.plans.specs import sized_broadcast
    usable = F.when(F.col("label").isNotNull() & (F.col("label") != ""), F.col("code"))
    fields = (code_lists.groupBy(F.col("metadata_table").alias("metadata"), "field")
              .agg(F.collect_set(usable).alias("known")))
    fields = sized_broadcast(fields, code_lists.count())
    d = _spec_topic_docs(spark, records, specs).select("metadata", *POSITION, F.explode("doc").alias("field", "v"))
    d = d.filter(~F.is_variant_null("v")).join(fields, ["metadata", "field"])
    d = d.withColumn("code", F.expr(D.code_text_sql("v")))
    return (d.filter(~F.array_contains("known", F.col("code")))
            .groupBy(F.col("metadata").alias("metadata_table"), "field", "code")
            .agg(F.count(F.lit(1)).alias("n_records")))


def unconvertible_date_report(spark: SparkSession, records: DataFrame, specs, date_fields: DataFrame) -> DataFrame:
    """Date-field values the date rule leaves as they are, counted by why."""
    from changefold.plans.specs import sized_broadcast
    fields = date_fields.select(F.col("metadata_table").alias("metadata"), "field").distinct()
    fields = sized_broadcast(fields, date_fields.count())
    d = _spec_topic_docs(spark, records, specs).select("metadata", F.explode("doc").alias("field", "v"))
    d = d.join(fields, ["metadata", "field"])
    k = json_kind(F.col("v"))
    converted = F.expr(D.epoch_date_converts_sql("v", "UTC"))
    ms = F.try_variant_get("v", "$", "bigint")
    small = ms.between(-2147483648, 2147483647)
    why = (F.when(k == "string", F.lit("string"))
           .when(k == "null", F.lit("null"))
           .when(k == "fraction", F.lit("fraction"))
           .when(k.isin("boolean", "object", "array"), F.lit("other"))
           .when(small, F.lit("small_integer"))
           .otherwise(F.lit("out_of_range")))
    d = d.filter(~converted).withColumn("kind", why)
    return (d.groupBy(F.col("metadata").alias("metadata_table"), "field", "kind")
            .agg(F.count(F.lit(1)).alias("n_values")))


def _text_field(doc: Column, name: str) -> Column:
    v = F.try_element_at(doc, F.lit(name))
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def snapshot_reconcile(records: DataFrame, snapshot: DataFrame, topic: str = "raw.plm.part",
                       key_col: str = "part_id") -> DataFrame:
    """Compare current log objects of a table with a database snapshot, key by key."""
    from changefold.operators.compaction import latest_by_key
    text_fields = ["part_no", "name", "status", "unit"]
    log = latest_by_key(records.filter(F.col("topic") == topic)).select("key", D.parsed_map(F.col("doc")).alias("d"))
    log = log.select("key", F.lit(True).alias("in_log"),
                     *[_text_field(F.col("d"), f).alias("l_" + f) for f in text_fields],
                     F.try_variant_get(F.try_element_at("d", F.lit("weight")), "$", "double").alias("l_weight"))
    db = snapshot.select(F.col(key_col).cast("string").alias("key"), F.lit(True).alias("in_db"),
                         *[F.col(f).cast("string").alias("d_" + f) for f in text_fields],
                         F.col("weight").cast("double").alias("d_weight"))
    j = log.join(db, "key", "full")
    diffs = F.array_compact(F.array(*[F.when(~F.col("l_" + f).eqNullSafe(F.col("d_" + f)), F.lit(f))
                                      for f in sorted(text_fields + ["weight"])]))
    state = (F.when(F.col("in_db").isNull(), F.lit("only_log"))
             .when(F.col("in_log").isNull(), F.lit("only_db"))
             .when(F.size(diffs) > 0, F.lit("differs")).otherwise(F.lit("same")))
    return j.select("key", state.alias("state"),
                    F.when(state == "differs", diffs).otherwise(F.array().cast("array<string>")).alias("diff_fields"))


def changed_keys_since(records: DataFrame, marks: DataFrame, group_id: str = "index-sync") -> DataFrame:
    """Net effect per (topic, key) of the records a group has not yet read.

    One aggregate keeps both the current row over the older records and over
    all records; ``change`` compares them.
    """
    m = group_marks(marks, group_id)
    r = records.filter(F.col("key").isNotNull()).join(m, ["topic", "partition"], "left")
    r = r.withColumn("new", F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
    r = distinct_positions(with_kind(with_spans(r)))
    ok = F.col("kind") != INVALID
    p = F.struct("kind", "value")
    s = F.col("spans")
    agg = r.groupBy("topic", "key").agg(
        F.count_if(F.col("new") & ok).alias("n_new"),
        *current_record_aggs("before", p, ok, ~F.col("new"), F.lit(True), spans=s),
        *current_record_aggs("after", p, ok, spans=s))
    agg = pick_current(pick_current(agg, "before"), "after").filter(F.col("n_new") > 0)
    b = F.coalesce(F.col("before.kind") == UPSERT, F.lit(False))
    a = F.coalesce(F.col("after.kind") == UPSERT, F.lit(False))
    same = F.to_json(F.try_parse_json("before.value")) == F.to_json(F.try_parse_json("after.value"))
    change = (F.when(~b & a, F.lit("inserted")).when(b & ~a, F.lit("deleted"))
              .when(b & a & ~same, F.lit("updated")).otherwise(F.lit("unchanged")))
    return agg.select("topic", "key", change.alias("change"), "n_new")
