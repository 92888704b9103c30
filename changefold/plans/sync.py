"""Search-index sync: change records -> merged, converted documents.

``sync_tables`` runs every configured spec in one plan: records are routed to
every index they feed (a broadcast join against the tiny route table), all
pairs and single tables fold in a single ``groupBy(index, key)``, and the
surviving documents are merged and converted with their metadata table's
rules.  Invalid records never become deletes; they are set aside with their
positions and reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.operators.joins import fold_sides, live, pick_sides, route_by_specs, side_aggs
from changefold.plans.specs import SyncSpec, metadata_routes, routes_frame, shared_indexes, spec_names, spec_topics
from changefold.records import DELETE, INVALID, POSITION, UPSERT, distinct_positions, invalid_reason, with_kind


def convert(df: DataFrame, doc_col: str, rules: DataFrame, zone: str = "UTC") -> DataFrame:
    """Apply date then code conversion to the map column ``doc_col`` using the
    rules of each row's ``metadata`` table; the column keeps its name."""
    j = df.join(rules.select("metadata", "dates", "codes"), "metadata", "left")
    j = j.withColumn(doc_col, D.format_epoch_dates(doc_col, "dates", zone))
    j = j.withColumn(doc_col, D.translate_codes(doc_col, "codes"))
    return j.drop("dates", "codes")


INDEX_GROUP = ("index", "spec", "metadata", "mode", "key")


def fold_indexes(spark: SparkSession, records: DataFrame, specs: list[SyncSpec]) -> DataFrame:
    """Current main and extension records of every (index, key)."""
    routed = route_by_specs(records, routes_frame(spark, specs), spec_topics(specs))
    return fold_sides(routed, INDEX_GROUP)


def index_state(spark: SparkSession, records: DataFrame, specs: list[SyncSpec]) -> DataFrame:
    """Mergeable per-(index, key) state: the side buffers before picking."""
    routed = route_by_specs(records, routes_frame(spark, specs), spec_topics(specs))
    return routed.groupBy(*INDEX_GROUP).agg(*side_aggs(spans=False))


def index_docs(folded: DataFrame, rules: DataFrame, zone: str = "UTC", resolve: bool = True) -> DataFrame:
    """``index, key, doc`` from picked sides: pairs need both sides seen,
    single tables their main side; a NULL doc is a tombstone.

    With ``resolve``, an index fed by several specs keeps, per key, the
    document of the spec whose latest contributing change is newest (ties:
    the greater extension, then metadata table), which is what a compacted output topic holds.
    """
    out = spec_docs(folded, rules, zone)
    if resolve:
        out = resolve_shared(out)
    return out.select("index", "key", "doc")


def spec_docs(folded: DataFrame, rules: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per (index, spec, key): ``doc`` and ``changed_at``, the newest timestamp of its current rows."""
    pair = F.col("mode") == "merge"
    keep = F.when(pair, F.col("m").isNotNull() & F.col("e").isNotNull()).otherwise(F.col("m").isNotNull())
    doc = (F.when(pair & live("m") & live("e"), D.merge(D.as_map(F.col("m.value")), D.as_map(F.col("e.value"))))
           .when(~pair & live("m"), D.as_map(F.col("m.value"))))
    changed = F.greatest(F.col("m.timestamp"), F.col("e.timestamp"))
    out = folded.filter(keep).select("index", "spec", "metadata", "key", doc.alias("doc"), changed.alias("changed_at"))
    out = convert(out, "doc", rules, zone)
    return out.select("index", "spec", "key", D.to_text(F.col("doc")).alias("doc"), "changed_at")


def resolve_shared(docs: DataFrame) -> DataFrame:
    """One row per (index, key) when several specs feed an index."""
    best = F.max_by(F.struct("doc", "spec", "changed_at"), F.struct("changed_at", spec_names()))
    return (docs.groupBy("index", "key").agg(best.alias("b"))
            .select("index", "key", F.col("b.doc").alias("doc"), F.col("b.spec").alias("spec"),
                    F.col("b.changed_at").alias("changed_at")))


def sync_tables(spark: SparkSession, records: DataFrame, specs: list[SyncSpec], rules: DataFrame,
                zone: str = "UTC") -> DataFrame:
    """Compacted content of every index: ``index, key, doc`` (NULL doc = tombstone).

    Pairs give a row per key seen (valid or delete) on both sides, merged when
    both are objects; single tables give a row per key with its last record.
    """
    return index_docs(fold_indexes(spark, records, specs), rules, zone, resolve=shared_indexes(specs))


def sync_merged_table(spark: SparkSession, records: DataFrame, spec: SyncSpec, rules: DataFrame,
                      zone: str = "UTC") -> DataFrame:
    """Current merged and converted documents of one pair: ``key, doc``."""
    if spec.mode != "merge":
        raise ValueError(f"spec for {spec.main_table!r} has no extension table")
    f = fold_indexes(spark, records, [spec])
    out = (f.filter(live("m") & live("e"))
           .select("metadata", "key", D.merge(D.as_map(F.col("m.value")), D.as_map(F.col("e.value"))).alias("doc")))
    out = convert(out, "doc", rules, zone)
    return out.select("key", D.to_text(F.col("doc")).alias("doc"))


def convert_records(records: DataFrame, rules: DataFrame, zone: str = "UTC") -> DataFrame:
    """Record-by-record conversion of records carrying a ``metadata`` column.

    Adds ``op`` ('upsert' / 'delete') and ``doc`` (converted JSON text, NULL
    for deletes); invalid records are dropped (quarantine them separately).
    """
    r = with_kind(records).filter(F.col("kind") != INVALID)
    r = r.withColumn("doc", F.when(F.col("kind") == UPSERT, D.as_map(F.col("value"))))
    r = convert(r, "doc", rules, zone)
    return r.withColumn("op", F.col("kind")).withColumn("doc", D.to_text(F.col("doc")))


def sync_single_table(records: DataFrame, spec: SyncSpec, rules: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every record of a table without extension, converted: ``partition, offset, key, doc``.

    Nothing is compacted; NULL keys pass through; deletes give a NULL doc.
    """
    r = distinct_positions(records.filter(F.col("topic") == spec.main_topic))
    r = r.withColumn("metadata", F.lit(spec.metadata_table))
    return convert_records(r, rules, zone).select("partition", "offset", "key", "doc")


def convert_documents(spark: SparkSession, records: DataFrame, specs: list[SyncSpec], rules: DataFrame,
                      zone: str = "UTC") -> DataFrame:
    """Each distinct record of a spec topic, converted with each rule set of its topic."""
    r = distinct_positions(records.filter(F.col("topic").isin(spec_topics(specs))))
    r = r.join(F.broadcast(metadata_routes(spark, specs)), "topic")
    out = convert_records(r, rules, zone)
    return out.select("topic", "partition", "offset", F.col("metadata").alias("metadata_table"),
                      "key", "op", "doc")


def quarantine(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Distinct invalid records with their reason (malformed, not_object, repeated_field)."""
    r = records if topics is None else records.filter(F.col("topic").isin(topics))
    r = with_kind(r).filter(F.col("kind") == INVALID)
    return distinct_positions(r).select(*POSITION, "key", "value", invalid_reason("value").alias("reason"))


def index_actions(synced: DataFrame) -> DataFrame:
    """Bulk actions for a search engine: 'index' with the document, or 'delete'."""
    return synced.select("index", "key",
                         F.when(F.col("doc").isNull(), F.lit("delete")).otherwise(F.lit("index")).alias("action"),
                         "doc")


__all__ = ["convert", "sync_tables", "index_state", "index_docs", "pick_sides", "sync_merged_table", "sync_single_table", "convert_documents",
           "quarantine", "index_actions", "DELETE"]
