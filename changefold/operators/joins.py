"""Main/extension table joins.

Both sides of a pair are folded in **one** aggregate keyed by the join key:
each record is tagged with its side, and the aggregate keeps the current
record of each side.  That is a single shuffle of the raw log (with map-side
partial aggregation, so a hot key costs one row per task), instead of
compacting each side and then shuffling both again for a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.functions.order import current_record_aggs, pick_current, with_spans
from changefold.operators.compaction import PAYLOAD_FIELDS, payload
from changefold.records import INVALID, UPSERT, keyed, with_kind


def side_aggs(spans: bool = False, fields: tuple[str, ...] = PAYLOAD_FIELDS) -> list:
    """Aggregates of the current main (``m``) and extension (``e``) record.

    With ``spans`` the rows carry that flag of :func:`with_spans`; without it,
    the buffers are mergeable.
    """
    eligible = F.col("kind") != INVALID
    s = F.col("spans") if spans else None
    return [*current_record_aggs("m", payload(fields), eligible, F.col("side") == "main", spans=s),
            *current_record_aggs("e", payload(fields), eligible, F.col("side") == "ext", spans=s)]


def pick_sides(state: DataFrame) -> DataFrame:
    """Turn side buffers into the ``m`` and ``e`` current records."""
    return pick_current(pick_current(state, "m"), "e")


def fold_sides(routed: DataFrame, group: tuple[str, ...], fields: tuple[str, ...] = PAYLOAD_FIELDS) -> DataFrame:
    """Current ``m`` (main) and ``e`` (extension) record per group.

    ``routed`` holds records with a ``side`` column ('main' or 'ext') and a
    ``kind`` column.  A side with no valid or delete record is NULL (unseen).
    Only ``fields`` of the current records are kept; tasks sort what is kept.
    """
    return pick_sides(routed.groupBy(*group).agg(*side_aggs("spans" in routed.columns, fields)))


def route_pair(records: DataFrame, main_topic: str, ext_topic: str, spans: bool = True) -> DataFrame:
    """Keyed records of the two topics of a pair, tagged with their side
    (and, for batch folds, with the flag of :func:`with_spans`)."""
    r = keyed(records.filter(F.col("topic").isin(main_topic, ext_topic)))
    r = with_kind(with_spans(r) if spans else r)
    return r.withColumn("side", F.when(F.col("topic") == main_topic, F.lit("main")).otherwise(F.lit("ext")))


def live(side: str) -> Column:
    return F.coalesce(F.col(side + ".kind") == UPSERT, F.lit(False))


def merged_doc() -> Column:
    """Merged document map of the current main and extension objects."""
    return D.merge(D.as_map(F.col("m.value")), D.as_map(F.col("e.value")))


def merge_tables(records: DataFrame, main_table: str = "plm.part", ext_table: str = "plm.part_attr",
                 raw_prefix: str = "raw.") -> DataFrame:
    """Inner join of the current main and extension rows, merged: ``key, doc``."""
    f = fold_sides(route_pair(records, raw_prefix + main_table, raw_prefix + ext_table), ("key",))
    return f.filter(live("m") & live("e")).select("key", D.to_text(merged_doc()).alias("doc"))


def merge_documents(records: DataFrame, main_table: str = "plm.part", ext_table: str = "plm.part_attr",
                    raw_prefix: str = "raw.") -> DataFrame:
    """Every key of the pair with the merge of whatever side is live (NULL if none)."""
    f = fold_sides(route_pair(records, raw_prefix + main_table, raw_prefix + ext_table), ("key",))
    left = F.when(live("m"), D.as_map(F.col("m.value")))
    right = F.when(live("e"), D.as_map(F.col("e.value")))
    return f.select("key", D.to_text(D.merge_nullable(left, right)).alias("doc"))


def route_by_specs(records: DataFrame, routes: DataFrame, topics: list[str]) -> DataFrame:
    """Keyed records joined to every output their topic feeds (``routes`` is tiny)."""
    r = with_kind(with_spans(keyed(records.filter(F.col("topic").isin(topics)))))
    return r.join(F.broadcast(routes), "topic")


def merge_shared_extension(spark, records: DataFrame, specs, ext_table: str = "plm.bom_line_attr") -> DataFrame:
    """Several main tables joined to one shared extension, each to its own output.

    The extension records are routed to every main that uses them, then all
    pairs fold in one aggregate keyed by (main_table, key).
    """
    from changefold.plans.specs import routes_frame, spec_topics
    chosen = [s for s in specs if s.ext_table == ext_table]
    if not chosen:
        raise ValueError(f"no sync spec uses extension table {ext_table!r}")
    routed = route_by_specs(records, routes_frame(spark, chosen), spec_topics(chosen))
    f = fold_sides(routed, ("spec", "main_table", "key"))
    return (f.filter(live("m") & live("e")).select("main_table", "key", D.to_text(merged_doc()).alias("doc"))
            .dropDuplicates(["main_table", "key"]))


def orphan_extension_keys(spark, records: DataFrame, specs) -> DataFrame:
    """Keys live on exactly one side of a pair: ``main_table, ext_table, key, live_side``.

    Each pair of tables is judged by itself, once, whatever rules its specs name.
    """
    from changefold.plans.specs import routes_frame, spec_names, spec_topics
    pairs = list({(s.main_table, s.ext_table): s for s in specs if s.mode == "merge"}.values())
    routed = route_by_specs(records, routes_frame(spark, pairs), spec_topics(pairs))
    f = fold_sides(routed, ("spec", "main_table", "key"), ("kind",))
    return (f.filter(live("m") != live("e"))
            .select("main_table", spec_names()[1].alias("ext_table"), "key",
                    F.when(live("m"), F.lit("main")).otherwise(F.lit("ext")).alias("live_side")))
