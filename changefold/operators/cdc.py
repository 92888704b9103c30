"""Connector change envelopes (database change capture) as change records.

An envelope is a JSON object holding ``payload`` (when wrapped with its
``schema``) or ``op`` itself (bare).  The payload gives ``op`` (``r``
snapshot read, ``c`` insert, ``u`` update, ``d`` delete), the ``before`` and
``after`` row images and ``source`` (database, schema, table, ...).  Keys are
JSON too, ``{"id": n}``, wrapped or bare; both forms give the same row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.records import evaluated_once, is_object

POSITION = ["topic", "partition", "offset"]
OLD_KEY_HEADER = "__connector.oldkey"


def key_id(key: Column) -> Column:
    """Integer row id of a JSON key, wrapped (``payload.id``) or bare (``id``)."""
    k = F.try_parse_json(key)
    return F.coalesce(F.try_variant_get(k, "$.payload.id", "bigint"), F.try_variant_get(k, "$.id", "bigint"))


# Fields of an envelope; the row images stay variants (JSON null stays distinct from absent).
_IMAGE = "op: string, before: variant, after: variant, source: struct<schema: string, table: string>"
ENVELOPE_SCHEMA = f"struct<payload: struct<{_IMAGE}>, {_IMAGE}>"


def parse_envelopes(envelopes: DataFrame, as_written: bool = False) -> DataFrame:
    """Add ``valid``, ``id``, ``op``, ``before``, ``after`` (variants), ``src_schema`` and ``source_table``.

    Each value is parsed once into a typed struct (``from_json``, after the
    strict single-object check), evaluated once per row; the fields are plain
    struct lookups.  With ``as_written`` the row images keep their numbers as
    written, for :func:`changefold.functions.documents.to_text`.
    Tombstones (NULL values) and heartbeat topics are never valid.
    """
    text = D.mark_numbers(F.col("value")) if as_written else F.col("value")
    e = evaluated_once(envelopes, "__e", F.when(is_object("value"), F.from_json(text, ENVELOPE_SCHEMA)))
    wrapped = F.col("__e.payload.op").isNotNull()

    def pick(field: str) -> Column:
        return F.when(wrapped, F.col("__e.payload." + field)).otherwise(F.col("__e." + field))

    op = pick("op")
    heartbeat = F.col("topic").startswith("__heartbeat")
    valid = F.col("value").isNotNull() & ~heartbeat & op.isNotNull()
    return e.select(*envelopes.columns, op.alias("op"), pick("before").alias("before"),
                    pick("after").alias("after"), pick("source.schema").alias("src_schema"),
                    pick("source.table").alias("source_table"), key_id(F.col("key")).alias("id"),
                    valid.alias("valid"))


def _is_obj(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def valid_envelopes(envelopes: DataFrame) -> DataFrame:
    return parse_envelopes(envelopes).filter("valid")


def _usable() -> Column:
    """A valid envelope from which a change record can be made: it names a row and its table, and it is
    a delete or has the new row image."""
    image = (F.col("op") == "d") | F.col("op").isin("c", "u", "r") & _is_obj(F.col("after"))
    named = F.col("id").isNotNull() & F.col("src_schema").isNotNull() & F.col("source_table").isNotNull()
    return F.coalesce(F.col("valid") & named & image, F.lit(False))


def quarantine_envelopes(envelopes: DataFrame) -> DataFrame:
    """Values that give no change record, other than tombstones and heartbeats, with a reason."""
    e = parse_envelopes(envelopes)
    bad = F.col("value").isNotNull() & ~F.col("topic").startswith("__heartbeat") & ~_usable()
    reason = (F.when(F.col("valid"), F.lit("incomplete")).when(~is_object("value"), F.lit("malformed"))
              .otherwise(F.lit("not_envelope")))
    return e.filter(bad).select(*POSITION, "timestamp", "key", "value", reason.alias("reason"))


def cdc_unwrap(envelopes: DataFrame, raw_prefix: str = "raw.") -> DataFrame:
    """Usable envelopes as keyed change records of ``raw.<schema>.<table>``.

    Inserts, updates and snapshot reads give the after image; deletes give a
    NULL value.  Positions and timestamps are kept.  An envelope without the
    image that its operation needs gives no record, so it never reads as a delete.
    """
    e = parse_envelopes(envelopes, as_written=True).filter(_usable())
    value = F.when(F.col("op") != "d", D.to_text(F.col("after")))
    return e.select(F.concat(F.lit(raw_prefix), F.col("src_schema"), F.lit("."), F.col("source_table")).alias("topic"),
                    "partition", "offset", "timestamp", F.col("id").cast("string").alias("key"),
                    value.alias("value"))


def cdc_op_counts(envelopes: DataFrame) -> DataFrame:
    """Valid envelopes per (source table, op)."""
    return (valid_envelopes(envelopes).groupBy("source_table", "op")
            .agg(F.count(F.lit(1)).alias("n_events")))


def cdc_update_diffs(envelopes: DataFrame) -> DataFrame:
    """For updates with both images: the sorted top-level fields whose values differ."""
    e = valid_envelopes(envelopes).filter((F.col("op") == "u") & _is_obj(F.col("before")) & _is_obj(F.col("after")))
    b = F.col("before").try_cast(D.DOC_MAP)
    a = F.col("after").try_cast(D.DOC_MAP)
    names = F.array_distinct(F.concat(F.map_keys(b), F.map_keys(a)))
    changed = F.filter(names, lambda f: ~F.to_json(F.try_element_at(b, f)).eqNullSafe(F.to_json(F.try_element_at(a, f))))
    return e.select(*POSITION, "id", F.array_sort(changed).alias("changed"))


def cdc_latest_rows(envelopes: DataFrame) -> DataFrame:
    """Current row of each (source table, id): the valid envelope of greatest offset decides."""
    e = valid_envelopes(envelopes).filter(F.col("id").isNotNull())
    row = F.struct("op", F.to_json("after").alias("row"))
    cur = e.groupBy("source_table", "id").agg(F.max_by(row, F.struct("offset", "partition")).alias("cur"))
    return (cur.filter(F.col("cur.op").isin("c", "u", "r"))
            .select("source_table", "id", F.col("cur.row").alias("row")))


def rename_links(envelopes: DataFrame) -> DataFrame:
    """``topic, src, dst, at``: every primary-key change, with its place in the log."""
    e = valid_envelopes(envelopes).filter(F.col("op") == "c")
    old = F.filter(F.coalesce(F.col("headers"), F.array()), lambda h: h["key"] == OLD_KEY_HEADER)
    return (e.select("topic", key_id(F.try_element_at(old, F.lit(1))["value"]).alias("src"), F.col("id").alias("dst"),
                     F.struct("offset", "partition").alias("at"))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def key_rename_chains(envelopes: DataFrame) -> DataFrame:
    """Each rename chain's first and final id, by pointer jumping.

    An id that no link leads to starts a chain; of several links from one id, the one of greatest offset counts.
    Every round doubles the distance that each pointer covers.  A chain is never
    longer than the number of links, so a pointer that still moves beyond that
    distance runs in a circle: it has no final id, and its chain gives no row.
    """
    every = rename_links(envelopes).checkpoint()
    links = every.groupBy("topic", "src").agg(F.max_by("dst", "at").alias("dst"))
    n_links, reach = links.count(), 1
    starts = links.join(every.select("topic", F.col("dst").alias("src")), ["topic", "src"], "left_anti")
    ptr = links.select("topic", "src", "dst", F.lit(1).cast("long").alias("n"))
    while reach <= n_links:
        onward = ptr.select("topic", F.col("src").alias("dst"), F.col("dst").alias("onward"), F.col("n").alias("more"))
        ptr = (ptr.join(onward, ["topic", "dst"], "left")
               .select("topic", "src", F.coalesce("onward", "dst").alias("dst"), (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"))
               .checkpoint())
        reach *= 2
    ended = ptr.join(links.select("topic", F.col("src").alias("dst")), ["topic", "dst"], "left_anti")
    return (starts.select("topic", "src").join(ended, ["topic", "src"])
            .select("topic", F.col("src").alias("first_id"), F.col("dst").alias("final_id"), F.col("n").cast("int").alias("n_renames")))
