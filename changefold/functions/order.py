"""Log order and current rows.

A key's records follow offset order.  When a key's records lie in more than
one partition of its topic (a topic whose partition count grew), offsets of
different partitions do not compare, so its records are ordered by
``(timestamp, partition, offset)`` instead.

The current record of a key is found with ``max_by`` inside a ``groupBy``:
Spark computes it partially on the map side, so a hot key is folded to one row
per task before the shuffle, and repeated copies of a record are harmless.
Both orders are computed in the same pass; the key's partition span picks one.
The log itself is never dealt out by key, which would bring all records of a
hot key together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUFFIXES = ("__pmin", "__pmax", "__off", "__ts")


def current_record_aggs(prefix: str, payload: Column, eligible: Column,
                        member: Column | None = None, span_member: Column | None = None,
                        spans: Column | None = None) -> list[Column]:
    """Aggregates that find, per group, the last record in log order.

    ``member`` selects the rows that belong to this side of the group (all rows
    by default); the partition span is measured over them.  ``eligible`` picks
    the rows that may become current (e.g. not invalid).  ``span_member``
    overrides the rows whose partitions decide the order (default ``member``).
    Rows that carry ``spans`` (from :func:`with_spans`) are candidates by time
    only where it is true, which saves a second copy of most payloads; without
    it the buffers stay mergeable across runs and micro-batches.  Use
    :func:`pick_current` on the aggregated frame to get the ``prefix`` column.
    """
    member = F.lit(True) if member is None else member
    ok = member & eligible
    by_time = ok if spans is None else ok & spans
    part = F.when(member if span_member is None else span_member, F.col("partition"))
    return [
        F.min(part).alias(prefix + "__pmin"),
        F.max(part).alias(prefix + "__pmax"),
        F.max_by(payload, F.when(ok, F.col("offset"))).alias(prefix + "__off"),
        F.max_by(payload, F.when(by_time, F.struct("timestamp", "partition", "offset"))).alias(prefix + "__ts"),
    ]


def pick_current(df: DataFrame, prefix: str) -> DataFrame:
    """Replace the helper columns of :func:`current_record_aggs` by ``prefix``."""
    cur = (F.when(F.col(prefix + "__pmin") == F.col(prefix + "__pmax"), F.col(prefix + "__off"))
           .otherwise(F.col(prefix + "__ts")))
    return df.withColumn(prefix, cur).drop(*[prefix + s for s in _SUFFIXES])


def log_order_key(spans: Column) -> Column:
    """A sortable key of a record within its (topic, key), given whether the key spans partitions."""
    return F.when(spans, F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))) \
        .otherwise(F.struct(F.lit(None).cast("timestamp").alias("timestamp"),
                            F.col("partition"), F.col("offset")))


def _ts_key(c: Column) -> Column:
    return F.struct(c.getField("timestamp"), c.getField("partition"), c.getField("offset"))


def merge_current_buffers(old: DataFrame, new: DataFrame, keys: list[str], prefixes: list[str]) -> DataFrame:
    """Combine two frames of :func:`current_record_aggs` buffers (e.g. a stored
    state and the aggregate of newer records) as if all records were folded at once."""
    j = old.alias("o").join(new.alias("n"), keys, "full")
    cols = [F.col(k) for k in keys]
    for p in prefixes:
        o_off, n_off = F.col(f"o.{p}__off"), F.col(f"n.{p}__off")
        o_ts, n_ts = F.col(f"o.{p}__ts"), F.col(f"n.{p}__ts")
        later_off = F.coalesce(n_off.getField("offset") > o_off.getField("offset"), o_off.isNull())
        later_ts = F.coalesce(_ts_key(n_ts) > _ts_key(o_ts), o_ts.isNull())
        cols += [F.least(F.col(f"o.{p}__pmin"), F.col(f"n.{p}__pmin")).alias(p + "__pmin"),
                 F.greatest(F.col(f"o.{p}__pmax"), F.col(f"n.{p}__pmax")).alias(p + "__pmax"),
                 F.when(n_off.isNotNull() & later_off, n_off).otherwise(o_off).alias(p + "__off"),
                 F.when(n_ts.isNotNull() & later_ts, n_ts).otherwise(o_ts).alias(p + "__ts")]
    return j.select(*cols)


def with_spans(records: DataFrame) -> DataFrame:
    """Add ``spans``: whether any key of the row's topic lies in several partitions.

    Such topics are found within the same plan, so that they always belong to
    the rows at hand.  Only topics, keys and partitions are read for it, in a
    fixed-width hash aggregate, and topics are few.
    """
    keys = records.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        (F.min("partition") != F.max("partition")).alias("spans"))
    topics = keys.filter("spans").select("topic", "spans").distinct()
    r = records.join(F.broadcast(topics), "topic", "left")
    return r.withColumn("spans", F.coalesce(F.col("spans"), F.lit(False)))
