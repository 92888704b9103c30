"""Ordered scans over keys and partitions that stay parallel on hot keys.

Questions such as "the previous record of this key" or "the largest timestamp
so far in this partition" are window functions.  A plain window puts every
record of a group into one task, so one hot key (or one big partition of a
topic) would serialise the job.  :func:`ordered_scan` uses one for ordinary
groups.  It splits hot ones into ordered buckets (offset ranges, or time ranges), computes the window inside
each bucket in parallel, and stitches buckets together with a small summary
per bucket (its last row, first row, maximum, count) carried forward by a
second window over the bucket summaries, which hold one row per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.session import stored

# A key of more records is hot; records per offset bucket of one key, and micros per time bucket.
HOT_RECORDS = 1 << 18
OFFSET_BUCKET = 1 << 16
TIME_BUCKET_MICROS = 3_600_000_000


def with_log_order(records: DataFrame, log: DataFrame | None = None, offset_bucket: int = OFFSET_BUCKET,
                   time_bucket: int = TIME_BUCKET_MICROS, split_all: bool = False) -> DataFrame:
    """Add ``ord`` (a key's log order) and, if there are hot keys, their ``bucket`` (monotone in ``ord``).

    Keys inside one partition are ordered by offset, keys spanning partitions by
    (timestamp, partition, offset).  One pass over topics, keys and partitions
    finds the keys that span partitions and the hot ones, of more than
    HOT_RECORDS records; both are few.  Hot keys (with ``split_all`` all keys) are
    bucketed by offset or time range, others have a NULL bucket.  ``log`` is what ``records`` were made
    from: repeated copies don't change which partitions a key lies in.
    """
    counts = ((records if log is None else log).filter(F.col("key").isNotNull()).groupBy("topic", "key")
              .agg(F.min("partition") != F.max("partition"), F.count(F.lit(1)) > HOT_RECORDS).toDF("topic", "key", "spans", "hot"))
    special = stored(counts.filter("spans or hot"), "special-keys")
    found = special.agg(F.max("spans").alias("spans"), F.max("hot").alias("hot")).first()
    r, s, hot = records, F.lit(False), F.lit(False)
    if found.spans:
        r = r.join(special.filter("spans").select("topic", "key", "spans"), ["topic", "key"], "left")
        s = F.coalesce(F.col("spans"), F.lit(False))
    if found.hot and not split_all:
        # By key alone, so that the records of a key are split alike in all topics.
        r = r.join(F.broadcast(special.filter("hot").select("key", "hot").distinct()), "key", "left")
        hot = F.coalesce(F.col("hot"), F.lit(False))
    t = F.unix_micros(F.col("timestamp"))
    ord_ = F.struct(F.when(s, t).otherwise(F.lit(0)).alias("t"), F.col("partition").alias("p"),
                    F.col("offset").alias("o"))
    bucket = F.when(s, F.floor(t / F.lit(time_bucket))).otherwise(F.floor(F.col("offset") / F.lit(offset_bucket)))
    if split_all or found.hot:
        return r.select(*records.columns, ord_.alias("ord"), F.when(F.lit(split_all) | hot, bucket.cast("long")).alias("bucket"))
    return r.select(*records.columns, ord_.alias("ord"))


@dataclass
class Scan:
    """What an :func:`ordered_scan` computes; every entry maps an output name to an expression."""
    prev: dict[str, Column] = field(default_factory=dict)        # value of the previous row
    next: dict[str, Column] = field(default_factory=dict)        # value of the next row
    max_incl: dict[str, Column] = field(default_factory=dict)    # running max, this row included
    max_before: dict[str, Column] = field(default_factory=dict)  # running max of earlier rows
    last_incl: dict[str, Column] = field(default_factory=dict)   # last non-NULL value so far
    count_incl: dict[str, Column] = field(default_factory=dict)  # running count of a condition


def ordered_scan(df: DataFrame, group: list[str], spec: Scan, ord_col: str = "ord",
                 bucket_col: str = "bucket") -> DataFrame:
    """Evaluate the window quantities of ``spec`` per ``group`` in ``ord_col`` order.

    ``bucket_col`` must be non-decreasing in ``ord_col`` within a group; a group
    that has none, or all groups without that column, are not split.  The results are added as columns named by the
    keys of ``spec``; ``prev`` and ``next`` entries are NULL at the ends of a group.
    """
    if bucket_col not in df.columns:
        return _windows(df, group, spec, ord_col)
    split = df.filter(F.col(bucket_col).isNotNull())
    return _windows(df.filter(F.col(bucket_col).isNull()), group, spec, ord_col).unionByName(
        bucketed_scan(split, group, spec, ord_col, bucket_col))


def _windows(df: DataFrame, group: list[str], spec: Scan, ord_col: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(ord_col)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    new = {n: F.lag(e).over(w) for n, e in spec.prev.items()}
    new |= {n: F.lead(e).over(w) for n, e in spec.next.items()}
    new |= {n: F.max(e).over(upto) for n, e in spec.max_incl.items()}
    new |= {n: F.max(e).over(w.rowsBetween(Window.unboundedPreceding, -1)) for n, e in spec.max_before.items()}
    new |= {n: F.last(e, ignorenulls=True).over(upto) for n, e in spec.last_incl.items()}
    new |= {n: F.count_if(e).over(upto) for n, e in spec.count_incl.items()}
    return df.select("*", *[e.alias(n) for n, e in new.items()])


def bucketed_scan(df: DataFrame, group: list[str], spec: Scan, ord_col: str = "ord", bucket_col: str = "bucket") -> DataFrame:
    """:func:`ordered_scan` for groups that are all split into buckets."""
    o = F.col(ord_col)
    tmp = {}
    for kind_, d in (("p", spec.prev), ("n", spec.next), ("mi", spec.max_incl), ("mb", spec.max_before),
                     ("li", spec.last_incl), ("ci", spec.count_incl)):
        for name, expr in d.items():
            tmp[(kind_, name)] = f"__{kind_}_{name}"
            df = df.withColumn(f"__{kind_}_{name}", expr)
    prev_names = [tmp[("p", n)] for n in spec.prev]
    next_names = [tmp[("n", n)] for n in spec.next]

    aggs = []
    if prev_names:
        aggs.append(F.max_by(F.struct(*prev_names), o).alias("__b_last"))
    if next_names:
        aggs.append(F.min_by(F.struct(*next_names), o).alias("__b_first"))
    for k in ("mi", "mb"):
        for name in (spec.max_incl if k == "mi" else spec.max_before):
            aggs.append(F.max(tmp[(k, name)]).alias(f"__b_{k}_{name}"))
    for name in spec.last_incl:
        c = tmp[("li", name)]
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(f"__b_li_{name}"))
    for name in spec.count_incl:
        aggs.append(F.count_if(F.col(tmp[("ci", name)])).alias(f"__b_ci_{name}"))

    buckets = df.groupBy(*group, bucket_col).agg(*aggs)
    wb = Window.partitionBy(*group).orderBy(bucket_col)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = [*group, bucket_col]
    if prev_names:
        carry.append(F.lag("__b_last").over(wb).alias("__c_prev"))
    if next_names:
        carry.append(F.lead("__b_first").over(wb).alias("__c_next"))
    for k, d in (("mi", spec.max_incl), ("mb", spec.max_before)):
        for name in d:
            carry.append(F.max(f"__b_{k}_{name}").over(before).alias(f"__c_{k}_{name}"))
    for name in spec.last_incl:
        carry.append(F.last(f"__b_li_{name}", ignorenulls=True).over(before).alias(f"__c_li_{name}"))
    for name in spec.count_incl:
        carry.append(F.coalesce(F.sum(f"__b_ci_{name}").over(before), F.lit(0)).alias(f"__c_ci_{name}"))
    carried = buckets.select(*carry)

    j = df.join(carried, [*group, bucket_col])
    wi = Window.partitionBy(*group, bucket_col).orderBy(o)
    upto = wi.rowsBetween(Window.unboundedPreceding, 0)
    until_before = wi.rowsBetween(Window.unboundedPreceding, -1)
    out = j
    if prev_names:
        p = F.coalesce(F.lag(F.struct(*prev_names)).over(wi), F.col("__c_prev"))
        out = out.withColumn("__prev", p)
        for name in spec.prev:
            out = out.withColumn(name, F.col("__prev." + tmp[("p", name)]))
    if next_names:
        nx = F.coalesce(F.lead(F.struct(*next_names)).over(wi), F.col("__c_next"))
        out = out.withColumn("__next", nx)
        for name in spec.next:
            out = out.withColumn(name, F.col("__next." + tmp[("n", name)]))
    for name in spec.max_incl:
        out = out.withColumn(name, F.greatest(F.max(tmp[("mi", name)]).over(upto), F.col(f"__c_mi_{name}")))
    for name in spec.max_before:
        out = out.withColumn(name, F.greatest(F.max(tmp[("mb", name)]).over(until_before),
                                              F.col(f"__c_mb_{name}")))
    for name in spec.last_incl:
        c = tmp[("li", name)]
        out = out.withColumn(name, F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"__c_li_{name}")))
    for name in spec.count_incl:
        out = out.withColumn(name, F.count_if(F.col(tmp[("ci", name)])).over(upto) + F.col(f"__c_ci_{name}"))
    helpers = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helpers)
