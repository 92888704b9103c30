"""Bounded-memory heavy hitters.

Each task folds its records into a Misra-Gries summary of at most ``k``
counters (memory bounded by ``k`` plus one Arrow batch), so one pass finds
every key holding at least a share ``s`` of all records.  The summaries are
mergeable: summed per key they undercount any key by at most ``N / (k + 1)``.
With ``k = ceil(8 / s)`` every key of share >= s is reported, nothing below
``7s/8`` is, and the midpoint estimate is within ``s/16`` of the true share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.records import POSITION, distinct_positions

_SUMMARY_SCHEMA = "topic string, key string, n long, total long"


def _summaries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[tuple[str, str], int] = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            for pair, c in pdf.groupby(["topic", "key"], sort=False).size().items():
                counts[pair] = counts.get(pair, 0) + int(c)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {p: c - cut for p, c in counts.items() if c > cut}
        rows = [(t, key, c, 0) for (t, key), c in counts.items()]
        rows.append((None, None, 0, total))
        yield pd.DataFrame(rows, columns=["topic", "key", "n", "total"])
    return run


def approx_hot_keys(records: DataFrame, s: float = 0.01) -> DataFrame:
    """(topic, key) pairs holding at least a share ``s`` of all records, with an estimated share."""
    if not 0 < s < 1:
        raise ValueError("s must lie in (0, 1)")
    k = math.ceil(8 / s)
    d = distinct_positions(records.select(*POSITION, "key"))
    sums = d.select("topic", "key").mapInPandas(_summaries(k), _SUMMARY_SCHEMA).cache()
    n_total = sums.agg(F.sum("total")).first()[0] or 0
    cand = sums.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.sum("n").alias("est"))
    slack = 1.0 / (k + 1)
    if n_total == 0:
        return cand.select("topic", "key", F.lit(None).cast("double").alias("est_share")).limit(0)
    share = F.col("est") / F.lit(float(n_total))
    return cand.filter(share >= F.lit(s - slack)).select("topic", "key", (share + F.lit(slack / 2)).alias("est_share"))
