"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.tables import stored


def _stars(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node, then the smaller ones, on its least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    # Now a > b in every row: each node has smaller neighbours only.
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node with a link to another.

    links: columns ``a`` and ``b``. Each round is stored, so nothing is computed twice; the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.filter("a != b").select("a", "b"), "links")
    state = None
    while True:
        links = stored(_stars(links), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
