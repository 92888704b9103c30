"""Secrets in texts, told from examples by who else has them.

Candidates are found with regular expressions. The same secret under one owner only looks live; one that
many owners have copied is an example. Three kinds of candidates are always reported; other long tokens
of mixed characters are reported where they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in the order in which spans at one place are listed: pattern, and the group that is the secret.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
    "mixed": (r"[A-Za-z0-9+/_-]{20,}", 0),
}
BASE_KINDS = ("assign", "access", "hex")
#: An assigned value of fewer characters is no secret.
LEAST_VALUE = 6
#: A secret that so many owners have, or so many repositories, is an example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 50


def _candidates(text: Column, kind: str) -> Column:
    """Matches in order, each with the characters between it and the one before."""
    pattern, group = KINDS[kind]
    expression = F.lit(pattern)
    zipped = F.arrays_zip(F.regexp_extract_all(text, expression, F.lit(0)).alias("match"), F.regexp_extract_all(text, expression, F.lit(group)).alias("secret"),
                          F.split(text, pattern, -1).alias("gap"))
    found = F.transform(zipped, lambda x, k: F.struct(
        F.lit(kind).alias("kind"), k.alias("number"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"), x["secret"].alias("secret")))
    return F.when(text.rlike(pattern), F.filter(found, lambda x: x["secret"].isNotNull()))


def _spans(rows: DataFrame) -> DataFrame:
    """One row for each candidate that counts, with its place in code points."""
    texts = rows.select("row", "owner", "repository", F.coalesce("text", F.lit("")).alias("text"))
    nothing = F.array().cast("array<struct<kind:string,number:int,gap:int,size:int,secret:string>>")
    every = F.concat(*[F.coalesce(_candidates(F.col("text"), kind), nothing) for kind in KINDS])
    found = texts.select("row", "owner", "repository", F.inline(every))
    before = Window.partitionBy("row", "owner", "repository", "kind").orderBy("number")
    found = found.dropDuplicates(["row", "owner", "repository", "kind", "number"]).withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
    mixed = F.col("secret").rlike("[0-9]") & F.col("secret").rlike("[A-Z]") & F.col("secret").rlike("[a-z]")
    counts = F.when(F.col("kind") == "assign", F.length("secret") >= LEAST_VALUE).when(F.col("kind") == "mixed", mixed).otherwise(True)
    return found.filter(counts).select("row", "owner", "repository", "kind", (F.col("end") - F.col("size")).alias("start"), "end", F.sha2("secret", 256).alias("secret"))


def _ownership(spans: DataFrame) -> DataFrame:
    """Whether each secret looks live: rows are folded by owner and repository before they are counted."""
    owners = spans.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("n")).groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    totals = owners.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    return totals.select("secret", ((F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES)).alias("live"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """For each row ``doc_id`` and ``secrets``: kind, start, end and whether it looks live, by place.

    Places are code points, the end exclusive. Null texts have no secrets; a null owner or repository
    counts as one of its own. Rows that are equal in all of these have equal results.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    spans = _spans(rows)
    order = F.create_map(*[F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)])
    reported = spans.join(_ownership(spans), "secret").filter(F.col("kind").isin(*BASE_KINDS) | F.col("live"))
    secrets = reported.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", order[F.col("kind")].alias("order"), "kind", "end", "live"))).alias("secrets"))
    return rows.select("doc_id", "row").join(secrets, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType)).alias("secrets"))
