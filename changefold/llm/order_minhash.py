"""Order MinHash: fingerprints of texts that tell how much of the wording is the same and in the same order.

A text is cut into pieces of up to eight characters, and each piece with the next one is a k-mer. Every
occurrence counts by itself: it is hashed with its number among the equal k-mers of the text. In each of 64 slots the two least occurrences by hash are kept, and hashed
together in the order in which they stand in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.sizing import sized_broadcast

#: The upper 6 bits of a hash name one of 64 slots; the lower 24 bits give way to the place in the text.
PLACES = 2**24 - 1
#: Documents with neighbouring ids that one task pairs up.
BUCKET = 512

#: Group 1 holds a piece and the one after it; the match itself moves on by one piece.
_PIECES = r"(?=(\S{1,8}\s*\S{0,8}))\S{1,8}\s*"


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``fingerprint`` (array of 32-bit values) of ``text`` for each row; keys: columns that tell rows apart.

    Equal texts have equal fingerprints. Empty, blank and null texts share one. A text can have 16 million pieces.
    """
    found = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_PIECES), F.lit(1))
    pieces = F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("")))
    # A number holds a hash in its upper 40 bits and a place below them, as arrays of numbers sort fastest.
    packed = lambda value, place: value.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place)
    rows = _with(texts.select(*keys, "text"), keys, "kmers", F.sort_array(F.transform(pieces, lambda x, k: packed(F.xxhash64(x), k.cast("long")))))
    # Equal k-mers now follow each other in the order of the text: a run for each different one.
    other = lambda x, k: (k == 0) | (F.shiftright(F.get("kmers", k - 1), 24) != F.shiftright(x, 24))
    rows = _with(rows, [*keys, "kmers"], "begins", F.array_compact(F.transform("kmers", lambda x, k: F.when(other(x, k), k))))
    ends = lambda k: F.coalesce(F.get("begins", k + 1), F.size("kmers"))
    hashed = lambda x, number: packed(F.xxhash64(F.shiftright(x, 24), number), x.bitwiseAND(F.lit(PLACES)))
    runs = F.transform("begins", lambda begin, k: F.transform(F.slice("kmers", begin + 1, ends(k) - begin), hashed))
    rows = _with(rows, keys, "every", F.sort_array(F.flatten(runs)))
    slot = lambda x: F.shiftright(x, 58)
    rows = _with(rows, keys, "least", F.filter("every", lambda x, k: (k < 2) | (slot(F.get("every", k - 2)) != slot(x))))

    def value(x: Column, k: Column) -> Column:
        second = F.get("least", k + 1)
        second = F.when(slot(second) == slot(x), second)
        one, two = F.shiftright(x, 24), F.shiftright(second, 24)
        swapped = second.bitwiseAND(F.lit(PLACES)) < x.bitwiseAND(F.lit(PLACES))
        return F.when((k == 0) | (slot(F.get("least", k - 1)) != slot(x)), F.when(swapped, F.hash(two, one)).otherwise(F.hash(one, two)))

    return rows.select(*keys, F.sort_array(F.array_distinct(F.array_compact(F.transform("least", value)))).alias("fingerprint"))


def _with(rows: DataFrame, kept: list[str], name: str, value: Column) -> DataFrame:
    """The kept columns and a new one, which is computed once however often it is used."""
    return rows.select(*kept, F.explode(F.array(value)).alias(name))


def likeness(a: str, b: str) -> F.Column:
    """Share of common values in two fingerprints, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def with_next(docs: DataFrame) -> DataFrame:
    """Each document with the text of the next one by descending doc_id; after the last comes the first.

    Columns: ``bucket``, ``seat`` (together they name a row), ``doc_id``, ``text``, ``next_text`` and
    ``guest``: a copy of the first row of the next bucket, which closes each bucket. Null ids come last.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"))
    docs = docs.withColumn("bucket", F.floor(F.col("id") / BUCKET))
    tops = docs.groupBy("bucket").agg(F.max("id").alias("top"))
    # One row for each bucket.
    down = Window.orderBy(F.desc("bucket"))
    tops = tops.select("bucket", F.coalesce(F.lead("top").over(down), F.first("top").over(down)).alias("id"))
    guests = docs.drop("bucket").join(sized_broadcast(tops, tops.count()), "id")
    every = docs.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    order = Window.partitionBy("bucket").orderBy("guest", F.desc("id"), "text")
    return every.select("bucket", F.row_number().over(order).alias("seat"), "doc_id", "text", F.lead("text").over(order).alias("next_text"), "guest")
