"""Search documents that also show the documents they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.records import evaluated_once


def with_references(docs: DataFrame, targets: DataFrame, references: dict[str, str], shown: tuple[str, ...]) -> DataFrame:
    """``index, key, doc`` documents with one more field for each reference.

    references: new field -> field that holds the integer key of a row of
    ``targets`` (``key, doc``, each key once).  The new field is an object of the
    target's ``shown`` fields as they stand there, or JSON null if the key is no
    integer or has no document.  Tombstones stay; no document is lost or repeated.
    """
    some: Column = F.map_filter(D.as_map(F.col("doc")), lambda k, v: k.isin(*shown))
    found = targets.filter(F.col("doc").isNotNull()).select(F.col("key").alias("target"), F.to_variant_object(some).alias("shown"))
    rows = evaluated_once(docs, "fields", D.as_map(F.col("doc")))
    for name, source in references.items():
        rows = (rows.withColumn("target", D.integer(F.col("fields"), source).cast("string")).join(found, "target", "left")
                .withColumn(f"_{name}", F.coalesce("shown", F.parse_json(F.lit("null")))).drop("target", "shown"))
    own = F.map_filter("fields", lambda k, v: ~k.isin(*references))
    new = F.create_map(*[x for name in references for x in (F.lit(name), F.col(f"_{name}"))])
    return rows.select("index", "key", F.when(F.col("fields").isNotNull(), D.to_text(F.map_concat(own, new))).alias("doc"))
