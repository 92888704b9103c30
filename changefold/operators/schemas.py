"""Records against the schemas registered for their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.sizing import sized_broadcast
from changefold.records import POSITION, distinct_positions, is_object


def version_changes(versions: DataFrame) -> DataFrame:
    """Each registered schema with what it changed against the topic's next lower version.

    Adds ``names``, ``replaced_at`` (when the first higher version was registered), ``added``, ``removed`` and
    ``retyped``.  Of several schemas of the lower version, the one of greatest id counts.
    """
    by_version = Window.partitionBy("topic").orderBy("version")
    schema = F.struct("schema_id", "fields")
    v = (versions.withColumn("replaced_at", F.min("registered_at").over(by_version.rangeBetween(1, Window.unboundedFollowing)))
         .withColumn("lower", F.max("version").over(by_version.rangeBetween(Window.unboundedPreceding, -1))))
    before = versions.groupBy("topic", F.col("version").alias("lower")).agg(F.max_by(schema, F.col("schema_id")).alias("before"))
    v = v.join(before, ["topic", "lower"], "left")
    names, old = F.col("fields.name"), F.col("before.fields.name")
    both = F.array_intersect(names, old)
    retyped = F.filter(both, lambda n: F.exists("fields", lambda x: (x["name"] == n) & F.exists(
        "before.fields", lambda y: (y["name"] == n) & (y["type"] != x["type"]))))
    listed = lambda c: F.coalesce(F.array_sort(c), F.array().cast("array<string>"))
    return v.select("topic", "schema_id", "version", names.alias("names"), "replaced_at",
                    listed(F.array_except(names, old)).alias("added"), listed(F.array_except(old, names)).alias("removed"),
                    listed(retyped).alias("retyped"))


def schema_version_drift(records: DataFrame, record_schemas: DataFrame, versions: DataFrame) -> DataFrame:
    """Per (topic, schema id) of the records: how many there are, how many were written after a higher
    version had been registered, how many have fields the version does not declare, and what it changed.

    Records without a schema id count under NULL; ids not registered for the topic have no version.
    """
    names = F.when(is_object("value"), F.json_object_keys("value"))
    r = distinct_positions(records.select(*POSITION, "timestamp", names.alias("sent")))
    r = r.join(record_schemas.select(*POSITION, "schema_id"), POSITION, "left")
    known = version_changes(versions)
    declared = sized_broadcast(known.select("topic", "schema_id", "names", "replaced_at"), versions.count())
    outdated = F.coalesce(F.col("timestamp") >= F.col("replaced_at"), F.lit(False))
    undeclared = F.coalesce(F.size(F.array_except("sent", "names")) > 0, F.lit(False))
    counts = (r.join(declared, ["topic", "schema_id"], "left").groupBy("topic", "schema_id")
              .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(outdated).alias("n_outdated"), F.count_if(undeclared).alias("n_undeclared")))
    return (counts.join(known, ["topic", "schema_id"], "left")
            .select("topic", "schema_id", "version", "n_records", "n_outdated", "n_undeclared", "added", "removed", "retyped"))
