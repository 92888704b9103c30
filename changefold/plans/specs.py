"""Sync specs and conversion rules.

A spec names a main table, an optional extension table that shares its key,
and the metadata table whose conversion rules apply.  Input topics are a
prefix plus the table name, the output index is another prefix plus the main
table name.  Specs are configuration: a handful of rows, validated on the
driver before any job is planned.  Conversion rules (date fields and code
lists) stay DataFrames and reach the executors by a size-checked broadcast.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions.sizing import BROADCAST_ROWS, sized_broadcast

RAW_PREFIX = "raw."
INDEX_PREFIX = "merged."

#: Codes that one map of a code list holds on average.
CODES_PER_MAP = 8

_NAME = re.compile(r"^[A-Za-z0-9_.\-]+$")


@dataclass(frozen=True)
class SyncSpec:
    main_table: str
    ext_table: str | None
    metadata_table: str
    copies: int = 1
    raw_prefix: str = RAW_PREFIX
    index_prefix: str = INDEX_PREFIX

    @property
    def mode(self) -> str:
        return "merge" if self.ext_table else "single"

    @property
    def main_topic(self) -> str:
        return self.raw_prefix + self.main_table

    @property
    def ext_topic(self) -> str | None:
        return self.raw_prefix + self.ext_table if self.ext_table else None

    @property
    def index(self) -> str:
        return self.index_prefix + self.main_table

    @property
    def spec_id(self) -> str:
        """Identity of a distinct spec (two specs may feed the same index)."""
        return f"{self.main_table}|{self.ext_table or ''}|{self.metadata_table}"

    def validate(self) -> None:
        for name in (self.main_table, self.ext_table, self.metadata_table):
            if name is not None and not _NAME.match(name):
                raise ValueError(f"invalid table name {name!r} in sync spec")


def spec_names(spec: str = "spec") -> Column:
    """Main, extension (empty if none) and metadata table of a ``spec_id`` column, as an array that compares by name."""
    return F.split(spec, "[|]")


def normalized_specs(sync_specs: DataFrame) -> DataFrame:
    """Distinct specs with resolved names: ext NULL when empty, metadata defaulted."""
    return (sync_specs
            .select("main_table", F.col("ext_table").alias("ext_raw"),
                    F.coalesce("metadata_table", "main_table").alias("metadata"))
            .groupBy("main_table", "ext_raw", "metadata").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("ext_table", F.when(F.col("ext_raw") == "", F.lit(None)).otherwise(F.col("ext_raw")))
            .withColumn("mode", F.when(F.col("ext_table").isNull(), F.lit("single")).otherwise(F.lit("merge"))))


def load_specs(sync_specs: DataFrame, raw_prefix: str = RAW_PREFIX,
               index_prefix: str = INDEX_PREFIX) -> list[SyncSpec]:
    """Read and validate the (small) spec table on the driver; repeats run once.

    Specs are configuration (one row per configured table), read in one small
    collect and normalised here.
    """
    counts: dict[tuple[str, str | None, str], int] = {}
    for r in sync_specs.select("main_table", "ext_table", "metadata_table").collect():
        key = (r.main_table, r.ext_table or None, r.metadata_table or r.main_table)
        counts[key] = counts.get(key, 0) + 1
    specs = [SyncSpec(m, e, meta, n, raw_prefix, index_prefix)
             for (m, e, meta), n in sorted(counts.items(), key=lambda kv: (kv[0][0], kv[0][1] or "", kv[0][2]))]
    for s in specs:
        s.validate()
    return specs


def find_spec(specs: list[SyncSpec], main_table: str, mode: str | None = None) -> SyncSpec:
    found = [s for s in specs if s.main_table == main_table and (mode is None or s.mode == mode)]
    if not found:
        raise ValueError(f"no {mode or ''} sync spec for main table {main_table!r}")
    return found[0]


def routes_frame(spark: SparkSession, specs: list[SyncSpec]) -> DataFrame:
    """(topic, spec, index, main_table, side, metadata, mode): every output a topic feeds."""
    rows = []
    for s in specs:
        rows.append((s.main_topic, s.spec_id, s.index, s.main_table, "main", s.metadata_table, s.mode))
        if s.ext_topic:
            rows.append((s.ext_topic, s.spec_id, s.index, s.main_table, "ext", s.metadata_table, s.mode))
    schema = ("topic string, spec string, index string, main_table string, side string, metadata string, "
              "mode string")
    return spark.createDataFrame(sorted(set(rows)), schema)


def metadata_routes(spark: SparkSession, specs: list[SyncSpec]) -> DataFrame:
    """Distinct (topic, metadata) pairs: which rule sets apply to a topic."""
    rows = sorted({(t, s.metadata_table) for s in specs for t in (s.main_topic, s.ext_topic) if t})
    return spark.createDataFrame(rows, "topic string, metadata string")


def shared_indexes(specs: list[SyncSpec]) -> bool:
    """True when two distinct specs write to the same index."""
    return len({s.index for s in specs}) < len(specs)


def spec_topics(specs: list[SyncSpec]) -> list[str]:
    topics = {s.main_topic for s in specs} | {s.ext_topic for s in specs if s.ext_topic}
    return sorted(topics)


def conversion_rules(date_fields: DataFrame, code_lists: DataFrame) -> DataFrame:
    """One row per metadata table: ``dates`` array<field> and ``codes``
    map<field, array<map<code, label>>> holding only usable (non-NULL, non-empty) labels,
    dealt to the maps by the hash of their code."""
    dates = (date_fields.filter(F.col("field").isNotNull())
             .groupBy(F.col("metadata_table").alias("metadata"))
             .agg(F.array_sort(F.array_distinct(F.collect_list("field"))).alias("dates")))
    usable = (code_lists
              .filter(F.col("label").isNotNull() & (F.col("label") != ""))
              .dropDuplicates(["metadata_table", "field", "code"]))
    sizes = usable.groupBy("metadata_table", "field").agg(F.ceil(F.count(F.lit(1)) / CODES_PER_MAP).alias("maps"))
    maps = (usable.join(sizes, ["metadata_table", "field"])
            .groupBy("metadata_table", "field", F.pmod(F.xxhash64("code"), "maps").alias("place"))
            .agg(F.map_from_entries(F.collect_list(F.struct("code", "label"))).alias("labels")))
    every = sizes.select("metadata_table", "field", F.explode(F.sequence(F.lit(0).cast("long"), F.col("maps") - 1)).alias("place"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "labels")), lambda a, b: (a["place"] - b["place"]).cast("int"))
    per_field = (every.join(maps, ["metadata_table", "field", "place"], "left").groupBy("metadata_table", "field")
                 .agg(F.transform(in_order, lambda x: x["labels"]).alias("labels")))
    codes = (per_field.groupBy(F.col("metadata_table").alias("metadata"))
             .agg(F.map_from_entries(F.collect_list(F.struct("field", "labels"))).alias("codes")))
    return dates.join(codes, "metadata", "full")


def rules_for_join(date_fields: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Conversion rules, broadcast when their tables hold few enough rows."""
    return sized_broadcast(conversion_rules(date_fields, code_lists), date_fields.count() + code_lists.count())
