"""Index maintenance jobs: incremental upserts, snapshot bootstrap, CDC sync, exports."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from changefold.functions.order import current_record_aggs, merge_current_buffers, pick_current, with_spans
from changefold.operators.compaction import payload
from changefold.operators.offsets import after_marks
from changefold.plans.specs import SyncSpec, shared_indexes
from changefold.plans.sync import INDEX_GROUP, index_docs, index_state, pick_sides, quarantine
from changefold.records import INVALID, RECORDS_SCHEMA, UPSERT, keyed, with_kind
from changefold.session import stored
from changefold.sinks.files import gathered
from changefold.sources.tables import publish_table

MARK_COLUMNS = ["group_id", "topic", "partition", "next_offset"]
MARK_SCHEMA = "group_id string, topic string, partition int, next_offset long"
#: Parts of a stored index at most; beyond that they hold more keys each.
MOST_PARTS = 10_000


def _part(parts: int) -> Column:
    """The part that a key belongs to."""
    return F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")


class StoredIndex:
    """A search index kept as versioned Parquet state under ``root``.

    The state holds, per (index, key), the mergeable buffers of the current
    main and extension record, so new records can be folded in without
    re-reading the log.  Keys are dealt to parts by hash, about ``part_keys``
    to each.  An update writes the parts that hold a changed key to a folder of
    its own, then one row that names the folder of every part and the group's
    read positions.  Nothing is deleted; what an interrupted update left behind
    is never read.
    """

    def __init__(self, spark: SparkSession, root: str, specs: list[SyncSpec], rules: DataFrame,
                 zone: str = "UTC", part_keys: int = 50_000):
        self.spark, self.root, self.specs, self.rules, self.zone = spark, root.rstrip("/"), specs, rules, zone
        self.part_keys = part_keys

    def _latest(self) -> Row:
        """The newest version: ``version, folder, parts`` (each part's folder, or none) and ``marks``."""
        try:
            versions = self.spark.read.parquet(self.root + "/versions")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            raise RuntimeError(f"no index stored under {self.root}") from None
        return versions.agg(F.max_by(F.struct("*"), F.struct("version", "folder"))).first()[0]

    def _read(self, folders: dict[int, str]) -> DataFrame:
        """The state in some parts, given the folder of each."""
        empty = index_state(self.spark, self.spark.createDataFrame([], RECORDS_SCHEMA), self.specs)
        paths = [f"{self.root}/state/{folder}/part={part}" for part, folder in folders.items() if folder]
        return self.spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def state(self) -> DataFrame:
        return self._read(dict(enumerate(self._latest().parts)))

    def marks(self) -> DataFrame:
        return self.spark.createDataFrame(self._latest().marks, MARK_SCHEMA)

    def _write(self, state: DataFrame, marks: DataFrame, version: int, parts: list[str | None]) -> None:
        """Store the state of some parts; the others stay in the folders that ``parts`` names."""
        folder = f"{version}-{uuid.uuid4().hex}"
        path = f"{self.root}/state/{folder}"
        gathered(state.withColumn("part", _part(len(parts))), "part").write.partitionBy("part").parquet(path)
        written = self.spark.read.schema("part int").parquet(path).distinct().collect()
        parts = [folder if part in {r.part for r in written} else held for part, held in enumerate(parts)]
        # One row, written last: a version has all its parts and marks or none.
        marks.agg(F.collect_list(F.struct(*MARK_COLUMNS)).alias("marks")).select(
            F.lit(version).alias("version"), F.lit(folder).alias("folder"),
            F.array(*(F.lit(x).cast("string") for x in parts)).alias("parts"), "marks",
        ).write.mode("append").parquet(self.root + "/versions")

    def bootstrap(self, records: DataFrame, marks: DataFrame) -> None:
        """Store the index state of ``records`` (already read up to ``marks``)."""
        keys = records.agg(F.approx_count_distinct(F.struct("topic", "key"))).first()[0]
        parts = min(keys // self.part_keys + 1, MOST_PARTS)
        self._write(index_state(self.spark, records, self.specs), marks, 0, [None] * parts)

    def upsert(self, records: DataFrame, group_id: str) -> None:
        """Fold the records after the stored marks into the index; advance the marks.

        Only records at or after each partition's mark are read (all records of
        an unmarked partition), and only parts that hold one of their keys are
        read and rewritten.  The new marks are one past the last offset read,
        per partition.
        """
        last, old_marks = self._latest(), self.marks()
        new = after_marks(records, old_marks, group_id, "earliest")
        delta = stored(index_state(self.spark, new, self.specs), "index-changes")
        touched = {r.part for r in delta.select(_part(len(last.parts)).alias("part")).distinct().collect()}
        old = self._read({part: last.parts[part] for part in touched})
        combined = merge_current_buffers(old, delta, list(INDEX_GROUP), ["m", "e"])
        ends = (new.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
                .withColumn("group_id", F.lit(group_id)))
        marks = (old_marks.join(ends, ["group_id", "topic", "partition"], "full")
                 .select("group_id", "topic", "partition",
                         F.greatest("next_offset", "end").alias("next_offset")))
        self._write(combined, marks, last.version + 1, last.parts)

    def documents(self) -> DataFrame:
        """``index, key, doc`` of the stored index (NULL doc = tombstone)."""
        return index_docs(pick_sides(self.state()), self.rules, self.zone, resolve=shared_indexes(self.specs))


def bootstrap_and_follow(records: DataFrame, snapshot: DataFrame, key_col: str = "part_id",
                         topic: str = "raw.plm.part") -> DataFrame:
    """Current rows of a table: a database snapshot placed before the log, then the log.

    A key's last valid or delete log record wins; keys the log never touched
    (validly) keep their snapshot row.
    """
    snap = publish_table(snapshot, topic, key_col).select("key", F.col("value").alias("snap"))
    log = with_kind(with_spans(keyed(records.filter(F.col("topic") == topic))))
    cur = pick_current(log.groupBy("key").agg(
        *current_record_aggs("cur", payload(), F.col("kind") != INVALID, spans=F.col("spans"))), "cur")
    j = snap.join(cur, "key", "full")
    doc = F.when(F.col("cur").isNull(), F.col("snap")).when(F.col("cur.kind") == UPSERT, F.col("cur.value"))
    return j.select("key", doc.alias("doc")).filter(F.col("doc").isNotNull())


def sync_from_cdc(spark: SparkSession, envelopes: DataFrame, specs: list[SyncSpec], rules: DataFrame,
                  zone: str = "UTC") -> DataFrame:
    """Connector envelopes to index documents: unwrap, then run the specs."""
    from changefold.operators.cdc import cdc_unwrap
    from changefold.plans.sync import sync_tables
    return sync_tables(spark, cdc_unwrap(envelopes), specs, rules, zone)


__all__ = ["StoredIndex", "bootstrap_and_follow", "sync_from_cdc", "quarantine"]
