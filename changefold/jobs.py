"""Ready-made jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the tables
(``change_log.parquet``, ``sync_specs.parquet``, ...), runs one operator
with its default parameters and returns the result as a DataFrame.  Jobs
whose purpose includes writing (archives, sinks, quarantine tables, search
exports) write under a fresh folder below ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.operators import audit, compaction, history, joins
from changefold.plans import specs as S
from changefold.plans import sync
from changefold.records import read_records, read_table, spread_scan, table_path


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, "change_log"))


def _specs(spark, tables_dir):
    return S.load_specs(read_table(spark, tables_dir, "sync_specs"))


def _rules(spark, tables_dir):
    return S.rules_for_join(read_table(spark, tables_dir, "date_fields"),
                            read_table(spark, tables_dir, "code_lists"))


# ---- compaction and joins -------------------------------------------------

def latest_by_key(spark, tables_dir, keep_deletes: bool = False):
    return compaction.latest_by_key(records(spark, tables_dir), keep_deletes)


def compact_topic(spark, tables_dir):
    from changefold.sinks.files import write_compacted
    return write_compacted(spark, compaction.compact_topic(records(spark, tables_dir)))


def table_as_of_time(spark, tables_dir, t: str = "2026-02-15 00:00:00+00:00"):
    return compaction.table_as_of_time(records(spark, tables_dir), t)


def table_as_of_offset(spark, tables_dir, group_id: str = "index-sync"):
    return compaction.table_as_of_offset(records(spark, tables_dir), read_table(spark, tables_dir, "offset_marks"),
                                         group_id)


def merge_tables(spark, tables_dir, main_table="plm.part", ext_table="plm.part_attr"):
    return joins.merge_tables(records(spark, tables_dir), main_table, ext_table)


def merge_documents(spark, tables_dir, main_table="plm.part", ext_table="plm.part_attr"):
    return joins.merge_documents(records(spark, tables_dir), main_table, ext_table)


def merge_shared_extension(spark, tables_dir, ext_table="plm.bom_line_attr"):
    return joins.merge_shared_extension(spark, records(spark, tables_dir), _specs(spark, tables_dir), ext_table)


def orphan_extension_keys(spark, tables_dir):
    return joins.orphan_extension_keys(spark, records(spark, tables_dir), _specs(spark, tables_dir))


def merge_changelog(spark, tables_dir, main_table="plm.part", ext_table="plm.part_attr"):
    return history.merge_changelog(records(spark, tables_dir), main_table, ext_table)


# ---- sync -----------------------------------------------------------------

def sync_merged_table(spark, tables_dir, main_table: str = "plm.part"):
    """Validate the pair's spec, quarantine its invalid records, write its
    documents as index ``merged.<main_table>`` and return them read back."""
    from pyspark.sql import functions as F
    from changefold.sinks.files import write_index_topics, write_quarantine
    spec = S.find_spec(_specs(spark, tables_dir), main_table, "merge")
    recs = records(spark, tables_dir)
    write_quarantine(spark, sync.quarantine(recs, S.spec_topics([spec])))
    docs = sync.sync_merged_table(spark, recs, spec, _rules(spark, tables_dir))
    out = write_index_topics(spark, docs.withColumn("index", F.lit(spec.index)))
    return out.select("key", "doc")


def sync_single_table(spark, tables_dir, main_table: str = "plm.color"):
    """Convert every record of a table without extension; invalid records are
    quarantined; the records are written to ``merged.<main_table>``."""
    from changefold.session import scratch_dir
    from changefold.sinks.files import write_quarantine
    spec = S.find_spec(_specs(spark, tables_dir), main_table, "single")
    recs = records(spark, tables_dir)
    write_quarantine(spark, sync.quarantine(recs, [spec.main_topic]))
    path = scratch_dir(spark, "single-table")
    sync.sync_single_table(recs, spec, _rules(spark, tables_dir)).write.parquet(f"{path}/index={spec.index}")
    return spark.read.parquet(path).select("partition", "offset", "key", "doc")


def sync_tables(spark, tables_dir):
    """Run every distinct spec; quarantine invalid records; write one output
    per index (tombstones as NULL docs) and return the compacted content."""
    from changefold.sinks.files import write_index_topics, write_quarantine
    recs, specs = records(spark, tables_dir), _specs(spark, tables_dir)
    write_quarantine(spark, sync.quarantine(recs, S.spec_topics(specs)))
    return write_index_topics(spark, sync.sync_tables(spark, recs, specs, _rules(spark, tables_dir)))


def convert_documents(spark, tables_dir):
    return sync.convert_documents(spark, records(spark, tables_dir), _specs(spark, tables_dir),
                                  _rules(spark, tables_dir))


def quarantine_invalid_records(spark, tables_dir):
    from changefold.sinks.files import write_quarantine
    return write_quarantine(spark, sync.quarantine(records(spark, tables_dir)))


# ---- reports --------------------------------------------------------------

def key_change_counts(spark, tables_dir):
    return audit.key_change_counts(records(spark, tables_dir))


def live_key_count(spark, tables_dir):
    return audit.live_key_count(records(spark, tables_dir))


def live_key_count_across_topics(spark, tables_dir, pattern: str = r"raw[.]plm[.].*"):
    return audit.live_key_count_across_topics(records(spark, tables_dir), pattern)


def partition_report(spark, tables_dir):
    return audit.partition_report(records(spark, tables_dir))


def topic_inventory(spark, tables_dir, prefix: str = ""):
    return audit.topic_inventory(records(spark, tables_dir), prefix)


def tombstone_stats(spark, tables_dir):
    return audit.tombstone_stats(records(spark, tables_dir))


def value_size_report(spark, tables_dir):
    return audit.value_size_report(records(spark, tables_dir))


def hot_keys_top_k(spark, tables_dir, k: int = 20):
    return audit.hot_keys_top_k(records(spark, tables_dir), k)


def approx_distinct_keys(spark, tables_dir):
    return audit.approx_distinct_keys(records(spark, tables_dir))


def change_rate_by_hour(spark, tables_dir):
    return audit.change_rate_by_hour(records(spark, tables_dir))


def redelivered_positions(spark, tables_dir):
    return audit.redelivered_positions(records(spark, tables_dir))


def key_partition_violations(spark, tables_dir):
    return audit.key_partition_violations(records(spark, tables_dir))


def consumer_lag(spark, tables_dir):
    return audit.consumer_lag(records(spark, tables_dir), read_table(spark, tables_dir, "offset_marks"))


def noop_update_report(spark, tables_dir):
    return history.noop_update_report(records(spark, tables_dir))


def change_interval_quantiles(spark, tables_dir):
    return history.change_interval_quantiles(records(spark, tables_dir))


def document_versions(spark, tables_dir):
    return history.document_versions(records(spark, tables_dir))


def field_change_audit(spark, tables_dir):
    return history.field_change_audit(records(spark, tables_dir))


def late_record_report(spark, tables_dir, threshold_seconds: float = 60.0):
    return history.late_record_report(records(spark, tables_dir), threshold_seconds)


def offset_gap_report(spark, tables_dir):
    return history.offset_gap_report(records(spark, tables_dir))


def running_table_size(spark, tables_dir):
    return history.running_table_size(records(spark, tables_dir))


# ---- record operators and sources ----------------------------------------

def decode_records(spark, tables_dir):
    from changefold.operators.codec import decode_records as run
    return run(records(spark, tables_dir))


def encode_records(spark, tables_dir, tombstone: str = "null_value"):
    from changefold.operators.codec import decode_records as dec, encode_records as enc
    return enc(dec(records(spark, tables_dir)), tombstone)


def flag_tombstones(spark, tables_dir):
    from changefold.operators.codec import flag_tombstones as run
    return run(records(spark, tables_dir))


def drop_unkeyed(spark, tables_dir, null_text: bool = True):
    from changefold.operators.codec import drop_unkeyed as run
    return run(records(spark, tables_dir), null_text)


def read_changelog(spark, tables_dir, topics=("raw.plm.part", "raw.plm.part_attr")):
    from changefold.sources.changelog import read_changelog as run
    return run(spark, table_path(tables_dir, "change_log"), list(topics))


def read_topic_pattern(spark, tables_dir, pattern: str = r"raw[.]plm[.]bom_line_.*"):
    from changefold.sources.changelog import read_topic_pattern as run
    return run(records(spark, tables_dir), pattern)


def read_from_offsets(spark, tables_dir, group_id: str = "index-sync", reset: str = "earliest"):
    from changefold.sources.changelog import read_from_offsets as run
    return run(records(spark, tables_dir), read_table(spark, tables_dir, "offset_marks"), group_id, reset)


def route_topics(spark, tables_dir):
    from changefold.operators.routing import route_topics as run
    return run(spark, records(spark, tables_dir), _specs(spark, tables_dir))


def spec_validation_report(spark, tables_dir):
    from changefold.operators.routing import spec_validation_report as run
    return run(read_table(spark, tables_dir, "sync_specs"), records(spark, tables_dir))


# ---- profiles -------------------------------------------------------------

def document_field_profile(spark, tables_dir):
    from changefold.operators.profile import document_field_profile as run
    return run(records(spark, tables_dir))


def field_presence_by_day(spark, tables_dir):
    from changefold.operators.profile import field_presence_by_day as run
    return run(records(spark, tables_dir))


def unknown_code_report(spark, tables_dir):
    from changefold.operators.profile import unknown_code_report as run
    return run(spark, records(spark, tables_dir), _specs(spark, tables_dir), read_table(spark, tables_dir, "code_lists"))


def unconvertible_date_report(spark, tables_dir):
    from changefold.operators.profile import unconvertible_date_report as run
    return run(spark, records(spark, tables_dir), _specs(spark, tables_dir),
               read_table(spark, tables_dir, "date_fields"))


def snapshot_reconcile(spark, tables_dir):
    from changefold.operators.profile import snapshot_reconcile as run
    return run(records(spark, tables_dir), read_table(spark, tables_dir, "part_snapshot"))


def changed_keys_since(spark, tables_dir, group_id: str = "index-sync"):
    from changefold.operators.profile import changed_keys_since as run
    return run(records(spark, tables_dir), read_table(spark, tables_dir, "offset_marks"), group_id)


def approx_hot_keys(spark, tables_dir, s: float = 0.01):
    from changefold.operators.sketches import approx_hot_keys as run
    return run(records(spark, tables_dir), s)


# ---- connector envelopes ----------------------------------------------------

def _envelopes(spark, tables_dir):
    return spread_scan(read_table(spark, tables_dir, "cdc_envelopes"))


def cdc_unwrap(spark, tables_dir):
    from changefold.operators import cdc
    from changefold.sinks.files import write_quarantine
    env = _envelopes(spark, tables_dir)
    write_quarantine(spark, cdc.quarantine_envelopes(env))
    out = cdc.cdc_unwrap(env)
    from changefold.session import scratch_dir
    path = scratch_dir(spark, "cdc-records")
    out.write.partitionBy("topic").parquet(path)
    from changefold.records import RECORD_COLUMNS
    return read_records(spark, path).select(*RECORD_COLUMNS)


def cdc_op_counts(spark, tables_dir):
    from changefold.operators.cdc import cdc_op_counts as run
    return run(_envelopes(spark, tables_dir))


def cdc_update_diffs(spark, tables_dir):
    from changefold.operators.cdc import cdc_update_diffs as run
    return run(_envelopes(spark, tables_dir))


def cdc_latest_rows(spark, tables_dir):
    from changefold.operators.cdc import cdc_latest_rows as run
    return run(_envelopes(spark, tables_dir))


def key_rename_chains(spark, tables_dir):
    from changefold.operators.cdc import key_rename_chains as run
    from changefold.session import checkpoint_root
    checkpoint_root(spark)
    return run(_envelopes(spark, tables_dir))


def sync_from_cdc(spark, tables_dir):
    from changefold.operators.cdc import quarantine_envelopes
    from changefold.plans.index import sync_from_cdc as run
    from changefold.sinks.files import write_index_topics, write_quarantine
    env = _envelopes(spark, tables_dir)
    write_quarantine(spark, quarantine_envelopes(env))
    return write_index_topics(spark, run(spark, env, _specs(spark, tables_dir), _rules(spark, tables_dir)))


# ---- index maintenance and sinks ----------------------------------------------

def search_index_export(spark, tables_dir):
    from changefold.sinks.files import write_index_actions, write_quarantine
    recs = records(spark, tables_dir)
    specs = _specs(spark, tables_dir)
    write_quarantine(spark, sync.quarantine(recs, S.spec_topics(specs)))
    return write_index_actions(spark, sync.index_actions(sync.sync_tables(spark, recs, specs, _rules(spark, tables_dir))))


def incremental_index_upsert(spark, tables_dir, group_id: str = "index-sync"):
    """Bootstrap an index from the records the group has read, then bring it up
    to date from the group's marks; returns the stored index afterwards."""
    from pyspark.sql import functions as F
    from changefold.operators.offsets import before_marks
    from changefold.plans.index import StoredIndex
    from changefold.session import scratch_dir
    recs = records(spark, tables_dir)
    marks = read_table(spark, tables_dir, "offset_marks").filter(F.col("group_id") == group_id)
    store = StoredIndex(spark, scratch_dir(spark, "index"), _specs(spark, tables_dir), _rules(spark, tables_dir))
    store.bootstrap(before_marks(recs, marks, group_id), marks)
    store.upsert(recs, group_id)
    return store.documents()


def bootstrap_and_follow(spark, tables_dir):
    from changefold.plans.index import bootstrap_and_follow as run
    return run(records(spark, tables_dir), read_table(spark, tables_dir, "part_snapshot"))


def archive_topics(spark, tables_dir, fmt: str = "json"):
    from changefold.session import scratch_dir
    from changefold.sinks.files import archive_topics as run
    return run(spark, records(spark, tables_dir), scratch_dir(spark, "archive"), fmt)


def write_changelog(spark, tables_dir, partitions: int = 4):
    from pyspark.sql import functions as F
    from changefold.session import scratch_dir
    from changefold.sinks.files import write_changelog as run
    synced = sync.sync_tables(spark, records(spark, tables_dir), _specs(spark, tables_dir), _rules(spark, tables_dir))
    recs = synced.select(F.col("index").alias("topic"), "key", F.col("doc").alias("value"))
    return run(spark, recs, scratch_dir(spark, "changelog-sink"), partitions) \
        .select("topic", "partition", "offset", "key", "value")


def publish_table(spark, tables_dir, topic: str = "raw.plm.part_snapshot", key_col: str = "part_id"):
    from changefold.session import scratch_dir
    from changefold.sinks.files import write_changelog as sink
    from changefold.sources.tables import publish_table as run
    recs = run(read_table(spark, tables_dir, "part_snapshot"), topic, key_col)
    return sink(spark, recs, scratch_dir(spark, "published")).select("topic", "key", "value")


def jdbc_export(spark, tables_dir, main_table: str = "plm.part", url: str | None = None,
                table: str = "merged_part"):
    """Write the current merged documents of a pair to a database table and read them back.

    Without ``url`` an in-memory embedded database of this process is used.
    """
    import uuid
    from changefold.sinks.jdbc import jdbc_export as run, read_jdbc
    url = url or f"jdbc:derby:memory:changefold_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    run(sync_merged_table(spark, tables_dir, main_table), url, table, props)
    return read_jdbc(spark, url, table, props).select("key", "doc")


# ---- streaming ------------------------------------------------------------------

def _stream_dirs(spark, name):
    from changefold.session import scratch_dir
    base = scratch_dir(spark, name)
    return base + "/out", base + "/checkpoint", base + "/quarantine"


def _drain(start, restarts: int = 1):
    """Run a stream until its input is drained, then restart it from its
    checkpoint (which must find nothing new)."""
    from changefold.streaming.runner import run_available
    for _ in range(1 + restarts):
        qs = start()
        for q in (qs if isinstance(qs, list) else [qs]):
            run_available(q)


def _record_stream(spark, tables_dir):
    from changefold.streaming.runner import read_record_stream
    return read_record_stream(spark, table_path(tables_dir, "change_log"))


def stream_change_count(spark, tables_dir):
    from changefold.streaming import jobs as J
    out, ckpt, _ = _stream_dirs(spark, "stream-change-count")
    _drain(lambda: J.start_change_count(_record_stream(spark, tables_dir), out, ckpt))
    return J.change_count_result(spark, out)


def stream_latest_by_key(spark, tables_dir):
    from changefold.streaming import jobs as J
    out, ckpt, _ = _stream_dirs(spark, "stream-latest")
    _drain(lambda: J.start_latest_by_key(_record_stream(spark, tables_dir), out, ckpt))
    return J.latest_by_key_result(spark, out)


def stream_merge_tables(spark, tables_dir, main_table="plm.part", ext_table="plm.part_attr"):
    from changefold.streaming import jobs as J
    out, ckpt, _ = _stream_dirs(spark, "stream-merge")
    _drain(lambda: J.start_merge_tables(_record_stream(spark, tables_dir), out, ckpt, main_table, ext_table))
    return J.merge_tables_result(spark, out)


def stream_merge_changelog(spark, tables_dir, main_table="plm.part", ext_table="plm.part_attr"):
    from changefold.streaming import join_history as J
    out, ckpt, _ = _stream_dirs(spark, "stream-join-history")
    _drain(lambda: J.start_merge_changelog(_record_stream(spark, tables_dir), out, ckpt, main_table, ext_table))
    return J.merge_changelog_result(spark, out)


def stream_sync_tables(spark, tables_dir):
    from changefold.streaming import jobs as J
    out, ckpt, quarantine = _stream_dirs(spark, "stream-sync")
    specs, rules = _specs(spark, tables_dir), _rules(spark, tables_dir)
    _drain(lambda: J.start_sync_tables(spark, _record_stream(spark, tables_dir), specs, rules, out, quarantine, ckpt))
    return J.sync_tables_result(spark, out)


def stream_table_size(spark, tables_dir):
    from changefold.streaming import jobs as J
    out, ckpt, _ = _stream_dirs(spark, "stream-size")
    _drain(lambda: J.start_table_size(_record_stream(spark, tables_dir), out, ckpt))
    return J.table_size_final(spark, out)


def stream_change_rate(spark, tables_dir):
    from changefold.streaming import jobs as J
    out, ckpt, _ = _stream_dirs(spark, "stream-rate")
    _drain(lambda: J.start_change_rate(_record_stream(spark, tables_dir), out, ckpt))
    return J.change_rate_result(spark, out)


def stream_archive_topics(spark, tables_dir):
    from changefold.streaming import jobs as J
    out, ckpt, _ = _stream_dirs(spark, "stream-archive")
    _drain(lambda: J.start_archive(_record_stream(spark, tables_dir), out, ckpt))
    return J.archive_result(spark, out)


def stream_cdc_unwrap(spark, tables_dir):
    from changefold.records import RECORD_COLUMNS, RECORDS_SCHEMA
    from changefold.streaming import jobs as J
    from changefold.streaming.runner import stream_path
    out, ckpt, quarantine = _stream_dirs(spark, "stream-cdc")
    schema = read_table(spark, tables_dir, "cdc_envelopes").schema

    def start():
        env = spark.readStream.schema(schema).parquet(stream_path(table_path(tables_dir, "cdc_envelopes")))
        return J.start_cdc_unwrap(env, out, quarantine, ckpt)
    _drain(start)
    return spark.read.schema(RECORDS_SCHEMA).parquet(out).select(*RECORD_COLUMNS)


def format_epoch_dates(spark, tables_dir, zone: str = "UTC"):
    from changefold.operators.conversion import format_epoch_dates_by_topic
    return format_epoch_dates_by_topic(records(spark, tables_dir), read_table(spark, tables_dir, "date_fields"), zone)


def translate_codes(spark, tables_dir):
    from changefold.operators.conversion import translate_codes_by_topic
    return translate_codes_by_topic(records(spark, tables_dir), read_table(spark, tables_dir, "code_lists"))


def key_lifecycle_report(spark, tables_dir):
    return history.key_lifecycle_report(records(spark, tables_dir))


# ---- message broker ---------------------------------------------------------------

def broker_start_positions(spark, tables_dir):
    from changefold.sinks.broker import start_positions
    return start_positions(records(spark, tables_dir), read_table(spark, tables_dir, "offset_marks"))


def broker_publish_indexes(spark, tables_dir, servers: str | None = None):
    """The messages of all indexes; they are sent when the broker's address is given."""
    from changefold.sinks.broker import messages, publish
    out = messages(sync_tables(spark, tables_dir))
    if servers:
        publish(out, servers)
    return out


def repartition_topic(spark, tables_dir, topic: str = "raw.plm.drawing", partitions: int = 6):
    """Write the rewritten topic to a new folder by partition and return it read back."""
    from changefold.operators.repartition import repartition_topic as run
    from changefold.session import scratch_dir
    from changefold.sinks.files import gathered
    path = scratch_dir(spark, "repartitioned")
    out = run(records(spark, tables_dir), topic, partitions)
    gathered(out, "partition").write.partitionBy("partition").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


# ---- typed tables, references and schemas ---------------------------------------------

def load_typed_table(spark, tables_dir, path: str | None = None):
    """Load the merged part documents into a typed table below ``path``, replacing what it held."""
    from changefold.operators.typed import PART_COLUMNS, typed_rows
    from changefold.session import scratch_dir
    from changefold.sinks.files import replace_table
    rows = typed_rows(sync_merged_table(spark, tables_dir), PART_COLUMNS)
    return replace_table(rows, path or scratch_dir(spark, "typed-parts"))


def bom_line_search_documents(spark, tables_dir):
    """Documents of bill-of-material lines that show their parent and child part, one output per index."""
    from pyspark.sql import functions as F
    from changefold.plans.enrich import with_references
    from changefold.sinks.files import write_index_topics
    synced = sync_tables(spark, tables_dir)
    lines = synced.filter(F.col("index").isin(*[f"merged.plm.bom_line_{x}" for x in "abcd"]))
    parts = synced.filter(F.col("index") == "merged.plm.part")
    return write_index_topics(spark, with_references(
        lines, parts, {"parent_part": "parent_id", "child_part": "child_id"}, ("part_no", "name", "status")))


def schema_version_drift(spark, tables_dir):
    from changefold.operators.schemas import schema_version_drift as run
    return run(records(spark, tables_dir), read_table(spark, tables_dir, "record_schemas"),
               read_table(spark, tables_dir, "schema_versions"))


# ---- bills of material --------------------------------------------------------------

def bom_change_impact(spark, tables_dir, group_id: str = "index-sync"):
    from changefold.operators.bom import bom_change_impact as run
    return run(records(spark, tables_dir), read_table(spark, tables_dir, "offset_marks"), group_id)


def bom_loop_report(spark, tables_dir):
    from changefold.operators.bom import bom_loop_report as run
    return run(records(spark, tables_dir))


def bom_weight_rollup(spark, tables_dir):
    from changefold.operators.bom import bom_weight_rollup as run
    return run(records(spark, tables_dir))


def graph_bulk_load(spark, tables_dir):
    """Write node files, edge files and the lines set aside to folders of their own; returns nodes and edges."""
    from pyspark.sql import functions as F
    from changefold.operators.bom import part_graph
    from changefold.session import scratch_dir, stored
    path = scratch_dir(spark, "graph")
    nodes, edges = part_graph(records(spark, tables_dir))
    edges = stored(edges, "graph-edges")
    whole = F.size("missing") == 0
    nodes.write.parquet(path + "/nodes")
    edges.filter(whole).drop("missing").write.parquet(path + "/edges")
    edges.filter(~whole).write.parquet(path + "/aside")
    no_end = [F.lit(None).cast("string").alias(x) for x in ("from_id", "to_id")]
    return (spark.read.parquet(path + "/nodes").select(F.lit("node").alias("kind"), "id", *no_end, "props")
            .unionByName(spark.read.parquet(path + "/edges").withColumn("kind", F.lit("edge"))))


# ---- moving a log, and taking changes back --------------------------------------------

def undo_changes_since(spark, tables_dir, t: str = "2026-03-15 00:00:00+00:00"):
    """Write the records that undo all changes since ``t``, by topic, to be appended to the log."""
    from pyspark.sql import functions as F
    from changefold.operators.recovery import undo_changes
    from changefold.session import scratch_dir
    from changefold.sinks.files import gathered
    path = scratch_dir(spark, "undo")
    undo = undo_changes(records(spark, tables_dir), t).select("topic", "partition", "key", F.col("doc").alias("value"))
    gathered(undo, "topic").write.partitionBy("topic").parquet(path)
    written = spark.read.schema("partition int, key string, value string, topic string").parquet(path)
    op = F.when(F.col("value").isNull(), F.lit("delete")).otherwise(F.lit("upsert"))
    return written.select("topic", "key", op.alias("op"), F.col("value").alias("doc"))


def migrate_log(spark, tables_dir):
    """Write the log with new offsets, and the consumer groups' positions in it, which are returned."""
    from changefold.operators.recovery import renumbered, translated_marks
    from changefold.session import scratch_dir, stored
    from changefold.sinks.files import gathered
    log = records(spark, tables_dir)
    gathered(renumbered(log), "topic", "partition").write.partitionBy("topic", "partition").parquet(scratch_dir(spark, "migrated-log"))
    return stored(translated_marks(log, read_table(spark, tables_dir, "offset_marks")), "migrated-marks")
