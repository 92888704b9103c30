"""Sending records to a message broker, and resuming reads from it (Kafka's Spark options).

Spark needs its Kafka connector on the classpath to run the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Start of a partition that a consumer group has not committed: its earliest record.
EARLIEST = -2


def messages(synced: DataFrame) -> DataFrame:
    """``topic, key, value`` of index documents; a tombstone has a NULL value."""
    return synced.select(F.col("index").alias("topic"), "key", F.col("doc").alias("value"))


def publish(rows: DataFrame, servers: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Send ``topic, key, value`` rows, of a table at once or of a stream as they arrive.

    A stream needs a ``checkpoint`` folder and returns its running query. Delivery may repeat messages
    after a failure; compacted topics end up the same.
    """
    options = {"kafka.bootstrap.servers": servers}
    if not rows.isStreaming:
        rows.write.format("kafka").options(**options).save()
        return None
    if checkpoint is None:
        raise ValueError("a stream needs a checkpoint folder")
    return rows.writeStream.format("kafka").options(**options, checkpointLocation=checkpoint).start()


def start_positions(records: DataFrame, marks: DataFrame) -> DataFrame:
    """``group_id, positions``: where each consumer group resumes, as JSON for the ``startingOffsets`` of a read.

    A read must be given every partition of its topics, so partitions without a mark start at their
    earliest record. Marks of partitions that hold no records are left out.
    """
    held = records.select("topic", "partition").distinct()
    # One row: a topic has few partitions, however many records it holds.
    held = held.groupBy().agg(F.collect_list(F.struct("topic", "partition")).alias("held"))
    every = marks.select("group_id").distinct().join(F.broadcast(held)).select("group_id", F.inline("held"))
    own = marks.groupBy("group_id", "topic", "partition").agg(F.max("next_offset").alias("next_offset"))
    starts = every.join(own, ["group_id", "topic", "partition"], "left").select(
        "group_id", "topic", F.struct(F.col("partition").cast("string"), F.coalesce("next_offset", F.lit(EARLIEST).cast("long"))).alias("start"))
    topics = starts.groupBy("group_id", "topic").agg(F.map_from_entries(F.collect_list("start")).alias("starts"))
    found = topics.groupBy("group_id").agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("topic", "starts")))).alias("positions"))
    return (marks.select("group_id").distinct().join(found, "group_id", "left")
            .select("group_id", F.coalesce("positions", F.lit("{}")).alias("positions")))
