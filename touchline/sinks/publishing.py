"""Publishing provider events once: only what the topic lacks or holds in an older form.

An event is known by its match and id, and its content by a digest of the 22
archived fields. What was sent is written to a log together with its digest, so
a second run finds nothing to do and a corrected event is sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import nan_to_null
from touchline.schema import ARCHIVE_SCHEMA
from touchline.sinks.exports import publish_messages
from touchline.sources.feed import decode_events
from touchline.sources.provider import encode_events, normalize_events
from touchline.streaming.tables import read_batches

LOG_SCHEMA = "match_id bigint, id string, index int, reason string, digest string, key string, value string, sent_at timestamp_ntz"


def content_digest() -> Column:
    """Digest of a decoded event's fields; NaN counts as null."""
    fields = [nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in ARCHIVE_SCHEMA]
    return F.md5(F.to_json(F.struct(*fields)).cast("binary"))


def changed_events(provider_events: DataFrame, messages: DataFrame, sent: DataFrame | None = None) -> DataFrame:
    """Events to send, as match_id, id, index, reason ('new' or 'changed'), digest, key and value.

    `messages` is the topic in Kafka's columns; its last message of an event is
    what it holds. `sent` adds the log of earlier runs. Both sides are decoded by
    the same rules, so a difference in notation alone is none. Events without
    match or id are left out, as nothing could tell whether they were sent.
    """
    encoded = encode_events(normalize_events(provider_events), keep=())
    events = decode_events(encoded, keep=("key", "value")).where("match_id IS NOT NULL AND id IS NOT NULL")
    events = events.select("match_id", "id", "index", "key", "value", content_digest().alias("digest"))
    held = decode_events(messages.withColumnRenamed("timestamp", "sent_at"), keep=("sent_at", "partition", "offset"))
    held = held.select("match_id", "id", "sent_at", "partition", "offset", content_digest().alias("digest"))
    if sent is not None:
        held = held.unionByName(sent.select("match_id", "id", "sent_at", "digest"), allowMissingColumns=True)
    order = F.struct("sent_at", "partition", "offset")
    last = held.where("match_id IS NOT NULL AND id IS NOT NULL").groupBy("match_id", "id").agg(F.max_by("digest", order).alias("held"))
    reason = F.when(F.col("held").isNull(), "new").otherwise("changed").alias("reason")
    due = events.join(last, ["match_id", "id"], "left").where(~F.col("held").eqNullSafe(F.col("digest")))
    return due.select("match_id", "id", "index", reason, "digest", "key", "value")


def publish_changes(
    provider_events: DataFrame, messages: DataFrame, log: str, bootstrap_servers: str | None = None, topic: str | None = None
) -> DataFrame:
    """Send what the topic lacks, in index order within each match, and log it; returns the rows of this run.

    Without a Kafka topic the log is the topic: its value column holds the
    messages. Spark commits a run's log as a whole, so a run that fails leaves no
    trace. With Kafka, a run that fails after sending finds its messages in the
    topic when `messages` is read again.
    """
    spark = provider_events.sparkSession
    due = changed_events(provider_events, messages, read_batches(spark, log, LOG_SCHEMA))
    due = due.withColumn("sent_at", F.expr("CAST(current_timestamp() AS TIMESTAMP_NTZ)")).checkpoint()
    ordered = due.repartition("match_id").sortWithinPartitions("match_id", "index", "id")
    if bootstrap_servers:
        publish_messages(ordered, bootstrap_servers=bootstrap_servers, topic=topic)
    ordered.write.mode("append").parquet(log)
    return due
