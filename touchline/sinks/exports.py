"""Exports of events and statistics.

Writers never collect data to the driver: each task writes its own part of
the output. A single output file is offered only for results bounded in
size (a per-team snapshot), never for events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect: header line, quotes doubled inside quoted text, outer spaces kept, NULL as an empty field
# and empty text as an empty quoted one.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Text with line breaks needs a reader that takes a file whole, so files stay small.
CSV_ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV export at `path` (one file per task, each with a header)."""
    df.write.mode("overwrite").option("maxRecordsPerFile", CSV_ROWS_PER_FILE).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back. The reader hands on an empty field as the null mark, which must not be the empty text."""
    return spark.read.schema(schema).options(**CSV_OPTIONS | {"nullValue": "\0", "multiLine": "true"}).csv(path)


def export_json_snapshot(stats: DataFrame, path: str) -> None:
    """Replace the JSON-lines snapshot at `path` with one file.

    Meant for per-team statistics, one row per team; the single writer task
    handles a bounded number of rows.
    """
    stats.coalesce(1).write.mode("overwrite").json(path)


def export_jdbc(df: DataFrame, url: str, table: str, **properties: str) -> None:
    """Append rows to `table` through a JDBC connection; the table is created when absent."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, **properties: str) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


def json_messages(df: DataFrame, key_column: str) -> DataFrame:
    """Each row as (key, value): key = the column as text, value = the row as JSON with explicit nulls."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(key_column).cast("string").alias("key"), value.alias("value"))


def publish_messages(
    messages: DataFrame,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
) -> None:
    """Send (key, value) messages to a Kafka topic, or append them to a text folder as JSON lines.

    Kafka assigns a partition by key, so messages of one key keep the order
    in which each task writes them.
    """
    if bootstrap_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("give a text folder or a Kafka topic")
    messages.select("key", "value").write.mode("append").json(path)


def publish_match_messages(
    messages: DataFrame,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
) -> None:
    """Send (match_id, seq, key, value) messages so that each match's messages keep seq order.

    One task writes all messages of a match, in seq order: Kafka keeps the
    order within a key's partition, and a text folder gets one `key=<match>`
    folder per match whose lines follow seq.
    """
    ordered = messages.repartition("key").sortWithinPartitions("key", "seq")
    if bootstrap_servers:
        (
            ordered.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("give a text folder or a Kafka topic")
    ordered.select("match_id", "seq", "value", "key").write.mode("append").partitionBy("key").json(path)
