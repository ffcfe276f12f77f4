"""The event topic: decoding messages, sorting out bad ones, reading it as a stream.

Decoding follows one rule set everywhere (batch, stream, quarantine):

* ``value`` is UTF-8 JSON; each archive field takes the key of the same name;
* absent keys, JSON null and values of the wrong JSON type (a string for a
  number, ``12.0`` for an int) give NULL in that field only;
* an array or object in a text field becomes its compact JSON text, so
  ``location`` reads like ``[18.0,63.7]``; NaN stays NaN; unknown keys vanish;
* an empty or unparsable value gives a row whose decoded fields are all NULL.

These are the semantics of Spark's own ``from_json`` in PERMISSIVE mode, so
decoding stays a single JVM-side projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, FEED_SCHEMA

CORRUPT = "_corrupt_record"
_CHECKED_SCHEMA = T.StructType(ARCHIVE_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])


def message_text(value: str | Column = "value") -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def decoded_struct(value: str | Column = "value", schema: T.StructType = ARCHIVE_SCHEMA) -> Column:
    """The message parsed into the 22 archive fields, or those of `schema`, as one struct column."""
    return F.from_json(message_text(value), schema)


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decoded events: the `keep` message columns followed by the 22 archive fields."""
    return messages.select(*keep, decoded_struct().alias("_event")).select(
        *keep, *[F.col(f"_event.{c}").alias(c) for c in ARCHIVE_COLUMNS]
    )


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decoded events plus `reason`: NULL for a clean event, else 'unparsable' or 'mistyped'.

    'unparsable' means the value is empty or not a JSON object; 'mistyped'
    means a numeric or boolean field holds another JSON type, or an int field
    a non-integer literal. NaN in a double field is accepted.
    """
    text = message_text()
    parsed = F.from_json(text, _CHECKED_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT})
    df = messages.select(*keep, "value", parsed.alias("_event"))
    bad = F.col("_event").isNull() | F.col(f"_event.{CORRUPT}").isNotNull()
    # Only bad messages pay for the second parse: CASE evaluates lazily.
    not_an_object = F.from_json(text, "map<string,string>").isNull()
    reason = F.when(bad & (F.col("_event").isNull() | not_an_object), F.lit("unparsable")).when(
        bad, F.lit("mistyped")
    )
    return df.select(
        *keep,
        "value",
        *[F.col(f"_event.{c}").alias(c) for c in ARCHIVE_COLUMNS],
        reason.alias("reason"),
    )


def read_feed_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream from files that hold its messages (Parquet, Kafka's columns).

    `path` is a folder of Parquet files, a glob, or one Parquet file.

    The file source keeps its own log of the files it has consumed, so a
    restart with the same checkpoint resumes where it stopped. Capping
    files per trigger caps messages per batch when each file holds at most
    that many messages.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def stream_path(path: str) -> str:
    """A file stream needs a folder or a glob; one file is read through a one-name glob."""
    if path.rstrip("/").endswith(".parquet") and not any(ch in path for ch in "*?[]{}"):
        folder, _, name = path.rstrip("/").rpartition("/")
        return f"{folder}/{{{name}}}"
    return path


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """The topic from Kafka, from the earliest offset, tolerating lost offsets.

    Needs the spark-sql-kafka connector on the classpath. The cap on
    offsets per trigger bounds every micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
