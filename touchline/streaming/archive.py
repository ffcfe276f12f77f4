"""The live job: decode the topic, archive every message, report and score per micro-batch.

Each micro-batch is written as its own (match_id, ingest_id) partitions with
dynamic partition overwrite. ingest_id is a tag stored with the checkpoint
plus the batch id, so a batch that is re-run after a failure replaces
exactly its own partial output, and a new checkpoint never overwrites
batches archived under an old one. Progress is committed in the checkpoint
after the batch function returns, so a restart resumes where it stopped.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchline.ml import team_model
from touchline.ml.store import ModelCache
from touchline.operators.stats import event_feed, match_team_stats, team_stats
from touchline.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from touchline.sources.feed import classify_messages, decode_events
from touchline.sources.tables import read_history
from touchline.streaming.totals import add_batch

log = logging.getLogger(__name__)

POSITION_COLUMNS = ["partition", "offset"]
ARCHIVE_STREAM_COLUMNS = POSITION_COLUMNS + ARCHIVE_COLUMNS
ARCHIVE_STREAM_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())] + ARCHIVE_SCHEMA.fields
)

BatchSink = Callable[[DataFrame, int], None]


def ingest_tag(spark: SparkSession, checkpoint: str) -> str:
    """A random tag kept beside the checkpoint; a new checkpoint gets a new tag."""
    path = f"{checkpoint.rstrip('/')}/_ingest_tag"
    try:
        rows = spark.read.text(path).collect()
        if rows:
            return rows[0].value
    except AnalysisException:
        pass
    tag = uuid.uuid4().hex[:12]
    spark.createDataFrame([(tag,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).collect()[0].value


def with_positions(events: DataFrame) -> DataFrame:
    """Archive rows with partition and offset, which are null if the rows did not come from the topic."""
    missing = [F.lit(None).cast(ARCHIVE_STREAM_SCHEMA[c].dataType).alias(c) for c in POSITION_COLUMNS if c not in events.columns]
    return events.select("*", *missing).select(*ARCHIVE_STREAM_COLUMNS)


def archive_batch(
    batch: DataFrame, epoch_id: int, archive_path: str, tag: str, cluster_by_match: bool = True
) -> None:
    """Write one decoded batch as its own partitions, replacing any earlier attempt of it.

    With `cluster_by_match` the batch is shuffled by match first, so it adds
    about one file per match instead of one per (source partition, match);
    that shuffle costs about 0.3 s on a small local batch.

    A batch that has just the archive's columns is written as it is, since
    selecting them by name costs about 0.08 s, a quarter of a small batch's time.
    """
    rows = batch if batch.columns == ARCHIVE_STREAM_COLUMNS else batch.select(*ARCHIVE_STREAM_COLUMNS)
    if cluster_by_match:
        rows = rows.hint("rebalance", "match_id")  # also splits a very large match
    (
        rows.withColumn("ingest_id", F.lit(f"{tag}-{epoch_id:012d}"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")  # the mark would go with the staging folder
        .partitionBy("match_id", "ingest_id")
        .parquet(archive_path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive written by the live job: partition, offset and the 22 event fields."""
    try:
        df = spark.read.schema(ARCHIVE_STREAM_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], ARCHIVE_STREAM_SCHEMA)
    return df.select(*ARCHIVE_STREAM_COLUMNS)


def seed_archive(history: DataFrame, archive_path: str) -> None:
    """Adopt archive rows that did not come from the topic (no partition and offset) into the live layout.

    Partitioned by match like every live batch, so the live job reads any
    match's history by path.
    """
    archive_batch(with_positions(history), 0, archive_path, "seed")


def matches_of(spark: SparkSession, archive_path: str, batch: DataFrame, base_history: str | None = None) -> DataFrame:
    """Archive rows of the matches in `batch`, reading only their partitions.

    `batch` must already be archived (the live job archives it first), so
    every one of its matches has a folder. The batch's match folders are read by path, so neither listing nor
    scanning grows with the rest of the archive, however many matches the batch
    has. `base_history` is an optional
    read-only archive the live job appends beside (rows archived before it
    started); its rows count too, through a filter pushed into its scan.
    """
    ids = [r.match_id for r in batch.where(F.col("match_id").isNotNull()).select("match_id").distinct().collect()]
    root = archive_path.rstrip("/")
    if ids:
        paths = [f"{root}/match_id={i}" for i in ids]
        archive = spark.read.schema(ARCHIVE_STREAM_SCHEMA).option("basePath", root).parquet(*paths)
        archive = archive.select(*ARCHIVE_STREAM_COLUMNS)
    else:
        archive = spark.createDataFrame([], ARCHIVE_STREAM_SCHEMA)
    if base_history:
        base = read_history(spark, base_history).where(F.col("match_id").isin(ids))
        archive = archive.unionByName(with_positions(base))
    return archive


@dataclass
class LiveJob:
    """What the live job does with every micro-batch, in order.

    1. feed_sink gets the compact event view;
    2. quarantine_sink gets the messages that are not clean events
       (partition, offset, value text, reason), when the stream was started
       with `start_live_job(..., quarantine=True)`;
    3. stats_sink gets the batch's team statistics;
    4. every message is archived;
    5. matches_sink gets all events so far of the batch's matches, read back
       from the archive, and cumulative_sink gets their match-to-date statistics
       (both with the read-only `base_history`). With `totals_path` the statistics
       come from stored totals instead, which hold what `seed_totals` put there and
       every batch since, so a batch costs the same however long its matches are;
    6. predictions_sink gets those statistics scored by the newest team model
       in `model_store`: nothing when none is saved, and a scoring error is
       logged while the stream goes on. The store is checked for a newer
       model at most every `model_refresh_seconds`.

    The batch is cached for these steps; a job that only archives reads it
    once and does without, which takes about half the time on a small batch.
    """

    archive_path: str
    tag: str
    base_history: str | None = None
    totals_path: str | None = None
    feed_sink: BatchSink | None = None
    quarantine_sink: BatchSink | None = None
    stats_sink: BatchSink | None = None
    matches_sink: BatchSink | None = None
    cumulative_sink: BatchSink | None = None
    predictions_sink: BatchSink | None = None
    model_store: str | None = None
    model_refresh_seconds: float = 30.0
    cluster_by_match: bool = True

    def __post_init__(self):
        self._models: ModelCache | None = None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if self._only_archives():
            archive_batch(batch, epoch_id, self.archive_path, self.tag, self.cluster_by_match)
            return
        batch = batch.persist()
        try:
            if self.feed_sink:
                self.feed_sink(event_feed(batch), epoch_id)
            if self.quarantine_sink:
                bad = batch.where(F.col("reason").isNotNull())
                text = F.make_valid_utf8(F.col("value").cast("string")).alias("value")
                self.quarantine_sink(bad.select("partition", "offset", text, "reason"), epoch_id)
            if self.stats_sink:
                self.stats_sink(team_stats(batch), epoch_id)
            archive_batch(batch, epoch_id, self.archive_path, self.tag, self.cluster_by_match)
            if self.matches_sink:
                self.matches_sink(matches_of(spark, self.archive_path, batch, self.base_history), epoch_id)
            if self.cumulative_sink or self.predictions_sink:
                if self.totals_path:
                    cumulative = add_batch(batch, self.totals_path, f"{self.tag}-{epoch_id}")
                else:
                    cumulative = match_team_stats(matches_of(spark, self.archive_path, batch, self.base_history))
                cumulative = cumulative.where(F.col("match_id").isNotNull()).persist()
                try:
                    if self.cumulative_sink:
                        self.cumulative_sink(cumulative, epoch_id)
                    if self.predictions_sink:
                        self._score(spark, cumulative, epoch_id)
                finally:
                    cumulative.unpersist()
        finally:
            batch.unpersist()

    def _only_archives(self) -> bool:
        sinks = (self.feed_sink, self.quarantine_sink, self.stats_sink, self.matches_sink, self.cumulative_sink, self.predictions_sink)
        return not any(sinks)

    def _score(self, spark: SparkSession, cumulative: DataFrame, epoch_id: int) -> None:
        if not self.model_store:
            return
        try:
            if self._models is None:
                self._models = ModelCache(spark, self.model_store, self.model_refresh_seconds)
            loaded = self._models.get()
            if loaded is None:
                return
            _, model = loaded
            filled = cumulative.select(
                "match_id",
                "team",
                F.coalesce(F.col("avg_xg"), F.lit(0.0)).alias("avg_xg"),
                F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
            )
            self.predictions_sink(team_model.score(model, filled), epoch_id)
        except Exception:
            log.exception("scoring failed in batch %s; the stream goes on", epoch_id)


def start_live_job(
    messages: DataFrame,
    job: BatchSink,
    checkpoint: str,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
    name: str | None = None,
    quarantine: bool = False,
) -> StreamingQuery:
    """Start the live job (or any batch function) over a stream of topic messages (Kafka's columns).

    The default trigger starts a micro-batch every 10 seconds while data
    remains; `available_now` drains what the topic holds, in batches that
    respect the source's per-trigger cap, and stops.
    """
    if quarantine:
        decoded = classify_messages(messages, keep=tuple(POSITION_COLUMNS))
    else:
        decoded = decode_events(messages, keep=tuple(POSITION_COLUMNS))
    writer = decoded.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
