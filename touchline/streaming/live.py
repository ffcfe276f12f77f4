"""Running statistics over the live feed alone, kept as streaming state.

Each job is a stateful streaming aggregation in update mode. Every
micro-batch's changed rows go to a caller-supplied sink and to a changelog
table (one folder per batch, overwritten on retry); the current value of
each key is its row from the latest batch. The state survives restarts
through the checkpoint, so the archive is never rescanned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.alerts import big_chance_alerts, shot_rates
from touchline.operators.stats import match_team_stats, player_totals, team_stats_aggregates

BatchSink = Callable[[DataFrame, int], None]


def team_stats_stream(decoded: DataFrame) -> DataFrame:
    """Per team over the whole stream: event_count, avg_xg, pass_completion_rate, pass_accuracy."""
    return decoded.groupBy("team").agg(*team_stats_aggregates())


def match_state_stream(decoded: DataFrame) -> DataFrame:
    """Per (match, team) over the stream: avg_xg and event_count (messages)."""
    return match_team_stats(decoded.where(F.col("match_id").isNotNull()))


def shot_rate_stream(decoded: DataFrame) -> DataFrame:
    """Per match: shots, events and shot_rate so far, unfiltered, so a rate can fall back below an alert."""
    return shot_rates(decoded)


def big_chance_stream(decoded: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per match, the highest-xG shot above the threshold so far (ties: lowest index, then id)."""
    return big_chance_alerts(decoded, threshold)


def player_totals_stream(decoded: DataFrame) -> DataFrame:
    """Per (team, player): running totals; `dashboard_of_players` adds them up by team when they are read.

    Streams reject exact distinct counts. With a row per player, active
    players are counted exactly and no state row grows.
    """
    return player_totals(decoded)


def players_active_approx_stream(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per team: HyperLogLog++ estimate of distinct active players, fixed-size state per team."""
    return decoded.groupBy("team").agg(
        F.approx_count_distinct("player", rsd=rsd).cast("long").alias("players_active_approx")
    )


def changelog_writer(table_path: str, sink: BatchSink | None = None) -> BatchSink:
    """A batch function writing each batch's changed rows to `<table>/batch=<id>` (idempotent)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={epoch_id}")
        if sink:
            sink(batch, epoch_id)

    return write


def read_changelog(spark: SparkSession, table_path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current row of every key: its row from the latest batch that changed it."""
    try:
        log = spark.read.parquet(table_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, table_path: str, keys: Sequence[str], target: str) -> DataFrame:
    """Write the current row of every key to `target` as one batch folder.

    A changelog gains a folder per micro-batch; reading it regroups them all.
    Compacting into a new table (then pointing readers at it) keeps reads
    proportional to the number of keys. The last batch id is kept, so the
    compacted table can take further batches from the same stream.
    """
    log = spark.read.parquet(table_path)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    current = last.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    top = log.agg(F.max("batch")).collect()[0][0]
    current.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={top}")
    return read_changelog(spark, target, keys)


def start_stateful(
    aggregated: DataFrame,
    table_path: str,
    checkpoint: str,
    sink: BatchSink | None = None,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a changelog table."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(table_path, sink))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
