"""The stored five-minute window tables, and their upkeep by the live job.

A late message or the replay of an old match changes windows that were written
long ago. So the live job doesn't wait for windows to close: after every batch it
computes the windows of the batch's matches anew from the archive, and replaces
these matches' rows. Neither delivery order nor a retried batch changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import windows
from touchline.streaming.archive import BatchSink

KEY_SCHEMA = "match_id bigint, team_name string, window_start timestamp_ntz"


def write_window_tables(tables: DataFrame, root: str, by_match: bool = False) -> None:
    """possession_stats (every window), xg_stats (windows with shots), pass_stats (windows with passes).

    With `by_match` the tables have a folder for each match, and only the matches in `tables` are replaced.
    """
    tables = tables.persist()
    try:
        for name, part in (
            ("possession_stats", windows.possession_windows(tables)),
            ("xg_stats", windows.xg_windows(tables)),
            ("pass_stats", windows.pass_windows(tables)),
        ):
            writer = part.write.mode("overwrite")
            if by_match:
                writer = part.hint("rebalance", "match_id").write.mode("overwrite").partitionBy("match_id")
                writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(f"{root}/{name}")
    finally:
        tables.unpersist()


def read_window_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three stored window tables as one row per (match, team, window)."""
    read = lambda name, values: spark.read.schema(f"{KEY_SCHEMA}, {values}").parquet(f"{root}/{name}")
    possession = read("possession_stats", "possession_percentage double")
    xg = read("xg_stats", "total_xg double, avg_xg double, shots_count bigint")
    passes = read("pass_stats", "total_passes bigint, completed_passes bigint, pass_completion_pct double")
    joined = possession.join(xg, windows.WINDOW_KEY, "left").join(passes, windows.WINDOW_KEY, "left")
    return joined.select(
        *windows.WINDOW_KEY,
        "possession_percentage",
        F.coalesce("total_xg", F.lit(0.0)).alias("total_xg"),
        "avg_xg",
        F.coalesce("shots_count", F.lit(0)).cast("long").alias("shots_count"),
        F.coalesce("total_passes", F.lit(0)).cast("long").alias("total_passes"),
        F.coalesce("completed_passes", F.lit(0)).cast("long").alias("completed_passes"),
        "pass_completion_pct",
    )


def window_tables_sink(kickoffs: DataFrame, root: str) -> BatchSink:
    """A `matches_sink` of the live job that keeps the window tables under `root`; `kickoffs` has match_id and kickoff."""

    def update(events: DataFrame, epoch_id: int) -> None:
        write_window_tables(windows.window_tables(windows.with_event_time(events, kickoffs)), root, by_match=True)

    return update
