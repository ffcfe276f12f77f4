"""Event time and the five-minute window tables (possession, xG, passes).

event_time = kick-off of the match's current listing + (period - 1) hours +
the period clock. Windows are five-minute, tumbling, half-open and aligned to
the epoch. Rows without a kick-off, period, match, team or a readable clock
have no window. Duplicated rows count, as the archive holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import completed_pass, event_time, is_pass, is_shot, ratio, window_start

WINDOW = "5 minutes"

WINDOW_KEY = ["match_id", "team_name", "window_start"]
WINDOW_TABLE_COLUMNS = WINDOW_KEY + [
    "possession_percentage",
    "total_xg",
    "avg_xg",
    "shots_count",
    "total_passes",
    "completed_passes",
    "pass_completion_pct",
]


def with_event_time(events: DataFrame, fixtures_latest_df: DataFrame) -> DataFrame:
    """Adds event_time; NULL when the match is not listed or kick-off, period or clock is missing.

    The catalogue side is one narrow row per match; the planner broadcasts
    it when its measured size allows and otherwise shuffles both sides on
    match_id, a key bounded by the length of one match.
    """
    kickoffs = fixtures_latest_df.select("match_id", F.col("kickoff").alias("_kickoff"))
    joined = events.join(kickoffs, "match_id", "left")
    return joined.withColumn("event_time", event_time("_kickoff", "period", "timestamp")).drop("_kickoff")


def window_tables(timed_events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """All three window tables in one pass: one row per (match_id, team_name, window_start).

    possession_percentage = 100 * team events / events with a team in that
    match window; total_xg, avg_xg and shots_count cover 'Shot' rows (0, NULL
    and 0 without shots); total_passes, completed_passes (outcome NULL or
    'Complete') and pass_completion_pct (NULL without passes) cover 'Pass' rows.
    """
    timed = timed_events.where(F.col("event_time").isNotNull() & F.col("team").isNotNull())
    per_team = timed.groupBy(
        "match_id",
        F.col("team").alias("team_name"),
        window_start("event_time", duration).alias("window_start"),
    ).agg(
        F.count(F.lit(1)).alias("_events"),
        F.coalesce(F.sum(F.when(is_shot(), F.col("shot_xg"))), F.lit(0.0)).alias("total_xg"),
        F.avg(F.when(is_shot(), F.col("shot_xg"))).alias("avg_xg"),
        F.count_if(is_shot()).alias("shots_count"),
        F.count_if(is_pass()).alias("total_passes"),
        F.count_if(completed_pass()).alias("completed_passes"),
    )
    # A match window holds a handful of teams, so this window is tiny.
    share = Window.partitionBy("match_id", "window_start")
    return per_team.select(
        *WINDOW_KEY,
        (F.lit(100.0) * F.col("_events") / F.sum("_events").over(share)).alias("possession_percentage"),
        "total_xg",
        "avg_xg",
        "shots_count",
        "total_passes",
        "completed_passes",
        (F.lit(100.0) * ratio(F.col("completed_passes"), F.col("total_passes"))).alias("pass_completion_pct"),
    )


def possession_windows(tables: DataFrame) -> DataFrame:
    return tables.select(*WINDOW_KEY, "possession_percentage")


def xg_windows(tables: DataFrame) -> DataFrame:
    """Windows with at least one shot: total_xg, avg_xg, shots_count."""
    return tables.where(F.col("shots_count") > 0).select(*WINDOW_KEY, "total_xg", "avg_xg", "shots_count")


def pass_windows(tables: DataFrame) -> DataFrame:
    """Windows with at least one pass: total_passes, completed_passes, pass_completion_pct."""
    return tables.where(F.col("total_passes") > 0).select(
        *WINDOW_KEY, "total_passes", "completed_passes", "pass_completion_pct"
    )


def latest_team_stats(tables: DataFrame, with_first_window: bool = False) -> DataFrame:
    """Each team's latest window row, chosen separately per table.

    Possession takes the latest window of all; xG the latest window with a
    shot; passes the latest window with a pass. NULL where a table has no
    window for the team. `with_first_window` adds the team's earliest
    window_start as `first_window`, from the same aggregation.
    """
    ws = F.col("window_start")
    extra = [F.min(ws).alias("first_window")] if with_first_window else []
    latest = tables.groupBy("match_id", "team_name").agg(
        *extra,
        F.max_by("possession_percentage", ws).alias("possession_percentage"),
        F.max_by(F.struct("total_xg", "shots_count"), F.when(F.col("shots_count") > 0, ws)).alias("_xg"),
        F.max_by(
            F.struct("total_passes", "completed_passes", "pass_completion_pct"),
            F.when(F.col("total_passes") > 0, ws),
        ).alias("_pass"),
    )
    return latest.select(
        "match_id",
        "team_name",
        *(["first_window"] if with_first_window else []),
        "possession_percentage",
        "_xg.total_xg",
        "_xg.shots_count",
        "_pass.total_passes",
        "_pass.completed_passes",
        "_pass.pass_completion_pct",
    )


def trend(windows: DataFrame, value: str) -> DataFrame:
    """`value` per (match, team) window with seq, the 1-based order of window_start.

    Partitioned by (match, team): at most a few dozen windows per partition.
    """
    w = Window.partitionBy("match_id", "team_name").orderBy("window_start")
    return windows.select(*WINDOW_KEY, F.row_number().over(w).alias("seq"), value)


def possession_trend(tables: DataFrame) -> DataFrame:
    return trend(possession_windows(tables), "possession_percentage")


def pass_accuracy_trend(tables: DataFrame) -> DataFrame:
    return trend(pass_windows(tables), "pass_completion_pct")


def _ranking(totals: DataFrame, value: str) -> DataFrame:
    # One row per team: the ranking window sorts the list of clubs, not events.
    w = Window.orderBy(F.col(value).desc(), F.col("team_name").asc())
    return totals.select(F.row_number().over(w).alias("rank"), "team_name", value)


def team_xg_ranking(tables: DataFrame) -> DataFrame:
    """Teams by total xG over their windows with shots, highest first, ties by name."""
    totals = xg_windows(tables).groupBy("team_name").agg(F.sum("total_xg").alias("total_xg"))
    return _ranking(totals, "total_xg")


def team_shots_ranking(tables: DataFrame) -> DataFrame:
    """Teams by total shots over their windows with shots, most first, ties by name."""
    totals = xg_windows(tables).groupBy("team_name").agg(F.sum("shots_count").alias("shots"))
    return _ranking(totals, "shots")
