"""Archive and catalogue reports: each job reads the tables under `root` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import alerts, catalogue, features, form, play, stats, windows
from touchline.plans.tables import Tables
from touchline.sources import provider


# --- catalogue -------------------------------------------------------------


def fixtures_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current listing per match, the most recently updated one winning."""
    return Tables(spark, root).fixtures_latest


def label_by_result(spark: SparkSession, root: str) -> DataFrame:
    """home_win, draw or away_win for every played match."""
    return catalogue.label_by_result(Tables(spark, root).fixtures_latest)


def select_matches(
    spark: SparkSession, root: str, competition_id: int = 7, season_id: int = 303, limit: int | None = None
) -> DataFrame:
    """One competition season's current listings, optionally the `limit` smallest match ids."""
    return provider.select_matches(Tables(spark, root).fixtures_latest, competition_id, season_id, limit)


def assign_sides(spark: SparkSession, root: str) -> DataFrame:
    """Home and away team of every listed or archived match."""
    t = Tables(spark, root)
    return catalogue.assign_sides(t.history, t.sides)


# --- archive statistics ----------------------------------------------------


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive, or no rows when there is none."""
    return Tables(spark, root).history


def team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per team over the archive: event_count, avg_xg, pass_completion_rate, pass_accuracy."""
    return stats.team_stats(Tables(spark, root).history)


def match_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (match, team): avg_xg and event_count."""
    return stats.match_team_stats(Tables(spark, root).history)


def fill_features(spark: SparkSession, root: str) -> DataFrame:
    """match_team_stats with NULL and NaN numbers replaced by 0."""
    return stats.fill_features(match_team_stats(spark, root), ["avg_xg", "event_count"])


def label_by_xg(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """match_team_stats with the synthetic label avg_xg > threshold."""
    return stats.label_by_xg(match_team_stats(spark, root), threshold)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Team-model training rows: statistics, label and features [avg_xg, event_count]."""
    labelled = label_by_xg(spark, root)
    vector = F.array(
        F.coalesce(F.col("avg_xg"), F.lit(0.0)), F.coalesce(F.col("event_count"), F.lit(0)).cast("double")
    )
    return labelled.select("match_id", "team", "avg_xg", "event_count", "label", vector.alias("features"))


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    """events, distinct matches and distinct teams of the archive."""
    return stats.history_summary(Tables(spark, root).history)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """The archive checked against the 22-field schema: presence, type and NULL count per column."""
    t = Tables(spark, root)
    raw = spark.read.parquet(t.path("event_history"))
    return stats.column_profile(raw)


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per type, ranked."""
    return stats.event_type_counts(Tables(spark, root).history)


def team_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per (team, match)."""
    return stats.team_match_counts(Tables(spark, root).history)


def team_form_features(spark: SparkSession, root: str) -> DataFrame:
    """Per (match, team) form features, zero-filled."""
    return stats.team_form_features(Tables(spark, root).history)


def dashboard_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-team dashboard figures over the archive."""
    return stats.dashboard_stats(Tables(spark, root).history)


def shot_rate_alerts(spark: SparkSession, root: str, threshold: float = 0.15) -> DataFrame:
    """Archived matches whose shot share exceeds the threshold."""
    return alerts.shot_rate_alerts(Tables(spark, root).history, threshold)


def big_chance_alerts(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Per archived match, the highest-xG shot above the threshold."""
    return alerts.big_chance_alerts(Tables(spark, root).history, threshold)


def event_feed(spark: SparkSession, root: str) -> DataFrame:
    """The compact per-event view of the archive."""
    return stats.event_feed(Tables(spark, root).history)


def preview_events(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n archived events in a repeatable order."""
    return stats.preview_events(Tables(spark, root).history, n)


# --- windows and features --------------------------------------------------


def with_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every archived event with its wall-clock time."""
    return Tables(spark, root).timed_history.select("match_id", "id", "index", "event_time")


def window_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three five-minute window tables as one row per (match, team, window)."""
    return Tables(spark, root).window_tables


def possession_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each team's share of events per match and five-minute window."""
    return windows.possession_windows(Tables(spark, root).window_tables)


def xg_windows(spark: SparkSession, root: str) -> DataFrame:
    """Total xG, mean xG and shot count per team, match and five-minute window with a shot."""
    return windows.xg_windows(Tables(spark, root).window_tables)


def pass_windows(spark: SparkSession, root: str) -> DataFrame:
    """Passes, completed passes and completion percentage per team, match and window with a pass."""
    return windows.pass_windows(Tables(spark, root).window_tables)


def latest_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each team's latest possession, xG and pass window values, chosen separately per table."""
    return windows.latest_team_stats(Tables(spark, root).window_tables)


def possession_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each team's possession percentage by window, numbered in time order."""
    return windows.possession_trend(Tables(spark, root).window_tables)


def pass_accuracy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each team's pass completion percentage by window with passes, numbered in time order."""
    return windows.pass_accuracy_trend(Tables(spark, root).window_tables)


def team_xg_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked by total xG over their windows with shots."""
    return windows.team_xg_ranking(Tables(spark, root).window_tables)


def team_shots_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked by total shots over their windows with shots."""
    return windows.team_shots_ranking(Tables(spark, root).window_tables)


def first_half_features(spark: SparkSession, root: str) -> DataFrame:
    """The 16 home/away features over the first half of every listed match."""
    t = Tables(spark, root)
    return features.first_half_features(t.history, t.sides)


def match_features_latest(spark: SparkSession, root: str) -> DataFrame:
    """The 16 home/away features from each side's latest window statistics."""
    t = Tables(spark, root)
    return features.match_features_latest(t.window_tables, t.sides)


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Latest-window features with exactly the model's 16 columns in training order."""
    return features.align_features(match_features_latest(spark, root))


def player_match_load(spark: SparkSession, root: str) -> DataFrame:
    """Distance covered and pressure received per player and match."""
    return stats.player_match_load(Tables(spark, root).history)


def possession_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every possession with its passes, shots and length on the match clock."""
    return stats.possession_sequences(Tables(spark, root).history)


# --- form and play ---------------------------------------------------------


def prematch_form(spark: SparkSession, root: str) -> DataFrame:
    """Each side's results and xG in its last five matches, as known before the match day."""
    t = Tables(spark, root)
    latest = catalogue.fixtures_latest(t.fixtures, ["match_date", "home_team", "away_team"])
    return form.prematch_form(t.fixtures, latest, t.history)


def expected_points_table(spark: SparkSession, root: str) -> DataFrame:
    """Each season's table with the points that the teams' chances deserved."""
    t = Tables(spark, root)
    return play.expected_points_table(t.history, t.fixtures_latest)


def game_state_stats(spark: SparkSession, root: str) -> DataFrame:
    """How each team plays when leading, level or trailing."""
    t = Tables(spark, root)
    return play.game_state_stats(t.history, t.sides)
