"""The match catalogue: current listing per match, results, home and away sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.schema import FIXTURE_COLUMNS


def fixtures_latest(fixtures: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current listing per match: the one with the greatest last_updated.

    `max_by` is an ordinary aggregate, so each task reduces its listings
    before the shuffle and a match listed many times never lands whole in
    one task. `columns` (default: all) limits the listing to what a job
    needs, so the scan reads only those columns.
    """
    cols = [c for c in (columns or FIXTURE_COLUMNS) if c != "match_id"]
    latest = fixtures.groupBy("match_id").agg(
        F.max_by(F.struct(*cols), F.col("last_updated")).alias("_listing")
    )
    return latest.select("match_id", *[F.col(f"_listing.{c}").alias(c) for c in cols])


def label_by_result(fixtures_latest_df: DataFrame) -> DataFrame:
    """home_win, draw or away_win for every match with both scores."""
    played = fixtures_latest_df.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    label = (
        F.when(F.col("home_score") > F.col("away_score"), F.lit("home_win"))
        .when(F.col("home_score") < F.col("away_score"), F.lit("away_win"))
        .otherwise(F.lit("draw"))
    )
    return played.select("match_id", "home_score", "away_score", label.alias("label"))


def assign_sides(events: DataFrame, fixtures_latest_df: DataFrame) -> DataFrame:
    """Home and away team of every listed match and of every archived match.

    Listed matches take their sides from the catalogue. An archived match
    without a listing has no kick-off, so its events have no event time and
    its teams are ordered by name: the first is home, the second away, any
    further team is ignored, and a match with one team gives no row.
    """
    listed = fixtures_latest_df.select("match_id", "home_team", "away_team")
    teams = (
        events.where(F.col("match_id").isNotNull() & F.col("team").isNotNull())
        .select("match_id", "team")
        .distinct()
        .join(listed.select("match_id"), "match_id", "left_anti")
    )
    w = Window.partitionBy("match_id").orderBy("team")
    ranked = teams.withColumn("_side", F.row_number().over(w)).where(F.col("_side") <= 2)
    unlisted = (
        ranked.groupBy("match_id")
        .agg(
            F.max(F.when(F.col("_side") == 1, F.col("team"))).alias("home_team"),
            F.max(F.when(F.col("_side") == 2, F.col("team"))).alias("away_team"),
        )
        .where(F.col("away_team").isNotNull())
    )
    return listed.unionByName(unlisted)
