"""The catalogue as it stood at some moment, and each side's form before a match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.quality import history_dedup

FORM_MATCHES = 5
FORM_STATS = ["matches", "points", "goals_for", "goals_against", "xg_matches", "xg_for", "xg_against"]


def listing_periods(fixtures: DataFrame, columns: list[str]) -> DataFrame:
    """Every listing with the time from which it was current (`since`) and the next one's time (`until`, null if none)."""
    listings = fixtures.select("match_id", F.col("last_updated").alias("since"), *columns).dropDuplicates(["match_id", "since"])
    return listings.withColumn("until", F.lead("since").over(Window.partitionBy("match_id").orderBy("since")))


def kickoffs_when_delivered(messages: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each message's kick-off as the catalogue listed it when the message was delivered, and as it is listed now.

    Input: decoded messages with `partition`, `offset` and `delivered_at`. A
    match that wasn't listed yet (`listed` is false) takes its first listing;
    without any, the kick-offs are null.
    """
    periods = listing_periods(fixtures, ["kickoff"])
    first = F.row_number().over(Window.partitionBy("match_id").orderBy("since")) == 1
    periods = periods.withColumn("first", first)
    current = periods.where(F.col("until").isNull()).select("match_id", F.col("kickoff").alias("kickoff_now"))
    listed = (F.col("first") | (F.col("since") <= F.col("delivered_at"))) & (F.col("until").isNull() | (F.col("delivered_at") < F.col("until")))
    periods = periods.withColumnRenamed("match_id", "listed_id")
    found = messages.join(periods, (F.col("match_id") == F.col("listed_id")) & listed, "left").join(current, "match_id", "left")
    on_time = F.coalesce(F.col("since") <= F.col("delivered_at"), F.lit(False)).alias("listed")
    return found.select("partition", "offset", "match_id", "delivered_at", on_time, "kickoff", "kickoff_now")


def known_results(fixtures: DataFrame) -> DataFrame:
    """Listings with both scores, once for each side: the result as known from `since` until `until`."""
    scored = listing_periods(fixtures, ["match_date", "home_team", "away_team", "home_score", "away_score"])
    scored = scored.where("home_score IS NOT NULL AND away_score IS NOT NULL")

    def seen_by(side: str, other: str) -> DataFrame:
        return scored.select(
            F.col("match_id").alias("played_id"), F.col("match_date").alias("played"), "since", "until",
            F.col(f"{side}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
            F.col(f"{side}_score").alias("scored"), F.col(f"{other}_score").alias("conceded"),
        )

    return seen_by("home", "away").union(seen_by("away", "home")).withColumn("year", F.year("played"))


def prematch_form(fixtures: DataFrame, fixtures_latest: DataFrame, events: DataFrame) -> DataFrame:
    """Results and xG of each side's last five matches, as they were known when the match day began.

    A listing updated later, such as a corrected score, changes nothing. Most
    sides find five results in this calendar year and the last, so only those
    that don't are compared with all their earlier matches.
    """
    side = lambda name, home: F.struct(F.col(name).alias("team"), F.lit(home).alias("is_home"))
    sides = F.explode(F.array(side("home_team", True), side("away_team", False))).alias("side")
    sides = fixtures_latest.select("match_id", "match_date", sides).select("match_id", "match_date", "side.*")
    results = known_results(fixtures)
    morning = F.col("match_date").cast("timestamp_ntz")
    known = (F.col("since") < morning) & (F.col("until").isNull() | (F.col("until") >= morning))
    known = known & (F.col("played") < F.col("match_date")) & (F.col("played_id") != F.col("match_id"))
    latest_first = Window.partitionBy("match_id", "team").orderBy(F.desc("played"), F.desc("played_id"))

    def last_five(rows: DataFrame) -> DataFrame:
        return rows.withColumn("place", F.row_number().over(latest_first)).where(F.col("place") <= FORM_MATCHES)

    columns = ["match_id", "team", "played_id", "played", "opponent", "scored", "conceded"]
    year = F.year("match_date")
    recent = sides.withColumn("year", F.explode(F.array(year, year - 1))).join(results, ["team", "year"]).where(known)
    recent = last_five(recent.select(columns))
    complete = recent.where(F.col("place") == FORM_MATCHES).select("match_id", "team")
    short = sides.join(complete, ["match_id", "team"], "left_anti")
    older = short.join(results, "team").where(known & (F.col("year") < year - 1))
    form = last_five(recent.select(columns).union(older.select(columns)))

    xg = history_dedup(events, ["match_id", "team", "shot_xg"]).groupBy("match_id", "team").agg(F.sum("shot_xg").alias("xg"))
    xg = xg.select(F.col("match_id").alias("played_id"), F.col("team").alias("shooters"), "xg", F.lit(1).alias("archived"))
    xg_of = lambda who: F.coalesce(F.sum(F.when(F.col("shooters") == F.col(who), F.col("xg"))), F.lit(0.0))
    per_match = form.join(xg, "played_id", "left").groupBy(columns).agg(
        F.max("archived").alias("archived"), xg_of("team").alias("xg_for"), xg_of("opponent").alias("xg_against")
    )
    points = F.when(F.col("scored") > F.col("conceded"), 3).when(F.col("scored") == F.col("conceded"), 1).otherwise(0)
    totals = per_match.groupBy("match_id", "team").agg(
        F.count("played_id").alias("matches"), F.sum(points).alias("points"), F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"), F.count("archived").alias("xg_matches"),
        F.sum("xg_for").alias("xg_for"), F.sum("xg_against").alias("xg_against"),
    )
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("double" if c in ("xg_for", "xg_against") else "int").alias(c) for c in FORM_STATS]
    return sides.join(totals, ["match_id", "team"], "left").select("match_id", "team", "is_home", *filled)


def form_features(form: DataFrame) -> DataFrame:
    """One row per match with both sides' form, as columns such as home_points and away_points."""
    of = lambda home, c: F.coalesce(F.max(F.when(F.col("is_home") == home, F.col(c))), F.lit(0)).cast("double")
    return form.groupBy("match_id").agg(*[of(s == "home", c).alias(f"{s}_{c}") for s in ("home", "away") for c in FORM_STATS])


FORM_FEATURES = [f"{side}_{stat}" for side in ("home", "away") for stat in FORM_STATS]
