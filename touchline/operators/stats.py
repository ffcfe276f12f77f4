"""Team and match statistics over decoded events (archive rows or a micro-batch).

All of these are single aggregations: Spark combines rows inside each task
before the shuffle, so the hot team that appears in a fifth of all matches
costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import completed_pass, is_pass, is_shot, nan_to_null, ratio
from touchline.schema import ARCHIVE_SCHEMA

FEED_VIEW = ["period", "timestamp", "type", "team", "player", "shot_xg"]


def team_stats_aggregates() -> list:
    """event_count, avg_xg, pass_completion_rate and pass_accuracy, as aggregate columns.

    pass_completion_rate keeps the live job's definition: rows with no pass
    outcome (any type) over passes, so it may exceed 1. pass_accuracy counts
    passes whose outcome is missing or 'Complete' over passes. Both are NULL,
    not an error, for a team without passes.
    """
    passes = F.count_if(is_pass())
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.avg("shot_xg").alias("avg_xg"),
        ratio(F.count_if(F.col("pass_outcome").isNull()), passes).alias("pass_completion_rate"),
        ratio(F.count_if(completed_pass()), passes).alias("pass_accuracy"),
    ]


def team_stats(events: DataFrame) -> DataFrame:
    """Per team across matches: event_count, avg_xg, pass_completion_rate, pass_accuracy."""
    return events.groupBy("team").agg(*team_stats_aggregates())


def match_team_stats(events: DataFrame) -> DataFrame:
    """Per (match, team): avg_xg and event_count, the team model's inputs."""
    return events.groupBy("match_id", "team").agg(
        F.avg("shot_xg").alias("avg_xg"), F.count(F.lit(1)).alias("event_count")
    )


def active_matches(events: DataFrame) -> DataFrame:
    """Distinct match ids, NULL included when present."""
    return events.select("match_id").distinct()


def fill_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Numeric columns with NULL and NaN replaced by 0."""
    out = []
    for field in df.schema.fields:
        if field.name in columns:
            value = F.col(field.name)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                value = nan_to_null(value)
            out.append(F.coalesce(value, F.lit(0).cast(field.dataType)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def label_by_xg(stats: DataFrame, threshold: float = 0.1) -> DataFrame:
    """label = 1.0 when avg_xg > threshold strictly, else 0.0 (NULL and NaN included)."""
    above = F.col("avg_xg") > F.lit(threshold)
    return stats.withColumn(
        "label", F.when(above & ~F.isnan("avg_xg"), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def event_feed(events: DataFrame) -> DataFrame:
    """The compact per-event view shown for every live batch."""
    return events.select(*FEED_VIEW)


def history_summary(events: DataFrame) -> DataFrame:
    """events, distinct matches and distinct teams; NULL counts as one value when present."""

    def distinct_with_null(c: str):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("long"))

    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(distinct_with_null("match_id"), F.lit(0)).alias("matches"),
        F.coalesce(distinct_with_null("team"), F.lit(0)).alias("teams"),
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events per type, rank 1 for the most frequent, ties by type with NULL last.

    The ranking window has no partition key, but it runs over one row per
    event type, a vocabulary of a few dozen values, not over events.
    """
    counts = events.groupBy("type").agg(F.count(F.lit(1)).alias("events"))
    w = Window.orderBy(F.col("events").desc(), F.col("type").asc_nulls_last())
    return counts.select(F.row_number().over(w).alias("rank"), "type", "events")


def team_match_counts(events: DataFrame) -> DataFrame:
    """Events per (team, match)."""
    return events.groupBy("team", "match_id").agg(F.count(F.lit(1)).alias("events"))


def team_form_features(events: DataFrame) -> DataFrame:
    """Per (match, team): event count as possession, mean xG and pass accuracy, zero-filled."""
    known = events.where(F.col("match_id").isNotNull() & F.col("team").isNotNull())
    return known.groupBy("match_id", "team").agg(
        F.count(F.lit(1)).alias("possession_count"),
        F.coalesce(F.avg("shot_xg"), F.lit(0.0)).alias("xg_avg"),
        F.coalesce(ratio(F.count_if(completed_pass()), F.count_if(is_pass())), F.lit(0.0)).alias(
            "pass_completion_rate"
        ),
    )


def dashboard_stats(events: DataFrame) -> DataFrame:
    """Per team: touches, active players, average pass length, shots, xG total and mean."""
    return dashboard_of_players(player_totals(events))


def player_totals(events: DataFrame) -> DataFrame:
    """Per (team, player): the counts and sums from which a team's dashboard figures follow."""
    length = F.when(is_pass(), F.col("pass_length"))
    return events.groupBy("team", "player").agg(
        F.count(F.lit(1)).alias("touches"),
        F.sum(length).alias("pass_length"),
        F.count(length).alias("measured_passes"),
        F.count_if(is_shot()).alias("shots"),
        F.sum("shot_xg").alias("xg"),
        F.count("shot_xg").alias("rated_events"),
    )


def dashboard_of_players(players: DataFrame) -> DataFrame:
    """The dashboard figures of each team, added up over its `player_totals`."""
    return players.groupBy("team").agg(
        F.sum("touches").alias("touches"),
        F.count("player").alias("players_active"),
        ratio(F.sum("pass_length"), F.sum("measured_passes")).alias("avg_pass_length"),
        F.sum("shots").alias("shots"),
        F.coalesce(F.sum("xg"), F.lit(0.0)).alias("xg_total"),
        ratio(F.sum("xg"), F.sum("rated_events")).alias("xg_avg"),
    )


def possession_sequences(events: DataFrame) -> DataFrame:
    """Every possession of a match: its events, passes, shots and length on the match clock.

    Passes and shots are those of the team in possession. Copies of an event
    count once; rows without a match, id, period or possession are left out.
    start_second, end_second and seconds are null if no event has a clock.
    """
    key = ["match_id", "period", "possession", "possession_team"]
    own = F.col("team") == F.col("possession_team")
    shot = own & is_shot()
    clock = F.col("minute") * 60 + F.col("second")
    once = events.dropna(subset=[*key, "id"]).groupBy(*key, "id").agg(
        F.max(own & is_pass()).alias("passed"),
        F.max(shot).alias("shot"),
        F.max(shot & (F.col("shot_outcome") == "Goal")).alias("goal"),
        F.min(clock).alias("first"),
        F.max(clock).alias("last"),
    )
    return once.groupBy(*key).agg(
        F.count("id").alias("events"),
        F.count_if("passed").alias("passes"),
        F.count_if("shot").alias("shots"),
        F.coalesce(F.max("goal"), F.lit(False)).alias("goal"),
        F.min("first").alias("start_second"),
        F.max("last").alias("end_second"),
        (F.max("last") - F.min("first")).alias("seconds"),
    ).withColumnRenamed("possession_team", "team")


def preview_events(events: DataFrame, n: int = 5) -> DataFrame:
    """The first n events by (match_id, index, id), nulls last, numbered 1..n.

    The limit is the feature: Spark keeps a top-n per task and merges them.
    """
    order = [F.col(c).asc_nulls_last() for c in ("match_id", "index", "id")]
    first = events.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return first.select(F.row_number().over(w).alias("pos"), *events.columns)


def player_match_load(events: DataFrame) -> DataFrame:
    """Events, events under pressure and distance covered per (match, team, player).

    The distance joins a player's known places in order of `index`, within each
    period. Copies of an event count once.
    """
    player = ["match_id", "team", "player"]
    known = events.where(F.col("match_id").isNotNull() & F.col("team").isNotNull() & F.col("player").isNotNull())
    counts = known.groupBy(*player).agg(
        F.count_distinct("id").alias("events"), F.count_distinct(F.when(F.col("under_pressure"), F.col("id"))).alias("pressured_events")
    )
    place = F.from_json("location", "array<double>")
    points = known.select(*player, "period", "index", F.get(place, F.lit(0)).alias("x"), F.get(place, F.lit(1)).alias("y"))
    points = points.dropna().distinct()
    order = Window.partitionBy(*player, "period").orderBy("index", "x", "y")  # one player's half: a few hundred rows
    step = F.hypot(F.col("x") - F.lag("x").over(order), F.col("y") - F.lag("y").over(order))
    distances = points.withColumn("step", step).groupBy(*player).agg(F.sum("step").alias("distance"))
    return counts.join(distances, player, "left").withColumn("distance", F.coalesce("distance", F.lit(0.0)))


def column_profile(df: DataFrame, required: T.StructType = ARCHIVE_SCHEMA) -> DataFrame:
    """Each required column's presence, type check and null count, plus extra columns.

    The column list comes from the schema; the null counts come from one
    aggregation over the data, unpivoted into one row per column.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for field in required.fields:
        present = field.name in actual
        type_ok = present and actual[field.name] == field.dataType
        nulls = F.count_if(F.col(field.name).isNull()) if present else F.lit(None).cast("long")
        rows.append((field.name, F.lit(present), F.lit(type_ok), nulls))
    required_names = {f.name for f in required.fields}
    for name in df.columns:
        if name not in required_names:
            rows.append((name, F.lit(True), F.lit(None).cast("boolean"), F.count_if(F.col(name).isNull())))
    aggregated = df.agg(*[nulls.alias(f"n{i}") for i, (_, _, _, nulls) in enumerate(rows)])
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                present.alias("present"),
                type_ok.alias("type_ok"),
                F.col(f"n{i}").cast("long").alias("nulls"),
            )
            for i, (name, present, type_ok, _) in enumerate(rows)
        ]
    )
    return aggregated.select(F.inline(entries))
