"""Alerts over archived or live events: high shot rates and big chances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import is_shot


def shot_rates(events: DataFrame, by: tuple[str, ...] = ("match_id",)) -> DataFrame:
    """Per group of `by` (rows with a NULL key left out): shots, events and shot_rate = shots / events.

    Duplicates count. With `by=()` the whole input (a micro-batch) is one group.
    """
    keyed = events
    for key in by:
        keyed = keyed.where(F.col(key).isNotNull())
    return (
        keyed.groupBy(*by)
        .agg(F.count_if(is_shot()).alias("shots"), F.count(F.lit(1)).alias("events"))
        .withColumn("shot_rate", F.try_divide(F.col("shots").cast("double"), F.col("events").cast("double")))
    )


def shot_rate_alerts(events: DataFrame, threshold: float = 0.15, by: tuple[str, ...] = ("match_id",)) -> DataFrame:
    """Groups (matches by default) whose shots make up more than `threshold` of their events."""
    return shot_rates(events, by).where(F.col("shot_rate") > F.lit(threshold))


def big_chance_alerts(events: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per match, the shot with the highest xG above `threshold`; ties to lowest index, then id.

    `min_by` over a composite key is an ordinary aggregate, so the choice is
    reduced inside each task; copies of one event are one candidate because
    they share the key. NaN never qualifies.
    """
    xg = F.col("shot_xg")
    chances = events.where(F.col("match_id").isNotNull() & (xg > F.lit(threshold)) & ~F.isnan(xg))
    order = F.struct(
        (-xg).alias("neg_xg"),
        F.col("index").isNull().alias("no_index"),
        F.col("index"),
        F.col("id").isNull().alias("no_id"),
        F.col("id"),
    )
    best = chances.groupBy("match_id").agg(
        F.min_by(F.struct("index", "id", "team", "player", xg.alias("xg")), order).alias("_best")
    )
    return best.select("match_id", "_best.index", "_best.id", "_best.team", "_best.player", "_best.xg")
