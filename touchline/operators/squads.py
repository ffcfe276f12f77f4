"""How many players a team used in any set of matches, from stored summaries.

A summary is a HyperLogLog sketch of the players of one match and team. Sketches
can be merged, and merging one twice changes nothing, so any period is answered
without the events. Estimates are within about 2% in most cases; small squads
are counted almost exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sketches have 2 ** PRECISION registers.
PRECISION = 12


def squad_summaries(events: DataFrame) -> DataFrame:
    """(match_id, team, players): one sketch per match and team; rows without one of them or a player are left out."""
    named = events.where("match_id IS NOT NULL AND team IS NOT NULL AND player IS NOT NULL")
    return named.groupBy("match_id", "team").agg(F.hll_sketch_agg("player", PRECISION).alias("players"))


def append_summaries(events: DataFrame, path: str) -> None:
    """Add the summaries of new events. A match may get several, and a retry may add some again."""
    squad_summaries(events).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per match and team."""
    stored = spark.read.schema("match_id bigint, team string, players binary").parquet(path)
    return stored.groupBy("match_id", "team").agg(F.hll_union_agg("players").alias("players"))


def squad_rotation(summaries: DataFrame, dates: DataFrame, days: int = 30) -> DataFrame:
    """Matches and estimated players of each team in the `days` up to each of its matches, that day included.

    `dates` has match_id and match_date. A match is compared only with those of
    its own and the period before it, so the work grows with the matches, even for one team's.
    """
    dated = summaries.join(dates.select("match_id", "match_date"), "match_id").where("match_date IS NOT NULL")
    period = F.floor(F.unix_date("match_date") / days)
    asked = dated.select("match_id", "team", F.col("match_date").alias("until"), period.alias("period"))
    played = dated.select("team", "match_date", "players", F.explode(F.array(period, period + 1)).alias("period"))
    within = F.col("match_date").between(F.date_sub("until", days - 1), F.col("until"))
    return asked.join(played, ["team", "period"]).where(within).groupBy("match_id", "team").agg(
        F.count(F.lit(1)).alias("matches"), F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players_active")
    )
