"""The 16 home/away match features used by the outcome model.

Features per side, in this order: possession_count (a 0..100 share of
events), shots, xg, passes, completed_passes, pass_completion (0..1), duels
and tackles; home side first. Every feature is a double and 0 when absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import completed_pass, is_pass, is_shot, ratio
from touchline.operators.windows import latest_team_stats
from touchline.schema import FEATURE_NAMES

SIDES = ("home", "away")


def _side_sum(side: str, value: str | Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(F.col("team") == F.col(f"{side}_team"), value)), F.lit(0)).cast("double")


def first_half_features(events: DataFrame, fixtures_latest_df: DataFrame) -> DataFrame:
    """The 16 features over period 1 of every listed match that has period-1 rows.

    Sides come from the catalogue by exact team text; other teams only count
    towards the possession denominator. Rows are first reduced per
    (match, team), so the join and the pivot touch a few rows per match.
    """
    per_team = (
        events.where((F.col("period") == 1) & F.col("match_id").isNotNull())
        .groupBy("match_id", "team")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_shot()).alias("shots"),
            F.coalesce(F.sum("shot_xg"), F.lit(0.0)).alias("xg"),
            F.count_if(is_pass()).alias("passes"),
            F.count_if(completed_pass()).alias("completed_passes"),
            F.count_if(F.col("type") == "Duel").alias("duels"),
            F.count_if((F.col("type") == "Duel") & (F.col("duel_type") == "Tackle")).alias("tackles"),
        )
    )
    sides = fixtures_latest_df.select("match_id", "home_team", "away_team")
    per_match = per_team.join(sides, "match_id").groupBy("match_id").agg(
        F.sum(F.when(F.col("team").isNotNull(), F.col("rows"))).alias("_team_rows"),
        *[
            _side_sum(side, stat).alias(f"_{side}_{stat}")
            for side in SIDES
            for stat in ("rows", "shots", "xg", "passes", "completed_passes", "duels", "tackles")
        ],
    )
    features = []
    for side in SIDES:

        def col(stat: str, s: str = side) -> Column:
            return F.col(f"_{s}_{stat}")

        features += [
            F.coalesce(F.lit(100.0) * ratio(col("rows"), F.col("_team_rows")), F.lit(0.0)).alias(
                f"{side}_possession_count"
            ),
            col("shots").alias(f"{side}_shots"),
            col("xg").alias(f"{side}_xg"),
            col("passes").alias(f"{side}_passes"),
            col("completed_passes").alias(f"{side}_completed_passes"),
            F.coalesce(ratio(col("completed_passes"), col("passes")), F.lit(0.0)).alias(
                f"{side}_pass_completion"
            ),
            col("duels").alias(f"{side}_duels"),
            col("tackles").alias(f"{side}_tackles"),
        ]
    return per_match.select("match_id", *features)


def match_features_latest(tables: DataFrame, fixtures_latest_df: DataFrame) -> DataFrame:
    """The 16 features from each side's latest window rows, for matches where both sides have windows.

    Sides: listed matches take the catalogue's teams; others take as home
    the team with the earliest first window (ties by name) and as away the
    next one. possession_count = latest possession_percentage; shots, xg =
    latest window with shots; passes, completed_passes, pass_completion
    (percent / 100) = latest window with passes; duels and tackles are not
    measured per window and are 0. Every team row gets its side in one pass,
    so the window tables are computed once.
    """
    latest = latest_team_stats(tables, with_first_window=True)
    listed = fixtures_latest_df.select("match_id", "home_team", "away_team", F.lit(True).alias("_listed"))
    order = Window.partitionBy("match_id").orderBy("first_window", "team_name")
    ranked = latest.withColumn("_rank", F.row_number().over(order)).join(listed, "match_id", "left")
    side = F.when(
        F.col("_listed").isNotNull(),
        F.when(F.col("team_name") == F.col("home_team"), F.lit("home")).when(
            F.col("team_name") == F.col("away_team"), F.lit("away")
        ),
    ).otherwise(F.when(F.col("_rank") == 1, F.lit("home")).when(F.col("_rank") == 2, F.lit("away")))
    values = {
        "possession_count": F.col("possession_percentage"),
        "shots": F.col("shots_count"),
        "xg": F.col("total_xg"),
        "passes": F.col("total_passes"),
        "completed_passes": F.col("completed_passes"),
        "pass_completion": F.col("pass_completion_pct") / F.lit(100.0),
    }
    sided = ranked.withColumn("_side", side).where(F.col("_side").isNotNull())
    per_match = sided.groupBy("match_id").agg(
        *[F.count_if(F.col("_side") == s).alias(f"_has_{s}") for s in SIDES],
        *[
            F.coalesce(F.sum(F.when(F.col("_side") == s, v)), F.lit(0)).cast("double").alias(f"{s}_{stat}")
            for s in SIDES
            for stat, v in values.items()
        ],
    )
    zero = F.lit(0.0)
    return per_match.where((F.col("_has_home") > 0) & (F.col("_has_away") > 0)).select(
        "match_id",
        *[
            (F.col(name) if name.split("_", 1)[1] in values else zero).alias(name)
            for name in FEATURE_NAMES
        ],
    )


def align_features(df: DataFrame, names: list[str] = FEATURE_NAMES, keys: tuple[str, ...] = ("match_id",)) -> DataFrame:
    """Exactly the model's features in training order: missing ones 0, NULL and NaN 0, extras dropped."""
    out = []
    for name in names:
        if name in df.columns:
            value = F.col(name).cast("double")
            out.append(F.coalesce(F.when(~F.isnan(value), value), F.lit(0.0)).alias(name))
        else:
            out.append(F.lit(0.0).alias(name))
    return df.select(*keys, *out)
