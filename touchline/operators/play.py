"""How matches were played: deserved points, play by state of the score, and passing networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import completed_pass, is_shot
from touchline.operators.quality import history_dedup, with_clean_names


def _sides(*pairs: tuple[Column, ...], names: tuple[str, ...]) -> Column:
    """One row for the home and one for the away side, from the values of each."""
    return F.explode(F.array(*[F.struct(*[v.alias(n) for v, n in zip(pair, names)]) for pair in pairs])).alias("side")


def expected_points_table(events: DataFrame, fixtures_latest: DataFrame) -> DataFrame:
    """Each season's table with the points that the teams' chances deserved, over matches with a score and events.

    Every shot is a goal with probability xG, independently of the others. The
    lead of the home side is its goals less those of the away side, so lead plus
    away shots equals home goals plus away misses: a sum of independent trials,
    whose distribution grows by one place with every shot.
    """
    shot = is_shot() & F.col("shot_xg").between(0, 1)
    deduped = history_dedup(events, ["match_id", "team", "type", "shot_xg"])
    shots = deduped.groupBy("match_id").agg(F.collect_list(F.when(shot, F.struct("team", F.col("shot_xg").alias("xg")))).alias("shots"))
    played = fixtures_latest.where("home_score IS NOT NULL AND away_score IS NOT NULL").join(shots, "match_id")
    xgs = lambda side: F.array_sort(F.transform(F.filter("shots", lambda s: s["team"] == F.col(side)), lambda s: s["xg"]))
    played = played.withColumns({"home_xgs": xgs("home_team"), "away_xgs": xgs("away_team")})

    def one_more(chances: Column, p: Column) -> Column:
        none = F.array(F.lit(0.0))
        return F.zip_with(F.concat(chances, none), F.concat(none, chances), lambda stay, rise: stay * (1 - p) + rise * p)

    trials = F.concat("home_xgs", F.transform("away_xgs", lambda p: 1 - p))
    played = played.withColumn("leads", F.aggregate(trials, F.array(F.lit(1.0)), one_more))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    level = F.size("away_xgs") + 1
    draw = F.element_at("leads", level)
    home_wins = total(F.slice("leads", level + 1, F.size("leads")))
    away_wins = total(F.slice("leads", 1, level - 1))
    names = ("team", "scored", "conceded", "xg_for", "xg_against", "expected")
    home, away = F.col("home_score"), F.col("away_score")
    sides = _sides(
        (F.col("home_team"), home, away, total("home_xgs"), total("away_xgs"), 3 * home_wins + draw),
        (F.col("away_team"), away, home, total("away_xgs"), total("home_xgs"), 3 * away_wins + draw),
        names=names,
    )
    points = F.when(F.col("scored") > F.col("conceded"), 3).when(F.col("scored") == F.col("conceded"), 1).otherwise(0)
    rows = played.select("competition_id", "season_id", sides).select("competition_id", "season_id", "side.*")
    return rows.groupBy("competition_id", "season_id", "team").agg(
        F.count(F.lit(1)).alias("played"), F.sum(points).alias("points"),
        F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"),
        F.sum("xg_for").alias("xg_for"), F.sum("xg_against").alias("xg_against"), F.sum("expected").alias("expected_points"),
    )


def game_state_stats(events: DataFrame, fixtures_latest: DataFrame) -> DataFrame:
    """Each team's events, share of the play, shots, goals and xG while leading, level and trailing.

    A match's few goals are joined to its events, so no match is sorted as a
    whole. Events are summed up by match, score and side before teams meet.
    """
    columns = ["match_id", "index", "team", "type", "shot_outcome", "shot_xg"]
    listed = fixtures_latest.select("match_id", "home_team", "away_team")
    rows = history_dedup(events, columns).where(F.col("index").isNotNull()).join(listed, "match_id")
    side = F.when(F.col("team") == F.col("home_team"), 1).when(F.col("team") == F.col("away_team"), -1)
    is_goal = (F.col("type") == "Own Goal For") | (is_shot() & (F.col("shot_outcome") == "Goal"))
    rows = rows.withColumn("side", side).where(F.col("side").isNotNull()).withColumn("is_goal", F.coalesce(is_goal, F.lit(False)))
    goals = rows.where("is_goal").groupBy("match_id").agg(F.collect_list(F.struct("index", "side")).alias("goals"))
    before = F.filter("goals", lambda g: g["index"] < F.col("index"))
    lead = F.signum(F.coalesce(F.aggregate(before, F.lit(0), lambda a, g: a + g["side"]), F.lit(0))).cast("int")
    counted = rows.join(goals, "match_id", "left").groupBy("match_id", "home_team", "away_team", lead.alias("lead"), "side").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_shot()).alias("shots"), F.count_if("is_goal").alias("goals"),
        F.coalesce(F.sum("shot_xg"), F.lit(0.0)).alias("xg"),
    )
    # The events of one side also count as play during the other side's state.
    own, other = F.col("side"), -F.col("side")
    name = lambda s: F.when(s == 1, F.col("home_team")).otherwise(F.col("away_team"))
    seen = _sides(
        (name(own), F.col("lead") * own, F.lit(True)), (name(other), F.col("lead") * other, F.lit(False)), names=("team", "lead", "own")
    )
    views = counted.select("match_id", "events", "shots", "goals", "xg", seen).select("*", "side.*")
    mine = lambda value: F.sum(F.when(F.col("own"), F.col(value)).otherwise(0))
    state = F.when(F.col("lead") > 0, "leading").when(F.col("lead") < 0, "trailing").otherwise("level").alias("state")
    found = views.groupBy("team", state).agg(
        F.count_distinct(F.when(F.col("own"), F.col("match_id"))).alias("matches"), mine("events").alias("own_events"),
        F.sum("events").alias("all_events"), mine("shots").alias("shots"), mine("goals").alias("goals"), mine("xg").alias("xg"),
    ).where("own_events > 0")
    share = (100.0 * F.col("own_events") / F.col("all_events")).alias("event_share")
    return found.select("team", "state", "matches", F.col("own_events").alias("events"), share, "shots", "goals", "xg")


def pass_network(events: DataFrame) -> DataFrame:
    """Completed passes from each player to each teammate in every match.

    `events` has match_id, id, index, team, player, type, pass_outcome and
    related_events; copies count once. The receiver is the player of the first
    related receipt after the pass. Passes without one are left out.
    """
    events = events.dropna(subset=["match_id", "id", "index", "team", "player"])
    events = with_clean_names(events.where(completed_pass() | (F.col("type") == "Ball Receipt*")), "team")
    receipts = events.where(F.col("type") == "Ball Receipt*").select(
        "match_id", "team", F.col("id").alias("related"), F.col("index").alias("received_at"), F.col("player").alias("receiver")
    )
    passes = events.where(completed_pass()).select(
        "match_id", "team", "id", "index", F.col("player").alias("passer"), F.explode(F.array_distinct("related_events")).alias("related")
    )
    received = passes.distinct().join(receipts.distinct(), ["match_id", "team", "related"]).where("received_at > index")
    linked = received.groupBy("match_id", "team", "id", "index", "passer").agg(F.min_by("receiver", "received_at").alias("receiver"))
    return linked.groupBy("match_id", "team", "passer", "receiver").agg(F.count_distinct("id").alias("passes"))
