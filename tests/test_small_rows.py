"""Statistics, catalogue and window jobs on small rows built by the test, odd rows included."""

import datetime

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from touchline.operators import alerts, catalogue, features, stats, windows
from touchline.schema import ARCHIVE_SCHEMA, FIXTURE_SCHEMA

# (match_id, index, period, timestamp, team, player, type, pass_outcome, shot_xg, shot_outcome)
GOLDEN = [
    (1, 1, 1, "00:00:10.000", "A", "a1", "Pass", None, None, None),
    (1, 2, 1, "00:00:20.000", "A", "a2", "Pass", "Incomplete", None, None),
    (1, 3, 1, "00:00:30.000", "B", "b1", "Duel", None, None, None),
    (1, 4, 1, "00:04:59.000", "A", "a1", "Shot", None, 0.25, "Saved"),
    (1, 5, 1, "00:05:00.000", "B", "b1", "Pass", None, None, None),
    (1, 6, 1, "00:05:10.000", "B", "b2", "Shot", None, 0.1, "Saved"),
    (1, 7, 2, "00:00:05.000", "A", "a2", "Shot", None, 0.875, "Goal"),
    (1, 8, 2, "00:00:15.000", "A", None, "Carry", None, None, None),
    (2, 1, 1, "00:00:10.000", "C", "c1", "Duel", None, None, None),
    (2, 2, 1, "00:00:20.000", "A", "a1", "Pass", "Out", None, None),
    (3, 1, 1, "00:00:10.000", "B", "b1", "Pass", None, None, None),
    (None, None, None, None, None, None, None, None, None, None),
]


def events(spark, rows=GOLDEN):
    out = []
    for m, i, p, ts, team, player, typ, po, xg, so in rows:
        values = {f.name: None for f in ARCHIVE_SCHEMA.fields}
        values.update(
            id=None if m is None else f"{m}-{i}", match_id=m, index=i, period=p, timestamp=ts, team=team,
            player=player, type=typ, pass_outcome=po, shot_xg=xg, shot_outcome=so,
        )
        out.append(tuple(values[f.name] for f in ARCHIVE_SCHEMA.fields))
    return spark.createDataFrame(out, ARCHIVE_SCHEMA)


def fixtures(spark, rows):
    full = []
    for match_id, home, away, kickoff, updated, hs, as_ in rows:
        values = {f.name: None for f in FIXTURE_SCHEMA.fields}
        values.update(
            match_id=match_id, home_team=home, away_team=away, kickoff=kickoff, last_updated=updated,
            home_score=hs, away_score=as_, competition_id=7, season_id=303,
        )
        full.append(tuple(values[f.name] for f in FIXTURE_SCHEMA.fields))
    return spark.createDataFrame(full, FIXTURE_SCHEMA)


KICK = datetime.datetime(2024, 1, 6, 12, 0)
T0 = datetime.datetime(2024, 1, 1)


def test_team_stats_golden(spark):
    result = stats.team_stats(events(spark)).collect()
    assert_same_rows(
        result,
        [
            ("A", 6, 0.5625, 4 / 3, 1 / 3),
            ("B", 4, 0.1, 2.0, 1.0),
            ("C", 1, None, None, None),
            (None, 1, None, None, None),
        ],
    )


def test_label_threshold_is_strict(spark):
    labelled = stats.label_by_xg(stats.match_team_stats(events(spark)))
    labels = {(r.match_id, r.team): r.label for r in labelled.collect()}
    assert labels[(1, "A")] == 1.0 and labels[(1, "B")] == 0.0 and labels[(2, "A")] == 0.0


def test_alerts_golden(spark):
    rates = alerts.shot_rate_alerts(events(spark)).collect()
    assert_same_rows(rates, [(1, 3, 8, 3 / 8)])
    best = alerts.big_chance_alerts(events(spark), threshold=0.5).collect()
    assert_same_rows(best, [(1, 7, "1-7", "A", "a2", 0.875)])


def test_big_chance_ties_and_nan(spark):
    rows = [
        (5, 3, 1, "00:01:00.000", "A", "x", "Shot", None, 0.9, None),
        (5, 2, 1, "00:02:00.000", "B", "y", "Shot", None, 0.9, None),
        (5, 2, 1, "00:02:00.000", "B", "y", "Shot", None, 0.9, None),
        (6, 1, 1, "00:01:00.000", "A", "x", "Shot", None, float("nan"), None),
    ]
    best = alerts.big_chance_alerts(events(spark, rows)).collect()
    assert_same_rows(best, [(5, 2, "5-2", "B", "y", 0.9)])


def test_fixtures_latest_and_results(spark):
    listings = fixtures(
        spark,
        [
            (1, "A", "B", KICK, T0, None, None),
            (1, "A", "B", KICK, T0 + datetime.timedelta(days=3), 2, 1),
            (2, "C", "A", KICK, T0, 0, 0),
            (3, "A", "B", None, T0, None, None),
        ],
    )
    latest = catalogue.fixtures_latest(listings)
    assert latest.count() == 3
    labels = catalogue.label_by_result(latest).collect()
    assert_same_rows(labels, [(1, 2, 1, "home_win"), (2, 0, 0, "draw")])


def test_assign_sides_unlisted_matches(spark):
    listings = fixtures(spark, [(1, "A", "B", KICK, T0, None, None)])
    sides = catalogue.assign_sides(events(spark), catalogue.fixtures_latest(listings)).collect()
    assert_same_rows(sides, [(1, "A", "B"), (2, "A", "C")])


def test_windows_golden(spark):
    listings = catalogue.fixtures_latest(
        fixtures(spark, [(1, "A", "B", KICK, T0, 2, 1), (2, "C", "A", KICK, T0, 0, 0), (3, "B", "D", KICK, T0, 0, 1)])
    )
    tables = windows.window_tables(windows.with_event_time(events(spark), listings))
    possession = {
        (r.match_id, r.team_name, r.window_start): r.possession_percentage
        for r in windows.possession_windows(tables).collect()
    }
    w0, w1, w2 = KICK, KICK + datetime.timedelta(minutes=5), KICK + datetime.timedelta(hours=1)
    assert possession == {
        (1, "A", w0): 75.0,
        (1, "B", w0): 25.0,
        (1, "B", w1): 100.0,
        (1, "A", w2): 100.0,
        (2, "A", w0): 50.0,
        (2, "C", w0): 50.0,
        (3, "B", w0): 100.0,
    }
    sums = tables.groupBy("match_id", "window_start").agg(F.sum("possession_percentage").alias("s")).collect()
    assert all(abs(r.s - 100.0) < 1e-9 for r in sums)
    feats = features.match_features_latest(tables, listings).collect()
    by_match = {r.match_id: r for r in feats}
    assert set(by_match) == {1, 2}
    m1 = by_match[1]
    assert (m1.home_possession_count, m1.home_shots, m1.home_xg, m1.home_passes) == (100.0, 1.0, 0.875, 2.0)
    assert (m1.home_completed_passes, m1.home_pass_completion) == (1.0, 0.5)
    assert (m1.away_possession_count, m1.away_shots, m1.away_xg, m1.away_pass_completion) == (100.0, 1.0, 0.1, 1.0)


def test_first_half_features_small(spark):
    listings = catalogue.fixtures_latest(fixtures(spark, [(1, "A", "B", KICK, T0, 2, 1)]))
    row = features.first_half_features(events(spark), listings).collect()
    assert len(row) == 1
    r = row[0]
    assert r.home_possession_count == 100.0 * 3 / 6 and r.away_possession_count == 50.0
    assert (r.home_shots, r.home_xg, r.home_passes, r.home_completed_passes, r.home_pass_completion) == (
        1.0, 0.25, 2.0, 1.0, 0.5,
    )
    assert (r.away_duels, r.away_tackles, r.away_shots, r.away_xg) == (1.0, 0.0, 1.0, 0.1)


def test_align_features_fills_and_orders(spark):
    df = spark.createDataFrame([(1, 2.0, None, 7.0)], "match_id bigint, away_xg double, home_shots double, extra double")
    aligned = features.align_features(df)
    assert aligned.columns[0] == "match_id" and len(aligned.columns) == 17
    r = aligned.collect()[0]
    assert r.away_xg == 2.0 and r.home_shots == 0.0 and r.home_tackles == 0.0


def test_history_summary_counts_null_once(spark):
    r = stats.history_summary(events(spark)).collect()[0]
    assert (r.events, r.matches, r.teams) == (12, 4, 4)


def test_column_profile_reports_missing_and_extra(spark):
    df = events(spark).drop("duel_type").withColumn("index", F.col("index").cast("bigint")).withColumn("extra", F.lit(1))
    profile = {r.column: r for r in stats.column_profile(df).collect()}
    assert profile["duel_type"].present is False and profile["duel_type"].nulls is None
    assert profile["index"].type_ok is False and profile["index"].nulls == 1
    assert profile["extra"].present is True and profile["extra"].type_ok is None
    assert profile["team"].type_ok is True and profile["team"].nulls == 1


def test_select_matches_limit_takes_smallest_ids(spark, data_dir):
    from touchline.sources.provider import select_matches
    from touchline.sources.tables import read_fixtures

    latest = catalogue.fixtures_latest(read_fixtures(spark, f"{data_dir}/sf0.1/fixtures.parquet"))
    every = sorted(r.match_id for r in select_matches(latest, 7, 303).collect())
    assert len(every) > 2
    limited = [r.match_id for r in select_matches(latest, 7, 303, limit=2).collect()]
    assert sorted(limited) == every[:2]


def test_shot_rate_alert_over_a_whole_batch(spark):
    batch = alerts.shot_rate_alerts(events(spark), by=()).collect()
    assert [(r.shots, r.events) for r in batch] == [(3, 12)]
    empty = spark.createDataFrame([], ARCHIVE_SCHEMA)
    assert alerts.shot_rate_alerts(empty, by=()).count() == 0


def test_player_load_joins_places_within_a_period(spark):
    places = [(1, "[0.0,0.0]"), (1, "[3.0,4.0]"), (1, None), (1, "[3.0,10.0]"), (2, "[50.0,50.0]"), (2, "[50.0,51.5]")]
    rows = [(1, i, period, None, "A", "a1", "Carry", None, None, None) for i, (period, _) in enumerate(places)]
    rows += [(1, 9, 1, None, "A", "a2", "Carry", None, None, None), (1, 10, 1, None, "A", None, "Carry", None, None, None)]
    located = events(spark, rows).withColumn("location", F.element_at(F.array(*[F.lit(p) for _, p in places], *[F.lit(None)] * 5), F.col("index") + 1))
    located = located.withColumn("under_pressure", F.when(F.col("index") < 2, True))
    result = stats.player_match_load(located.union(located)).orderBy("player").collect()
    assert [tuple(r) for r in result] == [(1, "A", "a1", 6, 2, 12.5), (1, "A", "a2", 1, 0, 0.0)]
