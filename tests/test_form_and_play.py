"""Form before a match, deserved points, play by state of the score and passing networks, on rows made up by the tests."""

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from touchline.operators import catalogue, form, play
from touchline.plans.sql import reference_sql
from touchline.schema import ARCHIVE_SCHEMA, FIXTURE_SCHEMA

EVENT = ("match_id", "id", "index", "team", "type", "shot_xg", "shot_outcome")


def rows(spark, schema, names, values):
    empty = dict.fromkeys(schema.fieldNames())
    return spark.createDataFrame([tuple({**empty, **dict(zip(names, v))}.values()) for v in values], schema)


@pytest.fixture(scope="module")
def league(spark):
    """Twelve years of six teams with late scores, corrections, moved days and unplayed matches; events of some matches."""
    rng = random.Random(5)
    listings, events = [], []
    for match in range(260):
        home, away = rng.sample("ABCDEF", 2)
        day = datetime.date(2010, 1, 1) + datetime.timedelta(days=match * 17 if match < 30 else 1500 + match * 11)
        names = (match, rng.choice([1, 2]), day.year, home, away)
        for _ in range(rng.randint(1, 4)):
            updated = datetime.datetime.combine(day, datetime.time()) + datetime.timedelta(days=rng.choice([-3, 0, 1, 2, 40, 300]), seconds=len(listings))
            score = (rng.randint(0, 3), rng.randint(0, 3)) if rng.random() < 0.8 else (None, None)
            listings.append((*names, day + datetime.timedelta(days=rng.choice([0, 0, 1])), *score, updated))
        for i in range(rng.choice([0, 12])):
            event = (match, f"{match}-{i}", i or None, rng.choice([home, home, away, "X", None]), rng.choice(["Shot", "Shot", "Pass", "Own Goal For"]))
            events += [(*event, rng.choice([None, 0.1, 0.5]), rng.choice(["Goal", "Saved", None]))] * rng.choice([1, 1, 2])
    names = ("match_id", "competition_id", "season_id", "home_team", "away_team", "match_date", "home_score", "away_score", "last_updated")
    return rows(spark, FIXTURE_SCHEMA, names, listings), rows(spark, ARCHIVE_SCHEMA, EVENT, events)


def by_sql(league, name):
    import duckdb

    con = duckdb.connect()
    for table, frame in zip(("fixtures", "event_history"), league):
        con.register(table, frame.toArrow())
    return con.execute(reference_sql(name)).fetchall()


def test_form_uses_only_what_was_known(league):
    fixtures, events = league
    found = form.prematch_form(fixtures, catalogue.fixtures_latest(fixtures), events).collect()
    assert_same_rows(found, by_sql(league, "prematch_form"))
    assert {r.matches for r in found} == set(range(6))


def test_play_by_state_of_the_score(league):
    fixtures, events = league
    found = play.game_state_stats(events, catalogue.fixtures_latest(fixtures))
    assert_same_rows(found.collect(), by_sql(league, "game_state_stats"))
    assert {r.state for r in found.collect()} == {"leading", "level", "trailing"}


def test_expected_points_equal_all_ways_a_match_could_end(league):
    fixtures, events = league
    latest = catalogue.fixtures_latest(fixtures)
    shots = {}
    for e in events.collect():
        match = shots.setdefault(e.match_id, {})
        if e.type == "Shot" and e.shot_xg is not None:
            match[e.id] = (e.team, e.shot_xg)
    expected = {}
    for m in latest.where("home_score IS NOT NULL").collect():
        if m.match_id not in shots:
            continue
        tries = [t for t in shots[m.match_id].values() if t[0] in (m.home_team, m.away_team)]
        due = [0.0, 0.0]
        for ends in itertools.product((0, 1), repeat=len(tries)):
            chance, lead = 1.0, 0
            for (team, p), goal in zip(tries, ends):
                chance *= p if goal else 1 - p
                lead += goal * (1 if team == m.home_team else -1)
            due[0] += chance * (3 if lead > 0 else lead == 0)
            due[1] += chance * (3 if lead < 0 else lead == 0)
        for team, value in zip((m.home_team, m.away_team), due):
            key = (m.competition_id, m.season_id, team)
            expected[key] = expected.get(key, 0) + value
    found = {(r.competition_id, r.season_id, r.team): r.expected_points for r in play.expected_points_table(events, latest).collect()}
    assert found == pytest.approx(expected)


def test_passes_go_to_the_first_related_receipt(spark):
    passed = lambda i, index, team, player, related, outcome=None, match=1: (match, i, index, team, player, "Pass", outcome, related)
    received = lambda i, index, team, player, match=1: (match, i, index, team, player, "Ball Receipt*", None, None)
    events = [
        passed("p1", 1, "Café", "a", ["r2", "r1"]), passed("p1", 1, "Café ", "a", ["r1", "r2"]), received("r1", 2, "Café", "b"), received("r2", 3, "Café", "c"),
        passed("p2", 4, "Café", "a", ["r3", "r1", "r0"], "Complete"), received("r3", 6, " Café", "b"), received("r3", 6, "Café", "b"), received("r0", 5, "Other", "x"),
        passed("p3", 7, "Café", "b", ["r4"], "Out"), received("r4", 8, "Café", "a"), passed("p4", 9, "Café", "b", None), passed("p5", 10, None, "b", ["r4"]),
        passed("p1", 1, "Café", "a", ["r9"], match=2), received("r9", 2, "Café", "a", match=2), passed(None, None, None, None, None, match=None),
    ]
    frame = spark.createDataFrame(
        events, "match_id long, id string, index int, team string, player string, type string, pass_outcome string, related_events array<string>"
    )
    assert_same_rows(play.pass_network(frame).collect(), [(1, "Café", "a", "b", 2), (2, "Café", "a", "a", 1)])


def test_kickoff_is_that_listed_at_delivery(spark):
    at = lambda hour: datetime.datetime(2024, 5, 1, hour)
    fixtures = rows(spark, FIXTURE_SCHEMA, ("match_id", "kickoff", "last_updated"), [(1, at(15), at(2)), (1, at(18), at(6)), (1, at(18), at(6))])
    messages = spark.createDataFrame(
        [(0, 0, 1, at(1)), (0, 1, 1, at(2)), (0, 2, 1, at(5)), (0, 3, 1, at(6)), (0, 4, None, at(6))],
        "partition int, offset long, match_id long, delivered_at timestamp_ntz",
    )
    found = {r.offset: (r.listed, r.kickoff, r.kickoff_now) for r in form.kickoffs_when_delivered(messages, fixtures).collect()}
    assert found == {0: (False, at(15), at(18)), 1: (True, at(15), at(18)), 2: (True, at(15), at(18)), 3: (True, at(18), at(18)), 4: (False, None, None)}


def test_no_matches_give_no_rows(league):
    fixtures, events = league
    latest = catalogue.fixtures_latest(fixtures)
    assert form.prematch_form(fixtures.limit(0), latest.limit(0), events).count() == 0
    assert play.expected_points_table(events.limit(0), latest).count() == 0
    assert play.game_state_stats(events.limit(0), latest).count() == 0
    assert form.prematch_form(fixtures, latest, events.limit(0)).where(F.col("xg_matches") > 0).count() == 0
