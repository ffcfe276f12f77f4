"""Topic jobs checked against brute-force Python over the same decoded rows."""

from collections import defaultdict

import pytest

from tests.compare import assert_same_rows
from touchline.operators import quality
from touchline.plans import topic
from touchline.plans.tables import Tables
from touchline.schema import ARCHIVE_SCHEMA


def test_duplicate_messages_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = Tables(spark, root).decoded_feed.select("match_id", "id", "offset", "value").collect()
    groups = defaultdict(list)
    for r in rows:
        if r.match_id is not None and r.id is not None:
            groups[(r.match_id, r.id)].append(r)
    expected = [
        (k[0], k[1], len(g), min(x.offset for x in g), max(x.offset for x in g), len({bytes(x.value) for x in g}) == 1)
        for k, g in groups.items()
        if len(g) >= 2
    ]
    result = topic.duplicate_messages(spark, root)
    assert_same_rows(result.collect(), expected)
    assert expected, "the topic has repeated messages"


@pytest.mark.parametrize("folder, bucket", [("sf0.01", 4096), ("sf0.01", 7), ("odd", 5)])
def test_out_of_order_brute_force(spark, data_dir, folder, bucket):
    root = f"{data_dir}/{folder}"
    rows = (
        Tables(spark, root)
        .decoded_feed.select("partition", "offset", "match_id", "index", "delivered_at")
        .where("match_id IS NOT NULL AND index IS NOT NULL")
        .collect()
    )
    by_match = defaultdict(list)
    for r in rows:
        by_match[r.match_id].append(r)
    expected = []
    for match_id, msgs in by_match.items():
        msgs.sort(key=lambda r: (r.delivered_at, r.partition, r.offset))
        for i, m in enumerate(msgs):
            before = msgs[:i]
            if before and max(b["index"] for b in before) > m["index"]:
                first = next(b for b in msgs if b["index"] > m["index"])
                delay = m.delivered_at - first.delivered_at
                us = (delay.days * 86400 + delay.seconds) * 1_000_000 + delay.microseconds
                expected.append((m.partition, m.offset, match_id, m["index"], max(b["index"] for b in before), us))
    result = quality.out_of_order_messages(Tables(spark, root).decoded_feed, index_bucket=bucket)
    assert_same_rows(result.collect(), expected)
    assert expected, "the topic has late messages"


def test_team_name_variants_small(spark):
    # Spellings made up for the test: trailing space, decomposed accent, a case change and an unrelated name.
    events = spark.createDataFrame(
        [("Real Cañada",), ("Real Cañada ",), ("Real Cañada ",), ("Real Cañada",), ("real cañada",), ("Otro",), (None,)],
        "team string",
    )
    names = spark.createDataFrame([("Real Cañada",), ("Club B",)], "name string")
    result = quality.team_name_variants(events, names)
    assert_same_rows(
        result.collect(), [("Real Cañada ", "Real Cañada", 2), ("Real Cañada", "Real Cañada", 1)]
    )


def test_upsert_rules(spark):
    from touchline.schema import ARCHIVE_SCHEMA

    def row(id_, match_id, index, team, player=None):
        values = {f.name: None for f in ARCHIVE_SCHEMA.fields}
        values.update(id=id_, match_id=match_id, index=index, team=team, player=player)
        return tuple(values[f.name] for f in ARCHIVE_SCHEMA.fields)

    archive = spark.createDataFrame(
        [row("a", 1, 1, "X"), row("a", 1, 1, "X", "p"), row("b", 1, 2, "Y"), row(None, 1, 3, "Y"), row("c", None, 4, "Y")],
        ARCHIVE_SCHEMA,
    )
    feed_rows = [(0, 5) + row("b", 1, 2, "Y2"), (1, 2) + row("b", 1, 2, "Y3"), (0, 9) + row("d", 2, 1, "Z")]
    feed = spark.createDataFrame(feed_rows, "partition int, offset bigint, " + ARCHIVE_SCHEMA.simpleString()[7:-1])
    merged = {(r.match_id, r.id): r for r in quality.upsert_events(archive, feed).collect()}
    assert set(merged) == {(1, "a"), (1, "b"), (2, "d")}
    assert merged[(1, "a")].player == "p"
    assert merged[(1, "b")].team == "Y3"
    again = quality.upsert_events(quality.upsert_events(archive, feed), feed)
    assert_same_rows(again.collect(), list(merged.values()))


def test_active_match_history_keeps_copies(spark, data_dir):
    root = f"{data_dir}/odd"
    t = Tables(spark, root)
    ids = {r.match_id for r in t.decoded_feed.select("match_id").distinct().collect() if r.match_id is not None}
    expected = [r for r in t.history.collect() if r.match_id in ids]
    assert_same_rows(topic.active_match_history(spark, root).collect(), expected)


@pytest.mark.parametrize("bucket", [4096, 3])
def test_order_events_brute_force(spark, bucket):
    from touchline.sources.provider import order_events

    # Rows made up for the test: repeated indexes, NULL indexes and a NULL match.
    rows = [(m, i, f"e{k}") for k, (m, i) in enumerate([(1, 5), (1, 2), (1, 2), (1, None), (1, 9), (2, 1), (None, 3), (None, 1)])]
    df = spark.createDataFrame(rows, "match_id bigint, index int, id string")
    got = sorted((r.match_id or 0, r.id, r.seq) for r in order_events(df, bucket_size=bucket).collect())
    expected = []
    for m in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == m), key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        expected += [(m or 0, r[2], i + 1) for i, r in enumerate(ordered)]
    assert got == sorted(expected)


def test_completeness_finds_gaps_and_wrong_scores(spark):
    schema = "match_id long, id string, index int, type string, team string, shot_outcome string"
    rows = [
        (1, "a", 1, "Pass", "Réal", None),
        (1, "b", 2, "Shot", "Re\u0301al ", "Goal"),  # another Unicode form, and a space
        (1, "b", 2, "Shot", "Re\u0301al ", "Goal"),
        (1, "c", 3, "Own Goal For", "B", None),
        (2, "d", 2, "Shot", "B", "Goal"),
        (2, "e", 5, "Pass", None, None),
        (3, "f", 1, "Pass", "A", None),
        (3, "g", 3, "Pass", "A", None),
        (4, "h", None, "Pass", "A", None),
        (None, "i", 7, "Pass", "A", None),
    ]
    listed = [(1, "Réal", "B", 1, 1), (2, "A", "B", 1, 0), (4, "A", "B", None, 0), (5, "A", "B", 0, 0)]
    fixtures = spark.createDataFrame(listed, "match_id long, home_team string, away_team string, home_score int, away_score int")
    result = quality.match_completeness(spark.createDataFrame(rows, schema), fixtures).orderBy("match_id")
    assert [tuple(r) for r in result.collect()] == [
        (1, 3, 0, None, 1, 1, True, True),
        (2, 5, 3, 1, 0, 1, False, False),
        (3, 3, 1, 2, None, None, None, False),
        (4, 0, 0, None, 0, 0, None, True),
    ]
