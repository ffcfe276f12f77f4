"""Publishing each event once, and squads from stored summaries."""

import datetime
import random
from collections import defaultdict

from pyspark.sql import functions as F

from touchline.operators import squads
from touchline.plans.tables import Tables
from touchline.sinks.publishing import  publish_changes
from touchline.sources.provider import encode_events, normalize_events


def as_topic(messages):
    """Encoded events as a made-up topic dump."""
    stamp = F.expr("TIMESTAMP_NTZ '2024-01-01 00:00:00'")
    value = F.col("value").cast("binary").alias("value")
    return messages.select(value, F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), stamp.alias("timestamp"))


def test_messages_keep_index_order(spark, data_dir, scratch):
    events = Tables(spark, f"{data_dir}/sf0.001").provider_events
    empty = spark.createDataFrame([], "value binary, partition int, offset long, timestamp timestamp_ntz")
    assert publish_changes(events, empty, f"{scratch}/log").count() == events.count()
    order = defaultdict(list)
    for row in spark.read.parquet(f"{scratch}/log").select("key", "index", F.input_file_name().alias("file")).collect():
        order[row.key, row.file].append(row["index"])
    assert all(found == sorted(found) for found in order.values()) and len({key for key, _ in order}) == len(order)


def test_squads_of_any_period(spark, scratch):
    rng, rows, dates = random.Random(1), [], []
    for match in range(60):
        dates.append((match, datetime.date(2024, 1, 1) + datetime.timedelta(days=rng.randint(0, 120))))
        for team in rng.sample("ABC", 2):
            rows += [(match, team, f"{team}{rng.randint(0, 60)}") for _ in range(40)]
    rows += [(None, "A", "x"), (1, None, "x"), (1, "A", None), (99, "A", "unlisted")]
    events = spark.createDataFrame(rows, "match_id long, team string, player string")
    for part in (events, events.limit(500)):  # repeated rows change nothing
        squads.append_summaries(part, f"{scratch}/s")
    found = squads.squad_rotation(squads.read_summaries(spark, f"{scratch}/s"), spark.createDataFrame(dates, "match_id long, match_date date"))
    when, players = dict(dates), defaultdict(set)
    for match, team, player in rows:
        if match in when and team and player:
            players[match, team].add(player)
    got = {(r.match_id, r.team): r for r in found.collect()}
    assert set(got) == set(players)
    for (match, team), row in got.items():
        near = [m for m, t in players if t == team and 0 <= (when[match] - when[m]).days < 30]
        exact = len(set().union(*(players[m, team] for m in near)))
        assert row.matches == len(near) and abs(row.players_active - exact) <= 0.05 * exact
