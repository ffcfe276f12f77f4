"""Physical plans: pruned scans, pushed filters, partial aggregation, broadcast catalogue joins."""

import re

from touchline.plans import reports
from touchline.sources.feed import decode_events
from touchline.sources.tables import read_feed, read_history
from touchline.streaming.archive import archive_batch, matches_of, seed_archive


def plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_team_stats_reads_four_columns_and_aggregates_partially(spark, data_dir, capsys):
    text = plan(reports.team_stats(spark, f"{data_dir}/sf0.01"), capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["pass_outcome", "shot_xg", "team", "type"]
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


def test_event_time_joins_the_catalogue_by_broadcast(spark, data_dir, capsys):
    text = plan(reports.possession_windows(spark, f"{data_dir}/sf0.01"), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_live_batch_reads_only_its_matches(spark, data_dir, scratch, capsys):
    root = f"{data_dir}/sf0.01"
    archive = f"{scratch}/archive"
    seed_archive(read_history(spark, f"{root}/event_history.parquet"), archive)
    batch = decode_events(read_feed(spark, f"{root}/feed_messages.parquet")).where("match_id = 100003")
    archive_batch(batch, 1, archive, "t")
    text = plan(matches_of(spark, archive, batch, base_history=f"{root}/event_history.parquet"), capsys)
    assert "match_id=100003" in text
    # A one-value IN list is rewritten as an equality; either way it reaches the Parquet scan.
    assert re.search(r"PushedFilters: \[[^\]]*(In\(match_id, \[100003\]\)|EqualTo\(match_id,100003\))", text)


def test_dedup_and_latest_listing_reduce_before_the_shuffle(spark, data_dir, capsys):
    from touchline.plans import topic

    root = f"{data_dir}/sf0.01"
    assert "partial_min_by" in plan(topic.history_dedup(spark, root), capsys)
    assert "partial_max_by" in plan(reports.fixtures_latest(spark, root), capsys)
