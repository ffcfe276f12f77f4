"""Merging into the archive match by match, and match-to-date totals that don't read it."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from touchline.operators.quality import upsert_events
from touchline.operators.stats import match_team_stats
from touchline.plans.tables import Tables
from touchline.streaming import versions


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


def files(root):
    return {str(path): path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")}


def test_a_merge_writes_only_the_matches_it_touches(spark, tables, scratch):
    versions.create_versioned(tables.history, scratch)
    before = files(scratch)
    expected = upsert_events(tables.history, tables.decoded_feed).collect()
    assert_same_rows(versions.merge_events(spark, scratch, tables.decoded_feed).collect(), expected)
    after = files(scratch)
    assert before.items() <= after.items()
    touched = {f"match_id={r.match_id}" for r in tables.decoded_feed.select("match_id").distinct().collect()}
    assert {Path(path).parent.name for path in after.keys() - before.keys() if "/events/" in path} <= touched
    assert_same_rows(versions.merge_events(spark, scratch, tables.decoded_feed).collect(), expected)


def test_a_merge_that_stops_half_way_changes_nothing(spark, tables, scratch, monkeypatch):
    versions.create_versioned(tables.history, scratch)
    before = versions.read_versioned(spark, scratch).collect()

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "_finish", stop)
        with pytest.raises(RuntimeError):
            versions.merge_events(spark, scratch, tables.decoded_feed)
    assert_same_rows(versions.read_versioned(spark, scratch).collect(), before)
    merged = versions.merge_events(spark, scratch, tables.decoded_feed).collect()
    assert_same_rows(merged, upsert_events(tables.history, tables.decoded_feed).collect())


def test_many_matches_are_found_by_a_join(spark, tables, scratch, monkeypatch):
    versions.create_versioned(tables.history, scratch)
    some = tables.history.select("match_id").distinct()
    by_path = versions.read_versioned(spark, scratch, some).collect()
    monkeypatch.setattr(versions, "MAX_FOLDERS", 1)
    assert_same_rows(versions.read_versioned(spark, scratch, some).collect(), by_path)
