"""Lazy access to the tables of one folder, with the derived inputs most jobs share."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.catalogue import fixtures_latest
from touchline.operators.windows import window_tables, with_event_time
from touchline.sources.feed import decode_events
from touchline.sources.tables import read_feed, read_fixtures, read_history, read_provider_events, table_path


class Tables:
    """The tables under `root`. Every property is a lazy DataFrame; nothing runs until an action."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @cached_property
    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("event_history"))

    @cached_property
    def fixtures(self) -> DataFrame:
        return read_fixtures(self.spark, self.path("fixtures"))

    @cached_property
    def fixtures_latest(self) -> DataFrame:
        return fixtures_latest(self.fixtures)

    @cached_property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("feed_messages"))

    @cached_property
    def decoded_feed(self) -> DataFrame:
        """Every feed message decoded, with partition, offset, delivery time `delivered_at` and raw value."""
        messages = self.feed.withColumnRenamed("timestamp", "delivered_at")
        return decode_events(messages, keep=("partition", "offset", "delivered_at", "value"))

    @cached_property
    def provider_events(self) -> DataFrame:
        return read_provider_events(self.spark, self.path("provider_events"))

    @cached_property
    def kickoffs(self) -> DataFrame:
        """Current kick-off of every listed match: (match_id, kickoff)."""
        return fixtures_latest(self.fixtures, ["kickoff"])

    @cached_property
    def sides(self) -> DataFrame:
        """Current home and away team of every listed match: (match_id, home_team, away_team)."""
        return fixtures_latest(self.fixtures, ["home_team", "away_team"])

    @cached_property
    def timed_history(self) -> DataFrame:
        return with_event_time(self.history, self.kickoffs)

    @cached_property
    def window_tables(self) -> DataFrame:
        return window_tables(self.timed_history)
