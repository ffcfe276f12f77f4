"""Jobs over the event topic dump and the provider frames that feed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import form, play, quality, stats
from touchline.plans.tables import Tables
from touchline.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from touchline.session import run_dir, shared_dir
from touchline.sinks import exports, publishing
from touchline.sources import provider
from touchline.sources.feed import classify_messages, decoded_struct


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message as partition, offset and the 22 decoded fields."""
    return Tables(spark, root).decoded_feed.select("partition", "offset", *ARCHIVE_COLUMNS)


def decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that are not clean events, with their text and the reason."""
    classified = classify_messages(Tables(spark, root).feed)
    return quarantined(classified)


def quarantined(classified: DataFrame) -> DataFrame:
    """Failed messages with their value as UTF-8 text, invalid bytes replaced."""
    text = F.make_valid_utf8(F.col("value").cast("string"))
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", text.alias("value"), "reason")


def active_matches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct match ids of the decoded feed (NULL included when present)."""
    return stats.active_matches(Tables(spark, root).decoded_feed)


def active_match_history(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows of the matches present in the feed.

    A left-semi join: the distinct ids of the feed are one row per match,
    which the planner broadcasts when their measured size allows.
    """
    t = Tables(spark, root)
    ids = t.decoded_feed.where(F.col("match_id").isNotNull()).select("match_id").distinct()
    return t.history.join(ids, "match_id", "left_semi").select(*ARCHIVE_COLUMNS)


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once by the topic."""
    return quality.duplicate_messages(Tables(spark, root).decoded_feed)


def out_of_order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered after a later event of the same match."""
    return quality.out_of_order_messages(Tables(spark, root).decoded_feed)


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Team spellings that differ from a catalogue name only by trimming or Unicode form."""
    t = Tables(spark, root)
    teams = t.history.select("team").unionByName(t.decoded_feed.select("team"))
    names = t.fixtures.select(F.explode(F.array("home_team", "away_team")).alias("name"))
    return quality.team_name_variants(teams, names)


def audit_match_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Matches of the archive and the topic that lost events, by gaps in their numbering and by their score."""
    t = Tables(spark, root)
    columns = ["match_id", "id", "index", "type", "team", "shot_outcome"]
    return quality.match_completeness(t.history.select(columns).unionByName(t.decoded_feed.select(columns)), t.fixtures_latest)


def kickoffs_when_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Each message's kick-off as it was listed when the message was delivered, beside the current one."""
    t = Tables(spark, root)
    return form.kickoffs_when_delivered(t.decoded_feed, t.fixtures)


def pass_network(spark: SparkSession, root: str) -> DataFrame:
    """Completed passes between the players of each team and match, in the provider's frames and the topic."""
    t = Tables(spark, root)
    columns = ["match_id", "id", "index", "team", "player", "type", "pass_outcome", "related_events"]
    schema = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("related_events", T.ArrayType(T.StringType()))])
    delivered = t.feed.select(decoded_struct(schema=schema).alias("event")).select("event.*")
    return play.pass_network(t.provider_events.select(columns).unionByName(delivered.select(columns)))


def history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The archive compacted to one row per (match_id, id)."""
    return quality.history_dedup(Tables(spark, root).history)


def upsert_feed_into_history(spark: SparkSession, root: str) -> DataFrame:
    """The archive with the decoded feed merged in, one row per (match_id, id)."""
    t = Tables(spark, root)
    return quality.upsert_events(t.history, t.decoded_feed)


# --- provider frames -------------------------------------------------------

PROVIDER_VIEW = ["id", "index", "period", "type", "team", "location", "shot_xg", "match_id"]


def load_match_events(
    spark: SparkSession, root: str, competition_id: int = 7, season_id: int = 303
) -> DataFrame:
    """Provider events of one season's matches, columns as the provider sends them."""
    t = Tables(spark, root)
    matches = provider.select_matches(t.fixtures_latest, competition_id, season_id)
    return provider.load_match_events(t.provider_events, matches).select(*PROVIDER_VIEW)


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Provider rows with NaN turned into NULL."""
    clean = provider.normalize_events(Tables(spark, root).provider_events)
    return clean.select("id", "match_id", "duration", "pass_length", "shot_xg", "location")


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned provider event as one JSON message keyed by its match."""
    return provider.encode_events(provider.normalize_events(Tables(spark, root).provider_events))


def order_events(spark: SparkSession, root: str) -> DataFrame:
    """Provider events numbered in index order within their match."""
    ordered = provider.order_events(Tables(spark, root).provider_events)
    return ordered.select("match_id", "id", "index", "seq")


def match_messages(fixtures: DataFrame, provider_events: DataFrame, competition_id: int, season_id: int) -> DataFrame:
    """One season's provider events as ordered JSON messages: match_id, seq, key, value."""
    ids = fixtures.where(
        (F.col("competition_id") == competition_id) & (F.col("season_id") == season_id)
    ).select("match_id")
    events = provider.normalize_events(provider.load_match_events(provider_events, ids))
    ordered = provider.order_events(events)
    return provider.encode_events(ordered, columns=events.columns, keep=("match_id", "seq"))


def publish_match_events(
    spark: SparkSession, root: str, competition_id: int = 7, season_id: int = 303
) -> DataFrame:
    """Publish one season's matches as JSON messages in index order to a text folder; returns them read back."""
    t = Tables(spark, root)
    messages = match_messages(t.fixtures, t.provider_events, competition_id, season_id)
    path = f"{run_dir(spark, 'event-topic')}/messages"
    exports.publish_match_messages(messages, path=path)
    back = spark.read.schema("match_id bigint, seq int, value string, key string").json(path)
    return back.select("match_id", "seq", "key", "value")


def publish_changed_events(spark: SparkSession, root: str) -> DataFrame:
    """Send the provider events that the topic lacks or holds in an older form; returns what was sent and why."""
    shared_dir(spark)
    t = Tables(spark, root)
    sent = publishing.publish_changes(t.provider_events, t.feed, f"{run_dir(spark, 'published')}/log")
    return sent.select("match_id", "id", "index", "reason")
