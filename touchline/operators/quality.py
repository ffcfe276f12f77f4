"""Data-quality jobs over the archive and the topic: copies, late messages, name spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import null_field_count
from touchline.schema import ARCHIVE_COLUMNS


def history_dedup(events: DataFrame, columns: list[str] = ARCHIVE_COLUMNS) -> DataFrame:
    """One row per (match_id, id): the copy with the fewest NULL event fields; undecoded rows dropped.

    A `min_by` aggregate picks the copy, so copies are reduced inside each
    task before the shuffle however many there are.
    """
    keyed = events.where(F.col("match_id").isNotNull() & F.col("id").isNotNull())
    best = keyed.groupBy("match_id", "id").agg(
        F.min_by(F.struct(*columns), null_field_count(ARCHIVE_COLUMNS)).alias("_row")
    )
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def upsert_events(archive: DataFrame, feed: DataFrame, columns: list[str] = ARCHIVE_COLUMNS) -> DataFrame:
    """Merge decoded feed rows into archive rows, one row per (match_id, id).

    A feed copy wins over an archive copy; among feed copies the highest
    (partition, offset); among archive copies the one with the fewest NULL
    fields. Running the merge again with the same feed gives the same rows.
    """
    old = archive.where(F.col("match_id").isNotNull() & F.col("id").isNotNull()).select(
        *columns,
        F.struct(
            F.lit(0).alias("from_feed"),
            F.lit(-1).alias("partition"),
            F.lit(-1).cast("long").alias("offset"),
            (-null_field_count(ARCHIVE_COLUMNS)).alias("filled"),
        ).alias("_rank"),
    )
    new = feed.where(F.col("match_id").isNotNull() & F.col("id").isNotNull()).select(
        *columns,
        F.struct(
            F.lit(1).alias("from_feed"),
            F.col("partition"),
            F.col("offset"),
            F.lit(0).alias("filled"),
        ).alias("_rank"),
    )
    best = (
        old.unionByName(new)
        .groupBy("match_id", "id")
        .agg(F.max_by(F.struct(*columns), F.col("_rank")).alias("_row"))
    )
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def duplicate_messages(decoded: DataFrame) -> DataFrame:
    """Events the topic delivered more than once.

    Input: decoded messages with `offset` and the raw `value`. same_value
    compares the smallest and largest value bytes of the copies.
    """
    keyed = decoded.where(F.col("match_id").isNotNull() & F.col("id").isNotNull())
    copies = keyed.groupBy("match_id", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.min("value") == F.max("value")).alias("same_value"),
    )
    return copies.where(F.col("copies") >= 2)


# Index values per lookup bucket when finding the first larger index delivered.
LATE_INDEX_BUCKET = 4096


def out_of_order_messages(decoded: DataFrame, index_bucket: int = LATE_INDEX_BUCKET) -> DataFrame:
    """Messages delivered after a message of the same match with a larger index.

    Input: decoded messages with `partition`, `offset` and the delivery time
    `delivered_at`. Delivery order within a match is (delivered_at,
    partition, offset). max_index_before is the largest index delivered
    before the message; delay_us is its delivery time minus that of the first
    message of the match delivered with a larger index.

    No window runs over all messages of a match. The running maximum is
    taken inside (match, delivery second) groups and carried across seconds
    by a small per-second aggregate. The first message delivered with a
    larger index always set a new running maximum (a "record"), and records
    rise in index as they are delivered, so it is the record with the smallest
    index above the late one: looked up inside (match, index bucket) groups,
    then in the nearest higher bucket that holds a record.
    """
    rows = decoded.where(F.col("match_id").isNotNull() & F.col("index").isNotNull()).select(
        "partition", "offset", "match_id", "index", "delivered_at",
        F.date_trunc("second", "delivered_at").alias("_second"),
    )
    second_max = rows.groupBy("match_id", "_second").agg(F.max("index").alias("_second_max"))
    earlier_seconds = Window.partitionBy("match_id").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    carried = second_max.select("match_id", "_second", F.max("_second_max").over(earlier_seconds).alias("_carried"))
    earlier_in_second = (
        Window.partitionBy("match_id", "_second")
        .orderBy("delivered_at", "partition", "offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = (
        rows.withColumn("_inside", F.max("index").over(earlier_in_second))
        .join(carried, ["match_id", "_second"])
        .withColumn("max_index_before", F.greatest("_inside", "_carried"))
    )
    before = F.col("max_index_before")
    marked = ranked.select(
        "partition", "offset", "match_id", "index", "delivered_at", "max_index_before",
        (before > F.col("index")).alias("_late"),
        F.when(before.isNull() | (F.col("index") > before), F.col("delivered_at")).alias("_record_time"),
        F.floor(F.col("index") / index_bucket).alias("_bucket"),
    ).where(F.col("_late") | F.col("_record_time").isNotNull())

    # First record of every bucket, and for each bucket the first record of the nearest higher one.
    firsts = (
        marked.where(F.col("_record_time").isNotNull())
        .groupBy("match_id", "_bucket")
        .agg(F.min_by("_record_time", "index").alias("_bucket_first"))
    )
    late_buckets = marked.where(F.col("_late")).select("match_id", "_bucket").distinct()
    higher = Window.partitionBy("match_id").orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_first = late_buckets.join(firsts, ["match_id", "_bucket"], "full").select(
        "match_id", "_bucket", F.last("_bucket_first", ignorenulls=True).over(higher).alias("_next_first")
    )
    # Inside a bucket, walk down the index: the record just above a late message comes just before it.
    # Records of equal index sort after the late message, so they never count.
    down = (
        Window.partitionBy("match_id", "_bucket")
        .orderBy(
            F.col("index").desc(),
            F.col("_record_time").isNotNull(),
            F.col("delivered_at").desc(),
            F.col("partition").desc(),
            F.col("offset").desc(),
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    found = marked.withColumn("_above", F.last("_record_time", ignorenulls=True).over(down)).where(F.col("_late"))
    found = found.join(next_first, ["match_id", "_bucket"], "left")
    first_above = F.coalesce(F.col("_above"), F.col("_next_first"))
    return found.select(
        "partition",
        "offset",
        "match_id",
        "index",
        "max_index_before",
        F.timestamp_diff("MICROSECOND", first_above, F.col("delivered_at")).alias("delay_us"),
    )


@F.pandas_udf(T.StringType())
def _nfc_trimmed(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()))


def with_clean_names(rows: DataFrame, column: str) -> DataFrame:
    """Rows with the names in `column` trimmed and in one Unicode form; rows without a name go.

    The Python helper sees each different spelling once.
    """
    names = rows.select(column).distinct().withColumn("_clean", _nfc_trimmed(column))
    return rows.join(names, column).withColumn(column, F.col("_clean")).drop("_clean")


def match_completeness(events: DataFrame, fixtures_latest: DataFrame) -> DataFrame:
    """Per match: numbers missing from its event index, and whether its goals agree with the listed score.

    Copies of an event count once. `first_missing` is the lowest number from 1
    to `last_index` that no event has. Team names are compared trimmed and in
    one Unicode form. Goals and `score_agrees` are null for unlisted matches.
    """
    events = events.where(F.col("match_id").isNotNull())
    present = events.select("match_id", F.col("index").cast("long").alias("at")).distinct()
    numbered = present.where("at > 0")
    last = present.groupBy("match_id").agg(
        F.greatest(F.max("at"), F.lit(0)).alias("last_index"), F.count_if(F.col("at") > 0).alias("n_present")
    )
    # The lowest gap is at 1 or right after a number that is there, so no match is sorted as a whole.
    after = numbered.select("match_id", (F.col("at") + 1).alias("at")).union(last.select("match_id", F.lit(1).cast("long")))
    gaps = after.join(numbered, ["match_id", "at"], "left_anti").groupBy("match_id").agg(F.min("at").alias("gap"))

    goal = (F.col("type") == "Own Goal For") | ((F.col("type") == "Shot") & (F.col("shot_outcome") == "Goal"))
    goals = events.where(goal & F.col("id").isNotNull()).select("match_id", "id", "team").distinct()
    goals = goals.select("match_id", "id", _nfc_trimmed("team").alias("team"))
    listed = fixtures_latest.select(
        "match_id", "home_score", "away_score", _nfc_trimmed("home_team").alias("home"), _nfc_trimmed("away_team").alias("away")
    )
    scored = listed.join(goals, "match_id", "left").groupBy("match_id", "home_score", "away_score").agg(
        F.count_distinct(F.when(F.col("team") == F.col("home"), F.col("id"))).alias("home_goals"),
        F.count_distinct(F.when(F.col("team") == F.col("away"), F.col("id"))).alias("away_goals"),
    )
    known = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    agrees = F.when(known, (F.col("home_goals") == F.col("home_score")) & (F.col("away_goals") == F.col("away_score")))
    scored = scored.select("match_id", "home_goals", "away_goals", agrees.alias("score_agrees"))

    missing = F.col("last_index") - F.col("n_present")
    return last.join(gaps, "match_id").join(scored, "match_id", "left").select(
        "match_id",
        F.col("last_index").cast("int").alias("last_index"),
        missing.alias("missing_events"),
        F.when(F.col("gap") <= F.col("last_index"), F.col("gap").cast("int")).alias("first_missing"),
        "home_goals",
        "away_goals",
        "score_agrees",
        ((missing == 0) & F.coalesce("score_agrees", F.lit(True))).alias("complete"),
    )


def team_name_variants(event_teams: DataFrame, catalogue_names: DataFrame) -> DataFrame:
    """Event spellings that are not a catalogue name but equal one after trimming and NFC.

    Input: `event_teams` has a `team` column (one row per event, from any
    source); `catalogue_names` has a `name` column. The Python helper runs
    on distinct spellings only, after Spark has counted the events.
    """
    names = catalogue_names.where(F.col("name").isNotNull()).select("name").distinct()
    spellings = (
        event_teams.where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(names, F.col("team") == F.col("name"), "left_anti")
    )
    normalized = spellings.withColumn("_norm", _nfc_trimmed("team"))
    return normalized.join(names, F.col("_norm") == F.col("name")).select(
        F.col("team").alias("spelling"), F.col("name").alias("catalogue_name"), "rows"
    )
