"""Provider frames on their way to the topic: select, load, clean, order, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import nan_to_null


def select_matches(
    fixtures_latest: DataFrame, competition_id: int, season_id: int, limit: int | None = None
) -> DataFrame:
    """One competition season's matches; with a limit, the `limit` smallest match ids."""
    selected = fixtures_latest.where(
        (F.col("competition_id") == competition_id) & (F.col("season_id") == season_id)
    )
    if limit is not None:
        selected = selected.orderBy("match_id").limit(limit)
    return selected


def load_match_events(provider_events: DataFrame, matches: DataFrame) -> DataFrame:
    """Provider events of the listed matches only, stamped with the match they were fetched for.

    A left-semi join keeps the provider rows untouched; the match list is
    one season, so the planner broadcasts it and no event row is shuffled.
    """
    ids = matches.select("match_id").where(F.col("match_id").isNotNull())
    return provider_events.join(ids, "match_id", "left_semi").select(*provider_events.columns)


def normalize_events(events: DataFrame) -> DataFrame:
    """NaN becomes NULL in every double column, dates become ISO text; lists stay lists."""
    out = []
    for field in events.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(field.name).alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            out.append(F.date_format(field.name, "yyyy-MM-dd").alias(field.name))
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            out.append(F.date_format(field.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(field.name))
        else:
            out.append(F.col(field.name))
    return events.select(*out)


def encode_events(
    events: DataFrame,
    key_column: str = "match_id",
    columns: list[str] | None = None,
    keep: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Each row as one JSON object with explicit nulls, keyed by its match id as text.

    `columns` (default: all) go into the message; `keep` columns stay beside it.
    """
    body = columns if columns is not None else events.columns
    value = F.to_json(F.struct(*[F.col(c) for c in body]), {"ignoreNullFields": "false"})
    return events.select(*keep, F.col(key_column).cast("string").alias("key"), value.alias("value"))


# Index values per numbering bucket: a match is numbered bucket by bucket.
ORDER_BUCKET = 4096
_LAST_BUCKET = 2**62


def order_events(events: DataFrame, bucket_size: int = ORDER_BUCKET) -> DataFrame:
    """Adds `seq`, the 1-based position of each event in its match by index, ties by id.

    Events are numbered inside (match, index bucket) groups, and each bucket
    starts after the events of the match's earlier buckets, counted by a
    small aggregate. No window group is larger than one bucket, so a match
    with very many events is spread over many tasks.
    """
    bucket = F.coalesce(F.floor(F.col("index") / bucket_size), F.lit(_LAST_BUCKET)).alias("_bucket")
    keyed = events.select("*", bucket)
    counts = keyed.groupBy("match_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("match_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("match_id").alias("_m"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("match_id", "_bucket").orderBy(
        F.col("index").asc_nulls_last(), F.col("id").asc_nulls_last()
    )
    ranked = keyed.withColumn("_rn", F.row_number().over(within))
    joined = ranked.join(
        offsets, F.col("match_id").eqNullSafe(F.col("_m")) & (F.col("_bucket") == F.col("_b"))
    )
    return joined.select(*events.columns, (F.col("_offset") + F.col("_rn")).cast("int").alias("seq"))
