"""Schemas shared by every job: the event archive, the feed topic and the catalogue."""

from pyspark.sql import types as T

# The 22 decoded event fields, in archive order.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("index", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("possession", T.IntegerType()),
        T.StructField("possession_team", T.StringType()),
        T.StructField("play_pattern", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("under_pressure", T.BooleanType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("pass_outcome", T.StringType()),
        T.StructField("shot_xg", T.DoubleType()),
        T.StructField("shot_outcome", T.StringType()),
        T.StructField("pass_length", T.DoubleType()),
        T.StructField("duel_type", T.StringType()),
    ]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]

# Fields whose JSON value must be a number or a boolean.
NUMERIC_FIELDS = [
    f.name
    for f in ARCHIVE_SCHEMA.fields
    if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.BooleanType))
]

# The event topic as a stream source (Kafka's columns) delivers it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One listing of a match in the provider's catalogue.
FIXTURE_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("competition_id", T.IntegerType()),
        T.StructField("season_id", T.IntegerType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("kickoff", T.TimestampNTZType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("match_status", T.StringType()),
        T.StructField("match_week", T.IntegerType()),
        T.StructField("competition_stage", T.StringType()),
        T.StructField("stadium", T.StringType()),
        T.StructField("referee", T.StringType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)
FIXTURE_COLUMNS = [f.name for f in FIXTURE_SCHEMA.fields]

# The provider's flattened event frame; missing doubles arrive as NaN.
PROVIDER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("index", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("possession", T.IntegerType()),
        T.StructField("possession_team", T.StringType()),
        T.StructField("play_pattern", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("location", T.ArrayType(T.DoubleType())),
        T.StructField("duration", T.DoubleType()),
        T.StructField("under_pressure", T.BooleanType()),
        T.StructField("pass_outcome", T.StringType()),
        T.StructField("pass_length", T.DoubleType()),
        T.StructField("pass_end_location", T.ArrayType(T.DoubleType())),
        T.StructField("shot_xg", T.DoubleType()),
        T.StructField("shot_outcome", T.StringType()),
        T.StructField("duel_type", T.StringType()),
        T.StructField("related_events", T.ArrayType(T.StringType())),
        T.StructField("match_id", T.LongType()),
    ]
)

# The 16 match features, home side first, each side in this order.
FEATURE_STATS = [
    "possession_count",
    "shots",
    "xg",
    "passes",
    "completed_passes",
    "pass_completion",
    "duels",
    "tackles",
]
FEATURE_NAMES = [f"{side}_{stat}" for side in ("home", "away") for stat in FEATURE_STATS]

# Outcome classes in sorted order; a model's probability vector follows it.
OUTCOME_CLASSES = ["away_win", "draw", "home_win"]
