"""Parquet tables with declared schemas.

Every reader declares its schema instead of inferring it, so a scan only
reads the footers it needs and the optimizer can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from touchline.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, FEED_SCHEMA, FIXTURE_SCHEMA, PROVIDER_SCHEMA


def table_path(root: str, name: str) -> str:
    """Path of table `name` stored as `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The whole event archive with its 22 columns; no rows when it is absent or empty."""
    try:
        df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return df.select(*ARCHIVE_COLUMNS)


def read_fixtures(spark: SparkSession, path: str) -> DataFrame:
    """Every catalogue listing, snapshots included."""
    return spark.read.schema(FIXTURE_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A dump of the event topic, one row per message, in the source's own columns."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_provider_events(spark: SparkSession, path: str) -> DataFrame:
    """Provider event frames with their declared schema (lists stay lists, NaN stays NaN)."""
    return spark.read.schema(PROVIDER_SCHEMA).parquet(path)
