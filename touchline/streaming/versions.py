"""An archive whose matches are replaced without disturbing its readers.

A merge writes the matches it touches to a folder of its own. They count only
once the merge has added its row to the list of versions, which is a single
small file. So readers see all of a merge or nothing, and a merge that fails
half-way leaves the archive as it was. Other matches' files stay untouched.

    <root>/events/version=<version>/match_id=<id>/   events, one row per (match_id, id)
    <root>/matches/version=<version>/                which matches the version replaced
    <root>/versions/                                 one row per finished merge
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.quality import history_dedup, upsert_events
from touchline.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from touchline.streaming.tables import read_batches

_EVENT_SCHEMA = T.StructType([*ARCHIVE_SCHEMA, T.StructField("version", T.StringType())])
#: Matches that are read by their folders; more are found by a join.
MAX_FOLDERS = 2_000


def _current_matches(spark: SparkSession, root: str) -> DataFrame:
    """(match_id, version): the newest finished version of every match."""
    finished = [row.version for row in read_batches(spark, f"{root}/versions", "version string").collect()]  # one row per merge
    replaced = read_batches(spark, f"{root}/matches", "match_id bigint, version string")
    return replaced.where(F.col("version").isin(finished)).groupBy("match_id").agg(F.max("version").alias("version"))


def read_versioned(spark: SparkSession, root: str, matches: DataFrame | None = None) -> DataFrame:
    """The archive's events, or those of `matches` (a table with match_id) alone."""
    current = _current_matches(spark, root)
    if matches is not None:
        current = current.join(matches, "match_id", "left_semi")
        some = current.limit(MAX_FOLDERS + 1).collect()
        if not some:
            return spark.createDataFrame([], ARCHIVE_SCHEMA)
        if len(some) <= MAX_FOLDERS:
            paths = [f"{root}/events/version={row.version}/match_id={row.match_id}" for row in some]
            found = spark.read.schema(_EVENT_SCHEMA).option("basePath", f"{root}/events").parquet(*paths)
            return found.select(*ARCHIVE_COLUMNS)
    events = read_batches(spark, f"{root}/events", _EVENT_SCHEMA)
    return events.join(current, ["match_id", "version"], "left_semi").select(*ARCHIVE_COLUMNS)


def _write_version(events: DataFrame, root: str) -> str:
    """Write whole matches as a new version; it counts from the moment its name is listed."""
    spark = events.sparkSession
    number = read_batches(spark, f"{root}/versions", "version string").count()
    version = f"{number:08d}-{uuid4().hex[:12]}"
    # A match stands in few files, but one with very many rows is split among tasks.
    ranged = events.repartitionByRange("match_id", "index").sortWithinPartitions("match_id", "index")
    ranged.write.partitionBy("match_id").parquet(f"{root}/events/version={version}")
    written = spark.read.schema("id string, match_id bigint").parquet(f"{root}/events/version={version}")
    written.select("match_id").distinct().write.parquet(f"{root}/matches/version={version}")
    return version


def _finish(spark: SparkSession, root: str, version: str) -> None:
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{root}/versions")


def create_versioned(history: DataFrame, root: str) -> None:
    """Start an archive at `root` from archive rows, one row per (match_id, id)."""
    _finish(history.sparkSession, root, _write_version(history_dedup(history), root))


def merge_events(spark: SparkSession, root: str, decoded: DataFrame) -> DataFrame:
    """Merge decoded messages (with partition and offset) into the archive; returns the archive.

    Only the messages' matches are read and written. One merge may run at a time.
    Merging the same messages again changes nothing.
    """
    touched = decoded.where("match_id IS NOT NULL AND id IS NOT NULL").select("match_id").distinct()
    merged = upsert_events(read_versioned(spark, root, touched), decoded)
    _finish(spark, root, _write_version(merged, root))
    return read_versioned(spark, root)
