"""Versioned model folders with a manifest, so readers never load a half-written model.

A save writes the model to a new folder `<store>/<version>/model` and only
then appends one row describing it to the manifest table `<store>/_versions`.
Readers take the newest manifest row, so a model being written, or one
whose save failed, is never visible. Old versions stay until removed by
the operator.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.StringType()),
    ]
)


@dataclass(frozen=True)
class SavedModel:
    version: str
    path: str
    model_type: str
    classes: list[str]
    features: list[str]
    timestamp: str

    def load(self) -> PipelineModel:
        return PipelineModel.load(self.path)


def manifest_path(store: str) -> str:
    return f"{store.rstrip('/')}/_versions"


def save_model(
    spark: SparkSession,
    store: str,
    model: PipelineModel,
    model_type: str,
    classes: list[str],
    features: list[str],
) -> SavedModel:
    """Write `model` as a new version and publish it in the manifest."""
    now = datetime.now(timezone.utc)
    version = f"{now.strftime('%Y%m%dT%H%M%S%fZ')}-{uuid.uuid4().hex[:8]}"
    path = f"{store.rstrip('/')}/{version}/model"
    model.write().save(path)
    saved = SavedModel(version, path, model_type, list(classes), list(features), now.isoformat())
    row = [(saved.version, saved.path, saved.model_type, saved.classes, saved.features, saved.timestamp)]
    spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(manifest_path(store))
    return saved


def save_report(rows: DataFrame, store: str, name: str) -> None:
    """Add a small table of quality figures to the reports beside the models, with the time."""
    rows.withColumn("reported_at", F.current_timestamp()).coalesce(1).write.mode("append").json(f"{store.rstrip('/')}/_reports/{name}")


def latest_model(spark: SparkSession, store: str) -> SavedModel | None:
    """The newest published version, or None when nothing was saved."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(store))
    except AnalysisException:
        return None
    newest = manifest.orderBy(F.col("version").desc()).limit(1).collect()
    if not newest:
        return None
    r = newest[0]
    return SavedModel(r.version, r.path, r.model_type, list(r.classes or []), list(r.features or []), r.timestamp)


class ModelCache:
    """Keeps the loaded model of a store and reloads it only when a newer version appears.

    The manifest is read at most every `refresh_seconds` (0: on every call).
    """

    def __init__(self, spark: SparkSession, store: str, refresh_seconds: float = 0.0):
        self.spark = spark
        self.store = store
        self.refresh_seconds = refresh_seconds
        self._saved: SavedModel | None = None
        self._model: PipelineModel | None = None
        self._checked = float("-inf")

    def get(self) -> tuple[SavedModel, PipelineModel] | None:
        now = time.monotonic()
        if self._saved is not None and now - self._checked < self.refresh_seconds:
            return self._saved, self._model
        self._checked = now
        newest = latest_model(self.spark, self.store)
        if newest is None:
            return None
        if self._saved is None or newest.version != self._saved.version:
            self._model = newest.load()
            self._saved = newest
        return self._saved, self._model
