"""A text quality classifier: naive Bayes features with a linear support vector machine.

Features are indicators of n-grams: each pair of neighbouring bytes that
occurs in the text, and neighbouring words that are equal, by how often that
happens. An indicator's value is the logarithm of the ratio of its smoothed
shares in the two classes. A linear model with hinge loss is fitted to these
values by dual coordinate descent, one example at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from touchline.llm.text import utf8

PAIRS = 1 << 16
#: Least numbers of neighbouring equal words that have an indicator each.
REPEATS = (1, 2, 4, 8, 16, 32)
FEATURES = PAIRS + len(REPEATS)


def indicators(text: bytes) -> np.ndarray:
    """The features that a UTF-8 text has, in rising order."""
    values = np.frombuffer(text, np.uint8)
    present = np.zeros(FEATURES, bool)
    present[(values[:-1].astype(np.int32) << 8) | values[1:]] = True
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    for at, least in enumerate(REPEATS):
        present[PAIRS + at] = repeats >= least
    return np.flatnonzero(present)


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature, already multiplied by the log-count ratios, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Between 0 and 1; higher means that class 1 is likelier."""
        margin = self.weights[indicators(text)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_rows(examples: list[np.ndarray], labels: np.ndarray, penalty: float = 1.0, rounds: int = 10, seed: int = 0) -> QualityModel:
    """Fit the model to examples given by their features, with labels 0 and 1."""
    counts = np.ones((2, FEATURES))
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(labels > 0, 1.0, -1.0)
    weights, bias = np.zeros(FEATURES), 0.0
    duals, values = np.zeros(len(examples)), [ratio[features] for features in examples]
    norms = [v @ v + 1 for v in values]
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(examples)):
            gradient = signs[i] * (weights[examples[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), penalty)
            if step := (dual - duals[i]) * signs[i]:
                weights[examples[i]] += step * values[i]
                bias += step
                duals[i] = dual
                moved = max(moved, abs(step))
        if moved < 1e-4:
            break
    return QualityModel(weights * ratio, bias)


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text: str = "text", max_rows: int = 20_000) -> QualityModel:
    """Fit the classifier to labelled documents.

    `labels` has the ids and `quality`, 0 or 1; other values, null ids and ids
    without document are passed over. The fit uses about `max_rows` labelled
    documents at most, chosen by a hash of the id, so its cost doesn't grow
    with the table. With no usable label every text scores 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull())
    usable = usable.groupBy(F.col(id_col).alias("_id")).agg(F.max("quality").cast("int").alias("_label"))
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([indicators(value).astype("<u4").tobytes() for value in utf8(texts)], pa.binary())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [*batches]
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by("id")
        examples = [np.frombuffer(value, "<u4") for value in table["features"].to_pylist()]
        model = fit_rows(examples, table["label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    # The chosen ids are bounded by max_rows, so they can go to every executor.
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "_id")
    rows = rows.select(F.col("_id").alias("id"), F.col("_label").alias("label"), features("text").alias("features"))
    found = rows.repartition(1).mapInArrow(fit, "weights binary, bias double").collect()
    if not found:
        return QualityModel(np.zeros(FEATURES), 0.0)
    return QualityModel(np.frombuffer(found[0].weights), found[0].bias)


def quality_score(model: QualityModel) -> Callable[..., Column]:
    """A column function that scores whole texts; null counts as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(value) for value in utf8(texts)], pa.float64())

    return score.asNondeterministic()  # or Spark runs it once more for each filter on its result
