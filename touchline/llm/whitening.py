"""Whitened embeddings: uncorrelated components of variance one.

Entries are first rounded to whole numbers, so equal vectors can be grouped
exactly. Each different vector then counts with its multiplicity: sums, the
covariance and the whitening itself are computed once per different vector and
joined back to the rows. Sums stay whole numbers until the mean is taken off,
so no precision is lost to a large mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import shared_dir

#: Whole steps per unit of an entry, and what is added to each.
STEPS, SHIFT = 1024, 100_000
#: Entries beyond this many steps count as this many, so that all sums stay exact.
FARTHEST = 2.0**52


def whole_numbers(vector: str) -> Column:
    """The vector's entries as whole numbers of steps; null if one is null or not finite."""
    finite = F.forall(vector, lambda c: ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = lambda c: F.greatest(F.least(c.cast("double") * STEPS, F.lit(FARTHEST)), F.lit(-FARTHEST))
    return F.when(finite, F.transform(vector, lambda c: F.floor(steps(c)).cast("long") + SHIFT))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(numbers: np.ndarray, largest: int) -> np.ndarray:
    """The numbers in a type that holds results up to `largest`."""
    return numbers if largest < 2**62 else numbers.astype(object)


def _from_mean(x: np.ndarray, rows: int, sums: list[int]) -> np.ndarray:
    """rows * x - sums, exact."""
    largest = rows * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    return _exact(x, largest) * rows - np.array(sums, object if largest >= 2**62 else np.int64)


def _sums(distinct: DataFrame) -> list[int]:
    """The sum of every dimension over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, n = _matrix(batch.column(0)), batch.column(1).to_numpy()
            largest = int(np.abs(x).max(initial=0)) * int(n.sum())
            sums = [Decimal(int(total)) for total in _exact(n, largest) @ _exact(x, largest)]
            places = pa.array(range(len(sums)), pa.int32())
            yield pa.RecordBatch.from_arrays([places, pa.array(sums, pa.decimal128(38, 0))], names=["at", "total"])

    parts = distinct.select("x", "n").mapInArrow(add, "at int, total decimal(38,0)")
    return [int(row.total) for row in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]


def _products(vectors: DataFrame, centre) -> np.ndarray:
    """The weighted sum of v * v' over `vectors` (column 0, with weights n), each taken as `centre` makes it.

    Tasks hand on one row per dimension; the driver gets a square of the dimensions, however many rows there are.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            v = centre(_matrix(batch.column(0)))
            total = total + (v * batch.column(1).to_numpy()[:, None]).T @ v
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["at", "values"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, values in zip(batch.column(0).to_pylist(), _matrix(batch.column(1))):
                rows[at] = rows.get(at, 0) + values
        yield pa.RecordBatch.from_arrays([pa.array([*rows], pa.int32()), pa.array([*rows.values()], pa.list_(pa.float64()))], names=["at", "values"])

    schema = "at int, values array<double>"
    parts = vectors.mapInArrow(multiply, schema).repartition("at").mapInArrow(add, schema)
    return np.array([row["values"] for row in parts.orderBy("at").collect()])


def whiten(
    vectors: DataFrame, *, id_col: str = "vec_id", vector: str = "embedding", components: int = 8, multiplicity: bool = True
) -> DataFrame:
    """Project every vector on the leading components of the covariance, each scaled to variance one.

    Returns vec_id, n (rows that the fit counts), deviation (the squared distance
    from the mean, in steps and times n squared: a whole number), whitened (an
    array, the component of largest variance first), explained (each component's
    share of the variance) and identity_error (how far the covariance of the
    whitened vectors is from the identity, at most). Without `multiplicity` the
    fit counts each different vector once.

    Rows are left out if their vector is null, holds a null or a number that isn't
    finite, or has another length than most (the longer one at a tie). A component without variance can't be
    scaled and is left out, so equal vectors get empty arrays. Entries beyond
    `FARTHEST` steps count as that. Rows may share an id or lack one; each gets
    its result. An empty table gives no rows. Other columns are left out.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("vec_id"), whole_numbers(vector).alias("x")).where("x IS NOT NULL")
    rows = rows.withColumn("key", F.unhex(F.md5(F.array_join("x", ",").cast("binary"))))
    count = F.count(F.lit(1)).alias("rows")
    distinct = rows.groupBy("key", "x").agg(count).withColumn("n", F.col("rows") if multiplicity else F.lit(1).cast("long")).checkpoint()
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    most = lengths.orderBy(F.desc("rows"), F.desc("length")).limit(1).collect()
    result = "key binary, n long, deviation decimal(38,0), whitened array<double>, weight long"
    if not most or not most[0].length:
        # Vectors without entries have no distance and no components.
        plain = distinct.select("key", F.lit(most[0].n if most else 0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"))
        plain = plain.withColumn("whitened", F.array().cast("array<double>"))
        return _joined(rows, plain, [], 0.0)
    length, n = most[0].length, most[0].n
    distinct = distinct.where(F.size("x") == length)
    sums = _sums(distinct)

    def centred(x: np.ndarray) -> np.ndarray:
        return (_from_mean(x, n, sums) / n).astype(float)

    covariance = _products(distinct.select("x", "n"), centred) / n
    variances, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    kept = [i for i in range(length - 1, -1, -1) if variances[i] > trace * length * np.finfo(float).eps][:components]
    scaled = directions[:, kept] / np.sqrt(variances[kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            apart = _from_mean(x, n, sums)
            apart = _exact(apart, length * max(int(apart.max(initial=0)), -int(apart.min(initial=0))) ** 2)
            deviation = [Decimal(int(total)) for total in (apart * apart).sum(axis=1)]
            values = centred(x) @ scaled
            values = pa.array(list(values), pa.list_(pa.float64()))
            columns = [batch.column(0), pa.array([n] * len(x)), pa.array(deviation, pa.decimal128(38, 0)), values, batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "deviation", "whitened", "weight"])

    projected = distinct.select("key", "x", "n").mapInArrow(project, result).checkpoint()
    error = 0.0
    if kept:
        # A leading one gives the means along with the products.
        extended = projected.select(F.concat(F.array(F.lit(1.0)), "whitened").alias("v"), "weight")
        moments = _products(extended, lambda v: v) / n
        error = float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(kept))).max())
    return _joined(rows, projected, [float(variances[i] / trace) for i in kept], error)


def _joined(rows: DataFrame, distinct: DataFrame, explained: list[float], error: float) -> DataFrame:
    shares = F.array(*map(F.lit, explained)).cast("array<double>").alias("explained")
    found = rows.select("vec_id", "key").join(distinct, "key")
    return found.select("vec_id", "n", "deviation", "whitened", shares, F.lit(error).alias("identity_error"))
