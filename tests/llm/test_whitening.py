import math

import numpy as np
import pytest

from touchline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, key string"


def rounded(vectors):
    return [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    found = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 3).astype(np.float32).tolist()
    return found + found[:1] * 200 + found[5:9]


def check(spark, vectors, fitted, multiplicity):
    odd = [None, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA), multiplicity=multiplicity, components=5).collect()
    got.sort(key=lambda row: row.vec_id)
    assert [row.vec_id for row in got] == list(range(len(vectors)))
    x, fit = np.array(rounded(vectors)), np.array(rounded(fitted))
    n, sums = len(fit), fit.sum(axis=0)
    assert {row.n for row in got} == {n}
    assert [int(row.deviation) for row in got] == [sum(int(d) ** 2 for d in n * v - sums) for v in x]
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = ((x - sums / n) @ directions / np.sqrt(values))[:, ::-1][:, :5]
    actual = np.array([row.whitened for row in got])
    assert np.allclose(np.abs(actual), np.abs(expected), atol=1e-8)
    assert np.allclose(got[0].explained, values[::-1][:5] / values.sum())
    assert got[0].identity_error < 1e-9


def test_equals_a_plain_computation(spark, vectors):
    check(spark, vectors, vectors, True)


def test_each_different_vector_once(spark, vectors):
    check(spark, vectors, [list(v) for v in {tuple(x): v for x, v in zip(rounded(vectors), vectors)}.values()], False)


def test_equal_vectors_have_no_components(spark):
    got = whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [1.0, 2.0], "")], SCHEMA)).collect()
    assert [(row.n, row.deviation, row.whitened) for row in got] == [(3, 0, [])] * 3


def test_huge_entries_stay_exact(spark):
    got = whiten(spark.createDataFrame([(1, [1e30, 0.0], ""), (2, [-1e30, 0.0], ""), (3, [0.0, 1.0], "")], SCHEMA)).collect()
    x = [[2**52 + 100_000, 100_000], [100_000 - 2**52, 100_000], [100_000, 101_024]]
    sums = [sum(column) for column in zip(*x)]
    assert {row.vec_id: int(row.deviation) for row in got} == {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x, 1)}


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [], "")]])
def test_without_entries(spark, rows):
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row.vec_id, row.whitened) for row in got] == [(i, []) for i, v, _ in rows if v is not None]
