"""Whitening against NumPy on made-up vectors."""

import numpy as np
import pytest

from paneflow.llm.whitening import whitened, whole_vector

OFFSET = 1_000_000


def brute(vectors, weights):
    """Centred and whitened vectors and the shares of variance, from all rows at once."""
    mean = np.average(vectors, axis=0, weights=weights)
    values, axes = np.linalg.eigh(np.cov(vectors.T, fweights=weights, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    return (vectors - mean) @ axes / np.sqrt(values), values / values.sum()


@pytest.mark.parametrize("by_count", [False, True])
def test_equals_numpy(spark, by_count):
    own = np.random.default_rng(3).integers(-40, 40, (60, 5)) @ np.triu(np.ones((5, 5), int)) + OFFSET
    rows = [(i, own[i % 60 if i < 90 else 7].tolist(), "x") for i in range(300)]  # one vector holds most rows
    got = whitened(spark.createDataFrame(rows, "vec_id long, vector array<long>, component string"), by_count=by_count)
    got = {(r.id, r.component): r for r in got.collect()}
    assert len(got) == 300 * 5
    counts = np.array([sum(v == own[i].tolist() for _, v, _ in rows) for i in range(60)]) if by_count else np.ones(60, int)
    white, shares = brute(own, counts)
    n, sums = int(counts.sum()), counts @ own
    for i, vector, _ in rows:
        at = own.tolist().index(vector)
        for c in range(5):
            row = got[i, c + 1]
            assert abs(row.whitened) == pytest.approx(abs(white[at, c]), abs=1e-9)
            assert row.explained == pytest.approx(shares[c]) and row.n == n and row.identity_error < 1e-9
            assert row.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(vector, sums, strict=True))


def test_odd_vectors(spark):
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1e300, 1.0]]
    good = [[0.5, 1.0], [1.5, 1.0], [0.5, 1.0], [-2.25, 1.0], [3.0], [5.0]]
    rows = spark.createDataFrame(list(enumerate(odd + good)), "vec_id long, v array<double>")
    got = whitened(rows.select("vec_id", whole_vector("v", 2).alias("vector"))).collect()
    # The second dimension has no variance; the single numbers are a space of their own.
    assert sorted((r.id, r.component, r.n) for r in got) == [(6, 1, 3), (7, 1, 3), (8, 1, 3), (9, 1, 3), (10, 1, 2), (11, 1, 2)]
    assert {r.deviation for r in got if r.id > 9} == {16}


def test_huge_deviation_is_null(spark):
    rows = spark.createDataFrame([(1, [0]), (2, [2**50])], "vec_id long, vector array<long>")
    assert {r.deviation for r in whitened(rows).collect()} == {None}


@pytest.mark.parametrize("vectors", [[], [[3, 4]], [[3, 4], [3, 4]]])
def test_nothing_to_whiten(spark, vectors):
    assert whitened(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")).count() == 0
