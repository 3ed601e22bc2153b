from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from margin_engine.llm.whitening import (
    characteristic_polynomial,
    fit,
    identity_error,
    largest_roots,
    run_whitening,
    scatter,
    usable_vectors,
    whiten,
)


@pytest.fixture(scope="module")
def vectors(spark):
    def make(rows):
        return spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector int, id string, n long")

    return make


def plain_polynomial(matrix):
    """Coefficients, constant term first, by Faddeev and LeVerrier's recurrence in fractions."""
    size = len(matrix)
    step, coefficients = np.zeros((size, size), object), [Fraction(1)]
    for k in range(1, size + 1):
        step = matrix @ step + coefficients[-1] * np.eye(size, dtype=object)
        coefficients.append(-Fraction(int((matrix @ step).trace())) / k)
    return [int(c) for c in reversed(coefficients)]


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(1)
    half = rng.integers(-10**6, 10**6, (7, 5)).astype(object)
    matrix = half @ half.T  # rank 5: two roots are 0
    found = characteristic_polynomial(spark, matrix)
    assert found == plain_polynomial(matrix)
    roots = largest_roots(found, 7, int(np.trace(matrix)))
    assert roots[5:] == [0, 0]
    assert np.allclose([float(r) for r in roots[:5]], np.linalg.eigvalsh(matrix.astype(float))[:1:-1], rtol=1e-9)


def test_repeated_roots_count_each():
    # (x - 2)^2 (x - 3)^2 and x^3 (x - 5)
    assert largest_roots([36, -60, 37, -10, 1], 4, 100) == [3, 3, 2, 2]
    assert largest_roots([0, 0, 0, -5, 1], 4, 100) == [5, 0, 0, 0]


def test_equal_variances_give_orthogonal_components(vectors):
    corners = [[float(a), float(b), float(c)] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    rows = usable_vectors(vectors([(i, v, 0, "", 0) for i, v in enumerate(corners)]), "vec_id", "embedding")
    found = fit(rows)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(3))
    assert identity_error(rows, found) < 1e-12


def test_odd_rows(vectors):
    odd = [None, [None, 1.0], [nan, 1.0], [1.0, inf], [], [1.0], [1e30, 0.0], [0.5, 1.5], [0.5, 1.5], [-2.25, 0.001], [3.0, 7.0]]
    rows = usable_vectors(vectors([(None if i == 7 else i, v, 0, "", 0) for i, v in enumerate(odd)]), "vec_id", "embedding")
    found = fit(rows)
    assert sorted((r.id for r in whiten(rows, found).collect()), key=str) == [10, 8, 9, None]
    assert found.n == 4 and identity_error(rows, found) < 1e-12
    for few in ([], [(1, [1.0, 2.0], 0, "", 0)], [(1, [], 0, "", 0)], [(1, [1.0, 2.0], 0, "", 0)] * 3):
        rows = usable_vectors(vectors(few), "vec_id", "embedding")
        assert not len(fit(rows).variances) and all(r.whitened == [] for r in whiten(rows, fit(rows)).collect())


def test_sums_of_large_entries_are_exact(vectors):
    big = [[2.0**29, 3.0], [-(2.0**29), 5.0], [2.0**28 + 32, 1.0]]
    n, sums, matrix = scatter(usable_vectors(vectors([(i, v, 0, "", 0) for i, v in enumerate(big)]), "vec_id", "embedding"))
    x = np.array([[floor(1024 * c) + 100_000 for c in v] for v in big], dtype=object)
    assert sums.tolist() == x.sum(0).tolist()
    assert matrix.tolist() == (3 * x.T @ x - np.outer(x.sum(0), x.sum(0))).tolist()


def test_the_query_equals_plain_whitening(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    kept = [(r.vec_id, r.embedding) for r in rows if r.embedding and all(c is not None and abs(c) < inf for c in r.embedding)]
    x = np.array([[floor(1024 * c) + 100_000 for c in v] for _, v in kept])
    n, away = len(x), len(x) * x - x.sum(0)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    found = run_whitening(spark, odd)
    assert found.dtypes == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
        ("whitened", "double"), ("explained", "double"), ("identity_error", "double"),
    ]
    found = found.toPandas()
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-10
    for c in range(1, 9):
        part = found[found.component == c]
        assert np.allclose(part.explained, values[-c] / values.sum(), rtol=1e-10)
        expected = sorted(zip([i for i, _ in kept], (away**2).sum(1), np.abs(away @ components[:, -c]) / n / values[-c] ** 0.5))
        got = sorted(zip(part.vec_id, part.deviation, part.whitened.abs()))
        assert [g[:2] for g in got] == [e[:2] for e in expected]
        assert np.allclose([g[2] for g in got], [e[2] for e in expected], atol=1e-8)
