"""Whitening and hard negatives against plain numpy, on small tables with odd rows."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlens.llm import hard_negatives, spectrum, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, x string, rank int, pair long, row string"
BIG = 2**60 + 1
ODD = [(None, None), (5_000, None), (5_001, [None, 1.0, 2.0, 3.0]), (5_002, [math.nan, 1.0, 2.0, 3.0]), (5_003, [math.inf, 1.0, 2.0, 3.0])]


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, None, None, None, None) for i, v, label in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Ids, vectors and labels with ties, copies and repeated rows; all vectors are made up."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4)).round(1)
    x[100:180] = x[0]
    rows = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(x)]
    return [*rows, rows[7], rows[8], (BIG, [0.5, -0.5, 1.0, 2.0], 1)]


def test_whitening_by_numpy(spark, vectors):
    odd = [(i, v, 1) for i, v in ODD] + [(None, [0.1, 0.2, 0.3, 0.4], None)]
    got = whitening.whitened_components(table(spark, vectors + odd)).toPandas()
    x = np.floor(64 * np.array([v for _, v, _ in vectors] + [[0.1, 0.2, 0.3, 0.4]]))
    fitted = np.unique(x, axis=0)
    n, centred = len(fitted), fitted - fitted.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    whitened = (x - fitted.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 4 * len(x) and set(got["n"]) == {n}
    found = sorted((round(abs(w), 6), c) for w, c in zip(got["whitened"], got["component"], strict=True))
    assert np.allclose(found, sorted((round(abs(w), 6), c + 1) for row in whitened for c, w in enumerate(row)), atol=2e-6)
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1] / values.sum())
    assert got["identity_error"].max() < 1e-9
    sums = fitted.sum(axis=0)
    assert got["deviation"].sum() == 4 * int(((n * x - sums) ** 2).sum())


def test_whitening_keeps_large_ids(spark, vectors):
    rows = whitening.whitened_components(table(spark, [*vectors, (None, [1.0, 2.0, 3.0, 4.0], 1)])).select("vec_id").distinct()
    assert {BIG, None} <= {row.vec_id for row in rows.collect()}


def test_whitening_without_variance(spark):
    assert whitening.whitened_components(table(spark, [])).count() == 0
    assert whitening.whitened_components(table(spark, [(i, [1.0, 2.0], 1) for i in range(5)])).count() == 0
    flat = whitening.whitened_components(table(spark, [(i, [float(i % 3), 1.0, 2.0 * (i % 3)], 1) for i in range(9)]))
    assert {row.component for row in flat.collect()} == {1}


def test_roots_and_vectors_of_known_matrices(spark):
    rng = np.random.default_rng(3)
    # Integer rows that are orthogonal give a matrix with known roots: one double, and two that differ by 1 in 10 ** 18.
    h = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    wanted = [10**18 + 1, 10**18, 7, 7]
    matrix = h.T @ np.diag(np.array(wanted, object)) @ h
    polynomial = spectrum.characteristic_polynomial(spark, matrix)
    roots = spectrum.greatest_roots(polynomial, 4)
    assert [(round(value), m) for value, m in roots] == [(4 * wanted[0], 1), (4 * wanted[1], 1), (28, 2)]
    first = spectrum.eigenvectors(matrix, *roots[0])[0].astype(float)
    assert np.allclose(np.abs(first), 0.5) and np.allclose(first * np.sign(first[0]), h[0].astype(float) / 2)
    pair = spectrum.eigenvectors(matrix, Decimal(28), 2).astype(float)
    assert np.allclose(pair @ pair.T, np.eye(2)) and np.allclose(pair @ h[:2].T.astype(float), 0)
    x = rng.integers(-9, 10, (20, 6)).astype(object)
    coefficients = spectrum.characteristic_polynomial(spark, x.T @ x)
    assert np.allclose(np.array(coefficients[::-1], float), np.poly((x.T @ x).astype(float)))


def plain_negatives(rows, percent=80):
    ids, labels = (np.array([row[i] for row in rows]) for i in (0, 2))
    x = np.floor(256 * np.array([v for _, v, _ in rows]))
    found = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(int(ids[a]), int(ids[p]), r, int(ids[i]), int(scores[p]), int(scores[i])) for r, i in enumerate(fit[:5], 1)]
    return sorted(found)


def test_hard_negatives_by_comparing_all(spark, vectors):
    odd = [(i, v, 1) for i, v in ODD] + [(6_000, [1.0, 2.0, 3.0, 4.0], None), (None, [1.0, 2.0, 3.0, 4.0], 1)]
    once = list({row[0]: row for row in vectors}.values())
    found = hard_negatives.mine_hard_negatives(table(spark, vectors + odd), F.col("vec_id") % 10 == 0, codes=4)
    assert sorted(map(tuple, found.collect())) == plain_negatives(once)


def test_hard_negatives_of_few_rows(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert hard_negatives.mine_hard_negatives(table(spark, []), anchor).count() == 0
    assert hard_negatives.mine_hard_negatives(table(spark, [(10, [1.0, 0.0], 1)]), anchor).count() == 0
    rows = table(spark, [(10, [1.0, 0.0], 1), (11, [1.0, 0.0], 1), (12, [0.9, 0.5], 2), (13, [0.5, 0.5], 2)])
    assert [tuple(row) for row in hard_negatives.mine_hard_negatives(rows, anchor).collect()] == [(10, 11, 1, 12, 65_536, 58_880)]


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2_000, 6))
    index = hard_negatives.MultiIndex(np.arange(2_000), np.zeros(2_000), x, hard_negatives.codebooks(x, 8))
    anchor, seen = x[0], []
    for rows, rest in index.best_first(anchor, rows=50):
        seen += rows.tolist()
        others = np.setdiff1d(np.arange(2_000), seen)
        assert not len(others) or (x[others] @ anchor).max() <= rest
    assert sorted(seen) == list(range(2_000))
