"""Whitened components against a full eigendecomposition in memory."""

from __future__ import annotations

import math

import numpy as np
import pytest

from graphloom.llm.whitening import whitened_components

SCHEMA = "vec_id bigint, embedding array<float>"


def test_components_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))
               + 3).astype(np.float32)
    rows = whitened_components(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA).repartition(7),
        components=5).collect()
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    away = (n * x - sums) / n
    values, basis = np.linalg.eigh(away.T @ away / n)
    values, basis = values[::-1], basis[:, ::-1]
    want = away @ basis / np.sqrt(values)
    got = np.zeros((n, 5))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n
        assert r["deviation"] == int(((n * x[r["vec_id"]] - sums) ** 2).sum())
        assert r["explained"] == pytest.approx(
            values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    assert len(rows) == 5 * n
    assert np.allclose(np.abs(got), np.abs(want[:, :5]), atol=1e-8)


def test_unusable_vectors_and_dependent_dimensions(spark):
    usable = [(i, [float(i), 2.0 * i, 1.0, float(i % 3)]) for i in range(20)]
    odd = [(None, [5.0, 10.0, 1.0, 2.0]), (30, None), (31, []),
           (32, [1.0, None, 1.0, 1.0]), (33, [1.0, math.nan, 1.0, 1.0]),
           (34, [1.0, math.inf, 1.0, 1.0]), (35, [1e30, 1.0, 1.0, 1.0]),
           (36, [1.0, 2.0])]
    rows = whitened_components(spark.createDataFrame(
        usable + odd + usable[:1], SCHEMA)).collect()
    # Two of the four dimensions depend on others: two components are left.
    assert {r["component"] for r in rows} == {1, 2}
    assert len(rows) == 2 * 22 and {r["n"] for r in rows} == {22}
    assert {r["vec_id"] for r in rows} == {None, *range(20)}
    assert rows[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("data", [
    [], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, data):
    assert whitened_components(spark.createDataFrame(data, SCHEMA)).count() == 0


def test_nearly_dependent_dimensions_stay_apart(spark):
    rng = np.random.default_rng(1)
    wide = rng.normal(size=300) * 1e6
    fine = rng.normal(size=300)
    rows = whitened_components(spark.createDataFrame(
        [(i, [float(a), float(b)]) for i, (a, b) in enumerate(zip(wide, fine))],
        "vec_id bigint, embedding array<double>")).collect()
    assert {r["component"] for r in rows} == {1, 2}
    assert rows[0]["identity_error"] < 1e-4
    # Times the number of rows, a million squared is beyond a long.
    assert any(r["deviation"] is None for r in rows)
