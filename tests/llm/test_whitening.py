"""Embedding whitening against numpy's full eigendecomposition."""

import math

import numpy as np
import pytest

from tripline.llm import whitening
from tripline.llm.whitening import Spectrum, secular_roots, whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string"


def test_secular_roots_are_eigenvalues():
    rng = np.random.default_rng(3)
    poles = np.sort(np.concatenate([rng.random(12) * 9, [5.0, 5.0 + 1e-9]]))
    vector = rng.normal(size=14)
    distances, roots = secular_roots(poles, vector**2)
    assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.outer(vector, vector)), rtol=1e-5)
    assert np.allclose(distances, poles - roots[:, None])


@pytest.mark.parametrize("kind", ["plain", "axes", "line", "equal"])
def test_spectra_of_parts_combine_to_the_whole(kind):
    rng = np.random.default_rng(7)
    rows = {"plain": rng.normal(size=(90, 6)), "axes": np.eye(6)[rng.integers(0, 6, 90)],
            "line": rng.normal(size=(90, 1)) * np.arange(6.0), "equal": np.ones((90, 6))}[kind]
    parts = [Spectrum(6) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i % 3].add(row)
    for part in parts[1:]:
        parts[0].merge(part)
    scatter = (rows - rows.mean(axis=0)).T @ (rows - rows.mean(axis=0))
    axes = parts[0].axes
    assert parts[0].n == 90 and np.allclose(parts[0].mean, rows.mean(axis=0))
    assert np.allclose(axes * parts[0].lengths @ axes.T, scatter, atol=1e-6)
    assert np.allclose(axes.T @ axes, np.eye(axes.shape[1]))


def expected(vectors, components):
    x = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes / np.sqrt(values), values, np.cov(fit.T, bias=True)


def test_equals_full_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(11)
    vectors = [[float(v) for v in row] for row in rng.normal(size=(80, 7)) * np.linspace(0.1, 2, 7)]
    vectors += [vectors[0]] * 40  # one vector holds a third of the rows
    # Rows that are left out, and an extra column named like the operator's own.
    odd = [None, [None] + vectors[0][1:], [math.nan] * 7, [math.inf] * 7, [], [0.5]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    result = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).orderBy("vec_id", "component").collect()
    n, deviation, white, values, covariance = expected(vectors, 4)
    assert [(r["vec_id"], r["component"]) for r in result] == [(i, c) for i in range(120) for c in range(1, 5)]
    assert {r["n"] for r in result} == {n}
    assert [r["deviation"] for r in result[::4]] == deviation.tolist()
    found = np.array([r["whitened"] for r in result]).reshape(-1, 4)
    assert np.allclose(found * np.sign(found[1]), white * np.sign(white[1]), atol=1e-9)
    assert np.allclose([r["explained"] for r in result[:4]], values / np.trace(covariance))
    assert result[0]["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, "")], [(1, [0.5, 0.25], ""), (2, [0.5, 0.25], "")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    flat = whiten(spark.createDataFrame([(1, [0.5, 0.25], ""), (1, [0.75, 0.25], ""), (None, [1.0, 0.25], "")], SCHEMA))
    assert sorted(r["component"] for r in flat.collect()) == [1, 1, 1]
