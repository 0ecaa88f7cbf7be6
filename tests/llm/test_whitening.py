"""Whitened embeddings against a dense eigenvalue decomposition of the same vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.whitening import strongest_components, whiten, whitened_embeddings


def _dense(rows):
    """By id: deviation and whitened values (signs left open), from the full covariance matrix."""
    x = {i: np.floor(256 * np.array(v, np.float64)).astype(np.int64) for i, v in rows}
    fit = np.array(sorted({tuple(v.tolist()) for v in x.values()}))
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    cov = centred.T @ centred / n
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    return {
        i: (sum(int(d) ** 2 for d in n * v - sums), np.abs((n * v - sums) / n @ vectors / np.sqrt(values))) for i, v in x.items()
    }, n, values / np.trace(cov)


def _same(found, rows):
    wanted, n, explained = _dense(rows)
    assert len(found) == 4 * len(rows)
    for r in found:
        deviation, white = wanted[r["vec_id"]]
        k = r["component"] - 1
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert abs(r["whitened"]) == pytest.approx(white[k], rel=1e-8, abs=1e-9)
        assert r["explained"] == pytest.approx(explained[k], rel=1e-9)
        assert r["identity_error"] < 1e-10


def test_odd_table_equals_dense_decomposition(spark, odd):
    given = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    rows = {r["vec_id"]: r["embedding"] for r in given if r["embedding"] and np.isfinite(np.array(r["embedding"], float)).all()}
    found = whitened_embeddings(spark, odd).collect()
    _same([r for r in {(r["vec_id"], r["component"]): r for r in found}.values()], list(rows.items()))


def test_vectors_that_are_left_out(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(40, 6)) * [5, 3, 2, 1, 0.5, 0.1])]
    odd = [(90, None), (91, []), (92, [1.0] * 7), (93, [float("nan")] * 6), (94, [None] * 6), (95, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    _same(whiten(table).collect(), rows)
    assert whiten(table.where("vec_id = 1")).count() == 0
    assert whiten(table.where("vec_id > 90")).count() == 0
    assert whiten(table.where("vec_id < 3")).count() == 3 * 2  # three points lie in a plane


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(5)
    axes, _ = np.linalg.qr(rng.normal(size=(50, 50)))
    values = np.concatenate([[10, 9.999, 9.999, 9.99], np.linspace(9.9, 0, 46)])
    matrix = axes * values @ axes.T
    found, vectors = strongest_components(lambda v: matrix @ v, 50, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
