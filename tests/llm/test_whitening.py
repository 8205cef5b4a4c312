"""Whitening against an eigenvalue decomposition in one place. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from embudo.llm import jobs
from embudo.llm.whitening import fit_whitening, solve_right, whiten


def frame(spark, rows):
    return spark.createDataFrame([(i, [int(x) for x in row]) for i, row in enumerate(rows)], "vec_id long, vector array<long>")


def test_triangular_solve():
    rng = np.random.default_rng(1)
    upper = np.triu(rng.normal(size=(7, 7))) + 5 * np.eye(7)
    rows = rng.normal(size=(20, 7))
    assert np.allclose(solve_right(rows, upper) @ upper, rows)


@pytest.mark.parametrize("spread", [1, 10_000])
def test_components_match_the_covariance(spark, spread):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(400, 6)) * np.array([90 * spread, 50, 20, 9, 5, 3]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1000
    rows = np.vstack([rows, rows[:150]]).astype(np.int64)  # repeated vectors count once
    fitted = fit_whitening(frame(spark, rows))
    distinct = np.unique(rows, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert fitted.count == len(distinct) and fitted.sums.tolist() == distinct.sum(0).tolist()
    assert np.allclose(fitted.variances[:4], values[::-1][:4], rtol=1e-6) and fitted.identity_error < 1e-6
    found = {r["doc"].vec_id: r for r in whiten(frame(spark, rows), fitted).collect()}
    for i, row in enumerate(rows):
        wanted = (row - distinct.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
        assert np.allclose(np.abs(found[i]["whitened"][:4]), np.abs(wanted[:4]), atol=1e-5)
        assert found[i]["deviation"] == sum((int(x) * len(distinct) - int(s)) ** 2 for x, s in zip(row, distinct.sum(0)))


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, 7, 2 * i, i % 3) for i in range(40)]
    fitted = fit_whitening(frame(spark, rows))
    assert (fitted.variances > 0).sum() == 2 and fitted.identity_error < 1e-9
    assert {len(r["whitened"]) for r in whiten(frame(spark, rows), fitted).collect()} == {2}
    single = fit_whitening(frame(spark, [(3, 4), (3, 4)]))
    assert (single.count, single.variances.tolist()) == (1, [0.0, 0.0])
    assert whiten(frame(spark, [(3, 4)]), single).first()["whitened"] == []
    empty = frame(spark, [(3, 4)]).limit(0)
    assert whiten(empty, fit_whitening(empty)).count() == 0


def test_coordinates_of_embeddings(spark, odd):
    rows = jobs.read(spark, odd, "embeddings").collect()
    whole = {r["vec_id"]: np.floor(256 * np.array(r["embedding"], float)).astype(np.int64) for r in rows
             if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    distinct = np.unique(np.array(list(whole.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = jobs.whitened_vectors(spark, odd).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == sorted((i, c) for i in whole for c in range(1, 5))
    for r in found:
        wanted = (whole[r["vec_id"]] - distinct.mean(0)) @ axes[:, -r["component"]] / np.sqrt(values[-r["component"]])
        assert abs(abs(r["whitened"]) - abs(wanted)) < 1e-6 and r["identity_error"] < 1e-9 and r["n"] == len(distinct)
        assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-9
