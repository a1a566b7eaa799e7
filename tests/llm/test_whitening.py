"""Whitened vectors against a full eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from orchard.llm import jobs, topk, whitening


def expected(vectors: dict[int, list[int]], components: int = 4) -> tuple[np.ndarray, ...]:
    """Exact deviations, whitened coordinates without their sign, and shares of the variance."""
    fit = np.array(sorted({tuple(v) for v in vectors.values()}))
    rows = np.array([vectors[i] for i in sorted(vectors)])
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviations = ((len(fit) * rows.astype(object) - fit.astype(object).sum(0))**2).sum(1)
    return deviations, np.abs((rows - fit.mean(0)) @ axes / np.sqrt(values)), values / np.cov(fit.T, bias=True).trace()


def compare(found: list, vectors: dict[int, list[int]]) -> None:
    deviations, coordinates, shares = expected(vectors)
    found = sorted(found, key=lambda r: (r[0], r["component"]))
    width = coordinates.shape[1]
    assert [tuple(r[:2]) for r in found] == [(i, c + 1) for i in sorted(vectors) for c in range(width)]
    assert [int(r["deviation"]) for r in found[::width]] == deviations.tolist()
    got = np.abs([r["whitened"] for r in found]).reshape(-1, width)
    assert np.abs(got - coordinates).max() < 1e-8
    assert np.allclose([r["explained"] for r in found[:width]], shares, rtol=1e-10)
    assert {r["n"] for r in found} == {len({tuple(v) for v in vectors.values()})}
    assert len({r["identity_error"] for r in found}) == 1 and found[0]["identity_error"] < 1e-10


def test_job_matches_a_full_decomposition(spark, sf001):
    rows = topk.quantised(spark.read.parquet(f"{sf001}/embeddings.parquet"), "vec_id", "embedding", 256).collect()
    compare(jobs.whitened_vectors(spark, sf001).collect(), {r["id"]: r["vector"] for r in rows})


def test_short_repeated_and_huge_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = {i: draw.integers(-10**9, 10**9, 6).tolist() for i in range(60)}
    vectors |= {60 + i: vectors[i] for i in range(20)} | {80: [0] * 6, 81: [5, 0, 0, 0, 0, 0]}
    rows = [(i, [5] if i == 81 else v, "clash") for i, v in vectors.items()]
    found = whitening.whitened(spark.createDataFrame(rows, "id long, vector array<long>, n string"))
    compare(found.collect(), vectors)


def test_vectors_without_enough_variance(spark):
    of = lambda rows: whitening.whitened(spark.createDataFrame(rows, "id long, vector array<long>")).collect()
    assert of([]) == of([(1, [])]) == of([(1, [3, 4]), (2, [3, 4]), (None, [3, 4])]) == []
    line = of([(i, [i, 2 * i, 0]) for i in range(5)])
    assert [r["component"] for r in line] == [1] * 5
    assert abs(abs(line[0]["whitened"]) - 2**0.5) < 1e-12


@pytest.mark.parametrize("spectrum", [np.ones(50), np.linspace(1, 1.1, 90), 10.0 ** -np.arange(20), np.array([2.0])])
def test_leading_pairs_of_tied_close_and_steep_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.leading_pairs(lambda columns: matrix @ columns, len(matrix), 4, spectrum.sum())
    assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=0, atol=1e-14 * spectrum.sum())
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * spectrum.sum()
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_minres_solves_indefinite_systems():
    draw = np.random.default_rng(2)
    matrix, right = draw.standard_normal((30, 30)), draw.standard_normal((30, 3))
    found = whitening.minres(lambda columns: (matrix + matrix.T) @ columns, right, 40)
    assert np.abs((matrix + matrix.T) @ found - right).max() < 1e-10
