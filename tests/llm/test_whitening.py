"""Spectra built from outer products and whitened vectors against a direct eigendecomposition."""


import numpy as np
import pytest

from lodforge.llm.spectrum import add_rows
from lodforge.llm.whitening import whiten


@pytest.mark.parametrize("case", ["plain", "repeated", "few", "axes", "scales"])
def test_outer_products_give_the_spectrum(case):
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(60, 12))
    if case == "repeated":
        rows = np.repeat(rows[:3], 20, axis=0)
    elif case == "few":
        rows = rows[:4]
    elif case == "axes":
        rows = np.concatenate([np.eye(12), 2 * np.eye(12), np.zeros((2, 12))])
    elif case == "scales":
        rows = rows * 10.0 ** -np.arange(12)
    values, vectors = add_rows(np.zeros(12), np.eye(12), rows)
    whole = rows.T @ rows
    assert np.allclose(values, np.linalg.eigvalsh(whole), atol=1e-12 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-12 * values.max())


def direct(x, components):
    """Deviations and whitened rows of whole-number vectors by numpy's own decomposition."""
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    kept = [i for i in range(len(values) - 1, -1, -1) if values[i] > 1e-12 * values.sum()][:components]
    deviation = [sum(int(n * a - b) ** 2 for a, b in zip(row, sums)) for row in x]
    return n, deviation, (n * x - sums) / n @ vectors[:, kept] / np.sqrt(values[kept]), values[kept] / values.sum()


def test_whitened_vectors_equal_direct_ones(spark):
    draw = np.random.default_rng(8)
    x = (draw.normal(size=(700, 9)) * np.arange(1, 10) * 50).astype(int) + 1_000_000
    x[:, 8] = x[:, 0] + x[:, 1]
    x[300:600] = x[7]
    rows = [(i, list(map(int, v)), "x") for i, v in enumerate(x)]
    odd = [(None, None, "x"), (1, [], "x"), (2, [1, 2], "x"), (3, [None] * 9, "x")]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, n string").repartition(70), keep=("vec_id", "n"), components=8)
    got = sorted(got.collect(), key=lambda r: r.vec_id)
    n, deviation, white, explained = direct(x, 8)
    assert [r.vec_id for r in got] == list(range(700)) and {r.n for r in got} == {n}
    assert [int(r.deviation) for r in got] == deviation
    found = np.array([r.whitened for r in got])
    assert np.allclose(found * np.sign(found[0] * white[0]), white, atol=1e-9)
    assert np.allclose(got[0].explained, explained, rtol=1e-10) and got[0].identity_error < 1e-9


def test_no_vectors_and_equal_vectors(spark):
    assert whiten(spark.createDataFrame([], "vec_id long, vector array<long>")).count() == 0
    same = whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in same] == [(1, 0, [])] * 2
