import math
import random

import numpy as np
import pytest

from trendspark.llm.whitening import refined_eigenvectors, whiten


def spectrum(values, seed=3):
    """A symmetric matrix with the given eigenvalues."""
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    made = turn * np.array(values) @ turn.T
    return (made + made.T) / 2


@pytest.mark.parametrize("values", [
    np.geomspace(1e4, 1e-2, 30), [5.0] * 4 + [1.0] * 5, [3, 3 + 1e-9, 3 + 2e-9, 1, 1 + 1e-7, 0.5, 0, 0], [7.0], [0.0, 0.0]])
def test_eigenvectors_in_double_precision(values):
    a = spectrum(values)
    found, x = refined_eigenvectors(a)
    size = max(1.0, np.abs(a).max())
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size * len(a)
    assert np.abs(a @ x - x * found).max() < 1e-13 * size * len(a)
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-13


def expected(rows, components):
    """The same result from numpy on the whole table at once."""
    whole = {i: [math.floor(256 * c) for c in v] for i, v in rows
             if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted(set(map(tuple, whole.values()))))
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    n, sums = len(fit), fit.sum(axis=0)
    for i, x in whole.items():
        deviation = sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))
        for k in range(components):
            yield (i, k + 1), (n, deviation, abs((np.array(x) - sums / n) @ vectors[:, k]) / math.sqrt(values[k]),
                               values[k] / values.sum())


def test_matches_numpy(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1 + d) for d in range(8)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 600)]  # copies count once in the fit
    rows += [(600, None), (601, [None] * 8), (602, [float("nan")] * 8), (603, [1.0] * 7 + [float("-inf")])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)).collect()
    rows = [(i, v and [None if c is None else float(np.float32(c)) for c in v]) for i, v in rows]
    right = dict(expected(rows, 4))
    assert len(found) == len(right) == 2400
    for r in found:
        n, deviation, whitened, explained = right[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(whitened, abs=1e-9)
        assert r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9
    signs = {k: {np.sign(r.whitened) for r in found if r.component == k and r.vec_id in (0, 450)} for k in (1, 2, 3, 4)}
    assert all(len(s) == 1 for s in signs.values())


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, n string"
    one = [(1, [0.5, 0.25], "x"), (1, [0.5, 0.25], "x"), (None, [0.5, 0.25], None)]
    found = whiten(spark.createDataFrame(one, schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in found] == [(1, 0, None, None)] * 6
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [], "x"), (2, None, "x")], schema)).collect() == []
    wide = whiten(spark.createDataFrame([(1, [1e14, 0.0], "x"), (2, [0.0], "x")], schema), components=1).collect()
    assert [(r.deviation, abs(r.whitened)) for r in wide] == [(None, pytest.approx(1.0))] * 2
