"""Whitening against numpy's own eigenvalue solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("values", [[9, 5, 3, 1, 0.5], [4, 4, 4, 1, 0], [2, 2, 2, 2, 2], [1e9, 1, 1 + 1e-9, 0.1, 0], [7, 0, 0, 0, 0], [3]])
def test_components_of_known_spectra(values):
    rng = np.random.default_rng(3)
    basis, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    matrix = basis @ np.diag(values).astype(float) @ basis.T
    found, vectors = leading_components((matrix + matrix.T) / 2, 4)
    want = sorted((v for v in values if v > 1e-12 * max(values)), reverse=True)[:4]
    assert np.allclose(found, want, rtol=0, atol=1e-14 * max(values) * 10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values) * 10)


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 12)) @ np.diag(np.linspace(0.2, 2, 12))).astype(np.float32)
    rows = [(i, v.tolist(), "c") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf, *[0.0] * 11], [1.0, 2.0], [1e30] * 12]
    copies = [(1000 + i, vectors[7].tolist(), None) for i in range(40)] + [rows[3], (None, vectors[9].tolist(), None)]
    table = spark.createDataFrame([*rows, *((2000 + i, v, "x") for i, v in enumerate(odd)), *copies], SCHEMA).repartition(4)

    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whiten(table, 5).collect()
    assert len(found) == 5 * (len(rows) + len(copies))
    assert {r.n for r in found} == {len(fit)}
    assert max(r.identity_error for r in found) < 1e-9
    signs = {}
    by_id = dict(enumerate(x)) | {i: x[7] for i in range(1000, 1040)} | {None: x[9]}
    for r in found:
        at = -r.component
        want = (by_id[r.vec_id] - fit.mean(axis=0)) @ basis[:, at] / math.sqrt(values[at])
        sign = signs.setdefault(r.component, math.copysign(1, want * r.whitened))
        assert math.isclose(r.whitened, sign * want, abs_tol=1e-8)
        assert math.isclose(r.explained, values[at] / values.sum(), rel_tol=1e-9)
        assert r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(by_id[r.vec_id], fit.sum(axis=0), strict=True))


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None, "c")], [(1, [0.5, 0.25], "c"), (2, [0.5, 0.25], "c")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    line = [(i, [float(i), float(i), 0.0], "c") for i in range(5)]
    assert {(r.vec_id, r.component) for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {(i, 1) for i in range(5)}
