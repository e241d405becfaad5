import math

import numpy as np
import pytest

from postingflow.llm import whitening

SCHEMA = "vec_id bigint, vector array<double>, whitening string"


def test_components_solve_the_eigenvalue_problem():
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((30, 30)))[0]
    for spectrum in ([5, 5, 5, 3, 3] + [1] * 25, list(range(30)), [7] + [0] * 29, [2] * 30):
        matrix = turn @ np.diag(np.array(spectrum, float)) @ turn.T
        values, vectors = whitening.leading_components(matrix, 8)
        wanted = [v for v in sorted(spectrum, reverse=True)[:8] if v > 0]
        assert np.allclose(values, wanted, rtol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11)


def test_whitened_rows_have_the_identity_as_covariance(spark):
    random = np.random.default_rng(2)
    points = random.standard_normal((500, 6)) @ random.standard_normal((6, 6)) + 100
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(rows[0][0], rows[0][1], "x"), (None, rows[1][1], None), (900, None, "x"), (901, [1.0, None] * 3, "x"),
             (902, [math.nan] * 6, "x"), (903, [math.inf] + [0.0] * 5, "x"), (904, [1.0, 2.0], "x"), (905, [], "x")]
    usable = whitening.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    whitener = whitening.fit_whitener(usable, 4)
    projected = whitener.project(usable)
    assert whitener.n == projected.count() == 502
    assert whitening.identity_error(projected) < 1e-10
    used = np.array([r[1] for r in rows[:502]])
    values = np.linalg.eigvalsh(np.cov(used.T, bias=True))[::-1]
    assert np.allclose(whitener.explained, values[:4] / values.sum())
    assert {r.vec_id for r in projected.collect()} == {*range(500), None}


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [3.0, 4.0], "x")], [(i, [3.0, 4.0], "x") for i in range(9)]])
def test_without_variance_there_is_no_component(spark, rows):
    usable = whitening.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    whitener = whitening.fit_whitener(usable)
    projected = whitener.project(usable)
    assert len(whitener.values) == 0 and all(r.whitened == [] for r in projected.collect())
    assert whitening.identity_error(projected) == 0
