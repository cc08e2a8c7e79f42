"""Whitening against NumPy's eigenvectors, on made-up vectors."""

import numpy as np
import pytest

SCHEMA = "vec_id bigint, embedding array<float>, x string, n int"


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_factoring_gives_eigenvectors(size):
    from codeplume.llm.whitening import one_sided_jacobi, pivoted_cholesky

    rng = np.random.default_rng(size)
    b = rng.normal(size=(size, size)) * np.logspace(0, -6, size)
    a = b @ b.T
    factor = pivoted_cholesky(a)
    assert np.abs(factor @ factor.T - a).max() < 1e-13 * np.abs(a).max() * size
    turned = one_sided_jacobi(factor)
    assert np.allclose((turned**2).sum(0), np.linalg.eigvalsh(a)[::-1][: turned.shape[1]], rtol=1e-8, atol=1e-11)
    unit = turned / np.linalg.norm(turned, axis=0)
    assert np.abs(unit.T @ unit - np.eye(unit.shape[1])).max() < 1e-12


def test_whitened_vectors(spark):
    from codeplume.llm.whitening import fit, fixed_point, identity_error, whiten

    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) + 2).astype(np.float32)
    odd = [None, [], [1, None, 1, 1, 1, 1], [1, np.nan, 1, 1, 1, 1], [np.inf] * 6]
    vectors = fixed_point(frame(spark, [*good, good[0], *odd]), "vec_id", "embedding", 64, 1_000_000)
    x = np.floor(64 * np.vstack([good, good[:1]]).astype(float)).astype(np.int64) + 1_000_000
    model = fit(vectors, 4)
    rows = sorted(whiten(vectors, model).collect())
    assert [r.id for r in rows] == list(range(301))
    assert [int(r.deviation) for r in rows] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    value, vector = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vector[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-8)
    assert np.isclose(model.variance, value.sum()) and identity_error(vectors, model) < 1e-10


def test_directions_without_variance_are_left_out(spark):
    from codeplume.llm.whitening import fit, fixed_point, identity_error, whiten

    flat = fixed_point(frame(spark, [[i, 2 * i, 7] for i in range(9)]), "vec_id", "embedding", 64, 0)
    model = fit(flat)
    assert len(model.eigenvalues) == 1 and identity_error(flat, model) < 1e-12
    same = fixed_point(frame(spark, [[1, 2]] * 3), "vec_id", "embedding", 64, 0)
    model = fit(same)
    assert len(model.eigenvalues) == 0 and [r.whitened for r in whiten(same, model).collect()] == [[]] * 3


def test_exact_deviations_beyond_64_bits():
    from codeplume.llm.whitening import Whitening

    x = np.array([[10**12, 0], [0, 3]])
    n = 10**6
    model = Whitening(n, [10**12, 3], None, None, 0.0)
    assert model.deviations(x) == [sum((n * int(c) - s) ** 2 for c, s in zip(row, model.sums)) for row in x]


def test_no_vectors_and_mixed_lengths(spark):
    from codeplume.llm.whitening import fit, fixed_point

    assert fit(fixed_point(frame(spark, [None]), "vec_id", "embedding", 64, 0)) is None
    with pytest.raises(ValueError):
        fit(fixed_point(frame(spark, [[1], [1, 2]]), "vec_id", "embedding", 64, 0))
