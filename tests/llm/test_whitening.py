"""Tests comparing the eigensolver with dense linear algebra and whitening with a brute-force reference."""

import numpy as np
import pytest

from tallyframe.llm import eigen
from tallyframe.llm.queries import whitening_report
from tallyframe.llm.whitening import (
    Covariance,
    Whitening,
    fit_whitening,
    identity_error,
)
from tests.helpers import assert_rows_equal, simulate_executor_loss, collect_rows

NAN, INF = float("nan"), float("inf")

SPECTRA = {
    "decaying": 1 / np.arange(1, 401),
    "nearly flat": np.linspace(1, 0.8, 400),
    "tied across the cut": np.array([5.0] * 7 + [3.0] * 6 + [*np.linspace(2, 1, 387)]),
    "graded": np.logspace(0, -40, 400),
    "of low rank": np.array([3.0, 2.0, 1.0] + [0.0] * 397),
    "flat": np.ones(400),
    "zero": np.zeros(400),
}


def make_matrix_with_spectrum(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return rotation * eigenvalues @ rotation.T


def make_gaussian_samples(count, dimension):
    rng = np.random.default_rng(2)
    return rng.standard_normal((count, dimension)) @ make_matrix_with_spectrum(
        np.linspace(3, 0.5, dimension)
    )


@pytest.fixture
def embeddings(table, with_clashes):
    def build(vectors, element_type="double"):
        df = table(
            f"vec_id bigint, embedding array<{element_type}>", list(enumerate(vectors))
        )
        return with_clashes(df.coalesce(3))

    return build


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    values, vectors, residuals = eigen.find_largest_eigenpairs(
        lambda block: matrix @ block, 400, 10
    )
    tolerance = 1e-13 * SPECTRA[name][0]
    assert np.abs(values - SPECTRA[name][:10]).max() <= tolerance
    assert (
        np.abs(matrix @ vectors - vectors * values).max() <= tolerance
        and residuals.max() <= tolerance
    )
    assert np.abs(vectors.T @ vectors - np.eye(10)).max() < 1e-14


def test_block_width_is_bounded_and_shrinks_as_eigenpairs_are_locked():
    matrix = make_matrix_with_spectrum(SPECTRA["decaying"])
    widths = []

    def multiply(block):
        widths.append(block.shape[1])
        return matrix @ block

    eigen.find_largest_eigenpairs(multiply, 400, 10)
    assert max(widths) == 14 and min(widths) < 10 and len(widths) < 60


def test_inner_steps_speed_up_convergence_and_non_convergence_raises():
    matrix = make_matrix_with_spectrum(SPECTRA["nearly flat"])
    eigen.find_largest_eigenpairs(
        lambda block: matrix @ block, 400, 10, inner_steps=8, max_rounds=20
    )
    with pytest.raises(ArithmeticError, match="of 10 eigenpairs"):
        eigen.find_largest_eigenpairs(
            lambda block: matrix @ block, 400, 10, inner_steps=1, max_rounds=20
        )


@pytest.mark.parametrize("steps", [1, 3, 5, 12])
def test_minres_minimises_residual_over_krylov_subspace(steps):
    matrix = make_matrix_with_spectrum(np.array([-3.0, -1, 0.5, 1, 2, 4]))
    rhs_block = np.c_[np.arange(6.0), np.ones(6), np.zeros(6)]
    solutions = eigen.minres(lambda block: matrix @ block, rhs_block, steps)
    for rhs, solution in zip(rhs_block.T, solutions.T, strict=True):
        krylov = np.array(
            [
                np.linalg.matrix_power(matrix, power) @ rhs
                for power in range(min(steps, 6))
            ]
        ).T
        assert np.allclose(
            solution, krylov @ np.linalg.lstsq(matrix @ krylov, rhs)[0], atol=1e-8
        )


def test_whitening_report_matches_brute_force_with_large_offset(embeddings):
    samples = np.floor(8 * make_gaussian_samples(300, 20)).astype(np.int64)
    samples = np.vstack([samples, samples[:1].repeat(150, axis=0)])
    invalid_vectors = [None, [], [1, 2], [None] * 20]
    report = whitening_report(
        embeddings([*(samples + 10**12).tolist(), *invalid_vectors], "bigint"), 6
    ).toPandas()
    report = report.sort_values(["vec_id", "component"])

    centred = samples - samples.mean(axis=0)
    values, vectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / 450)
    )
    expected = centred @ vectors[:, :6] / np.sqrt(values[:6])
    whitened = report["whitened"].to_numpy().reshape(450, 6)
    assert (
        np.abs(whitened - expected * np.sign(whitened[0] * expected[0])).max() < 1e-11
    )
    assert np.allclose(
        report["explained"], np.tile(values[:6] / values.sum(), 450), rtol=1e-12, atol=0
    )
    deviations = ((450 * samples - samples.sum(axis=0)) ** 2).sum(axis=1)
    assert report["deviation"].tolist() == deviations.repeat(6).tolist()
    assert report["component"].tolist() == [1, 2, 3, 4, 5, 6] * 450 and set(
        report["n"]
    ) == {450}
    assert (
        report["identity_error"].nunique() == 1
        and report["identity_error"].max() < 1e-13
    )


def test_high_dimensional_whitening_uses_bounded_subspace(embeddings, monkeypatch):
    vectors = make_gaussian_samples(300, 600) / np.arange(1, 601)
    subspace_dims = []
    rayleigh_ritz = eigen._rayleigh_ritz

    def rayleigh_ritz_spy(basis, images):
        subspace_dims.append(basis.shape[1])
        return rayleigh_ritz(basis, images)

    monkeypatch.setattr(eigen, "_rayleigh_ritz", rayleigh_ritz_spy)
    model = fit_whitening(embeddings(vectors.tolist()), 3)
    eigenvalues, eigenvectors = (
        part[..., :-4:-1] for part in np.linalg.eigh(np.cov(vectors.T, bias=True))
    )
    assert (
        np.allclose(model.variances, eigenvalues, rtol=1e-13, atol=0)
        and max(subspace_dims) <= 42
    )
    assert np.abs(np.abs(model.components) - np.abs(eigenvectors)).max() < 1e-12


def test_deviation_is_null_on_int64_overflow(embeddings):
    report = whitening_report(embeddings([[0], [2**40], [2**41]], "bigint"))
    assert_rows_equal(
        report.select("vec_id", "deviation"), [(0, None), (1, 0), (2, None)]
    )


def test_ignores_invalid_vectors_and_handles_repeated_eigenvalues(embeddings):
    corners = [[float(x), float(y), 7.0] for x in (-1, 1) for y in (-1, 1)]
    invalid_vectors = [
        None,
        [],
        [NAN, 0.0, 0.0],
        [INF, 0.0, 0.0],
        [None, 1.0, 1.0],
        [1.0],
    ]
    df = embeddings(corners + invalid_vectors, "float")
    model = fit_whitening(df)
    whitened = model.transform(df)
    assert model.count == 4 and np.allclose(model.explained, [0.5, 0.5])
    assert (
        sorted(row[0] for row in collect_rows(whitened)) == [0, 1, 2, 3]
        and identity_error(whitened) < 1e-14
    )


def test_transforms_unseen_rows_and_identity_error_detects_drift(embeddings):
    model = fit_whitening(embeddings([[0.0], [2.0]]))
    whitened = model.transform(embeddings([[-2.0], [4.0], [1.0, 1.0]]))
    assert_rows_equal(whitened.select("vec_id", "whitened"), [(0, [-3.0]), (1, [3.0])])
    assert identity_error(whitened) == 8


def test_model_save_and_load_round_trip_is_exact(spark, embeddings, tmp_path):
    df = embeddings((make_gaussian_samples(20, 3) + 1e12).tolist())
    model = fit_whitening(df, 2)
    model.save(spark, str(tmp_path / "model"))
    loaded = Whitening.load(spark, str(tmp_path / "model"))
    assert collect_rows(loaded.transform(df)) == collect_rows(model.transform(df))
    assert loaded.count == 20 and (loaded.explained == model.explained).all()


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4]], [[3, 4]] * 5])
def test_zero_variance_produces_no_components(embeddings, vectors):
    assert_rows_equal(whitening_report(embeddings(vectors, "bigint")), [])


def test_covariance_is_centred_exactly_and_survives_executor_loss(spark, embeddings):
    values = [1e15, 1e15 + 1, 1e15 + 1]
    covariance = Covariance(embeddings([[value] for value in values]), 1, 3)
    simulate_executor_loss(spark)
    assert covariance.multiply(np.ones((1, 1)))[0, 0] == pytest.approx(2 / 9, rel=1e-15)
