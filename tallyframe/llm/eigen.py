"""Block Jacobi-Davidson solver for a symmetric operator's largest eigenpairs (Sleijpen and van der Vorst, 1996).

The solver is matrix-free: it only multiplies the operator by blocks of column vectors. Each product may
require a full table scan, so all unconverged eigenpairs are updated together and share it.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Operator = Callable[[np.ndarray], np.ndarray]

EPSILON = float(np.finfo(np.float64).eps)

# Extra Ritz pairs to track, so that a small eigengap after the last requested pair does not slow convergence.
_GUARD_PAIRS = 4
# Restart from the leading Ritz pairs before the search space exceeds this many blocks.
_BLOCKS_BEFORE_RESTART = 6
# A unit vector is considered linearly dependent if its component outside the search space is below this norm.
_NEGLIGIBLE = 1e-10


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and their residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def find_largest_eigenpairs(
    matmul: Operator,
    dimension: int,
    count: int,
    inner_steps: int = 3,
    max_rounds: int = 300,
) -> Eigenpairs:
    """Return the ``count`` largest eigenpairs of a positive semi-definite operator, or all if it has fewer.

    Each round computes the Ritz pairs of the search space, locks the leading pairs whose residuals are within
    the rounding error of a product, and expands the space with a correction for each active pair. A round
    costs ``inner_steps + 1`` products. Raises ``ArithmeticError`` if not converged after ``max_rounds``.
    """
    count = min(count, dimension)
    block_size = min(count + _GUARD_PAIRS, dimension)
    locked = locked_images = space = images = np.empty((dimension, 0))
    new_vectors = _orthonormalize(
        np.random.default_rng(0).standard_normal((dimension, block_size)), locked
    )
    for _ in range(max_rounds):
        space = np.hstack([space, new_vectors])
        images = np.hstack([images, matmul(new_vectors)])
        values, space, images = _rayleigh_ritz(space, images)
        residuals = _project_out(images - space * values, locked)
        residual_norms = _column_norms(residuals)
        tolerance = (
            4
            * EPSILON
            * np.sqrt(dimension)
            * _column_norms(np.hstack([locked_images, images])).max()
        )
        is_exact = locked.shape[1] + space.shape[1] == dimension
        num_remaining = count - locked.shape[1]
        num_converged = int(
            np.cumprod((residual_norms[:num_remaining] <= tolerance) | is_exact).sum()
        )
        locked = np.hstack([locked, space[:, :num_converged]])
        locked_images = np.hstack([locked_images, images[:, :num_converged]])
        if num_converged == num_remaining:
            return _refine_eigenpairs(matmul, locked)

        active = slice(num_converged, num_remaining + _GUARD_PAIRS)
        # Each Ritz value is within its residual norm of an eigenvalue; shifting up favours the larger ones.
        shifts = values[active] + residual_norms[active]
        deflation_basis = np.hstack([locked, space[:, active]])
        corrections = _solve_correction_equations(
            matmul, deflation_basis, shifts, residuals[:, active], inner_steps
        )
        needs_restart = (
            space.shape[1] + block_size > _BLOCKS_BEFORE_RESTART * block_size
        )
        retained = slice(
            num_converged, num_converged + 2 * block_size if needs_restart else None
        )
        space = space[:, retained]
        images = images[:, retained]
        basis = np.hstack([locked, space])
        new_vectors = _orthonormalize(corrections, basis)
        if not new_vectors.size:
            new_vectors = _orthonormalize(
                _project_out(residuals[:, active], basis), basis
            )
    raise ArithmeticError(
        f"only {locked.shape[1]} of {count} eigenpairs converged in {max_rounds} rounds"
    )


def minres(matmul: Operator, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Minimise the residual over a Krylov subspace for each column of ``rhs`` (Paige and Saunders, 1975).

    ``matmul`` may apply a different symmetric, possibly indefinite, matrix to each column.
    """
    zeros = np.zeros(rhs.shape[1])
    ones = np.ones(rhs.shape[1])
    residual = _column_norms(rhs)
    lanczos, beta = _safe_divide(rhs, residual), zeros
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cosine = ones
    sine = zeros
    prev_cosine = ones
    prev_sine = zeros
    for _ in range(steps):
        image = matmul(lanczos)
        alpha = (lanczos * image).sum(axis=0)
        remainder = image - alpha * lanczos - beta * prev_lanczos
        # On Lanczos breakdown the remainder is only rounding error, so treat it as zero.
        next_beta = np.where(
            _column_norms(remainder) > _NEGLIGIBLE * _column_norms(image),
            _column_norms(remainder),
            0,
        )
        # Apply the previous two Givens rotations to the new column of the tridiagonal matrix; a third
        # eliminates its subdiagonal entry.
        second_superdiag = prev_sine * beta
        rotated_beta = prev_cosine * beta
        superdiag = cosine * rotated_beta + sine * alpha
        diag = cosine * alpha - sine * rotated_beta
        pivot = np.hypot(diag, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(diag, pivot)
        sine = _safe_divide(next_beta, pivot)
        next_direction = _safe_divide(
            lanczos - superdiag * direction - second_superdiag * prev_direction, pivot
        )
        prev_direction = direction
        direction = next_direction
        solution = solution + cosine * residual * next_direction
        residual = -sine * residual
        prev_lanczos = lanczos
        lanczos = _safe_divide(remainder, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equations(
    matmul: Operator,
    basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual``, where ``P`` projects out ``basis``."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        projected = _project_out(vectors, basis)
        return _project_out(matmul(projected) - projected * shifts, basis)

    return minres(apply_projected_operator, -_project_out(residuals, basis), steps)


def _rayleigh_ritz(
    space: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the descending Ritz values of an orthonormal basis, the Ritz vectors, and their images."""
    projection = space.T @ images
    values, rotation = np.linalg.eigh((projection + projection.T) / 2)
    return values[::-1], space @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _refine_eigenpairs(matmul: Operator, locked: np.ndarray) -> Eigenpairs:
    """Decouple vectors locked in different rounds with a Rayleigh-Ritz step and compute the true residuals."""
    basis = np.linalg.qr(locked).Q
    values, vectors, images = _rayleigh_ritz(basis, matmul(basis))
    return Eigenpairs(values, vectors, _column_norms(images - vectors * values))


def _orthonormalize(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``vectors`` against the orthonormal ``basis``, dropping linearly dependent directions."""
    projected = _project_out(
        _project_out(_safe_divide(vectors, _column_norms(vectors)), basis), basis
    )
    directions, singular_values, _ = np.linalg.svd(projected, full_matrices=False)
    return np.linalg.qr(
        _project_out(directions[:, singular_values > _NEGLIGIBLE], basis)
    ).Q


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _column_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=0)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide column by column, returning 0 where the divisor is 0."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
