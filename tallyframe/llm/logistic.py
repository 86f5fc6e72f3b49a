"""Logistic regression on a small, dense matrix, for bounded samples and for calibration."""

import logging

import numpy as np

logger = logging.getLogger(__name__)

_NEWTON_STEPS = 50
_GRADIENT_STEPS = 30
_TOLERANCE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def add_intercept(*columns: np.ndarray) -> np.ndarray:
    """Stack the columns into a matrix and append an intercept column of ones."""
    return np.column_stack([*columns, np.ones(len(columns[0]), columns[0].dtype)])


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
    row_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Minimise the log loss plus ``penalty / 2`` times the weights' squared distance from ``prior``.

    Uses Newton-CG with a backtracking line search that halves the step. Returns the prior for empty input.
    """
    prior = (
        np.zeros(features.shape[1], features.dtype)
        if prior is None
        else prior.astype(features.dtype)
    )
    labels = labels.astype(features.dtype)

    def compute_loss(weights: np.ndarray) -> float:
        logits = (features @ weights).astype(np.float64)
        log_loss = np.sum(row_weights * (np.logaddexp(0, logits) - labels * logits))
        return log_loss + penalty / 2 * np.sum((weights - prior) ** 2)

    weights, current_loss = prior, compute_loss(prior)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = (row_weights * (probs - labels)) @ features + penalty * (
            weights - prior
        )
        step = _compute_newton_step(
            features, row_weights * probs * (1 - probs), penalty, gradient
        )
        while (new_loss := compute_loss(weights - step)) > current_loss and np.abs(
            step
        ).max() > _TOLERANCE:
            step /= 2
        weights, improvement, current_loss = (
            weights - step,
            current_loss - new_loss,
            new_loss,
        )
        if improvement <= _TOLERANCE * current_loss:
            break
    else:
        logger.warning(
            "logistic regression was still improving after %d steps", _NEWTON_STEPS
        )
    return weights


def _compute_newton_step(
    features: np.ndarray, curvature: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (gradient @ gradient) + 1e-20:
            break
        hessian_product = (
            curvature * (features @ direction)
        ) @ features + penalty * direction
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
