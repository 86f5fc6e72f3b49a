"""FTRL-proximal logistic regression (McMahan et al., 2013) on sparse binary features."""

import numpy as np

from tallyframe.llm.arrays import lengths_to_bounds, bounds_to_row_indices, ranges
from tallyframe.llm.logistic import sigmoid

_EXAMPLES_PER_UPDATE = 16


class FtrlProximal:
    """Online learner with per-coordinate learning rates. L1 regularisation keeps the weights sparse."""

    def __init__(
        self,
        learning_rates: np.ndarray,
        l1: np.ndarray,
        l2: float = 0.0,
        smoothing: float = 1.0,
    ):
        self._rates = learning_rates
        self._l1 = l1
        self._l2 = l2
        self._smoothing = smoothing
        self._pull = np.zeros(len(learning_rates))
        self._squared_gradients = np.zeros(len(learning_rates))

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights of the given features (all features by default)."""
        z = self._pull[features]
        inverse_rates = (
            self._smoothing + np.sqrt(self._squared_gradients[features])
        ) / self._rates[features]
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self._l1[features], 0)
            / (inverse_rates + self._l2)
        )

    def update(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> None:
        """Update the model with a mini-batch in which each example is a list of distinct feature indices."""
        active, inverse_indices = np.unique(features, return_inverse=True)
        row_indices = bounds_to_row_indices(bounds)
        weights = self.weights(active)
        errors = (
            sigmoid(np.bincount(row_indices, weights[inverse_indices], len(labels)))
            - labels
        )
        gradient = np.bincount(inverse_indices, errors[row_indices])
        old_sum_sq = self._squared_gradients[active]
        new_sum_sq = self._squared_gradients[active] = old_sum_sq + gradient**2
        self._pull[active] += (
            gradient
            - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq))
            / self._rates[active]
            * weights
        )

    def fit(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int
    ) -> None:
        """Train for ``epochs`` epochs, reshuffling the examples deterministically before each one."""
        rng = np.random.default_rng(0)
        lengths = np.diff(bounds)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), _EXAMPLES_PER_UPDATE):
                batch = order[start : start + _EXAMPLES_PER_UPDATE]
                self.update(
                    features[ranges(bounds[batch], lengths[batch])],
                    lengths_to_bounds(lengths[batch]),
                    labels[batch],
                )
