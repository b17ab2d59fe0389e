"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.linear import SparseRows, minimise, sigmoid

# Weak L2 regularisation keeps the thresholds finite when a grade has no examples.
_THRESHOLD_PENALTY = 0.01
_FIRST_THRESHOLD = 2.0


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > g) = sigmoid(features . weights - thresholds[g]), with the weights shared across all grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        num_features: int,
        grades: np.ndarray,
        top_grade: int,
        penalty: float,
    ) -> OrdinalModel:
        """Fit ``grades`` (0 to ``top_grade``) by maximum likelihood, with an L2 ``penalty`` on the weights."""
        initial_parameters = np.zeros(num_features + top_grade)
        initial_parameters[num_features] = _FIRST_THRESHOLD
        penalties = np.append(
            np.full(num_features, penalty), np.full(top_grade, _THRESHOLD_PENALTY)
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _negative_log_likelihood(
                parameters, features, num_features, grades
            )
            penalty_gradient = penalties * (parameters - initial_parameters)
            return (
                loss + penalty_gradient @ (parameters - initial_parameters) / 2,
                gradient + penalty_gradient,
            )

        parameters = minimise(objective, initial_parameters)
        return cls(
            parameters[:num_features], _decode_thresholds(parameters[num_features:])
        )

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > g) for each row and each grade g below the top. Each row sums to its expected grade."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def _decode_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Convert parameters to ordered thresholds: the first is used as is, and softplus maps the rest to positive gaps."""
    return np.cumsum(np.append(parameters[0], np.logaddexp(0, parameters[1:])))


def _negative_log_likelihood(
    parameters: np.ndarray, features: SparseRows, num_features: int, grades: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient.

    Uses sigmoid(u) - sigmoid(l) = sigmoid(u) sigmoid(-l) (1 - exp(l - u)) for numerical stability.
    """
    bounds = np.concatenate(
        [[-np.inf], _decode_thresholds(parameters[num_features:]), [np.inf]]
    )
    margins = features.times(parameters)
    logit_above = margins - bounds[grades + 1]
    logit_below = bounds[grades] - margins
    gaps = np.logaddexp(0, parameters[num_features + 1 :])
    interior_grade_counts = np.bincount(grades, minlength=len(bounds) - 1)[1:-1]
    loss = (
        np.logaddexp(0, logit_above) + np.logaddexp(0, logit_below)
    ).sum() - interior_grade_counts @ np.log(-np.expm1(-gaps))

    prob_above = sigmoid(logit_above)
    prob_below = sigmoid(logit_below)
    threshold_gradient = (
        np.bincount(grades, prob_below, len(bounds))
        - np.bincount(grades + 1, prob_above, len(bounds))
    )[1:-1]
    suffix_sums = np.cumsum(threshold_gradient[::-1])[::-1]
    gap_gradient = (
        suffix_sums[1:] + interior_grade_counts * np.exp(-gaps) / np.expm1(-gaps)
    ) * sigmoid(parameters[num_features + 1 :])
    return loss, np.concatenate(
        [
            features.transposed_times(prob_above - prob_below, num_features),
            suffix_sums[:1],
            gap_gradient,
        ]
    )
