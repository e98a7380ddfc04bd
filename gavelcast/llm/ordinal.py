"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

A single weight vector scores each example, and ordered thresholds split the scores into grades:
P(grade > k) = sigmoid(score - threshold k).
"""

from dataclasses import dataclass

import numpy as np

from gavelcast.llm.ragged import RaggedArray

TOLERANCE = 1e-7


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with ascending ``grades`` and one threshold between each adjacent pair.

    Examples are rows of feature indices into ``weights``.
    """

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, examples: RaggedArray) -> np.ndarray:
        """Return each example's probability of exceeding each grade except the last."""
        return _sigmoid(
            _linear_scores(examples, self.weights)[:, None] - self.thresholds
        )

    def chance_above(self, grade: int, exceedance: np.ndarray) -> np.ndarray:
        ones = np.ones(len(exceedance))
        return np.column_stack([ones, exceedance, 0 * ones])[
            :, self.grades.searchsorted(grade, "right")
        ]

    def expected(self, exceedance: np.ndarray) -> np.ndarray:
        return self.grades[0] + (exceedance * np.diff(self.grades)).sum(axis=1)

    def median(self, exceedance: np.ndarray) -> np.ndarray:
        return self.grades[(exceedance > 0.5).sum(axis=1)]


def fit_ordinal(
    examples: RaggedArray,
    labels: np.ndarray,
    n_features: int,
    l1: float | np.ndarray,
    l2: float,
    steps: int,
) -> OrdinalModel:
    """Maximise the likelihood under an elastic-net penalty, using accelerated proximal gradient descent.

    ``l1`` is either a scalar or an array of per-feature penalties.
    With fewer than two distinct labels, the model always predicts the only label, or 0 if there are none.
    """
    grades, ranks = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1, int),
            np.zeros(n_features),
            np.empty(0),
        )
    label_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    params = np.concatenate([np.zeros(n_features), np.log(label_cdf / (1 - label_cdf))])
    is_weight = np.arange(len(params)) < n_features
    l1 = np.append(np.broadcast_to(l1, n_features), np.zeros(len(label_cdf)))
    # Each parameter's step size is inversely proportional to the number of examples it affects.
    example_counts = (
        np.where(
            is_weight, np.bincount(examples.values, minlength=len(params)), len(ranks)
        )
        + 1.0
    )

    def penalty(parameters: np.ndarray) -> float:
        return (l1 * np.abs(parameters)).sum() + l2 / 2 * np.square(
            parameters[is_weight]
        ).sum()

    prev_params = params
    prev_objective = np.inf
    learning_rate = 1.0
    momentum_steps = 0
    for _ in range(steps):
        lookahead = params + momentum_steps / (momentum_steps + 3) * (
            params - prev_params
        )
        if (np.diff(lookahead[n_features:]) <= 0).any():
            lookahead = params
        loss, gradient = log_loss(
            examples, ranks, lookahead[:n_features], lookahead[n_features:]
        )
        learning_rate *= 1.5
        while True:
            step_sizes = learning_rate / example_counts
            updated = lookahead - step_sizes * gradient
            proximal = (
                np.sign(updated)
                * np.maximum(np.abs(updated) - step_sizes * l1, 0)
                / (1 + step_sizes * l2)
            )
            step = np.where(is_weight, proximal, updated) - lookahead
            new_loss = log_loss(
                examples, ranks, *np.split(lookahead + step, [n_features])
            )[0]
            if (
                new_loss
                <= loss + gradient @ step + (step**2 / step_sizes).sum() / 2 + TOLERANCE
            ):
                break
            learning_rate /= 2
        prev_params, params = params, lookahead + step
        objective = new_loss + penalty(params)
        if abs(prev_objective - objective) <= TOLERANCE * objective:
            break
        prev_objective, momentum_steps = objective, (
            momentum_steps + 1 if objective < prev_objective else 0
        )
    return OrdinalModel(grades, params[:n_features], params[n_features:])


def log_loss(
    examples: RaggedArray,
    ranks: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[float, np.ndarray | None]:
    """Return the negative log-likelihood and its gradient, weights first. Unordered thresholds give infinite loss."""
    if (np.diff(thresholds) <= 0).any():
        return np.inf, None
    scores = _linear_scores(examples, weights)
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper = cutpoints[ranks + 1] - scores
    lower = cutpoints[ranks] - scores
    # For numerical stability, use sigmoid(u) - sigmoid(l) = sigmoid(u) * sigmoid(-l) * (1 - exp(l - u)).
    gap = -np.expm1(lower - upper)
    loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)).sum()
    grad_upper = _sigmoid(upper) - 1 / gap
    grad_lower = _sigmoid(lower) + 1 / gap - 1
    grad_weights = np.bincount(
        examples.values, examples.spread(-grad_upper - grad_lower), len(weights)
    )
    grad_cutpoints = np.bincount(ranks + 1, grad_upper, len(cutpoints)) + np.bincount(
        ranks, grad_lower, len(cutpoints)
    )
    return loss, np.concatenate([grad_weights, grad_cutpoints[1:-1]])


def _linear_scores(examples: RaggedArray, weights: np.ndarray) -> np.ndarray:
    n_examples = len(examples.sizes)
    return np.bincount(
        examples.spread(np.arange(n_examples)), weights[examples.values], n_examples
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
