"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

All grades share one weight vector: ``P(grade > j) = sigmoid(weights . x - thresholds[j])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from dwellscope.llm.core.arrays import RaggedArray

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 12
# The lasso penalty is smoothed within this distance of zero to make it differentiable.
_LASSO_SMOOTHING = 0.05
# Keeps the thresholds finite when the grades are perfectly separable.
_THRESHOLD_RIDGE = 1e-3

Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with ascending ``grades``, the ``thresholds`` between them, and ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, rows: RaggedArray, labels: np.ndarray, features: int, lasso: float
    ) -> OrdinalModel:
        """Maximise the penalised likelihood of ``labels``. Each row lists active feature indices.

        If only one grade is present, the model always predicts it. With no labels, it predicts 0.
        """
        grades, ranks = np.unique(labels, return_inverse=True)
        return cls.minimising(
            partial(log_loss, rows=rows, ranks=ranks), grades, features, lasso
        )

    @classmethod
    def minimising(
        cls, loss_fn: Loss, grades: np.ndarray, features: int, lasso: float
    ) -> OrdinalModel:
        """Fit without direct access to the data. ``loss_fn`` sums ``log_loss`` over all rows."""
        if len(grades) < 2:
            return cls(
                grades if len(grades) else np.zeros(1, int),
                np.zeros(0),
                np.zeros(features),
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            return _add_penalties(loss_fn, params[:features], params[features:], lasso)

        best_params = _minimise_lbfgs(objective, np.zeros(features + len(grades) - 1))
        return cls(grades, _thresholds(best_params[features:]), best_params[:features])

    def exceedances(self, rows: RaggedArray) -> np.ndarray:
        """Return ``P(grade > j)`` for each row and each threshold ``j``."""
        return _sigmoid(
            rows.holding(self.weights[rows.values]).sums()[:, None] - self.thresholds
        )


def penalised_loss(
    weights: np.ndarray,
    steps: np.ndarray,
    rows: RaggedArray,
    ranks: np.ndarray,
    lasso: float,
) -> tuple[float, np.ndarray]:
    """Return ``log_loss`` plus the lasso and ridge penalties, and its gradient."""
    return _add_penalties(
        partial(log_loss, rows=rows, ranks=ranks), weights, steps, lasso
    )


def log_loss(
    weights: np.ndarray, steps: np.ndarray, rows: RaggedArray, ranks: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total negative log-likelihood and its gradient w.r.t. ``weights`` and ``steps``.

    ``steps[0]`` is the lowest threshold; ``softplus(steps[1:])`` gives the gaps between thresholds.
    """
    thresholds = _thresholds(steps)
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    rows = rows.holding(rows.values.astype(np.intp, copy=False))
    scores = rows.holding(weights.take(rows.values)).sums()
    logits_above = scores - bounds[ranks + 1]
    logits_below = bounds[ranks] - scores
    sum_by_rank = partial(np.bincount, ranks, minlength=len(steps) + 1)
    # Avoid cancellation: sigmoid(b) - sigmoid(a) = sigmoid(b) * sigmoid(-a) * (1 - exp(a - b)).
    interior_counts = sum_by_rank()[1:-1]
    gap_factors = -np.expm1(-np.logaddexp(0, steps[1:]))
    loss = np.logaddexp(
        0, [logits_above, logits_below]
    ).sum() - interior_counts @ np.log(gap_factors)
    prob_above = _sigmoid(logits_above)
    prob_below = _sigmoid(logits_below)

    weight_grad = np.bincount(
        rows.values, np.repeat(prob_above - prob_below, rows.lengths), len(weights)
    )
    threshold_grad = sum_by_rank(prob_below)[1:] - sum_by_rank(prob_above)[:-1]
    step_grad = np.cumsum(threshold_grad[::-1])[::-1]
    step_grad[1:] = step_grad[1:] * gap_factors - interior_counts * (1 - gap_factors)
    return loss, np.concatenate([weight_grad, step_grad])


def _add_penalties(
    loss_fn: Loss, weights: np.ndarray, steps: np.ndarray, lasso: float
) -> tuple[float, np.ndarray]:
    loss, gradient = loss_fn(weights, steps)
    magnitudes = np.hypot(weights, _LASSO_SMOOTHING)
    thresholds = _thresholds(steps)
    penalty = lasso * magnitudes.sum() + _THRESHOLD_RIDGE * thresholds @ thresholds / 2
    step_grad = _THRESHOLD_RIDGE * np.cumsum(thresholds[::-1])[::-1]
    step_grad[1:] *= _sigmoid(steps[1:])
    return loss + penalty, gradient + np.concatenate(
        [lasso * weights / magnitudes, step_grad]
    )


def _thresholds(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([steps[:1], np.logaddexp(0, steps[1:])]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        if loss - trial[0] <= 1e-8 * loss:
            break
        if (grad_delta := trial[1] - gradient) @ step > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
