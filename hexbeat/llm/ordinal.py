"""Cumulative-link ordinal regression: P(grade <= k) = logistic(threshold k - score), with one score shared by all k."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Fitting stops when the relative improvement in the objective falls below this value.
TOLERANCE = 1e-7
LBFGS_HISTORY_SIZE = 10


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, self.value * weights[self.column], self.shape[0]
        ).astype(float)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * values[self.row], self.shape[1])

    def only_columns(self, column_mask: np.ndarray) -> SparseMatrix:
        entry_mask = column_mask[self.column]
        new_indices = np.cumsum(column_mask) - 1
        shape = self.shape[0], int(column_mask.sum())
        return SparseMatrix(
            self.row[entry_mask],
            new_indices[self.column[entry_mask]],
            self.value[entry_mask],
            shape,
        )


def fit_ordinal(
    features: SparseMatrix, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds for ``levels`` 0, 1, ..., each of which must occur at least once.

    Weights have an elastic-net penalty, so uninformative or redundant features get a weight of exactly zero. Thresholds
    are parameterized as the first threshold followed by log gaps, which keeps them ordered.
    """
    n_weights = features.shape[1]
    n_levels = levels.max() + 1
    l2_penalty = penalty / 100

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_weights], np.cumsum(
            np.append(params[n_weights], np.exp(params[n_weights + 1 :]))
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = features.times(weights)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        # A level's probability factors into P(below upper threshold), P(above lower threshold) and a width term.
        upper_nll = np.logaddexp(0, scores - edges[levels + 1])
        lower_nll = np.logaddexp(0, edges[levels] - scores)
        widths = np.diff(edges)[levels]
        loss = (
            upper_nll + lower_nll - np.log(-np.expm1(-widths))
        ).sum() + l2_penalty * weights @ weights / 2
        p_above = -np.expm1(-upper_nll)
        p_below = -np.expm1(-lower_nll)
        width_term = 1 / np.expm1(widths)
        threshold_gradient = (
            np.bincount(levels, p_below + width_term)[1:]
            - np.bincount(levels, p_above + width_term)[:-1]
        )
        gap_gradient = np.cumsum(threshold_gradient[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return loss, np.append(
            features.transposed_times(p_above - p_below) + l2_penalty * weights,
            gap_gradient,
        )

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(n_weights), logits[:1], np.log(np.diff(logits))]
    )
    with np.errstate(all="ignore"):
        return unpack_params(
            _minimize_owlqn(
                compute_loss_and_gradient,
                initial_params,
                np.repeat([penalty, 0], [n_weights, n_levels - 1]),
            )
        )


def weight_gradient(
    features: SparseMatrix,
    levels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the unpenalized loss gradient. A zero weight stays zero if the penalty exceeds its absolute gradient."""
    scores = features.times(weights)
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper_nll = np.logaddexp(0, scores - edges[levels + 1])
    lower_nll = np.logaddexp(0, edges[levels] - scores)
    return features.transposed_times(np.expm1(-lower_nll) - np.expm1(-upper_nll))


def _minimize_owlqn(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    l1: np.ndarray,
) -> np.ndarray:
    """Minimize ``loss_fn + l1 @ abs(params)`` with orthant-wise limited-memory quasi-Newton (Andrew and Gao, 2007)."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        subgradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            params == 0, subgradient_at_zero, gradient + l1 * np.sign(params)
        )
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        step = -_apply_inverse_hessian(pseudo_gradient, history)
        objective = loss + l1 @ np.abs(params)
        while True:
            new_params = np.where(
                (l1 > 0) & (np.sign(params + step) != orthant), 0, params + step
            )
            new_loss, new_gradient = loss_fn(new_params)
            improvement = objective - (new_loss + l1 @ np.abs(new_params))
            if improvement >= 1e-4 * pseudo_gradient @ (params - new_params):
                break
            step /= 2
        if improvement <= TOLERANCE * objective:
            return new_params
        if (new_params - params) @ (new_gradient - gradient) > 0:
            history.append(
                (
                    new_params - params,
                    (new_gradient - gradient) * (new_params != params),
                )
            )
        params = new_params
        loss = new_loss
        gradient = new_gradient


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for param_delta, gradient_delta in reversed(history):
        alphas.append(param_delta @ vector / (param_delta @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    param_delta, gradient_delta = history[-1]
    vector = vector * (param_delta @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (param_delta, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector
            + (alpha - gradient_delta @ vector / (param_delta @ gradient_delta))
            * param_delta
        )
    return vector
