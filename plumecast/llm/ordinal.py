"""Cumulative-link regression (McCullagh, 1980): P(grade > k) = logistic(score - threshold k), with a shared score."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from plumecast.llm.ragged import RaggedArray, bounded_slices

# Elastic net penalty: an L1 term, smoothed near zero, plus a small L2 term.
_ROUNDING, _RIDGE_SHARE = 0.03, 0.03
_CELLS_AT_ONCE = 1 << 16


class SparseBinaryMatrix:
    """A 0/1 matrix stored as the nonzero ``columns`` of each row. Supports ``@`` with a vector on either side."""

    # Makes NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None
    dtype = np.dtype(np.float64)

    def __init__(self, columns: RaggedArray, width: int) -> None:
        offsets, sizes = columns.offsets, columns.sizes
        self.shape = len(sizes), width
        self._slices = [
            (
                rows,
                RaggedArray(
                    offsets[rows.start : rows.stop + 1] - offsets[rows.start], values
                ),
            )
            for rows in bounded_slices(sizes, _CELLS_AT_ONCE)
            if len(values := columns.values[offsets[rows.start] : offsets[rows.stop]])
        ]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[0])
        for rows, indices in self._slices:
            nonempty_rows = np.flatnonzero(indices.sizes)
            sums[rows.start + nonempty_rows] = np.add.reduceat(
                vector.take(indices.values), indices.offsets[nonempty_rows]
            )
        return sums

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[1])
        for rows, indices in self._slices:
            sums += np.bincount(
                indices.values, np.repeat(vector[rows], indices.sizes), len(sums)
            )
        return sums


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level >= k) for each score and each level k = 0, 1, ..., followed by a column of zeros."""
    return logistic(scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters to thresholds. All but the first are log gaps, which guarantees the ordering."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def penalised_loss(
    parameters: np.ndarray,
    features: np.ndarray | SparseBinaryMatrix,
    levels: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the regularised negative log-likelihood and its gradient. ``parameters`` holds weights, then thresholds."""
    weights, raw_thresholds = np.split(parameters, [features.shape[1]])
    bounds = np.concatenate([[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]])
    scores = features @ weights.astype(features.dtype)
    lower = bounds[levels] - scores
    upper = bounds[levels + 1] - scores
    losses = (
        np.logaddexp(0, -upper)
        + np.logaddexp(0, lower)
        - np.log(-np.expm1(lower - upper))
    )
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    grad_lower = logistic(lower) + gap_term
    grad_upper = -logistic(-upper) - gap_term
    grad_thresholds = (
        np.bincount(levels, grad_lower, len(bounds))
        + np.bincount(levels + 1, grad_upper, len(bounds))
    )[1:-1]
    grad_raw_thresholds = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        [[1.0], np.exp(raw_thresholds[1:])]
    )
    smooth_abs = np.hypot(weights, _ROUNDING)
    reg_loss = smooth_abs.sum() + _RIDGE_SHARE * weights @ weights / 2
    grad_reg = weights / smooth_abs + _RIDGE_SHARE * weights
    grad_weights = (
        penalty * grad_reg - (grad_lower + grad_upper).astype(features.dtype) @ features
    )
    return losses.sum() + penalty * reg_loss, np.concatenate(
        [grad_weights, grad_raw_thresholds]
    )


def fit_ordinal(
    features: np.ndarray | SparseBinaryMatrix, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and thresholds. ``levels`` must include every value from 0 to its maximum."""
    n_weights = features.shape[1]
    n_thresholds = levels.max(initial=0)
    if not n_thresholds:
        return np.zeros(n_weights), np.empty(0)
    fitted = _minimise_lbfgs(
        lambda x: penalised_loss(x, features, levels, penalty),
        np.zeros(n_weights + n_thresholds),
    )
    return fitted[:n_weights], _decode_thresholds(fitted[n_weights:])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 400,
) -> np.ndarray:
    """Minimise ``objective`` from the starting point ``x`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        step = (
            -_apply_inverse_hessian(history, gradient)
            if history
            else -gradient / max(np.linalg.norm(gradient), 1)
        )
        with np.errstate(all="ignore"):
            while (
                not (trial := objective(x + step))[0] <= loss + 1e-4 * gradient @ step
            ):
                step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= 1e-6 * loss:
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return x


def _apply_inverse_hessian(
    history: deque[tuple[np.ndarray, np.ndarray]], vector: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
