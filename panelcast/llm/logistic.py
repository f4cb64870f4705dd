"""Sparse logistic regression with a penalty on paired examples, for a bounded training sample."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import reduce_segments

log = logging.getLogger(__name__)

_MAX_SWEEPS = 2000
# Convergence tolerance on a sweep's loss reduction per example. Weights of correlated features are slow to converge.
_MIN_GAIN = 1e-7
_DAMPING = 1e-3
_MAX_STEP = 2.0


@dataclass(frozen=True)
class SparseColumnMatrix:
    """A matrix in compressed sparse column (CSC) format: row indices, non-zero values and column offsets."""

    rows: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(
        cls,
        n_cols: int,
        positive: pa.ChunkedArray,
        negative: pa.ChunkedArray | None = None,
    ) -> SparseColumnMatrix:
        """Build a matrix from per-row lists of column indices, with 1 for ``positive`` and -1 for ``negative``."""
        list_arrays = [positive] if negative is None else [positive, negative]
        rows = [pc.list_parent_indices(array).to_numpy() for array in list_arrays]
        columns = np.concatenate(
            [pc.list_flatten(array).to_numpy() for array in list_arrays]
        )
        values = np.concatenate(
            [np.full(len(indices), sign) for indices, sign in zip(rows, (1.0, -1.0))]
        )
        order = np.argsort(columns, kind="stable")
        return cls(
            np.concatenate(rows)[order],
            values[order],
            np.searchsorted(columns[order], np.arange(n_cols + 1)),
        )

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        column_slice = slice(*self.bounds[index : index + 2])
        return self.rows[column_slice], self.values[column_slice]

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, self.values * vector[self.rows], self.bounds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_paired_logistic(
    examples: SparseColumnMatrix,
    labels: np.ndarray,
    differences: SparseColumnMatrix,
    pair_costs: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent on a binary feature matrix.

    Minimizes ``total_log_loss + l1_penalty * sum(weights) + sum(pair_costs * (differences @ weights) ** 2)``.
    Logs a warning if the fit does not converge.
    """
    weights = np.zeros(len(examples.bounds) - 1)
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    log_odds = np.full(len(labels), bias)
    pair_diffs = np.zeros(len(pair_costs))
    for _ in range(_MAX_SWEEPS):
        gradients = examples.transposed_times(sigmoid(log_odds) - labels) + l1_penalty
        gradients += 2 * differences.transposed_times(pair_costs * pair_diffs)
        active_set = np.flatnonzero((weights > 0) | (gradients < 0))
        gain = 0.0
        for feature in active_set[
            np.argsort(gradients[active_set].round(6), kind="stable")
        ]:
            (rows, _), (pairs, signs) = examples.column(feature), differences.column(
                feature
            )
            probs = sigmoid(log_odds[rows])
            gradient = (
                (probs - labels[rows]).sum()
                + l1_penalty
                + 2 * (pair_costs[pairs] * pair_diffs[pairs]) @ signs
            )
            hessian = probs @ (1 - probs) + 2 * pair_costs[pairs].sum()
            step = max(_newton_step(gradient, hessian), -weights[feature])
            gain -= gradient * step
            weights[feature] += step
            log_odds[rows] += step
            pair_diffs[pairs] += step * signs
        probs = sigmoid(log_odds)
        gradient = (probs - labels).sum()
        step = _newton_step(gradient, probs @ (1 - probs))
        bias += step
        log_odds += step
        if gain - gradient * step <= _MIN_GAIN * len(labels):
            break
    else:
        log.warning("The weights were still changing after %d sweeps", _MAX_SWEEPS)
    return weights, float(bias)


def _newton_step(gradient: float, hessian: float) -> float:
    return min(max(-gradient / (hessian + _DAMPING), -_MAX_STEP), _MAX_STEP)
