"""Basis functions that build the linear and nonlinear forecasters' design matrices from standardised windows.

Both models predict ``terms @ weights``, with one weight column per forecast step and the intercept last.
"""

from __future__ import annotations

import numpy as np

from panelcast.models.passes import Arrays

HIDDEN_UNITS = 48

# Inputs saturate at this many standard deviations, so that a spike cannot dominate a forecast.
_SATURATION = 3.0


def linear_terms(params: Arrays, x: np.ndarray) -> np.ndarray:
    """Flatten each window, oldest row first, and append an intercept column."""
    return np.column_stack([x.reshape(len(x), -1), np.ones(len(x))])


def nonlinear_terms(params: Arrays, x: np.ndarray) -> np.ndarray:
    """Return features of the target's own history, followed by the linear terms of the saturated inputs.

    The sorted history lets the model learn a trimmed mean that ignores an outlier year. A fixed random
    tanh layer over the history's level and shape lets it treat trends and jumps differently.
    """
    history = x @ params["is_target"]
    level = np.median(history, axis=1, keepdims=True)
    hidden_inputs = np.column_stack([history - level, level, np.ones(len(x))])
    hidden = np.tanh(rowwise_matmul(hidden_inputs, params["hidden"]))
    saturated = _SATURATION * np.tanh(x / _SATURATION)
    return np.column_stack(
        [history, np.sort(history, axis=1), hidden, linear_terms(params, saturated)]
    )


def rowwise_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` row by row, so floating-point rounding does not depend on position in the batch."""
    return (np.ascontiguousarray(rows)[:, None, :] @ matrix)[:, 0]


BASIS_FUNCTIONS = {"linear": linear_terms, "nonlinear": nonlinear_terms}
