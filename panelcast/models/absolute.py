"""Least absolute deviations regression by iteratively reweighted least squares (IRLS), robust to outlier rates.

Each pass weights every sample by the inverse of its current absolute error and solves the weighted ridge
problem, which decreases the objective. This takes 10 to 30 passes over the samples, far fewer than
gradient descent would, and the number of passes dominates runtime on a cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from panelcast.models.basis import HIDDEN_UNITS, BASIS_FUNCTIONS
from panelcast.models.forecaster import Forecaster
from panelcast.models.passes import (
    Arrays,
    add_arrays,
    compute_error_totals,
    sum_over_samples,
)
from panelcast.models.ridge import PENALTY
from panelcast.models.samples import TargetStats
from panelcast.spec import SEED

# Errors are clipped to this floor for weighting, which shifts the optimum by less than a quarter of the floor.
_ERROR_FLOOR = 1e-3
_MAX_PASSES = 200

# Lower bound on the objective used for the relative tolerance, so that near-perfect fits also converge.
_SMALL_OBJECTIVE = 0.05

# Default L2 penalties, before dividing by the sample count. Other inputs use the total number of input terms.
_HISTORY_SHRINKAGE = 2.0
_HIDDEN_SHRINKAGE = 20.0


@dataclass(frozen=True)
class ReweightedLearner:
    """Trains the ``linear`` or ``nonlinear`` forecaster with one IRLS iteration per training round.

    If ``penalty`` is None, regularisation weakens as the sample count grows. The target's own lags are
    regularised far less than the many other inputs, which are mostly noise.
    """

    shards = None

    kind: str = "nonlinear"
    penalty: float | None = None

    def start(self, stats: TargetStats) -> Arrays:
        is_target = np.array([float(s.feature == stats.target) for s in stats.inputs])
        shrinkage = np.tile(
            np.where(is_target, _HISTORY_SHRINKAGE, stats.lookback * len(is_target)),
            stats.lookback,
        )
        if self.kind == "linear":
            return {"shrinkage": shrinkage}
        extra_shrinkage = np.repeat(
            [_HISTORY_SHRINKAGE, _HIDDEN_SHRINKAGE], [2 * stats.lookback, HIDDEN_UNITS]
        )
        hidden = np.random.default_rng(SEED).normal(
            0.0, 0.5, (stats.lookback + 2, HIDDEN_UNITS)
        )
        return {
            "shrinkage": np.concatenate([extra_shrinkage, shrinkage]),
            "is_target": is_target,
            "hidden": hidden,
        }

    def gather(
        self, state: Arrays, sums: Arrays | None, x: np.ndarray, y: np.ndarray
    ) -> Arrays:
        terms = BASIS_FUNCTIONS[self.kind](state, x)
        errors = (
            np.abs(y - terms @ state["weights"])
            if "weights" in state
            else np.ones_like(y)
        )
        sample_weights = 1 / np.maximum(errors, _ERROR_FLOOR)
        weighted_terms = (
            terms * np.sqrt(step_weights)[:, None] for step_weights in sample_weights.T
        )
        # The Gram matrix is symmetric, so send only its lower triangle.
        tril_mask = np.tri(terms.shape[1], dtype=bool)
        batch_sums = {
            "n": np.array(len(x)),
            "errors": errors.sum(axis=0),
            "totals": compute_error_totals(errors),
            "xx": np.stack(
                [(design.T @ design)[tril_mask] for design in weighted_terms]
            ),
            "xy": (sample_weights * y).T @ terms,
        }
        return add_arrays(sums, batch_sums)

    def update(self, state: Arrays, sums: Arrays, losses: Sequence[float]) -> Arrays:
        n_steps, n_terms = sums["xy"].shape
        gram, (rows, columns) = np.empty((n_steps, n_terms, n_terms)), np.tril_indices(
            n_terms
        )
        gram[:, rows, columns] = gram[:, columns, rows] = sums["xx"]
        regularised_gram = gram / sums["n"] + np.diag(2 * self._penalties(state, sums))
        weights = np.linalg.solve(regularised_gram, sums["xy"][:, :, None] / sums["n"])[
            :, :, 0
        ].T
        return state | {"weights": np.ascontiguousarray(weights)}

    def params(self, state: Arrays) -> Arrays:
        return {name: value for name, value in state.items() if name != "shrinkage"}

    def objective(self, state: Arrays, sums: Arrays) -> np.ndarray:
        """Return the mean absolute error plus the L2 penalty of the current weights, per forecast step."""
        return (
            sums["errors"] / sums["n"]
            + self._penalties(state, sums) @ state["weights"] ** 2
        )

    def _penalties(self, state: Arrays, sums: Arrays) -> np.ndarray:
        shrinkage = state["shrinkage"]
        return np.append(
            (
                shrinkage / sums["n"]
                if self.penalty is None
                else np.full_like(shrinkage, self.penalty)
            ),
            0.0,
        )


@dataclass(frozen=True)
class AbsoluteErrorFit:
    """A fitted model with its training sample count and its objective value per forecast step."""

    model: Forecaster
    n_train: int
    objective: np.ndarray


def fit_absolute_error(
    samples: DataFrame,
    stats: Mapping[str, TargetStats],
    penalty: float = PENALTY,
    tolerance: float = 2e-4,
) -> dict[str, AbsoluteErrorFit]:
    """Fit one model per target, minimising mean absolute training error plus ``penalty`` times the squared weights.

    A fit converges when no forecast step's objective improves by more than the relative ``tolerance`` in a pass.
    """
    learner = ReweightedLearner("linear", penalty)
    train = samples.filter("split = 'train'")
    states = {
        target: learner.start(target_stats) for target, target_stats in stats.items()
    }
    fits: dict[str, AbsoluteErrorFit] = {}
    for _ in range(_MAX_PASSES):
        sums_by_target = sum_over_samples(
            train.filter(train["target"].isin(*states)),
            ["target"],
            lambda key, sums, x, y: learner.gather(states[key[0]], sums, x, y),
        )
        unconverged = {}
        for (target,), sums in sums_by_target.items():
            state = states[target]
            prev_objective = fits[target].objective if target in fits else np.inf
            if "weights" in state:
                objective = learner.objective(state, sums)
                model = stats[target].forecaster("linear", learner.params(state))
                fits[target] = AbsoluteErrorFit(model, int(sums["n"]), objective)
                if np.all(
                    prev_objective - objective
                    <= tolerance * np.maximum(objective, _SMALL_OBJECTIVE)
                ):
                    continue
            unconverged[target] = learner.update(state, sums, losses=())
        if not unconverged:
            return fits
        states = unconverged
    raise RuntimeError(
        f"The fit of {', '.join(states)} has not converged after {_MAX_PASSES} passes."
    )
