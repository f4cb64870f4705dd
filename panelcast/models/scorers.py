"""Join-based and Arrow-based scoring of the window column ``x``.

Linear models are scored by joining inputs to weights and summing, which runs entirely in the JVM.
Other model kinds, and the large window counts of samples and backtests, use matrix products on
Arrow batches, which take about half the time per window.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.functions.expressions import quoted
from panelcast.models import recurrent
from panelcast.models.basis import BASIS_FUNCTIONS, rowwise_matmul
from panelcast.models.forecaster import Forecaster
from panelcast.models.passes import Arrays
from panelcast.operators.scaling import SCORING_EPSILON
from panelcast.session import create_local_df
from panelcast.tasks import group_row_indices, to_list_array, to_tensor

# Multipliers that a scenario applies to raw features. Unlisted features are unchanged.
ScenarioFactors = Mapping[str, float]

_INTERCEPT_INDEX = -1


def predict_arrays(kind: str, params: Arrays, x: np.ndarray) -> np.ndarray:
    """Return standardised forecasts for an array of standardised windows."""
    if kind == "recurrent":
        return recurrent.predict(params, x)
    return rowwise_matmul(BASIS_FUNCTIONS[kind](params, x), params["weights"])


@dataclass(frozen=True)
class Scorer:
    """A model bound to a window layout, and optionally to the ``factors`` of a scenario.

    Model inputs are ``coalesce(row[places], fill) * gain + shift``. Forecasts are scaled
    by ``unit`` and offset by ``origin``.
    """

    model: Forecaster
    places: np.ndarray
    fill: np.ndarray
    gain: np.ndarray
    shift: np.ndarray
    unit: float = 1.0
    origin: float = 0.0
    factors: ScenarioFactors | None = None

    @classmethod
    def for_samples(cls, model: Forecaster) -> Scorer:
        """Create a scorer for windows that already contain the model's standardised inputs."""
        n = len(model.inputs)
        return cls(
            model,
            np.arange(n),
            fill=np.full(n, np.nan),
            gain=np.ones(n),
            shift=np.zeros(n),
        )

    @classmethod
    def for_raw(
        cls, model: Forecaster, features: list[str], impute: bool, units: str
    ) -> Scorer:
        """Create a scorer for windows whose rows contain the unscaled ``features``."""
        if units not in ("original", "scaled"):
            raise ValueError(f"units must be 'original' or 'scaled', not {units!r}")
        gain = 1 / (np.array([s.scale for s in model.inputs]) + SCORING_EPSILON)
        return cls(
            model,
            places=np.array([features.index(s.feature) for s in model.inputs], int),
            fill=np.array([s.median if impute else None for s in model.inputs], float),
            gain=gain,
            shift=-np.array([s.mean for s in model.inputs]) * gain,
            unit=model.output.scale if units == "original" else 1.0,
            origin=model.output.mean if units == "original" else 0.0,
        )

    def predict(
        self, x: np.ndarray, factors: ScenarioFactors | None = None
    ) -> np.ndarray:
        selected = x[:, :, self.places]
        gain = self.gain * [
            (factors or {}).get(s.feature, 1) for s in self.model.inputs
        ]
        inputs = np.where(np.isnan(selected), self.fill, selected) * gain + self.shift
        return (
            predict_arrays(self.model.kind, self.model.params, inputs) * self.unit
            + self.origin
        )

    def terms(self, n_features: int) -> Iterator[tuple]:
        """Yield a linear model's terms as ``slot, place, fill, weights``, for raw rows of ``n_features`` values.

        ``slot`` is the position in the flattened window and ``place`` is the feature index within a row;
        ``weights`` has one entry per step. Slot 0 is the intercept, whose input is 1.
        """
        model = self.model
        weights = model.params["weights"][:-1].reshape(
            model.lookback, len(model.inputs), model.horizon
        )
        intercept = (
            model.params["weights"][-1] + (self.shift @ weights).sum(axis=0)
        ) * self.unit + self.origin
        yield 0, _INTERCEPT_INDEX, None, _nan_to_none(intercept)
        fill_values = _nan_to_none(self.fill)
        raw_weights = weights * self.gain[:, None] * self.unit
        for row, i in np.ndindex(raw_weights.shape[:2]):
            yield 1 + row * n_features + self.places[i], self.places[i], fill_values[
                i
            ], raw_weights[row, i]


def _nan_to_none(values: np.ndarray) -> list[float | None]:
    return [None if np.isnan(value) else value for value in values.tolist()]


def score_by_join(
    windows: DataFrame,
    scorers: Mapping[str, Scorer],
    features: list[str],
    scenarios: Mapping[str, ScenarioFactors] | None,
) -> DataFrame:
    """Score raw windows with each target's linear model. The broadcast size scales with the models, not the data.

    A scenario changes a forecast by a multiple of each feature's contribution, so contributions are
    aggregated once and each scenario is joined only to the features that it changes.
    """
    spark = windows.sparkSession
    keys = [*map(quoted, windows.drop("x").columns), "target"]
    horizon = next(iter(scorers.values())).model.horizon

    def sum_per_step(template: str, alias: str, over: str = "") -> Column:
        sums = ", ".join(
            f"sum({template.format(step)}) {over}" for step in range(horizon)
        )
        return expr(
            f"if(count(input) {over} = count(*) {over}, array({sums}), null) AS {alias}"
        )

    terms = create_local_df(
        spark,
        [
            (target, *term)
            for target, scorer in scorers.items()
            for term in scorer.terms(len(features))
        ],
        "target string, slot int, place int, fill double, weights array<double>",
    )
    joined = (
        windows.selectExpr(
            "*", "posexplode(concat(array(1D), flatten(x))) AS (slot, input)"
        )
        .join(broadcast(terms), "slot")
        .withColumn("input", coalesce("input", "fill"))
    )
    if scenarios is None:
        return _explode_steps(
            joined.groupBy(*keys).agg(sum_per_step("input * weights[{}]", "predicted")),
            horizon,
        )

    relative_changes = [(name, _INTERCEPT_INDEX, 0.0) for name in scenarios]
    for name, factors in scenarios.items():
        relative_changes += [
            (name, i, factors[feature] - 1)
            for i, feature in enumerate(features)
            if feature in factors
        ]
    scored = (
        joined.groupBy(*keys, "place")
        .agg(sum_per_step("input * weights[{}]", "input"))
        .select(
            "*",
            sum_per_step(
                "input[{}]", "predicted", f"OVER (PARTITION BY {', '.join(keys)})"
            ),
        )
        .join(
            broadcast(
                create_local_df(
                    spark, relative_changes, "scenario string, place int, rise double"
                )
            ),
            "place",
        )
        .groupBy(*keys, "scenario", "predicted")
        .agg(sum_per_step("if(predicted IS NULL, null, input[{}] * rise)", "change"))
    )
    return _explode_steps(scored, horizon)


def score_in_batches(
    windows: DataFrame, scorers: Mapping[tuple, Scorer], label_ddl: str, horizon: int
) -> DataFrame:
    """Score windows in Arrow batches, using scorers keyed by the label columns declared in ``label_ddl``.

    If a label is also a column of ``windows``, each scorer is applied only to the matching rows.
    """
    label_schema = StructType.fromDDL(label_ddl)
    label_names = label_schema.names
    match_keys = [name for name in label_schema.names if name in windows.columns]
    added_schema = StructType(
        [field for field in label_schema if field.name not in match_keys]
    )
    added_fields = list(to_arrow_schema(added_schema))

    def score_group(group: pa.RecordBatch, key: tuple) -> Iterator[pa.RecordBatch]:
        x, baselines = to_tensor(group.column("x")), {}
        for label_values, scorer in scorers.items():
            labels = dict(zip(label_names, label_values))
            if key != tuple(labels[name] for name in match_keys):
                continue
            if scorer.model not in baselines:
                baselines[scorer.model] = scorer.predict(x)
            scored = group.drop_columns("x")
            baseline = baselines[scorer.model]
            for field in added_fields:
                scored = scored.append_column(
                    field, pa.repeat(pa.scalar(labels[field.name], field.type), len(x))
                )
            scored = scored.append_column("predicted", to_list_array(baseline))
            if scorer.factors is not None:
                scored = scored.append_column(
                    "change",
                    to_list_array(scorer.predict(x, scorer.factors) - baseline),
                )
            yield scored

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, indices in group_row_indices(batch, match_keys):
                yield from score_group(batch.take(indices), key)

    output_ddl = "predicted array<double>" + (
        ", change array<double>" if "scenario" in label_names else ""
    )
    schema = StructType(
        [*windows.drop("x").schema, *added_schema, *StructType.fromDDL(output_ddl)]
    )
    return _explode_steps(windows.mapInArrow(score_partition, schema), horizon)


def _explode_steps(scored: DataFrame, horizon: int) -> DataFrame:
    step_columns = {
        name: expr(f"{name}[step - 1]")
        for name in ("predicted", "change")
        if name in scored.columns
    }
    return scored.withColumn(
        "step", expr(f"explode(sequence(1, {horizon}))")
    ).withColumns(step_columns)
