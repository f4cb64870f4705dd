"""Score windows with fitted models.

Results are in long format: the windows' other columns, the model's labels, ``step`` and ``predicted``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, flatten, when
from pyspark.sql.types import NumericType

from panelcast.models.forecaster import Forecaster, Models, input_features
from panelcast.models.scorers import (
    ScenarioFactors,
    Scorer,
    score_by_join,
    score_in_batches,
)
from panelcast.operators.scaling import FeatureStats
from panelcast.operators.sequences import count_nulls, latest_window
from panelcast.spec import HORIZON, LOOKBACK, PanelSpec


def _get_window_shape(models: Mapping[object, Forecaster | None]) -> tuple[int, int]:
    """Return the lookback and horizon shared by the models."""
    shapes = {
        (model.lookback, model.horizon) for model in models.values() if model
    } or {(LOOKBACK, HORIZON)}
    if len(shapes) > 1:
        raise ValueError(
            "Models that are scored together need the same lookback and horizon."
        )
    return shapes.pop()


def _fill_missing_models(
    models: Mapping[object, Forecaster | None],
) -> dict[object, Forecaster]:
    """Replace each missing model with a placeholder whose forecasts are all null."""
    lookback, horizon = _get_window_shape(models)
    nan_params = {"weights": np.full((1, horizon), np.nan)}
    placeholder = Forecaster(
        "linear", (), FeatureStats("", None, 0.0, 1.0), nan_params, lookback, horizon
    )
    return {key: model or placeholder for key, model in models.items()}


def _all_linear(models: Models) -> bool:
    return all(model.kind == "linear" for model in models.values() if model)


def predict_samples(samples: DataFrame, models: Models) -> DataFrame:
    """Score standardised samples with their target's model, and include the ``actual`` values."""
    return predict_candidates(
        samples, {(target,): model for target, model in models.items()}, "target string"
    )


def predict_candidates(
    samples: DataFrame, candidates: Mapping[tuple, Forecaster | None], label_ddl: str
) -> DataFrame:
    """Like :func:`predict_samples`, with several models per target, keyed by the columns declared in ``label_ddl``.

    If a label is also a column of ``samples``, each model is applied only to the matching rows.
    """
    scorers = {
        label: Scorer.for_samples(model)
        for label, model in _fill_missing_models(candidates).items()
    }
    scored = score_in_batches(
        samples, scorers, label_ddl, _get_window_shape(candidates)[1]
    )
    return scored.withColumn("actual", expr("y[step - 1]")).drop("y")


def predict_windows(
    windows: DataFrame,
    models: Models,
    impute: bool = True,
    units: str = "original",
    features: Sequence[str] | None = None,
    bulk: bool = False,
) -> DataFrame:
    """Score raw windows with every target's model, each using its own saved scaling statistics.

    The rows of ``x`` contain ``features``, by default :func:`input_features`, and the other columns
    identify the window. Null inputs are imputed with the saved median; without ``impute`` the row is
    kept with a null forecast. Set ``bulk`` when there are many windows per entity.
    """
    layout = list(features or input_features(models))
    scorers = {
        target: Scorer.for_raw(model, layout, impute, units)
        for target, model in _fill_missing_models(models).items()
    }
    if _all_linear(models) and not bulk:
        return score_by_join(windows, scorers, layout, scenarios=None)
    return score_in_batches(
        windows,
        {(t,): scorers[t] for t in scorers},
        "target string",
        _get_window_shape(models)[1],
    )


def predict_scenarios(
    windows: DataFrame,
    models: Models,
    scenarios: Mapping[str, ScenarioFactors],
    impute: bool = True,
    units: str = "original",
) -> DataFrame:
    """Like :func:`predict_windows`, repeated per ``scenario``, adding its ``change`` from the baseline ``predicted``.

    A scenario's factors apply to all rows of a window, after imputing and before scaling.
    """
    layout = input_features(models)
    scorers = {
        target: Scorer.for_raw(model, layout, impute, units)
        for target, model in _fill_missing_models(models).items()
    }
    if _all_linear(models):
        return score_by_join(windows, scorers, layout, scenarios)
    scenario_scorers = {
        (t, name): replace(scorers[t], factors=factors)
        for t in scorers
        for name, factors in scenarios.items()
    }
    return score_in_batches(
        windows,
        scenario_scorers,
        "target string, scenario string",
        _get_window_shape(models)[1],
    )


def build_latest_windows(
    panel: DataFrame, spec: PanelSpec, models: Models
) -> DataFrame:
    """Return each entity's latest window in the layout that ``models`` expect. Raise if the panel lacks a feature."""
    return latest_window(
        panel, spec, input_features(models), _get_window_shape(models)[0]
    ).drop("periods")


def expand_horizon(
    scored: DataFrame, spec: PanelSpec, targets: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per entity and step, with a ``pred_`` column per target, dated from each entity's anchor."""
    if spec.unit is None and not isinstance(
        scored.schema["anchor"].dataType, NumericType
    ):
        raise ValueError(
            f"The period {spec.period} is no number, so its PanelSpec needs a unit."
        )
    forecasts = [
        F.max(when(col("target") == t, col("predicted"))).alias(f"pred_{t}")
        for t in targets
    ]
    period = spec.ahead(col("anchor"), col("step")).alias(spec.period)
    wide_df = scored.groupBy(*spec.entity, *spec.attrs, period, "step", *keep).agg(
        *forecasts
    )
    return wide_df.select(
        *spec.entity,
        *spec.attrs,
        spec.period,
        "step",
        *[f"pred_{t}" for t in targets],
        *keep,
    )


def forecast_panel(
    panel: DataFrame,
    spec: PanelSpec,
    models: Models,
    impute: bool = True,
    units: str = "original",
) -> DataFrame:
    """Forecast every entity that has a full window. ``n_imputed`` counts the window's null inputs."""
    windows = build_latest_windows(panel, spec, models).withColumn(
        "n_imputed", count_nulls(flatten("x"))
    )
    return expand_horizon(
        predict_windows(windows, models, impute, units),
        spec,
        list(models),
        keep=["n_imputed"],
    )
