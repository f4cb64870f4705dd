"""A fitted forecaster with its scaling statistics, and functions to save and load it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelcast.models.passes import Arrays
from panelcast.operators.scaling import FeatureStats
from panelcast.session import collect_bounded
from panelcast.sources import files
from panelcast.sources.feature_stats import feature_stats_from_df
from panelcast.spec import HORIZON, LOOKBACK

MAX_STORED_WEIGHTS = 1_000_000


@dataclass(frozen=True, eq=False)
class Forecaster:
    """Maps ``lookback`` standardised rows of ``inputs`` to ``horizon`` standardised values of ``output``.

    ``kind`` is ``linear``, ``nonlinear`` or ``recurrent``. All steps are predicted directly rather
    than recursively.
    """

    kind: str
    inputs: tuple[FeatureStats, ...]
    output: FeatureStats
    params: Arrays
    lookback: int = LOOKBACK
    horizon: int = HORIZON


# Models keyed by target. A target with no training data maps to None and gets null forecasts.
Models = Mapping[str, Forecaster | None]


def input_features(models: Models) -> list[str]:
    """Return the distinct input features of all models, in the order used in their windows."""
    return list(
        dict.fromkeys(
            stats.feature
            for model in models.values()
            if model
            for stats in model.inputs
        )
    )


def save_forecaster(
    spark: SparkSession, model: Forecaster | None, directory: str
) -> str:
    """Atomically write the weights and statistics to a new file in ``directory`` and return its path."""
    metadata = model and asdict(replace(model, params={}))
    return files.write_arrays(spark, directory, metadata, model.params if model else {})


def load_forecaster(spark: SparkSession, directory: str) -> Forecaster | None:
    """Load the most recently saved model. Raise ``FileNotFoundError`` if ``directory`` has no completed save."""
    saved = files.read_arrays(spark, directory)
    if saved is None:
        raise FileNotFoundError(f"No finished model in {directory}")
    metadata, params = saved
    if metadata is None:
        return None
    inputs = tuple(FeatureStats(**s) for s in metadata["inputs"])
    output = FeatureStats(**metadata["output"])
    return Forecaster(
        **metadata | {"inputs": inputs, "output": output, "params": params}
    )


def save_models(spark: SparkSession, models: Models, directory: str) -> None:
    for target, model in models.items():
        save_forecaster(spark, model, f"{directory}/{target}")


def load_models(
    spark: SparkSession, directory: str, targets: tuple[str, ...]
) -> Models:
    return {
        target: load_forecaster(spark, f"{directory}/{target}") for target in targets
    }


def models_from_tables(
    stats_df: DataFrame, weights_df: DataFrame
) -> dict[str, Forecaster]:
    """Build linear models from a feature statistics table and a weights table.

    ``weights_df`` has the columns ``target, step, rows_back, feature, weight``. ``rows_back`` is 0 for
    a window's last row, and the feature ``bias`` is the intercept.
    """
    inputs = tuple(feature_stats_from_df(stats_df))
    feature_index = {stats.feature: i for i, stats in enumerate(inputs)}
    rows = collect_bounded(weights_df, MAX_STORED_WEIGHTS, "model weights")
    if not rows:
        raise ValueError("The stored model has no weights.")
    unknown = {name for row in rows for name in (row.feature, row.target)} - {
        *feature_index,
        "bias",
    }
    if unknown:
        raise ValueError(
            f"The stored model has no statistics for: {', '.join(sorted(unknown))}"
        )
    lookback = max(row.rows_back for row in rows) + 1
    horizon = max(row.step for row in rows)
    matrices = {
        target: np.zeros((lookback * len(inputs) + 1, horizon))
        for target in {row.target for row in rows}
    }
    for row in rows:
        term = (
            -1
            if row.feature == "bias"
            else (lookback - 1 - row.rows_back) * len(inputs)
            + feature_index[row.feature]
        )
        matrices[row.target][term, row.step - 1] = row.weight
    return {
        target: Forecaster(
            "linear",
            inputs,
            inputs[feature_index[target]],
            {"weights": matrices[target]},
            lookback,
            horizon,
        )
        for target in sorted(matrices)
    }
