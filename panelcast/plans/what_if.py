"""Sensitivity analysis of the stored model's forecasts to changes in pollution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, explode, expr, lit

from panelcast.domain import (
    COUNTY_YEAR_SPEC,
    GAS_MEASURES,
    READING_MEASURES,
    STATE_YEAR_SPEC,
)
from panelcast.models.forecaster import Models
from panelcast.models.scenarios import RISE, change_summary, scenario_effects
from panelcast.models.scoring import build_latest_windows, predict_scenarios
from panelcast.plans.county_panel import load_or_build_county_panel
from panelcast.plans.forecasts import stored_models
from panelcast.plans.state_panel import load_or_build_state_panel
from panelcast.session import resolve_output_dir, materialize
from panelcast.sources.csv import write_csv
from panelcast.sources.tables import Tables


def compute_state_effects(
    panel: DataFrame, models: Models, factor: float = RISE
) -> DataFrame:
    """Compute the change in scaled state forecasts per target when each measure is multiplied by ``factor``."""
    windows = build_latest_windows(panel, STATE_YEAR_SPEC, models)
    effects = scenario_effects(
        windows, models, READING_MEASURES, factor, impute=False, units="scaled"
    )
    return effects.withColumnRenamed("n_entities", "n_states")


def pollutant_what_if(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    factor: float = RISE,
    model_dir: str | None = None,
) -> DataFrame:
    """Report the mean change in scaled forecasts across states when one measure increases by 10%."""
    tables = Tables(spark, data_dir)
    effects = materialize(
        compute_state_effects(
            load_or_build_state_panel(tables), stored_models(tables, model_dir), factor
        )
    )
    write_csv(
        effects,
        f"{resolve_output_dir(spark, 'pollutant_what_if', out_dir)}/what_if",
        order_by=["pollutant", "target"],
    )
    return effects


def county_what_if(
    spark: SparkSession,
    data_dir: str,
    factor: float = RISE,
    model_dir: str | None = None,
) -> DataFrame:
    """Report the change in each county's forecasts when all four measures of one gas increase by 10%."""
    tables = Tables(spark, data_dir)
    models = stored_models(tables, model_dir)
    windows = build_latest_windows(
        load_or_build_county_panel(tables), COUNTY_YEAR_SPEC, models
    )
    scenarios = {
        gas: dict.fromkeys(measures, factor) for gas, measures in GAS_MEASURES.items()
    }
    return (
        predict_scenarios(windows, models, scenarios)
        .groupBy("county_fips", col("scenario").alias("gas"), "target")
        .agg(avg("predicted").alias("baseline"), *change_summary())
        .withColumn("change_pct", expr("try_divide(100 * avg_delta, baseline)"))
    )


def what_if_sweep(
    spark: SparkSession, data_dir: str, shifts: Sequence[int] = (-20, -10, 0, 10, 20)
) -> DataFrame:
    """Compute each state's range of county forecasts under percentage shifts in each gas and in all gases together.

    The stored model is linear, so all shifts for a gas can be derived from a single scenario that doubles it.
    """
    tables = Tables(spark, data_dir)
    models = stored_models(tables)
    windows = build_latest_windows(
        load_or_build_county_panel(tables), COUNTY_YEAR_SPEC, models
    )
    doubling_scenarios = {
        gas: dict.fromkeys(measures, 2.0)
        for gas, measures in (GAS_MEASURES | {"all": READING_MEASURES}).items()
    }
    agg_exprs = ["count(*) AS n_counties", "avg(forecast) AS mean_forecast"]
    agg_exprs += ["min(forecast) AS min_forecast", "max(forecast) AS max_forecast"]
    return (
        predict_scenarios(windows, models, doubling_scenarios)
        .withColumn("shift_pct", explode(lit(list(shifts))))
        .withColumn("forecast", expr("predicted + change * shift_pct / 100"))
        .groupBy(
            "state_fips", col("scenario").alias("gas"), "shift_pct", "target", "step"
        )
        .agg(*map(expr, agg_exprs))
    )
