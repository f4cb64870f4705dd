"""Estimate the within-county effect of lagged pollution on mortality from observed data, without a forecast model."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, log

from panelcast.domain import COUNTY_YEAR_SPEC, GAS_MEANS, TARGETS
from panelcast.models.fixed_effects import fit_fixed_effects
from panelcast.plans.county_panel import build_unfilled_county_panel
from panelcast.session import materialize, create_local_df, run_concurrently
from panelcast.sources.tables import Tables

_EFFECTS_SCHEMA = """target string, pollutant string, n_observations bigint, n_counties bigint,
              coefficient double, std_error double, change_pct double"""


def exposure_effects(
    spark: SparkSession, data_dir: str, lag_years: int = 1, rise: float = 0.1
) -> DataFrame:
    """Regress each death rate on gas means lagged by ``lag_years``, with county and year fixed effects.

    The log rate is regressed on all four gases jointly. ``change_pct`` is the percent change in the rate when a gas
    increases by the fraction ``rise`` of its mean, which serves as a cross-check on the what-if reports. A target's
    estimates are null unless all four coefficients are identifiable from its observations.
    """
    lag_window = COUNTY_YEAR_SPEC.series.rangeBetween(-lag_years, -lag_years)
    exposures = [first(gas).over(lag_window).alias(gas) for gas in GAS_MEANS]
    observed = build_unfilled_county_panel(Tables(spark, data_dir))
    lagged = materialize(observed.select(*COUNTY_YEAR_SPEC.keys, *TARGETS, *exposures))

    def estimate_effects(target: str) -> list[tuple]:
        log_rates = lagged.filter(col(target) > 0).withColumn(target, log(target))
        fit = fit_fixed_effects(log_rates, COUNTY_YEAR_SPEC, target, GAS_MEANS)
        estimates = [[None] * 3] * len(GAS_MEANS)
        if fit.slopes is not None:
            pct_changes = 100 * np.expm1(rise * fit.slopes * fit.means)
            estimates = np.column_stack(
                [fit.slopes, fit.std_errors, pct_changes]
            ).tolist()
        return [
            (target, gas, fit.n_observations, fit.n_entities, *estimate)
            for gas, estimate in zip(GAS_MEANS, estimates)
        ]

    results = run_concurrently(
        spark, *[partial(estimate_effects, target) for target in TARGETS]
    )
    return create_local_df(
        spark, [row for rows in results for row in rows], _EFFECTS_SCHEMA
    )
