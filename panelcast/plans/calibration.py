"""Estimation of the annual county air-quality index (AQI) from daily readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, median

from panelcast.domain import GASES
from panelcast.functions.expressions import to_double_literal
from panelcast.functions.numbers import nullify_nonfinite
from panelcast.operators.filters import drop_missing
from panelcast.operators.joins import left_join_to_spine
from panelcast.plans.cleaning import with_reading_date
from panelcast.plans.county_panel import (
    COUNTY_NAME_YEAR,
    with_county_join_keys,
    build_county_lookup,
    build_county_spine,
)
from panelcast.session import materialize
from panelcast.sources.tables import Tables

_COUNTY_NAME_KEYS = ["state_fips", "county"]


def aqi_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each county's annual median of daily peak AQI to the annual files with a single linear regression.

    This gives an AQI on the files' scale even for years they don't cover. Readings are aggregated by day
    before the shuffle, so each median covers at most 366 values regardless of how many monitors a county has.
    """
    tables = Tables(spark, data_dir)
    daily_keys = [*_COUNTY_NAME_KEYS, "reading_date"]
    readings_df = with_reading_date(
        with_county_join_keys(tables["pollution_readings"], tables["states"])
    )
    peaks_df = readings_df.withColumn(
        "peak", greatest(*[nullify_nonfinite(f"{gas}_aqi") for gas in GASES])
    )
    daily_df = (
        drop_missing(peaks_df, [*daily_keys, "peak"])
        .groupBy(*daily_keys)
        .agg(F.max("peak").alias("peak"))
    )
    yearly_df = daily_df.groupBy(
        *_COUNTY_NAME_KEYS, expr("bigint(year(reading_date)) AS year")
    ).agg(count("*").alias("monitor_days"), median("peak").alias("monitor_median"))
    with_fips_df = yearly_df.join(
        build_county_lookup(tables["counties"]), _COUNTY_NAME_KEYS
    )
    joined_df = left_join_to_spine(
        with_fips_df, [build_county_spine(tables)], COUNTY_NAME_YEAR
    )
    medians_df = materialize(
        joined_df.select(
            "county_fips", "year", "monitor_days", "monitor_median", "aqi_median"
        )
    )

    varies_sql = "min(monitor_median) < max(monitor_median)"
    regression_exprs = [
        f"if({varies_sql}, regr_{coef}(aqi_median, monitor_median), null)"
        for coef in ("intercept", "slope")
    ]
    intercept, slope = (
        medians_df.filter("aqi_median IS NOT NULL")
        .selectExpr(*regression_exprs)
        .first()
    )
    return medians_df.withColumn(
        "calibrated_aqi",
        expr(
            f"{to_double_literal(intercept)} + {to_double_literal(slope)} * monitor_median"
        ),
    )
