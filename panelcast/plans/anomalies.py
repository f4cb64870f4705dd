"""Outlier detection for county pollution and mortality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    try_divide,
)

from panelcast.domain import GAS_MEANS, TARGETS
from panelcast.operators.statistics import profile_subsets
from panelcast.plans.county_panel import COUNTY_COLUMNS, build_unfilled_county_panel
from panelcast.session import materialize, create_local_df
from panelcast.sources.tables import Tables

MEASURES = (*GAS_MEANS, *TARGETS)
MAX_YEARS = 10_000

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD_FACTOR = 0.6745
_MIN_MAD = 1e-9


def _with_yearly_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a column's exact median across counties, per measure and year, without shuffling a whole year to one task."""
    series_key = concat_ws(" ", "measure", "year")
    profiles = profile_subsets(
        df, [input_col], series_key, max_subsets=MAX_YEARS * len(MEASURES)
    )
    rows = [
        (label, column_profiles[input_col].median)
        for label, column_profiles in profiles.items()
    ]
    medians_df = create_local_df(
        df.sparkSession, rows, f"series string, {output_col} double"
    )
    return df.join(broadcast(medians_df), series_key == col("series")).drop("series")


def regional_anomalies(
    spark: SparkSession, data_dir: str, limit: float = 3.5
) -> DataFrame:
    """Return observed county values whose absolute robust z-score exceeds ``limit``, with anomaly counts per county.

    The score uses that year's median and median absolute deviation (``mad``), both of which are robust to
    outliers. ``n_anomalous`` close to ``n_years`` indicates a persistent anomaly rather than a single bad year.
    """
    observed_df = build_unfilled_county_panel(Tables(spark, data_dir))
    values_df = materialize(
        observed_df.unpivot(COUNTY_COLUMNS, MEASURES, "measure", "value").filter(
            "value IS NOT NULL"
        )
    )
    deviations_df = _with_yearly_median(values_df, "value", "median").withColumn(
        "distance", expr("abs(value - median)")
    )
    mad_df = (
        _with_yearly_median(deviations_df, "distance", "mad")
        .drop("distance")
        .filter(col("mad") >= _MIN_MAD)
    )
    scored_df = mad_df.withColumn(
        "score", try_divide(_NORMAL_MAD_FACTOR * expr("value - median"), "mad")
    )
    is_anomalous = F.abs("score") > limit
    series_window = Window.partitionBy("county_fips", "measure")
    counts = {
        "n_years": count("*").over(series_window),
        "n_anomalous": count_if(is_anomalous).over(series_window),
    }
    return scored_df.withColumns(counts).filter(is_anomalous)
