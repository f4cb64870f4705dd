"""Correlations among pollutants, and between pollutants and mortality."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, inline, struct

from panelcast.domain import COUNTY_YEAR_SPEC, GAS_MEANS, READING_MEASURES, TARGETS
from panelcast.operators.columns import select_matching, select_numeric
from panelcast.operators.correlation import (
    correlate_pairs,
    correlation_matrix,
    cross_correlation,
)
from panelcast.plans.cleaning import join_known_states
from panelcast.plans.county_panel import (
    build_unfilled_county_panel,
    load_or_build_county_panel,
)
from panelcast.plans.state_panel import load_or_build_state_panel
from panelcast.session import resolve_output_dir, materialize, create_local_df
from panelcast.sources.csv import write_csv
from panelcast.sources.tables import Tables

# Column name substrings that identify pollutants (case-insensitive) and health outcomes.
POLLUTANT_SUBSTRINGS = ("o3", "no2", "so2", "co", "pm")
OUTCOME_SUBSTRINGS = ("resp", "cardio")


def _add_missing_pairs(
    corr_df: DataFrame, pairs: Iterable[tuple], schema: str
) -> DataFrame:
    """Add a row with ``n_pairs`` set to 0 for each expected pair that has no observations."""
    expected_df = create_local_df(corr_df.sparkSession, pairs, schema)
    return expected_df.join(corr_df, expected_df.columns, "left").fillna({"n_pairs": 0})


def write_correlation_report(panel_df: DataFrame, path: str) -> DataFrame:
    """Correlate a panel's pollutant columns with its outcomes, and write the matrix as CSV."""
    numeric_df = select_numeric(panel_df)
    pollutants = select_matching(numeric_df, POLLUTANT_SUBSTRINGS).columns
    outcomes = select_matching(
        numeric_df, OUTCOME_SUBSTRINGS, ignore_case=False
    ).columns
    corr_df = cross_correlation(panel_df, pollutants, outcomes).toDF(
        "pollutant", "outcome", "n_pairs", "r"
    )
    report_df = materialize(
        _add_missing_pairs(
            corr_df, product(pollutants, outcomes), "pollutant string, outcome string"
        )
    )
    write_csv(
        report_df.groupBy("pollutant").pivot("outcome", outcomes).max("r"),
        path,
        order_by=["pollutant"],
    )
    return report_df


def pollutant_outcome_correlation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate every pollutant column of the state panel with both death rates, for the heatmap."""
    path = f"{resolve_output_dir(spark, 'pollutant_outcome_correlation', out_dir)}/correlations"
    return write_correlation_report(
        load_or_build_state_panel(Tables(spark, data_dir)), path
    )


def _correlate_numeric(panel_df: DataFrame) -> DataFrame:
    columns = select_numeric(panel_df).columns
    corr_df = correlation_matrix(panel_df, columns)
    return _add_missing_pairs(
        corr_df, product(columns, repeat=2), "left_column string, right_column string"
    )


def state_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every ordered pair of the state panel's numeric columns, including the year."""
    return _correlate_numeric(load_or_build_state_panel(Tables(spark, data_dir)))


def county_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every ordered pair of the county panel's numeric columns, including the year."""
    return _correlate_numeric(load_or_build_county_panel(Tables(spark, data_dir)))


def reading_correlation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily measures with each other within each state, to find redundant model inputs."""
    tables = Tables(spark, data_dir)
    readings_df = join_known_states(tables["pollution_readings"], tables["states"])
    return correlation_matrix(
        readings_df, READING_MEASURES, by=["state_fips"], upper_only=True
    )


def lagged_exposure_correlation(
    spark: SparkSession, data_dir: str, max_lag: int = 8
) -> DataFrame:
    """Correlate county pollution with mortality 0 to ``max_lag`` calendar years later, using observed values only.

    Each county has one row per year, so the window frame holds at most ``max_lag + 1`` rows.
    """
    exposure_history = collect_list(
        struct(col("year").alias("exposure_year"), *GAS_MEANS)
    )
    exposures_df = (
        build_unfilled_county_panel(Tables(spark, data_dir))
        .select(
            "year",
            *TARGETS,
            exposure_history.over(
                COUNTY_YEAR_SPEC.series.rangeBetween(-max_lag, 0)
            ).alias("earlier"),
        )
        .select("year", *TARGETS, inline("earlier"))
        .withColumn("lag_years", expr("int(year - exposure_year)"))
    )
    by_pollutant_df = exposures_df.unpivot(
        ["lag_years", *TARGETS], list(GAS_MEANS), "pollutant", "x"
    )
    pairs_df = by_pollutant_df.unpivot(
        ["pollutant", "lag_years", "x"], list(TARGETS), "outcome", "y"
    )
    corr_df = correlate_pairs(pairs_df, ["pollutant", "outcome", "lag_years"])
    expected_pairs = product(GAS_MEANS, TARGETS, range(max_lag + 1))
    return _add_missing_pairs(
        corr_df, expected_pairs, "pollutant string, outcome string, lag_years int"
    )
