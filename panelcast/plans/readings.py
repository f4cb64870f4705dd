"""Row-level profiling, imputation and scaling of the daily readings, the largest table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
    year,
)

from panelcast.domain import READING_MEASURES
from panelcast.functions.expressions import finite_sql
from panelcast.operators import scaling
from panelcast.operators.filters import drop_missing
from panelcast.operators.gaps import fill_gaps_skewed, impute_entity_mean
from panelcast.operators.statistics import approx_quantiles, column_stats
from panelcast.plans.cleaning import (
    select_finite_measures,
    join_known_states,
    filter_valid_site_readings,
)
from panelcast.session import resolve_output_dir
from panelcast.sources.feature_stats import save_feature_stats, save_medians
from panelcast.sources.tables import Tables

# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["pollution_readings"]


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure over all readings: counts, exact median, mean, standard deviations and range."""
    return column_stats(_load_readings(spark, data_dir), READING_MEASURES)


def constant_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's varying, constant and entirely missing measures."""
    return scaling.detect_constant_columns(
        drop_missing(_load_readings(spark, data_dir), ["site_id"]),
        ["site_id"],
        READING_MEASURES,
    )


def reading_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing measures from the same site's readings, splitting large sites across tasks to handle skew."""
    readings = select_finite_measures(
        filter_valid_site_readings(_load_readings(spark, data_dir)),
        "row_no",
        "site_id",
        "reading_date",
    )
    return fill_gaps_skewed(
        readings, "site_id", ["reading_date", "row_no"], READING_MEASURES
    )


def impute_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing and infinite measures with each column's exact median, and save the medians."""
    n_missing = " + ".join(
        f"int({finite_sql(name)} IS NULL)" for name in READING_MEASURES
    )
    readings = _load_readings(spark, data_dir).selectExpr(
        "row_no", *READING_MEASURES, f"{n_missing} AS n_missing"
    )
    imputed, medians = scaling.impute_median(readings, READING_MEASURES)
    save_medians(
        spark, medians, f"{resolve_output_dir(spark, 'impute_median', out_dir)}/medians"
    )
    return imputed


def impute_state_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and infinite measures with the mean of the readings with the same state name."""
    readings = _load_readings(spark, data_dir).selectExpr(
        "row_no", "lower(state) AS state", *READING_MEASURES
    )
    return impute_entity_mean(readings, ["state"], READING_MEASURES)


def standardize_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize every measure to z-scores, and save the means and scales for later scoring."""
    readings = _load_readings(spark, data_dir).select("row_no", *READING_MEASURES)
    scaled, stats = scaling.standardize(readings, READING_MEASURES)
    save_feature_stats(
        spark,
        stats,
        f"{resolve_output_dir(spark, 'standardize_readings', out_dir)}/feature_stats",
    )
    return scaled


def minmax_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every measure to the range 0 to 1."""
    return scaling.minmax_scale(
        _load_readings(spark, data_dir).select("row_no", *READING_MEASURES),
        READING_MEASURES,
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles per state in one pass, with a relative rank error of at most 0.001."""
    tables = Tables(spark, data_dir)
    readings = join_known_states(tables["pollution_readings"], tables["states"])
    return approx_quantiles(
        readings,
        READING_MEASURES,
        {"q25": 0.25, "median": 0.5, "q75": 0.75},
        by=["state_fips"],
    )


def approx_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sites and site-days that contribute to each state's yearly means."""
    tables = Tables(spark, data_dir)
    readings = join_known_states(
        filter_valid_site_readings(tables["pollution_readings"]), tables["states"]
    )
    distinct_keys = {
        "n_sites": col("site_id"),
        "n_site_days": xxhash64("site_id", "reading_date"),
    }
    return readings.groupBy(
        "state_fips", year("reading_date").cast("bigint").alias("year")
    ).agg(
        count("*").alias("n_readings"),
        *[
            hll_sketch_estimate(hll_sketch_agg(key, _DISTINCT_SKETCH_BITS)).alias(name)
            for name, key in distinct_keys.items()
        ],
    )
