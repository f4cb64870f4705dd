"""The site-by-month panel, which is the finest-grained panel, and the sequences derived from it.

Readings are aggregated to one row per site and month before any window function runs, so sites with a
large share of the readings do not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    count,
    dayofmonth,
    expr,
    flatten,
    lit,
    month,
    trunc,
    year,
)

from panelcast.domain import GAS_MEANS, READING_MEASURES, SITE_MONTH_SPEC
from panelcast.functions.expressions import quoted
from panelcast.operators.aggregates import mean_columns
from panelcast.operators.gaps import forward_fill_missing_months, fill_gaps
from panelcast.operators.scaling import impute_constants
from panelcast.operators.sequences import (
    count_nulls,
    summarize_entities,
    lag_features,
    latest_window,
    build_training_windows,
)
from panelcast.operators.splits import split_exact
from panelcast.operators.statistics import approx_quantiles
from panelcast.plans.cleaning import filter_valid_site_readings
from panelcast.session import collect_bounded, resolve_output_dir, materialize
from panelcast.sources.feature_stats import save_medians
from panelcast.sources.tables import Tables, write_table
from panelcast.spec import LOOKBACK, PanelSpec

OZONE_COLUMN = "o3_mean"


def _count_distinct_bitmask(col: Column) -> Column:
    """Count distinct integers below 64 using a bitmask, which avoids a second shuffle."""
    return bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), col))
    ).cast("bigint")


def build_site_panel(tables: Tables) -> DataFrame:
    readings = filter_valid_site_readings(tables["pollution_readings"]).withColumn(
        "month_start", trunc("reading_date", "month")
    )
    count_cols = count("*").alias("n_readings"), _count_distinct_bitmask(
        dayofmonth("reading_date")
    ).alias("n_days")
    return mean_columns(readings, SITE_MONTH_SPEC.keys, READING_MEASURES, *count_cols)


def build_site_samples(tables: Tables) -> DataFrame:
    """Build ``site_id, anchor, x, y`` samples: eight months of the four gas means, and the next five of ozone."""
    windows = build_training_windows(
        build_site_panel(tables), SITE_MONTH_SPEC, GAS_MEANS, OZONE_COLUMN
    )
    return windows.select("site_id", "anchor", "x", "y")


def site_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily readings per site and calendar month, with counts of readings and distinct days."""
    return build_site_panel(Tables(spark, data_dir))


def site_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous, gap-filled monthly series per site, so that row offsets equal month offsets."""
    observed_df = build_site_panel(Tables(spark, data_dir)).select(
        *SITE_MONTH_SPEC.keys, *GAS_MEANS
    )
    calendar_df = forward_fill_missing_months(
        fill_gaps(observed_df, SITE_MONTH_SPEC, GAS_MEANS), SITE_MONTH_SPEC
    )
    return calendar_df.selectExpr(
        *SITE_MONTH_SPEC.keys,
        "months_stale = 0 AS is_observed",
        "months_stale",
        *GAS_MEANS,
    )


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each site: the location on its earliest reading, its date range, and whether it can be forecast."""
    location_cols = ("address", "state", "county")
    readings = filter_valid_site_readings(
        Tables(spark, data_dir)["pollution_readings"]
    ).withColumn("year", year("reading_date"))
    yearly_df = summarize_entities(
        readings,
        PanelSpec(("site_id", "year"), "reading_date", location_cols),
        _count_distinct_bitmask(month("reading_date")).alias("n_months"),
        tie_break=["row_no"],
    )
    agg_exprs = ["min(first_period) AS first_date", "max(last_period) AS last_date"]
    agg_exprs += ["sum(n_rows) AS n_readings", "sum(n_months) AS n_months"]
    return summarize_entities(
        yearly_df, PanelSpec(("site_id",), "year", location_cols), *map(expr, agg_exprs)
    ).selectExpr(
        "site_id",
        *location_cols,
        "first_date",
        "last_date",
        "bigint(last_period) AS last_year",
        "n_readings",
        "n_months",
        f"n_months >= {LOOKBACK} AS can_forecast",
    )


def site_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight lagged values and their mean for each site, month and gas."""
    return lag_features(
        build_site_panel(Tables(spark, data_dir)), SITE_MONTH_SPEC, GAS_MEANS
    )


def site_sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete sliding-window samples per site: eight rows of gas means, then five ozone values."""
    return build_site_samples(Tables(spark, data_dir)).withColumnRenamed(
        "anchor", "anchor_month"
    )


def site_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest eight monthly rows of all measures as the input for its next forecast."""
    windows = latest_window(
        build_site_panel(Tables(spark, data_dir)), SITE_MONTH_SPEC, READING_MEASURES
    )
    return windows.select(
        "site_id",
        expr("periods[0] AS first_month"),
        F.col("anchor").alias("anchor_month"),
        "x",
        count_nulls(flatten("x")).alias("n_missing"),
    )


def sample_split_exact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Randomly split the site samples exactly 70/15/15, and write them partitioned by split."""
    samples = materialize(site_sequence_windows(spark, data_dir))
    path = f"{resolve_output_dir(spark, 'sample_split_exact', out_dir)}/site_samples"
    written_df = write_table(
        split_exact(samples, ["site_id", "anchor_month"]), path, partition_by=["split"]
    )
    return written_df.select("site_id", "anchor_month", "split")


def approx_median_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute nulls in the site panel from each site's history, falling back to approximate column medians."""
    observed_df = build_site_panel(Tables(spark, data_dir)).select(
        *SITE_MONTH_SPEC.keys, *READING_MEASURES
    )
    filled_df = materialize(fill_gaps(observed_df, SITE_MONTH_SPEC, READING_MEASURES))
    medians_df = approx_quantiles(filled_df, READING_MEASURES, {"median": 0.5}).select(
        "measure", "median"
    )
    medians = dict.fromkeys(READING_MEASURES) | dict(
        collect_bounded(medians_df, len(READING_MEASURES), "medians")
    )
    save_medians(
        spark,
        medians,
        f"{resolve_output_dir(spark, 'approx_median_impute', out_dir)}/medians",
    )
    n_imputed = expr(
        " + ".join(f"int({quoted(name)} IS NULL)" for name in READING_MEASURES)
    )
    return impute_constants(filled_df.withColumn("n_imputed", n_imputed), medians)
