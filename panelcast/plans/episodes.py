"""Detect pollution episodes: runs of high-AQI days for one gas at one site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest

from panelcast.domain import GASES
from panelcast.functions.expressions import build_column_exprs
from panelcast.operators.columns import unpivot_columns
from panelcast.operators.intervals import interval_join, merge_intervals
from panelcast.plans.cleaning import filter_valid_site_readings
from panelcast.session import materialize
from panelcast.sources.tables import Tables

HIGH_AQI_THRESHOLD = 50.0
MAX_GAP_DAYS = 14
SITE_GAS_KEYS = ["site_id", "gas"]

_AQI_COLUMNS_BY_GAS = {gas: f"{gas}_aqi" for gas in GASES}


def find_high_aqi_days(
    readings: DataFrame, high_aqi: float = HIGH_AQI_THRESHOLD
) -> DataFrame:
    """Return a single-day episode for each site, gas and day whose maximum finite AQI exceeds ``high_aqi``.

    Readings are aggregated by day first, so downstream row counts per site and gas are bounded by the date range.
    """
    candidates = readings.filter(greatest(*_AQI_COLUMNS_BY_GAS.values()) > high_aqi)
    by_site_day = filter_valid_site_readings(candidates).groupBy(
        "site_id", "reading_date"
    )
    daily_peaks = by_site_day.agg(
        *build_column_exprs("max({finite})", _AQI_COLUMNS_BY_GAS.values())
    )
    high_days = unpivot_columns(
        daily_peaks, ["site_id", "reading_date"], _AQI_COLUMNS_BY_GAS, "gas"
    ).filter(col("value") > high_aqi)
    date_exprs = [
        f"reading_date AS {name}" for name in ("start_date", "end_date", "peak_date")
    ]
    return high_days.selectExpr(
        *SITE_GAS_KEYS, *date_exprs, "value AS peak_aqi", "array(reading_date) AS days"
    )


def merge_episodes(parts: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge episodes at most ``max_gap_days`` apart, deduplicating their ``days`` arrays to avoid double counting."""
    return merge_intervals(
        parts,
        SITE_GAS_KEYS,
        ("start_date", "end_date"),
        max_gap_days,
        expr("min_by(peak_date, struct(-peak_aqi, peak_date)) AS peak_date"),
        expr("max(peak_aqi) AS peak_aqi"),
        expr("sort_array(array_distinct(flatten(collect_list(days)))) AS days"),
    )


def summarize_episodes(episodes: DataFrame) -> DataFrame:
    """Replace each merged episode's ``days`` array with a ``high_days`` count."""
    summary_exprs = [
        "start_date",
        "end_date",
        "bigint(size(days)) AS high_days",
        "peak_aqi",
        "peak_date",
    ]
    return episodes.selectExpr(*SITE_GAS_KEYS, *summary_exprs)


def episode_overlaps(
    spark: SparkSession,
    data_dir: str,
    high_aqi: float = HIGH_AQI_THRESHOLD,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Measure combined exposure by listing every pair of overlapping episodes of different gases at the same site."""
    high_days = find_high_aqi_days(
        Tables(spark, data_dir)["pollution_readings"], high_aqi
    )
    episodes = materialize(
        merge_episodes(high_days, max_gap_days).select(
            *SITE_GAS_KEYS, "start_date", "end_date", "peak_aqi"
        )
    )
    left, right = (
        episodes.toDF(
            "site_id", f"gas_{side}", f"start_{side}", f"end_{side}", f"peak_{side}"
        )
        for side in "ab"
    )
    pairs = interval_join(
        left, right, ["site_id"], ("start_a", "end_a"), ("start_b", "end_b")
    ).filter("gas_a < gas_b")
    overlap_exprs = [
        "overlap_start",
        "overlap_end",
        "datediff(overlap_end, overlap_start) + 1 AS overlap_days",
    ]
    return pairs.selectExpr(
        "site_id",
        "gas_a",
        "start_a",
        "gas_b",
        "start_b",
        *overlap_exprs,
        "peak_a",
        "peak_b",
    )
