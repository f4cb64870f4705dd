"""Monitored and unhealthy day counts, rolled up to county, state and national level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, dayofyear, greatest, lower, year

from panelcast.domain import GASES
from panelcast.functions.expressions import to_double_literal
from panelcast.functions.numbers import nullify_nonfinite
from panelcast.operators.filters import drop_missing
from panelcast.operators.joins import enrich_with_default
from panelcast.operators.rollups import count_bitmap_days, day_bitmap_agg, roll_up
from panelcast.plans.cleaning import with_reading_date
from panelcast.plans.county_panel import build_county_lookup
from panelcast.sources.tables import Tables


def unhealthy_days_rollup(
    spark: SparkSession, data_dir: str, unhealthy_aqi: float = 100
) -> DataFrame:
    """Count sites, monitored days and unhealthy days per year at county, state and national level.

    A day is unhealthy if any gas has an AQI above ``unhealthy_aqi``. Distinct day counts are not additive across
    locations, so readings are aggregated into day bitmaps per site and year, which are then unioned. Locations
    missing from the lookup tables are reported as ``unknown`` at every level.
    """
    readings, states, counties = Tables(spark, data_dir).open(
        "pollution_readings", "states", "counties"
    )
    derived_cols = {
        "county": lower("county"),
        "year": year("reading_date").cast("bigint"),
        "day": dayofyear("reading_date"),
        "aqi": greatest(*[nullify_nonfinite(f"{gas}_aqi") for gas in GASES]),
    }
    valid_df = drop_missing(
        with_reading_date(readings).withColumns(derived_cols), ["reading_date", "aqi"]
    )
    enriched_df = enrich_with_default(valid_df, states, "state", {"state_fips": None})
    site_years = enriched_df.groupBy("state_fips", "county", "year", "site_id").agg(
        day_bitmap_agg("day").alias("monitored"),
        day_bitmap_agg("day", f"aqi > {to_double_literal(unhealthy_aqi)}").alias(
            "unhealthy"
        ),
        F.max("aqi").alias("max_aqi"),
    )
    return roll_up(
        site_years.join(
            build_county_lookup(counties), ["state_fips", "county"], "left"
        ),
        "nation",
        {"state": "state_fips", "county": "county_fips"},
        count_distinct("site_id").alias("n_sites"),
        count_bitmap_days("monitored").alias("monitored_days"),
        count_bitmap_days("unhealthy").alias("unhealthy_days"),
        F.max("max_aqi").alias("max_aqi"),
        by=["year"],
        total="all",
        unknown="unknown",
    )
