"""Parsing and normalisation of the keys and values in each raw source, shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lower, when

from panelcast.domain import AQI_PANEL_NAMES, READING_MEASURES
from panelcast.functions.codes import pad_code, parent_code
from panelcast.functions.dates import date_to_year, extract_year, parse_date
from panelcast.functions.expressions import build_column_exprs
from panelcast.functions.numbers import parse_number
from panelcast.operators.columns import with_columns_no_inline
from panelcast.operators.filters import drop_missing
from panelcast.operators.joins import resolve_key


def lowercase_place_names(df: DataFrame) -> DataFrame:
    """Lowercase state and county names. Whitespace is not trimmed, so padded names remain distinct."""
    return df.withColumns({name: lower(name) for name in ("state", "county")})


def select_aqi_measures(county_df: DataFrame) -> DataFrame:
    """Rename the county air-quality measures to their panel column names."""
    return county_df.withColumnsRenamed(AQI_PANEL_NAMES)


def normalize_dates(readings_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Convert dates matching one of ``formats`` to the format all jobs read. Others become null or stay unparseable."""
    unparseable_date = when(parse_date("date").isNull(), col("date"))
    return readings_df.withColumn(
        "date", coalesce(parse_date("date", formats).cast("string"), unparseable_date)
    )


def with_reading_date(readings_df: DataFrame) -> DataFrame:
    return with_columns_no_inline(readings_df, {"reading_date": parse_date("date")})


def with_reading_year(readings_df: DataFrame) -> DataFrame:
    return with_columns_no_inline(
        readings_df.drop("year"), {"year": date_to_year("date")}
    )


def filter_valid_site_readings(readings_df: DataFrame) -> DataFrame:
    """Keep readings that have a site ID and a valid date."""
    return drop_missing(with_reading_date(readings_df), ["site_id", "reading_date"])


def select_finite_measures(readings_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the pollutant measures, replacing NaN and infinite measures with null."""
    return readings_df.select(
        *passthrough_cols, *build_column_exprs("{finite}", READING_MEASURES)
    )


def join_known_states(df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add ``state_fips``, keeping only rows whose ``state`` is in the lookup table."""
    return resolve_key(df, states_df.select("state_name", "state_fips"), "state")


def parse_cardio_deaths(cardio_deaths_df: DataFrame) -> DataFrame:
    """Parse ``state_fips``, ``year`` and ``rate`` from the text columns of the cardiovascular mortality data.

    A year range maps to its first year, and the sign of a rate is dropped.
    """
    parsed_cols = {
        "year": extract_year("year_text", strict=False),
        "rate": parse_number("data_value"),
    }
    parsed_df = with_columns_no_inline(
        cardio_deaths_df.withColumnRenamed("year", "year_text"), parsed_cols
    )
    return parsed_df.withColumn("state_fips", parent_code("locationid"))


def parse_resp_deaths(resp_deaths_df: DataFrame) -> DataFrame:
    """Add ``code`` and ``year`` to the respiratory data. County rows keep their own code, so they match no state."""
    return resp_deaths_df.withColumns(
        {"code": pad_code("fips"), "year": col("year_id")}
    )
