"""Build the county-by-year panel: the same joins as the state panel, at a grain that grows with the data.

The county lookup also grows, so it never gets a broadcast hint. Raw rows are averaged by source name
and year before joining to it, which also removes skew from hot counties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower

from panelcast.domain import AQI_MEASURES, COUNTY_YEAR_SPEC
from panelcast.functions.codes import pad_code
from panelcast.operators.aggregates import check_unique, mean_columns, mean_with_count
from panelcast.operators.columns import select_existing
from panelcast.operators.filters import drop_missing, filter_periods
from panelcast.operators.gaps import fill_gaps
from panelcast.operators.joins import enrich_with_default, left_join_to_spine
from panelcast.operators.ordering import add_global_row_numbers
from panelcast.plans.cleaning import (
    select_aqi_measures,
    parse_cardio_deaths,
    join_known_states,
    parse_resp_deaths,
    lowercase_place_names,
    with_reading_year,
)
from panelcast.plans.state_panel import PANEL_SOURCES, get_panel_measures
from panelcast.session import resolve_output_dir, materialize
from panelcast.sources.csv import read_csv_with_schema, write_csv
from panelcast.sources.tables import Tables

COUNTY_COLUMNS = ("county_fips", "state_fips", "year")
COUNTY_NAME_YEAR = ["state_fips", "county", "year"]
COUNTY_CODE_WIDTH = 5
COUNTY_SOURCES = (*PANEL_SOURCES, "counties")


def build_county_lookup(counties: DataFrame) -> DataFrame:
    """Return one row per ``state_fips`` and lowercase ``county``, using the highest FIPS code for duplicate names."""
    grouped = counties.groupBy("state_fips", lower("county").alias("county"))
    return grouped.agg(
        F.max("county_fips").alias("county_fips"), count("*").alias("n_matches")
    )


def with_county_join_keys(df: DataFrame, states: DataFrame) -> DataFrame:
    """Derive the join keys of :func:`build_county_lookup` from raw place names, dropping rows with unknown states."""
    return join_known_states(df, states).withColumn("county", lower("county"))


def build_county_spine(tables: Tables) -> DataFrame:
    aqi = with_county_join_keys(
        select_aqi_measures(tables["county_aqi"]), tables["states"]
    )
    return mean_columns(aqi, COUNTY_NAME_YEAR, AQI_MEASURES)


def _with_codes_and_mortality(spine: DataFrame, tables: Tables) -> DataFrame:
    def aggregate_rates(deaths: DataFrame, fips_col: str, alias: str) -> DataFrame:
        with_fips = deaths.withColumn(
            "county_fips", pad_code(fips_col, COUNTY_CODE_WIDTH)
        )
        return mean_with_count(with_fips, COUNTY_YEAR_SPEC.keys, "rate", alias).drop(
            "n_values"
        )

    mortality = [
        aggregate_rates(
            parse_cardio_deaths(tables["cardio_deaths"]), "locationid", "cardio_rate"
        ),
        aggregate_rates(parse_resp_deaths(tables["resp_deaths"]), "fips", "resp_rate"),
    ]
    with_fips = spine.join(
        build_county_lookup(tables["counties"]).drop("n_matches"),
        ["state_fips", "county"],
    )
    return left_join_to_spine(with_fips, mortality, COUNTY_YEAR_SPEC.keys)


def build_county_base(tables: Tables) -> DataFrame:
    """Build the panel columns that do not depend on readings: names, FIPS codes, air quality and both death rates."""
    return _with_codes_and_mortality(build_county_spine(tables), tables)


def build_unfilled_county_panel(tables: Tables) -> DataFrame:
    readings, *_ = tables.open(*COUNTY_SOURCES)
    keyed_readings = with_reading_year(
        with_county_join_keys(readings, tables["states"])
    )
    pollution = mean_columns(
        keyed_readings, COUNTY_NAME_YEAR, tables.reading_measures()
    )
    joined = left_join_to_spine(
        build_county_spine(tables), [pollution], COUNTY_NAME_YEAR
    )
    observed = _with_codes_and_mortality(joined, tables)
    return select_existing(observed, [*COUNTY_COLUMNS, *get_panel_measures(observed)])


def build_county_panel(tables: Tables) -> DataFrame:
    observed = build_unfilled_county_panel(tables)
    return fill_gaps(observed, COUNTY_YEAR_SPEC, get_panel_measures(observed))


def load_or_build_county_panel(tables: Tables, read_often: bool = False) -> DataFrame:
    """Load the panel stored with the source tables if up to date, else build it (materialized if ``read_often``)."""
    return tables.stored_or_built("county_panel", build_county_panel, read_often)


def write_county_panel(tables: Tables, out: str) -> DataFrame:
    panel = tables.store(
        build_county_panel, COUNTY_SOURCES, f"{out}/county_panel.parquet"
    )
    check_unique(panel, COUNTY_YEAR_SPEC.keys)
    return panel


def county_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw state and county name pair to a FIPS code, reporting unmatched and ambiguous names."""
    aqi, readings, states, counties = Tables(spark, data_dir).open(
        "county_aqi", "pollution_readings", "states", "counties"
    )
    raw_names = aqi.selectExpr("state", "county", "true AS in_aqi").union(
        readings.selectExpr("state", "county", "false")
    )
    name_counts = (
        lowercase_place_names(drop_missing(raw_names, ["state", "county"]))
        .groupBy("state", "county")
        .agg(
            expr("count_if(in_aqi) AS aqi_rows"),
            expr("count_if(NOT in_aqi) AS reading_rows"),
        )
    )
    return (
        enrich_with_default(name_counts, states, "state", {"state_fips": None})
        .join(build_county_lookup(counties), ["state_fips", "county"], "left")
        .fillna({"n_matches": 0})
        .select(
            "state",
            "county",
            "state_fips",
            "county_fips",
            "n_matches",
            "aqi_rows",
            "reading_rows",
        )
    )


def county_year_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the means of all four sources per county and year, without gap filling."""
    return build_unfilled_county_panel(Tables(spark, data_dir))


def county_year_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    further_measures: bool = False,
) -> DataFrame:
    """Build, validate and write the gap-filled county-by-year panel used by the county models.

    If ``out_dir`` is the source table directory, downstream jobs read this panel instead of the raw sources until
    those change. With ``further_measures``, all other numeric columns of the readings are included as measures.
    """
    out = resolve_output_dir(spark, "county_year_panel", out_dir)
    return write_county_panel(Tables(spark, data_dir, further_measures), out)


def aligned_panel_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = 2010,
    last_year: int = 2020,
) -> DataFrame:
    """Export the county panel for the years covered by all sources as sorted CSV files with row numbers.

    The year filter is applied after gap filling, so a row may hold a value from outside the range.
    The returned DataFrame is read back from the exported files.
    """
    path = f"{resolve_output_dir(spark, 'aligned_panel_export', out_dir)}/aligned_panel"
    panel = load_or_build_county_panel(Tables(spark, data_dir))
    aligned = materialize(
        filter_periods(panel, COUNTY_YEAR_SPEC, first_year, last_year)
    )
    numbered = add_global_row_numbers(aligned, COUNTY_YEAR_SPEC.keys).select(
        "row_pos", *aligned.columns
    )
    write_csv(numbered, path, order_by=["row_pos"])
    return read_csv_with_schema(spark, path, numbered.schema)
