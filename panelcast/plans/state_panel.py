"""The state-by-year panel: air quality, pollution and both death rates in one gap-filled table.

Each source is aggregated by state and year first, so the raw rows are scanned once and never
shuffled or joined.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lower

from panelcast.domain import (
    AQI_OPTIONAL,
    AQI_REQUIRED,
    PANEL_MEASURES,
    READING_ID_COLUMNS,
    READING_MEASURES,
    STATE_YEAR_SPEC,
    UNKNOWN_STATE_FIPS,
)
from panelcast.functions.dates import extract_year
from panelcast.operators.aggregates import (
    build_lookup,
    mean_all_numeric,
    mean_available_columns,
    mean_with_count,
    merge_totals,
    partial_aggregates,
    finalize_means,
)
from panelcast.operators.columns import select_numeric, select_existing
from panelcast.operators.filters import (
    audit_filters,
    is_known_entity,
    filter_known_entities,
)
from panelcast.operators.gaps import fill_gaps
from panelcast.operators.joins import (
    enrich_with_default,
    left_join_to_spine,
    resolve_key,
)
from panelcast.operators.ordering import preview, sort_panel
from panelcast.plans.cleaning import (
    select_aqi_measures,
    parse_cardio_deaths,
    parse_resp_deaths,
    with_reading_year,
)
from panelcast.session import resolve_output_dir, run_concurrently
from panelcast.sources.csv import write_csv
from panelcast.sources.tables import Tables, quarantine

log = logging.getLogger(__name__)

STATE_COLUMNS = ("state_fips", "state_abbr", "state", "year")
STATE_NAME_YEAR = ["state", "year"]
BASE_SOURCES = ("county_aqi", "cardio_deaths", "resp_deaths", "states")
PANEL_SOURCES = ("pollution_readings", *BASE_SOURCES)


def get_panel_measures(panel: DataFrame) -> list[str]:
    """Return the standard panel measures, followed by any additional numeric measures in ``panel``."""
    return [
        *PANEL_MEASURES,
        *select_numeric(panel, exclude=["year", *PANEL_MEASURES]).columns,
    ]


def with_state_codes(
    df: DataFrame, states: DataFrame, unknown_abbr: str | None = None
) -> DataFrame:
    """Prepend the ``state_fips`` and ``state_abbr`` columns; an unknown ``state`` gets the code ``00``."""
    enriched_df = enrich_with_default(
        df,
        states,
        "state",
        {"state_fips": UNKNOWN_STATE_FIPS, "state_abbr": unknown_abbr},
    )
    return enriched_df.select("state_fips", "state_abbr", *df.columns)


def aggregate_counties_by_state(county_aqi: DataFrame, states: DataFrame) -> DataFrame:
    """Average county air quality by lower-cased state name and year, and add the state codes."""
    aqi_df = select_aqi_measures(county_aqi).withColumn("state", lower("state"))
    return with_state_codes(
        mean_available_columns(aqi_df, STATE_NAME_YEAR, AQI_REQUIRED, AQI_OPTIONAL),
        states,
    )


def build_state_spine(tables: Tables) -> DataFrame:
    return aggregate_counties_by_state(tables["county_aqi"], tables["states"])


def with_state_year_keys(readings: DataFrame) -> DataFrame:
    """Add ``year`` to the readings and lower-case ``state``."""
    return with_reading_year(readings).withColumn("state", lower("state"))


def aggregate_pollution_totals(readings: DataFrame, spine: DataFrame) -> DataFrame:
    """Compute pollutant measure totals by state code and year, for the state names present in the spine."""
    totals_by_name = partial_aggregates(
        with_reading_year(readings), STATE_NAME_YEAR, READING_MEASURES
    )
    totals_with_fips = resolve_key(
        totals_by_name, build_lookup(spine, "state", "state_fips"), "state"
    )
    return merge_totals(totals_with_fips.drop("state"), STATE_YEAR_SPEC.keys)


def aggregate_cardio_rates(tables: Tables) -> DataFrame:
    return mean_with_count(
        parse_cardio_deaths(tables["cardio_deaths"]),
        STATE_YEAR_SPEC.keys,
        "rate",
        "cardio_rate",
    )


def aggregate_resp_rates(tables: Tables) -> DataFrame:
    return mean_with_count(
        parse_resp_deaths(tables["resp_deaths"]), ["code", "year"], "rate", "resp_rate"
    )


def aggregate_state_resp_rates(tables: Tables) -> DataFrame:
    """Filter :func:`aggregate_resp_rates` to state-level codes. County rows are dropped at the scan."""
    return (
        aggregate_resp_rates(tables)
        .filter(length("code") == 2)
        .withColumnRenamed("code", "state_fips")
    )


def build_state_base(tables: Tables, spine: DataFrame) -> DataFrame:
    """Join both death rates to the spine's known states, giving the part of the panel independent of the readings."""
    rate_dfs = [
        aggregate_cardio_rates(tables).drop("n_values"),
        aggregate_state_resp_rates(tables).drop("n_values"),
    ]
    return left_join_to_spine(
        filter_known_entities(spine, "state_fips", "state_abbr", UNKNOWN_STATE_FIPS),
        rate_dfs,
        STATE_YEAR_SPEC.keys,
    )


def complete_state_panel(
    base: DataFrame, pollution: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join pollution means to the output of :func:`build_state_base` on ``STATE_NAME_YEAR`` and fill the gaps."""
    joined_df = left_join_to_spine(base, [pollution], STATE_NAME_YEAR)
    measures = get_panel_measures(joined_df.drop(*extra_cols))
    return fill_gaps(
        select_existing(joined_df, [*STATE_COLUMNS, *measures, *extra_cols]),
        STATE_YEAR_SPEC,
        measures,
    )


def build_state_panel(tables: Tables, spine: DataFrame | None = None) -> DataFrame:
    """Build the gap-filled panel as a single lazy plan, deriving ``spine`` from the tables if it is not given."""
    if spine is None:
        tables.open(*PANEL_SOURCES)
        spine = build_state_spine(tables)
    readings, *_ = tables.open("pollution_readings", "cardio_deaths", "resp_deaths")
    pollution = mean_all_numeric(
        with_state_year_keys(readings), STATE_NAME_YEAR, exclude=READING_ID_COLUMNS
    )
    return complete_state_panel(build_state_base(tables, spine), pollution)


def load_or_build_state_panel(tables: Tables, read_often: bool = False) -> DataFrame:
    """Load the stored panel if it is up to date; otherwise build it, materializing it if ``read_often`` is set."""
    return tables.stored_or_built("state_panel", build_state_panel, read_often)


def write_state_panel_csv(panel: DataFrame, out_dir: str) -> None:
    write_csv(sort_panel(panel, STATE_YEAR_SPEC), f"{out_dir}/state_panel")


def quarantine_cardio_without_year(tables: Tables, out_dir: str) -> None:
    missing_year_df = tables["cardio_deaths"].filter(
        extract_year("year", strict=False).isNull()
    )
    quarantine(
        missing_year_df,
        f"{out_dir}/cardio_without_year",
        "cardiovascular rows have no readable year",
    )


def quarantine_resp_without_year(tables: Tables, out_dir: str) -> None:
    missing_year_df = tables["resp_deaths"].filter("year_id IS NULL")
    quarantine(
        missing_year_df, f"{out_dir}/resp_without_year", "respiratory rows have no year"
    )


def _log_unknown_states(spine: DataFrame) -> None:
    audit = audit_filters(
        spine,
        {
            "known_state": is_known_entity(
                "state_fips", "state_abbr", UNKNOWN_STATE_FIPS
            )
        },
    ).first()
    log.info(
        "Keeping known states: %d rows before, %d after",
        audit.rows_before,
        audit.rows_after,
    )


def aqi_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel's spine by averaging county air quality per state and year over all landed files.

    State names are matched case-insensitively. Unmatched names are kept, with the code ``00`` and no abbreviation.
    """
    return build_state_spine(Tables(spark, data_dir))


def cardio_state_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the county cardiovascular death rates per state and year, pooling all strata."""
    tables = Tables(spark, data_dir)
    quarantine_cardio_without_year(
        tables, resolve_output_dir(spark, "cardio_state_year", out_dir)
    )
    return aggregate_cardio_rates(tables)


def resp_code_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the respiratory death rates per state or county code and year, pooling all estimates."""
    tables = Tables(spark, data_dir)
    quarantine_resp_without_year(
        tables, resolve_output_dir(spark, "resp_code_year", out_dir)
    )
    return aggregate_resp_rates(tables)


def pollution_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily readings per state and year.

    Only state names present in the air-quality data are included; those without a code are grouped under ``00``.
    """
    tables = Tables(spark, data_dir)
    totals = aggregate_pollution_totals(
        tables["pollution_readings"], build_state_spine(tables)
    )
    return finalize_means(totals, READING_MEASURES).withColumnRenamed(
        "n_rows", "n_readings"
    )


def state_year_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    further_measures: bool = False,
) -> DataFrame:
    """Join all four sources into the gap-filled state-by-year panel, and write it as Parquet and CSV.

    The panel covers the years for which a known state has air-quality data. Missing values are
    forward-filled, then back-filled, within each state. If ``out_dir`` is the input table directory,
    later jobs read this panel instead of the raw sources until those change. With
    ``further_measures``, all other numeric columns of the readings are included as measures too.
    """
    tables = Tables(spark, data_dir, further_measures)
    output_dir = resolve_output_dir(spark, "state_year_panel", out_dir)
    tables.open(*PANEL_SOURCES)
    panel, *_ = run_concurrently(
        spark,
        lambda: tables.store(
            build_state_panel, PANEL_SOURCES, f"{output_dir}/state_panel.parquet"
        ),
        lambda: quarantine_cardio_without_year(tables, output_dir),
        lambda: quarantine_resp_without_year(tables, output_dir),
        lambda: _log_unknown_states(build_state_spine(tables)),
    )
    write_state_panel_csv(panel, output_dir)
    preview(panel, STATE_YEAR_SPEC.keys).show()
    return panel
