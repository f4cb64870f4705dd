"""Ingestion of raw annual county air-quality files, which have varying headers and may be malformed."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import AQI_OPTIONAL, AQI_PANEL_NAMES, AQI_REQUIRED
from panelcast.functions.numbers import parse_decimal, parse_whole
from panelcast.operators.aggregates import mean_available_columns
from panelcast.operators.ordering import preview
from panelcast.plans.cleaning import select_aqi_measures
from panelcast.plans.state_panel import with_state_codes
from panelcast.session import resolve_output_dir, materialize, run_concurrently
from panelcast.sources.csv import write_csv
from panelcast.sources.deliveries import (
    Delivery,
    check_files,
    fail_on_missing_columns,
    parse_delivery,
    read_csv_files,
)
from panelcast.sources.tables import Tables, quarantine, write_table

log = logging.getLogger(__name__)

# File name pattern, required headers, and the header-to-column mapping.
FILE_PATTERN = "annual_aqi_by_county_*.csv"
REQUIRED_HEADERS = ("state", "year", "median aqi", "days with aqi")
COLUMNS_BY_HEADER = {
    "state": "state",
    "county": "county",
    "year": "year",
    "median aqi": "median_aqi",
    "days with aqi": "days_with_aqi",
    "pm2.5": "pm25",
    "ozone": "ozone",
    "co": "co",
    "no2": "no2",
}


def _cast_numeric_columns(delivery: Delivery) -> Delivery:
    numeric_cols = {
        "year": parse_whole("year"),
        **{name: parse_decimal(name) for name in AQI_PANEL_NAMES},
    }
    return replace(delivery, rows=delivery.rows.withColumns(numeric_cols))


def parse_aqi_lines(lines_df: DataFrame) -> Delivery:
    """Validate and parse the county files in ``lines_df`` to one schema. Numbers not in plain decimal become null."""
    return _cast_numeric_columns(
        parse_delivery(lines_df, FILE_PATTERN, REQUIRED_HEADERS, COLUMNS_BY_HEADER)
    )


def read_aqi_folder(spark: SparkSession, folder: str) -> Delivery:
    """Read the county files in ``folder`` and parse them as :func:`parse_aqi_lines` does."""
    return _cast_numeric_columns(
        read_csv_files(
            spark, f"{folder}/{FILE_PATTERN}", REQUIRED_HEADERS, COLUMNS_BY_HEADER
        )
    )


def quarantine_rejected_files(files_df: DataFrame, path: str) -> None:
    quarantine(
        files_df.filter("status != 'accepted'"), path, "delivered files are refused"
    )


def quarantine_bad_lines(delivery: Delivery, path: str) -> None:
    quarantine(
        delivery.bad_lines, path, "delivered lines are overlong or wrongly quoted"
    )


def summarize_aqi_folder(
    spark: SparkSession, folder: str, states: DataFrame, out_dir: str
) -> DataFrame:
    """Average the county files in ``folder`` by file, state and year, add state codes, and write the result as CSV.

    Files missing a required column are skipped and reported. State names keep their original spelling, and
    unknown states get the codes ``NA`` and ``00``.
    """
    keys = ["file_name", "state", "year"]
    delivery = read_aqi_folder(spark, folder)
    means_df = mean_available_columns(
        select_aqi_measures(delivery.rows), keys, AQI_REQUIRED, AQI_OPTIONAL
    )
    enriched_df = with_state_codes(means_df, states, unknown_abbr="NA")
    summary_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            enriched_df.select(
                "file_name",
                *[name for name in enriched_df.columns if name != "file_name"],
            )
        ),
        lambda: quarantine_rejected_files(delivery.files, f"{out_dir}/refused_files"),
    )
    write_csv(summary_df, f"{out_dir}/aqi_state", order_by=keys)
    preview(summary_df, keys).show(truncate=False)
    return summary_df


def aqi_file_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate each input file's name and header, and report the reason for each rejection.

    With ``strict``, the job fails if any file is missing a required column.
    """
    files_df = materialize(
        check_files(
            Tables(spark, data_dir)["aqi_file_lines"], FILE_PATTERN, REQUIRED_HEADERS
        )
    )
    quarantine_rejected_files(
        files_df, f"{resolve_output_dir(spark, 'aqi_file_gate', out_dir)}/refused_files"
    )
    if strict:
        fail_on_missing_columns(files_df)
    return files_df


def aqi_file_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rows of all accepted files to one typed table, matching columns by header name.

    Overlong and incorrectly quoted lines are quarantined with their file name and line number.
    """
    output_dir = resolve_output_dir(spark, "aqi_file_rows", out_dir)
    delivery = parse_aqi_lines(Tables(spark, data_dir)["aqi_file_lines"])
    aqi_df, _ = run_concurrently(
        spark,
        lambda: write_table(delivery.rows, f"{output_dir}/aqi_rows"),
        lambda: quarantine_bad_lines(delivery, f"{output_dir}/bad_lines"),
    )
    return aqi_df
