"""Ingest the county AQI files and the three raw exports into the input tables, or directly into the state panel."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, localtimestamp, md5, struct, to_json

from panelcast.domain import STATE_YEAR_SPEC
from panelcast.functions.codes import pad_code, parent_code
from panelcast.functions.dates import DATE_FORMATS, parse_date
from panelcast.functions.expressions import column
from panelcast.plans.aqi_files import (
    read_aqi_folder,
    quarantine_bad_lines,
    quarantine_rejected_files,
)
from panelcast.plans.county_panel import COUNTY_CODE_WIDTH
from panelcast.plans.loads import read_cardio_csv, read_pollution_csv, read_resp_csv
from panelcast.plans.state_panel import (
    build_state_panel,
    quarantine_cardio_without_year,
    quarantine_resp_without_year,
    aggregate_counties_by_state,
    write_state_panel_csv,
)
from panelcast.session import materialize, run_concurrently
from panelcast.sources import files
from panelcast.sources.csv import read_csv, read_csv_with_schema, write_csv
from panelcast.sources.evolving import (
    read_parquet_with_type_widening,
    union_with_type_widening,
)
from panelcast.sources.tables import Tables, conform_to_schema, quarantine, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportConfig:
    """Paths of the three CSV exports, their accepted date formats, and whether fields can span multiple lines.

    The readings export is treated as a full snapshot, unless ``append`` marks it as incremental.
    """

    pollution_csv: str
    cardio_csv: str
    resp_csv: str
    date_formats: Sequence[str] = DATE_FORMATS
    multiline: bool = False
    append: bool = False


def sync_readings_table(export_df: DataFrame, path: str, append: bool = False) -> None:
    """Sync the table at ``path`` with the exported readings. A null ``received_at`` defaults to the first load time.

    Stored readings missing from the export are deleted with a warning, unless ``append`` is set. If nothing is
    deleted, only the new readings are written, so incremental jobs that track the table's files read just those.
    """
    spark = export_df.sparkSession
    if not files.exists(spark, path) or not files.data_files(spark, path):
        write_table(
            export_df.withColumn(
                "received_at", coalesce("received_at", localtimestamp())
            ),
            path,
        )
        return

    def with_content_hash(df: DataFrame) -> DataFrame:
        content = struct(
            *[column(name) for name in sorted(df.columns) if name != "received_at"]
        )
        return df.withColumn("content_digest", md5(to_json(content)))

    existing_df = read_parquet_with_type_widening(spark, path)
    existing_df, export_df = (
        union_with_type_widening([existing_df.limit(0), export_df.limit(0), df])
        for df in (existing_df, export_df)
    )
    first_load_times = (
        with_content_hash(existing_df)
        .groupBy("content_digest")
        .agg(F.min("received_at").alias("first_load"))
    )
    timestamped_df = with_content_hash(export_df).join(
        first_load_times, "content_digest", "left"
    )
    timestamped_df = timestamped_df.withColumn(
        "received_at", coalesce("received_at", "first_load", localtimestamp())
    )
    snapshot_df = materialize(timestamped_df.drop("content_digest", "first_load"))
    new_df = materialize(snapshot_df.exceptAll(existing_df))
    if append or not (
        n_removed := existing_df.count() + new_df.count() - snapshot_df.count()
    ):
        new_df.write.parquet(path, mode="append")
        return
    log.warning(
        "Removing %d stored readings that the export lacks. Appending would keep them.",
        n_removed,
    )
    write_table(snapshot_df, path)


def ingest_exports(tables: Tables, exports: ExportConfig) -> None:
    """Write the three exports as input tables. Nothing is written if one is missing or lacks a required column."""
    spark = tables.spark
    readings, cardio, resp = run_concurrently(
        spark,
        lambda: read_pollution_csv(
            spark, exports.pollution_csv, exports.multiline, exports.date_formats
        ),
        lambda: read_cardio_csv(spark, exports.cardio_csv, exports.multiline),
        lambda: read_resp_csv(spark, exports.resp_csv, exports.multiline),
    )
    run_concurrently(
        spark,
        lambda: sync_readings_table(
            readings, tables.path("pollution_readings"), exports.append
        ),
        lambda: write_table(cardio, tables.path("cardio_deaths")),
        lambda: write_table(resp, tables.path("resp_deaths")),
    )


def read_counties_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of ``county_fips`` and ``county`` into the ``counties`` schema. The state code is the FIPS prefix."""
    raw_df = read_csv(
        spark,
        files.require_path(spark, path, "list of counties"),
        required=["county_fips", "county"],
    )
    county_fips = pad_code("county_fips", COUNTY_CODE_WIDTH).alias("county_fips")
    return (
        raw_df.select(
            county_fips, parent_code("county_fips").alias("state_fips"), "county"
        )
        .dropna()
        .distinct()
    )


def ingest_raw_files(
    spark: SparkSession,
    data_dir: str,
    aqi_dir: str,
    exports: ExportConfig,
    states: DataFrame,
    counties_csv: str | None = None,
) -> None:
    """Write the input tables that jobs read from ``data_dir``. Only the county jobs need ``counties_csv``."""
    tables = Tables(spark, data_dir)
    delivery = read_aqi_folder(spark, aqi_dir)
    input_dfs = {
        "states": states.coalesce(1),
        "county_aqi": conform_to_schema(
            delivery.rows.withColumnRenamed("file_name", "source_file"), "county_aqi"
        ),
        **(
            {"counties": read_counties_csv(spark, counties_csv)} if counties_csv else {}
        ),
    }
    run_concurrently(
        spark,
        lambda: ingest_exports(tables, exports),
        *[
            partial(write_table, df, tables.path(name))
            for name, df in input_dfs.items()
        ],
        lambda: quarantine_rejected_files(
            delivery.files, f"{tables.folder}/refused_files"
        ),
        lambda: quarantine_bad_lines(delivery, f"{tables.folder}/bad_lines"),
    )


def store_aqi_summary(
    spark: SparkSession, aqi_dir: str, states: DataFrame, out_dir: str
) -> DataFrame:
    """Aggregate the accepted county files by state and year, write the summary, and quarantine the rejected files."""
    delivery = read_aqi_folder(spark, aqi_dir)
    summary, _ = run_concurrently(
        spark,
        lambda: write_table(
            aggregate_counties_by_state(delivery.rows, states),
            f"{out_dir}/aqi_summary.parquet",
        ),
        lambda: quarantine_rejected_files(delivery.files, f"{out_dir}/refused_files"),
    )
    write_csv(summary, f"{out_dir}/aqi_summary", order_by=STATE_YEAR_SPEC.keys)
    return summary


def merge_exports(
    spark: SparkSession, exports: ExportConfig, out_dir: str
) -> DataFrame:
    """Build the state panel from the exports and the AQI summary in ``out_dir``, and return it as read back from CSV.

    Rows without a parsable date or year are counted and quarantined.
    """
    summary = spark.read.parquet(
        files.require_path(
            spark, f"{out_dir}/aqi_summary.parquet", "air-quality summary"
        )
    )
    tables = Tables(spark, f"{out_dir}/typed_exports")
    ingest_exports(tables, exports)
    invalid_date_df = tables["pollution_readings"].filter(parse_date("date").isNull())
    panel, *_ = run_concurrently(
        spark,
        lambda: materialize(build_state_panel(tables, summary)),
        lambda: quarantine(
            invalid_date_df,
            f"{out_dir}/readings_without_date",
            "readings have no readable date",
        ),
        lambda: quarantine_cardio_without_year(tables, out_dir),
        lambda: quarantine_resp_without_year(tables, out_dir),
    )
    write_state_panel_csv(panel, out_dir)
    return read_csv_with_schema(spark, f"{out_dir}/state_panel", panel.schema)


def build_panel_from_raw_files(
    spark: SparkSession,
    aqi_dir: str,
    exports: ExportConfig,
    states: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Build the state panel by running :func:`store_aqi_summary` and then :func:`merge_exports`."""
    store_aqi_summary(spark, aqi_dir, states, out_dir)
    return merge_exports(spark, exports, out_dir)
