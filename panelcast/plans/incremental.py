"""Incrementally maintained tables.

Each ``upsert_`` function takes one batch of any size. The jobs at the end of the module run an initial load and then
merge later data. Rerunning them with the same output directory ingests any data added since the last run.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
)

from panelcast.domain import AQI_PANEL_NAMES, READING_MEASURES
from panelcast.functions.expressions import build_column_exprs
from panelcast.operators.aggregates import (
    latest_per_key,
    merge_totals,
    partial_aggregates,
    finalize_means,
)
from panelcast.operators.filters import drop_missing
from panelcast.plans.aqi_files import parse_aqi_lines
from panelcast.plans.cleaning import (
    select_finite_measures,
    filter_valid_site_readings,
    lowercase_place_names,
    with_reading_date,
)
from panelcast.plans.forecast_reports import select_valid_forecasts
from panelcast.plans.state_panel import (
    BASE_SOURCES,
    STATE_NAME_YEAR,
    complete_state_panel,
    with_state_year_keys,
    build_state_base,
    build_state_spine,
)
from panelcast.session import resolve_output_dir, run_concurrently
from panelcast.sources.tables import Tables, conform_to_schema, quarantine
from panelcast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

COUNTY_YEAR_KEYS = ["state", "county", "year"]
SITE_DAY_KEYS = ["site_id", "reading_date"]
FORECAST_KEYS = ["state_fips", "year", "target"]

_RUN_FIELDS = ("issued_at", "run_id", "value")


def _is_null_or_before(timestamp_col: str, cutoff: str) -> Column:
    """Return a predicate that is true where the timestamp is null or earlier than ``cutoff``."""
    return (col(timestamp_col) < lit(cutoff).cast("timestamp_ntz")) | isnull(
        timestamp_col
    )


def county_aqi_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the table of each key's latest row by ``load_no`` and its merge ``action``. Landed rows are load 0."""

    def keep_latest_load(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct("source_file", *AQI_PANEL_NAMES), "load_no").alias(
            "row"
        )
        action = expr("if(min(action) = max(action), min(action), 'updated') AS action")
        merged = df.groupBy(*COUNTY_YEAR_KEYS).agg(
            latest_row, action, F.max("load_no").alias("load_no")
        )
        return merged.select(*COUNTY_YEAR_KEYS, "row.*", "action", "load_no")

    return VersionedTable(
        spark, f"{out}/county_aqi", COUNTY_YEAR_KEYS, keep_latest_load
    )


def _deduplicate_county_rows(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Drop rows with incomplete keys, then keep the last row by ``order_by`` for each lowercased key."""
    deduplicated = latest_per_key(
        lowercase_place_names(drop_missing(df, COUNTY_YEAR_KEYS)),
        COUNTY_YEAR_KEYS,
        order_by,
    )
    return deduplicated.select(*COUNTY_YEAR_KEYS, "source_file", *AQI_PANEL_NAMES)


def _select_finite_county_measures(county_aqi: DataFrame) -> DataFrame:
    return county_aqi.select(
        "source_file",
        *COUNTY_YEAR_KEYS,
        *build_column_exprs("{finite}", AQI_PANEL_NAMES),
    )


def deduplicate_landed_rows(county_aqi: DataFrame) -> DataFrame:
    """Keep the row from the last file for each county and year, breaking ties by the highest measure values."""
    return _deduplicate_county_rows(
        _select_finite_county_measures(county_aqi), ["source_file", *AQI_PANEL_NAMES]
    )


def deduplicate_delivered_rows(delivered: DataFrame) -> DataFrame:
    """Keep the last line of the last file for each county and year."""
    return _deduplicate_county_rows(
        delivered.withColumnRenamed("file_name", "source_file"),
        ["source_file", "line_no"],
    )


def _with_load_metadata(df: DataFrame, load_no: int) -> DataFrame:
    return df.withColumns(
        {"action": lit("inserted" if load_no else "kept"), "load_no": lit(load_no)}
    )


def upsert_county_deliveries(table: VersionedTable, delivered: DataFrame) -> None:
    """Upsert delivered rows, replacing stored rows in full. The last line of the last file takes precedence.

    ``action`` records how a key got its row, so it also stays unchanged when the same files are merged again.
    """
    table.merge(
        _with_load_metadata(deduplicate_delivered_rows(delivered), table.version() + 1)
    )


def site_day_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the table of the most recently received reading per site and day."""
    return VersionedTable(
        spark,
        f"{out}/site_days",
        SITE_DAY_KEYS,
        lambda df: latest_per_key(df, SITE_DAY_KEYS, ["received_at", "row_no"]),
    )


def upsert_site_days(table: VersionedTable, readings: DataFrame) -> None:
    """Upsert readings that have a site and a valid date. Idempotent and independent of batch order."""
    table.merge(
        select_finite_measures(
            filter_valid_site_readings(readings),
            *SITE_DAY_KEYS,
            "row_no",
            "received_at",
        )
    )


def published_forecast_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the table of the latest forecast per key, along with the previous run's forecast."""

    def keep_latest_two_runs(df: DataFrame) -> DataFrame:
        previous = struct(
            *[col(f"previous_{name}").alias(name) for name in _RUN_FIELDS]
        )
        candidates = df.select(
            *FORECAST_KEYS, inline(array(struct(*_RUN_FIELDS), previous))
        )
        per_run = latest_per_key(
            candidates.filter("value IS NOT NULL"),
            [*FORECAST_KEYS, "run_id"],
            _RUN_FIELDS,
        )
        # Spark applies the rank limit within each task, so a task shuffles at most two rows per key for the window.
        rank = row_number().over(
            Window.partitionBy(*FORECAST_KEYS).orderBy(*map(desc, _RUN_FIELDS))
        )
        agg_exprs = [
            f"max(if(rank = 1, {name}, null)) AS {name}" for name in _RUN_FIELDS
        ]
        agg_exprs += [
            f"max(if(rank = 2, {name}, null)) AS previous_{name}"
            for name in _RUN_FIELDS
        ]
        return (
            per_run.withColumn("rank", rank)
            .filter("rank <= 2")
            .groupBy(*FORECAST_KEYS)
            .agg(*map(expr, agg_exprs))
        )

    return VersionedTable(
        spark, f"{out}/published_forecasts", FORECAST_KEYS, keep_latest_two_runs
    )


def upsert_forecast_runs(table: VersionedTable, runs: DataFrame) -> None:
    """Upsert the valid forecasts from ``runs``. Idempotent and independent of run order."""
    updates = select_valid_forecasts(runs, "run_id", "issued_at")
    table.merge(
        updates.withColumns(
            {
                f"previous_{c}": lit(None).cast(updates.schema[c].dataType)
                for c in _RUN_FIELDS
            }
        )
    )


class IncrementalStatePanel:
    """A state panel that ingests new readings without rescanning old ones.

    The panel's inputs are stored alongside it: the unfilled values of the other sources, and the
    readings' sums and counts. Gap filling is recomputed from these, so a filled value is replaced
    when a closer observation arrives. ``new_readings`` counts readings received at or after ``new_from``.

    The totals are committed together with the names of the batches they include, so ingestion is idempotent
    and independent of batch order. Receipt times do not determine which readings are included.
    """

    def __init__(self, spark: SparkSession, folder: str, new_from: str):
        self.spark, self.new_from = spark, new_from
        self.base, self.panel = (
            VersionedTable(spark, f"{folder}/{name}")
            for name in ("other_sources", "state_panel")
        )
        self.totals = VersionedTable(
            spark,
            f"{folder}/reading_totals",
            STATE_NAME_YEAR,
            lambda df: merge_totals(df, STATE_NAME_YEAR),
        )

    def load_other_sources(self, tables: Tables) -> None:
        """Aggregate the sources other than the readings, unless their files are unchanged."""
        versions = {
            f"{table} {version}"
            for table, version in tables.versions(BASE_SOURCES).items()
        }
        if not self.base.exists() or versions - self.base.batch_names():
            self.base.replace(
                build_state_base(tables, build_state_spine(tables)), versions
            )

    def add(self, readings: DataFrame, names: Collection[str]) -> None:
        """Merge the batch of readings identified by ``names`` into the totals, unless it was already ingested."""
        self.totals.merge(self._totals_of(readings), names=names)

    def publish(self) -> DataFrame:
        """Write and return the panel built from all data ingested so far."""
        means = finalize_means(self.totals.read(), READING_MEASURES).drop("n_rows")
        self.panel.replace(
            complete_state_panel(self.base.read(), means, "new_readings").fillna(
                {"new_readings": 0}
            )
        )
        return self.panel.read()

    def catch_up(self, tables: Tables) -> DataFrame:
        """Ingest the reading files that are not yet in the totals, and publish the panel.

        Each file is split at ``new_from`` into two batches, and the initial panel uses only the earlier ones.
        A changed or deleted file cannot be subtracted from the totals, so it triggers a full recompute.
        """
        is_history = _is_null_or_before("received_at", self.new_from)
        paths = tables.data_files("pollution_readings")
        history_batches, new_batches = (
            {f"{name} {side} {self.new_from}": paths[name] for name in paths}
            for side in ("before", "from")
        )
        self.load_other_sources(tables)
        if (
            not self.totals.exists()
            or self.totals.batch_names() - history_batches.keys() - new_batches.keys()
        ):
            log.info("Counting all readings of %s from the start", tables.folder)
            self.totals.replace(
                self._totals_of(
                    self._read(history_batches.values()).filter(is_history)
                ),
                history_batches,
            )
            self.publish()
        for batches, predicate in (
            (history_batches, is_history),
            (new_batches, ~is_history),
        ):
            if pending := batches.keys() - self.totals.batch_names():
                self.add(
                    self._read([batches[name] for name in pending]).filter(predicate),
                    pending,
                )
        return self.publish()

    def _read(self, paths: Collection[str]) -> DataFrame:
        return conform_to_schema(self.spark.read.parquet(*paths), "pollution_readings")

    def _totals_of(self, readings: DataFrame) -> DataFrame:
        new_readings = count_if(
            ~_is_null_or_before("received_at", self.new_from)
        ).alias("new_readings")
        return partial_aggregates(
            with_state_year_keys(readings),
            STATE_NAME_YEAR,
            READING_MEASURES,
            new_readings,
        )


def county_aqi_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed county rows, upsert the delivered files, and return one row per county and year."""
    tables = Tables(spark, data_dir)
    out = resolve_output_dir(spark, "county_aqi_upsert", out_dir)
    table = county_aqi_table(spark, out)
    landed = _select_finite_county_measures(tables["county_aqi"])
    if not table.exists():
        table.replace(
            _with_load_metadata(deduplicate_landed_rows(tables["county_aqi"]), 0)
        )
    delivered = parse_aqi_lines(tables["aqi_file_lines"]).rows
    all_rows = landed.unionByName(
        delivered.withColumnRenamed("file_name", "source_file"),
        allowMissingColumns=True,
    )
    null_key_rows = all_rows.filter("state IS NULL OR county IS NULL OR year IS NULL")
    run_concurrently(
        spark,
        lambda: upsert_county_deliveries(table, delivered),
        lambda: quarantine(
            null_key_rows,
            f"{out}/incomplete_keys",
            "county rows lack a state, county or year",
        ),
    )
    return table.read().drop("load_no")


def site_day_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_before: str = "2020-01-01",
) -> DataFrame:
    """Maintain the latest reading per site and day: load the historical readings, then upsert the later ones."""
    out = resolve_output_dir(spark, "site_day_upsert", out_dir)
    readings = Tables(spark, data_dir)["pollution_readings"]
    table = site_day_table(spark, out)
    is_history = _is_null_or_before("received_at", first_load_before)
    invalid_readings = (
        with_reading_date(readings)
        .filter("site_id IS NULL OR reading_date IS NULL")
        .drop("reading_date")
    )
    run_concurrently(
        spark,
        lambda: upsert_site_days(table, readings.filter(is_history)),
        lambda: quarantine(
            invalid_readings,
            f"{out}/unusable_readings",
            "readings lack a site or a valid date",
        ),
    )
    upsert_site_days(table, readings.filter(~is_history))
    return table.read()


def state_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_before: str = "2023-01-01",
) -> DataFrame:
    """Build the state panel from the historical readings, then refresh it incrementally from the later ones."""
    incremental_panel = IncrementalStatePanel(
        spark,
        resolve_output_dir(spark, "state_panel_refresh", out_dir),
        first_load_before,
    )
    return incremental_panel.catch_up(Tables(spark, data_dir))


def forecast_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_before: str = "2020-01-01",
) -> DataFrame:
    """Publish the latest valid forecast per state, year and target, with its revision from the previous forecast."""
    archive = Tables(spark, data_dir)["forecast_archive"]
    is_history = _is_null_or_before("issued_at", first_load_before)
    table = published_forecast_table(
        spark, resolve_output_dir(spark, "forecast_publish", out_dir)
    )
    upsert_forecast_runs(table, archive.filter(is_history))
    upsert_forecast_runs(table, archive.filter(~is_history))
    columns = [
        "run_id",
        "issued_at",
        "value",
        "previous_value",
        "value - previous_value AS revision",
    ]
    return table.read().selectExpr(*FORECAST_KEYS, *columns)
