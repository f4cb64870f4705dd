"""Tests for table upserts: atomic commits, incremental writes, and duplicate or out-of-order batches."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelcast.operators.aggregates import merge_totals
from panelcast.plans import incremental
from panelcast.plans.aqi_files import parse_aqi_lines
from panelcast.plans.sql import load_sql
from panelcast.sources import files
from panelcast.sources.tables import Tables
from tests.helpers import (
    SimulatedInterrupt,
    assert_matches_sql,
    assert_rows,
    interrupt_on_call,
)

ROW_SCHEMA = "k bigint, v bigint"


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_site_day_upsert_handles_duplicate_and_out_of_order_batches(
    spark, messy_dir, tmp_path
):
    readings_df = Tables(spark, messy_dir)["pollution_readings"]
    site_day_table = incremental.site_day_table(spark, str(tmp_path))
    for remainder in (1, 0, 1):
        incremental.upsert_site_days(
            site_day_table, readings_df.filter(f"row_no % 2 = {remainder}")
        )
    assert_matches_sql(site_day_table.read(), messy_dir, load_sql("site_day_upsert"))


def test_forecast_upsert_handles_duplicate_and_out_of_order_batches(
    spark, messy_dir, run_job, tmp_path
):
    archive_df = Tables(spark, messy_dir)["forecast_archive"]
    forecast_table = incremental.published_forecast_table(spark, str(tmp_path))
    for remainder in (2, 0, 1, 0):
        incremental.upsert_forecast_runs(
            forecast_table, archive_df.filter(f"run_id % 3 = {remainder}")
        )
    expected_df = run_job("forecast_publish")[0].drop("revision")
    assert_rows(forecast_table.read().select(*expected_df.columns), expected_df)


def test_county_delivery_upsert_is_idempotent(spark, messy_dir, run_job):
    first_run_df, output_dir = run_job("county_aqi_upsert")
    county_table = incremental.county_aqi_table(spark, str(output_dir))
    incremental.upsert_county_deliveries(
        county_table, parse_aqi_lines(Tables(spark, messy_dir)["aqi_file_lines"]).rows
    )
    assert_rows(county_table.read().select(*first_run_df.columns), first_run_df)


def test_state_panel_refresh_is_idempotent(spark, messy_dir, run_job):
    first_run_df, output_dir = run_job("state_panel_refresh")
    assert_rows(
        incremental.state_panel_refresh(spark, messy_dir, str(output_dir)), first_run_df
    )


def test_panel_applies_batches_exactly_once_despite_reordering_and_interruption(
    spark, messy_dir, tmp_path, monkeypatch
):
    """Batches overlap in receipt time, and rows with the same receipt time are split across batches."""
    tables = Tables(spark, messy_dir)
    panel = incremental.IncrementalStatePanel(spark, str(tmp_path), "2023-01-01")
    batches = {
        batch_id: tables["pollution_readings"].filter(f"row_no % 3 = {batch_id}")
        for batch_id in "012"
    }
    panel.load_other_sources(tables)
    interrupt_on_call(monkeypatch, files, "publish")
    with pytest.raises(SimulatedInterrupt):
        panel.add(batches["1"], ["1"])
    for batch_id in "20210":
        panel.add(batches[batch_id], [batch_id])
    assert_matches_sql(panel.publish(), messy_dir, load_sql("state_panel_refresh"))
