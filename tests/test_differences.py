"""Tests for computing and applying cell-level diffs between two versions of a table."""

from math import nan

from pyspark.sql.functions import coalesce

from panelcast.domain import AQI_PANEL_NAMES
from panelcast.operators.differences import apply_cell_diffs, diff_cells
from panelcast.plans.aqi_files import parse_aqi_lines
from panelcast.plans.incremental import (
    COUNTY_YEAR_KEYS,
    deduplicate_delivered_rows,
    deduplicate_landed_rows,
)
from panelcast.plans.reconciliation import SIDES
from panelcast.sources.tables import Tables
from tests.helpers import assert_rows

ROWS = "key string, old double, `pm2.5` double"
CELLS = ["old", "pm2.5"]


def test_compares_keys_and_cells_with_null_safe_equality(table):
    old = table(
        ROWS,
        ("same", nan, None),
        ("gone", 1.0, None),
        (None, 1.0, 2.0),
        ("edited", None, 3.0),
    )
    new = table(
        ROWS,
        ("same", nan, None),
        ("fresh", None, 5.0),
        (None, 1.0, 2.5),
        ("edited", 4.0, None),
    )
    diffs = diff_cells(old, new, ["key"], CELLS)
    expected = [
        ("gone", "old", 1.0, None, "removed", "old"),
        ("fresh", "pm2.5", None, 5.0, "added", "new"),
        (None, "pm2.5", 2.0, 2.5, "changed", "both"),
        ("edited", "old", None, 4.0, "added", "both"),
        ("edited", "pm2.5", 3.0, None, "removed", "both"),
    ]
    assert_rows(diffs, expected)
    for base_df in (old, new):
        assert_rows(apply_cell_diffs(base_df, diffs, ["key"], CELLS), new)


def test_applying_reconciliation_diffs_to_landed_rows_yields_delivered_rows(
    spark, run_job, messy_dir
):
    tables = Tables(spark, messy_dir)
    measures = list(AQI_PANEL_NAMES)
    landed = deduplicate_landed_rows(tables["county_aqi"])
    diffs = run_job("delivery_reconciliation")[0]
    delivered = deduplicate_delivered_rows(
        parse_aqi_lines(tables["aqi_file_lines"]).rows
    ).drop("source_file")
    reconciled = apply_cell_diffs(landed, diffs, COUNTY_YEAR_KEYS, measures, SIDES)
    assert_rows(reconciled, delivered.filter(coalesce(*measures).isNotNull()))
