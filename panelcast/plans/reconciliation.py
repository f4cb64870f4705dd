"""Reconcile the delivered county files against the landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import AQI_PANEL_NAMES
from panelcast.operators.differences import diff_cells
from panelcast.plans.aqi_files import parse_aqi_lines
from panelcast.plans.incremental import (
    COUNTY_YEAR_KEYS,
    deduplicate_delivered_rows,
    deduplicate_landed_rows,
)
from panelcast.sources.tables import Tables

SIDES = ("landed", "delivered")


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell that is added, removed or changed between the landed county rows and the delivered files.

    Each side is first deduplicated to the row per county and year that a merge would keep. Nothing is written.
    """
    county_aqi, lines = Tables(spark, data_dir).open("county_aqi", "aqi_file_lines")
    landed = deduplicate_landed_rows(county_aqi)
    delivered = deduplicate_delivered_rows(parse_aqi_lines(lines).rows)
    return diff_cells(landed, delivered, COUNTY_YEAR_KEYS, list(AQI_PANEL_NAMES), SIDES)
