"""Latest state of each monitoring site, updated incrementally from the readings stream.

Each micro-batch writes rows only for the sites it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, size, sort_array, struct

from panelcast.domain import GAS_MEANS, READING_MEASURES
from panelcast.functions.expressions import finite_sql, build_column_exprs
from panelcast.operators.aggregates import latest_per_key
from panelcast.operators.sequences import latest_rows
from panelcast.plans.cleaning import filter_valid_site_readings
from panelcast.sources.versioned import VersionedTable
from panelcast.spec import LOOKBACK, PanelSpec
from panelcast.streaming.feeds import Feed, LiveTable

_SITE_DAY_SPEC = PanelSpec(("site_id",), "reading_date", unit="day")
_RECENCY_ORDER = ["received_at", "row_no"]


def follow_last_known_values(
    spark: SparkSession, feed: Feed, out_dir: str
) -> LiveTable:
    """Track the latest finite value per site and measure, i.e. the value a forward fill would use.

    Values are ordered by reading date, so a late-arriving reading for an earlier day never overwrites a newer one.
    """
    latest_value_template = "max(if({finite} IS NULL, null, struct(reading_date, row_no, {value} AS value)))"
    per_site_df = (
        filter_valid_site_readings(feed.readings(spark))
        .groupBy("site_id")
        .agg(
            F.max("reading_date").alias("last_day"),
            *build_column_exprs(latest_value_template, READING_MEASURES),
        )
    )
    latest_values_df = (
        per_site_df.unpivot(
            ["site_id", "last_day"], list(READING_MEASURES), "measure", "latest"
        )
        .filter("latest IS NOT NULL")
        .selectExpr(
            "site_id",
            "measure",
            "latest.value",
            "latest.reading_date",
            "latest.row_no",
            "datediff(last_day, latest.reading_date) AS days_stale",
        )
    )
    table = VersionedTable(
        spark, f"{out_dir}/last_known", ["site_id", "measure"]
    ).ensure(latest_values_df.schema)
    # A replayed batch must be recomputed for Spark's state store to advance, and the upsert is idempotent.
    writer = latest_values_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return LiveTable(
        [feed.start(writer, f"{out_dir}/checkpoints/last_known")], table.read
    )


def _merge_site_windows(windows: DataFrame) -> DataFrame:
    """Merge each site's lookback windows into one. This is exact because an evicted day can never re-enter.

    Days are ranked before deduplication, so each task shuffles only its local most recent days per site.
    """
    exploded_df = windows.selectExpr(
        "site_id", "inline(arrays_zip(reading_dates, received_at, row_no, x))"
    )
    readings = exploded_df.toDF(*_SITE_DAY_SPEC.keys, "received_at", "row_no", "means")
    recent_df = latest_rows(readings, _SITE_DAY_SPEC, LOOKBACK, whole_periods=True)
    sorted_days = sort_array(
        collect_list(struct("reading_date", "received_at", "row_no", "means"))
    )
    return (
        latest_per_key(recent_df, _SITE_DAY_SPEC.keys, _RECENCY_ORDER)
        .groupBy("site_id")
        .agg(F.max("reading_date").alias("anchor_date"), sorted_days.alias("days"))
        .selectExpr(
            "site_id",
            "anchor_date",
            "days.reading_date AS reading_dates",
            "days.means AS x",
            "days.received_at",
            "days.row_no",
        )
    )


def follow_latest_windows(spark: SparkSession, feed: Feed, out_dir: str) -> LiveTable:
    """Maintain each site's last ``LOOKBACK`` reporting days for scoring, applying corrections and late readings.

    The stored table is the only state, and merges are idempotent. Sites with incomplete windows
    are stored but filtered out on read.
    """
    daily_windows_df = filter_valid_site_readings(feed.readings(spark)).selectExpr(
        "site_id",
        "reading_date AS anchor_date",
        "array(reading_date) AS reading_dates",
        f"array(array({', '.join(map(finite_sql, GAS_MEANS))})) AS x",
        "array(received_at) AS received_at",
        "array(row_no) AS row_no",
    )
    table = VersionedTable(
        spark, f"{out_dir}/latest_windows", ["site_id"], _merge_site_windows
    ).ensure(daily_windows_df.schema)
    query = feed.start(
        daily_windows_df.writeStream.foreachBatch(table.merge),
        f"{out_dir}/checkpoints/latest_windows",
    )
    return LiveTable(
        [query],
        lambda: table.read().filter(size("x") == LOOKBACK).drop(*_RECENCY_ORDER),
    )
