"""Sliding-window means per site, emitted once after the watermark finalizes each window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff

from panelcast.domain import GAS_MEANS
from panelcast.functions.expressions import build_column_exprs
from panelcast.plans.cleaning import filter_valid_site_readings
from panelcast.streaming.event_time import SHIFT_DAYS, day_as_instant, instant_as_day
from panelcast.streaming.feeds import Feed, LiveTable


def sliding_means(
    readings: DataFrame, window_days: int, slide_days: int, max_delay_days: int
) -> DataFrame:
    """Compute gas means per site over sliding windows aligned to multiples of ``slide_days`` since the Unix epoch.

    In streaming mode, a window is emitted and its state evicted once any site has a reading dated more than
    ``max_delay_days`` after the window's last day. In batch mode, all windows are returned.
    """
    shift_days = SHIFT_DAYS + -SHIFT_DAYS % slide_days
    event_time_df = readings.withColumn(
        "day", day_as_instant("reading_date", shift_days)
    )
    window = F.window("day", f"{window_days} days", f"{slide_days} days")
    grouped = event_time_df.withWatermark("day", f"{max_delay_days} days").groupBy(
        "site_id", window
    )
    return grouped.agg(
        count("*").alias("n_readings"), *build_column_exprs("avg({finite})", GAS_MEANS)
    ).select(
        "site_id",
        instant_as_day(col("window.start"), shift_days).alias("window_start"),
        date_sub(instant_as_day(col("window.end"), shift_days), 1).alias("window_end"),
        "n_readings",
        *GAS_MEANS,
    )


def follow_rolling_means(
    spark: SparkSession,
    feed: Feed,
    out_dir: str,
    window_days: int = 30,
    slide_days: int = 10,
    max_delay_days: int = 30,
) -> LiveTable:
    """Publish each site's finalized sliding-window means (30 days by default) and quarantine late readings.

    A reading is on time if received 0 to ``max_delay_days`` days after its reading date. This depends only on the row,
    and on-time readings are never behind the watermark, so batch boundaries and restarts don't affect results. All
    others go to ``late_readings`` with their ``delay_days``. Files must land in ``received_at`` order.
    """
    delay_days = datediff(col("received_at").cast("date"), "reading_date")
    readings = filter_valid_site_readings(feed.readings(spark)).withColumn(
        "delay_days", delay_days
    )
    is_on_time = col("delay_days").between(0, max_delay_days).eqNullSafe(True)
    means_df = sliding_means(
        readings.filter(is_on_time), window_days, slide_days, max_delay_days
    )
    means_table = feed.append(means_df, out_dir, "rolling_means")
    late_table = feed.append(readings.filter(~is_on_time), out_dir, "late_readings")
    return LiveTable(
        [*means_table.queries, *late_table.queries],
        means_table.read,
        {"late_readings": late_table.read},
    )
