"""Pollution episodes per site, updated incrementally from the readings stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.episodes import (
    HIGH_AQI_THRESHOLD,
    MAX_GAP_DAYS,
    SITE_GAS_KEYS,
    summarize_episodes,
    find_high_aqi_days,
    merge_episodes,
)
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.feeds import Feed, LiveTable


def follow_pollution_episodes(
    spark: SparkSession,
    feed: Feed,
    out_dir: str,
    high_aqi: float = HIGH_AQI_THRESHOLD,
    max_gap_days: int = MAX_GAP_DAYS,
) -> LiveTable:
    """Maintain the start, end and peak of each site's pollution episodes, merging episodes bridged by late data.

    Spark's session windows would need a watermark, which drops late data. Instead, each micro-batch is sessionized
    separately and the table merges the resulting sessions. Sessions list their high-AQI days, so a day that
    reappears in a later batch is deduplicated.
    """
    readings = feed.readings(spark)
    merge_fn = partial(merge_episodes, max_gap_days=max_gap_days)
    table = VersionedTable(
        spark, f"{out_dir}/episodes", SITE_GAS_KEYS, merge_fn
    ).ensure(find_high_aqi_days(readings).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(find_high_aqi_days(batch_df, high_aqi), batch_id)

    query = feed.start(
        readings.writeStream.foreachBatch(process_batch),
        f"{out_dir}/checkpoints/episodes",
    )
    return LiveTable([query], lambda: summarize_episodes(table.read()))
