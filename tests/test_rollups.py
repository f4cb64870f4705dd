"""Tests for single-scan rollups and day bitmap aggregation."""

import random

from pyspark.sql import functions as F

from panelcast.operators.rollups import count_bitmap_days, day_bitmap_agg, roll_up
from panelcast.plans.unhealthy_days import unhealthy_days_rollup
from tests.helpers import assert_rows, physical_plan


def test_rollup_distinguishes_null_keys_from_subtotals(table):
    df = table(
        "state string, county string, n bigint",
        ("A", "x", 1),
        ("A", None, 2),
        (None, None, 4),
    )
    levels = {"state": "state", "county": "county"}
    expected = [
        ("nation", "all", "all", 7),
        ("state", "A", "all", 3),
        ("state", None, "all", 4),
        ("county", "A", "x", 1),
        ("county", "A", None, 2),
        ("county", None, None, 4),
    ]
    assert_rows(
        roll_up(df, "nation", levels, F.sum("n").alias("n"), total="all"), expected
    )
    assert roll_up(df.limit(0), "nation", levels, F.sum("n").alias("n")).isEmpty()


def test_merged_day_bitmaps_count_distinct_days(table):
    rng = random.Random(1)
    rows = [
        (rng.randrange(3), day)
        for day in [1, 63, 64, 127, 128, 366, *rng.choices(range(1, 367), k=300)]
    ]
    bitmaps_df = (
        table("site int, day int", *rows)
        .groupBy("site")
        .agg(day_bitmap_agg("day"), day_bitmap_agg("day", "day % 2 = 1"))
    )
    counts_df = bitmaps_df.toDF("site", "all", "odd").agg(
        count_bitmap_days("all"), count_bitmap_days("odd")
    )
    distinct_days = {day for _, day in rows}
    assert_rows(
        counts_df, [(len(distinct_days), sum(day % 2 for day in distinct_days))]
    )


def test_rollup_plan_has_single_scan_and_single_expand(spark, messy_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = physical_plan(unhealthy_days_rollup(spark, messy_dir))
    assert plan.count("pollution_readings.parquet") == 1 and plan.count("Expand") == 1
