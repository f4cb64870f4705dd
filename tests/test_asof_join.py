"""Test the as-of join against a nested-loop reference implementation."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from panelcast.operators.asof import asof_join
from panelcast.plans.in_force import forecast_in_force
from tests.helpers import assert_rows, physical_plan, write_tables

LEFT = "k string, t bigint, `row` bigint"
RIGHT = "k string, `valid.from` bigint, block bigint"


def nested_loop_asof_join(
    left, right, direction="backward", strict=False, tolerance=None
):
    sign = 1 if direction == "backward" else -1
    joined = []
    for key, time, left_value in left:
        key_matches = [
            row for row in right if None not in (key, time, row[1]) and row[0] == key
        ]
        candidates = [
            (sign * (time - valid_from), -value, valid_from)
            for _, valid_from, value in key_matches
        ]
        eligible = [
            row
            for row in candidates
            if row[0] >= strict and (tolerance is None or row[0] <= tolerance)
        ]
        joined.append(
            (
                key,
                time,
                left_value,
                *((min(eligible)[2], -min(eligible)[1]) if eligible else (None, None)),
            )
        )
    return joined


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"strict": True, "tolerance": 3},
        {"direction": "forward", "tolerance": 2},
        {"direction": "forward", "strict": True},
    ],
)
def test_matches_nested_loop_with_ties_nulls_and_skewed_timestamps(table, options):
    rng = random.Random(1)

    def random_rows(n, keys):
        return [
            (
                rng.choice(keys),
                rng.choice([None, *[30] * 15, *range(80)]),
                rng.randrange(9),
            )
            for _ in range(n)
        ]

    left = random_rows(600, ["hot"] * 5 + ["a", "b", "only left", None])
    right = random_rows(60, ["hot", "a", "b", "only right", None])
    joined = asof_join(
        table(LEFT, *left),
        table(RIGHT, *right),
        ["k"],
        "t",
        "valid.from",
        blocks=40,
        **options,
    )
    assert joined.columns == ["k", "t", "row", "valid.from", "block"]
    assert_rows(joined, nested_loop_asof_join(left, right, **options))


def test_distributes_skewed_key_and_timestamp_across_partitions(spark, table, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left = spark.range(60_000, numPartitions=16).selectExpr(
        "'hot' AS k", "if(id % 2 = 0, 777, id) AS t"
    )
    joined = asof_join(
        left, table(RIGHT, ("hot", 5, 1), ("hot", 50_000, 2)), ["k"], "t", "valid.from"
    )
    counts = (
        joined.groupBy("block", spark_partition_id().alias("task"))
        .count()
        .toPandas()
        .fillna(0)
    )
    assert counts.groupby("block")["count"].sum().to_dict() == {
        0: 2,
        1: 54_998,
        2: 5_000,
    }
    assert counts.groupby("task")["count"].sum().max() < 18_000
    assert "NestedLoop" not in physical_plan(
        joined
    ) and "SortMergeJoin" not in physical_plan(joined)


def test_handles_keyless_date_join_empty_inputs_and_invalid_arguments(table):
    left = table("day date", (date(2020, 3, 1),), (date(2020, 3, 2),))
    right = table("since date", (date(2020, 2, 28),))
    joined = asof_join(left, right, [], "day", "since", tolerance=timedelta(days=2))
    assert_rows(
        joined, [(date(2020, 3, 1), date(2020, 2, 28)), (date(2020, 3, 2), None)]
    )
    assert Counter(
        asof_join(left, table("since date"), [], "day", "since").toPandas().since
    ) == {None: 2}
    assert asof_join(table("day date"), right, [], "day", "since").isEmpty()
    with pytest.raises(ValueError, match="several columns named: day"):
        asof_join(left, left, [], "day", "day")
    with pytest.raises(ValueError, match="direction"):
        asof_join(left, right, [], "day", "since", direction="nearest")


def test_readings_match_only_valid_forecasts_issued_within_365_days(spark, tmp_path):
    """Runs 1 and 2 share an issue time; run 3 is issued a day later with a null prediction."""
    issued_at = datetime(2020, 3, 8, 2, 30)
    tick = timedelta(microseconds=1)
    offsets = [-tick, timedelta(0), timedelta(365), timedelta(365) + tick]
    readings = [
        (row_no, "AVALON", "06/01/2021", issued_at + offset)
        for row_no, offset in enumerate(offsets)
    ]
    runs = [
        (1, issued_at, "01", 2021, 9.0),
        (2, issued_at, "1", 2021, 5.0),
        (3, issued_at + timedelta(1), "01", 2021, None),
    ]
    tables = {
        "states": ("state_name state_abbr state_fips", [("avalon", "AV", "01")]),
        "pollution_readings": ("row_no state date received_at", readings * 2),
        "forecast_archive": (
            "run_id issued_at state_fips year pred_resp_rate",
            runs * 2,
        ),
    }
    result = forecast_in_force(spark, write_tables(tables, tmp_path)).select(
        "row_no", "target", "run_id", "forecast"
    )
    expected = [
        (n, "resp_rate", *((2, 5.0) if n in (1, 2) else (None, None))) for n in range(4)
    ]
    assert_rows(result, expected + [(n, "cardio_rate", None, None) for n in range(4)])
