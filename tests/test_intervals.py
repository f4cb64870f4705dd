"""Test sessionization against a Python loop and the interval join against a filtered cross join."""

import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.operators.intervals import interval_join, merge_intervals
from tests.helpers import assert_rows, physical_plan

INTERVAL_SCHEMA = "k string, a bigint, b bigint"


def generate_random_intervals(seed, n, lengths):
    rng = random.Random(seed)
    starts = [
        (rng.choice(["x", "x", "y", None]), rng.randrange(-400, 400)) for _ in range(n)
    ]
    intervals = [(key, start, start + rng.choice(lengths)) for key, start in starts]
    return [*intervals, *intervals[:5], ("x", None, 3), ("x", 3, None), ("x", 5, 4)]


def filter_valid_intervals(intervals):
    return [row for row in intervals if None not in row[1:] and row[1] <= row[2]]


def compute_expected_sessions(intervals, max_gap):
    sessions = []
    for key, start, end in sorted(
        filter_valid_intervals(intervals), key=lambda row: (row[0] or "", row[1])
    ):
        if sessions and sessions[-1][0] == key and start - sessions[-1][2] <= max_gap:
            sessions[-1][2:] = max(sessions[-1][2], end), sessions[-1][3] + 1
        else:
            sessions.append([key, start, end, 1])
    return sessions


@pytest.mark.parametrize("max_gap", [0, 4])
def test_full_and_incremental_merges_match_reference_sessions(table, max_gap):
    intervals = generate_random_intervals(1, 200, [0, 0, 0, 1, 3, 30])

    def sessionize(df):
        return merge_intervals(df, ["k"], ("a", "b"), max_gap, F.sum("n").alias("n"))

    dfs = [
        table(INTERVAL_SCHEMA, *half).withColumn("n", lit(1))
        for half in (intervals[::2], intervals[1::2])
    ]
    assert_rows(
        sessionize(dfs[0].union(dfs[1])), compute_expected_sessions(intervals, max_gap)
    )
    assert_rows(
        sessionize(sessionize(dfs[0]).union(sessionize(dfs[1]))),
        compute_expected_sessions(intervals, max_gap),
    )


@pytest.mark.parametrize("bin_width", [None, 1, 10_000])
def test_interval_join_returns_each_overlap_once_without_nested_loop_join(
    table, bin_width
):
    left = generate_random_intervals(2, 80, [0, 1, 5, 20, 700])
    right = generate_random_intervals(3, 80, [0, 1, 9])
    input_dfs = table(INTERVAL_SCHEMA, *left), table(INTERVAL_SCHEMA, *right).toDF(
        "k", "c", "d"
    )
    joined_df = interval_join(*input_dfs, ["k"], ("a", "b"), ("c", "d"), bin_width)
    expected = [
        (left_key, a, b, c, d, max(a, c), min(b, d))
        for (left_key, a, b), (right_key, c, d) in product(
            filter_valid_intervals(left), filter_valid_intervals(right)
        )
        if left_key and left_key == right_key and a <= d and c <= b
    ]
    assert_rows(joined_df, expected)
    assert not re.search("NestedLoop|Cartesian|Aggregate", physical_plan(joined_df))


def test_adjacent_dates_do_not_overlap_and_invalid_columns_are_rejected(table):
    min_date = date(1, 1, 1)
    feb_29 = date(2020, 2, 29)
    mar_1 = date(2020, 3, 1)
    max_date = date(9999, 12, 31)
    left = table("a date, b date", (min_date, feb_29))
    right = table("c date, d date", (feb_29, max_date), (mar_1, max_date))
    assert_rows(
        interval_join(left, right, [], ("a", "b"), ("c", "d")),
        [(min_date, feb_29, feb_29, max_date, feb_29, feb_29)],
    )
    assert interval_join(
        left.limit(0), right.limit(0), [], ("a", "b"), ("c", "d")
    ).isEmpty()
    with pytest.raises(ValueError, match="a is double"):
        merge_intervals(table("a double, b double"), [], ("a", "b"), 1)
    with pytest.raises(ValueError, match="several columns named: a, b"):
        interval_join(left, left, [], ("a", "b"), ("a", "b"))
