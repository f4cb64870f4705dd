"""Sessionisation and overlap joins for date or integer intervals.

Intervals are inclusive at both ends.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    make_interval,
    pmod,
    sequence,
    session_window,
    timestamp_seconds,
    unix_date,
)
from pyspark.sql.types import DateType, IntegralType

from panelcast.functions.expressions import column
from panelcast.operators.columns import check_distinct_names

IntervalColumns = tuple[str, str]

_OVERLAP_COLUMNS = ("overlap_start", "overlap_end")


def _bound_as_long(df: DataFrame, col_name: str) -> Column:
    dtype = df.schema[col_name].dataType
    if not isinstance(dtype, DateType | IntegralType):
        raise ValueError(
            f"The end of a span must be a date or a whole number, but {col_name} is {dtype.simpleString()}."
        )
    return (
        unix_date(column(col_name)) if isinstance(dtype, DateType) else column(col_name)
    ).cast("bigint")


def _filter_valid_intervals(df: DataFrame, interval: IntervalColumns) -> DataFrame:
    return df.filter(column(interval[0]) <= column(interval[1]))


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    interval: IntervalColumns,
    max_gap: int,
    *aggregates: Column,
) -> DataFrame:
    """Sessionise per key, merging each interval that starts at most ``max_gap`` after the end of an earlier one.

    Returns ``keys``, the merged interval and the ``aggregates`` of its rows. Single-day intervals are valid.
    Merging incrementally gives the same intervals as merging all at once. Null keys form their own group.
    Intervals with a null bound, or that end before they start, are dropped.
    """
    start, end = (_bound_as_long(df, name) for name in interval)
    # Encode each day as one second to avoid time zone effects. The extra half second makes max_gap inclusive.
    session = session_window(
        timestamp_seconds(start), make_interval(secs=end - start + max_gap + 0.5)
    )
    merged_bounds = F.min(column(interval[0])).alias(interval[0]), F.max(
        column(interval[1])
    ).alias(interval[1])
    return (
        _filter_valid_intervals(df, interval)
        .groupBy(*map(column, keys), session)
        .agg(*merged_bounds, *aggregates)
        .drop("session_window")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_interval: IntervalColumns,
    right_interval: IntervalColumns,
    bin_width: int | None = None,
) -> DataFrame:
    """Join rows with equal ``keys`` and overlapping intervals, adding ``overlap_start`` and ``overlap_end``.

    Each interval is exploded into the bins it touches, which makes this an equi-join and splits hot keys by
    time. A pair is kept only in the bin where its overlap starts, so no deduplication is needed. ``bin_width``
    defaults to the mean interval length, which costs an extra pass and averages fewer than three copies per row,
    even with very long outliers. Null keys, null bounds and intervals that end before they start never match.
    """
    check_distinct_names(
        left.columns,
        [name for name in right.columns if name not in keys],
        [*_OVERLAP_COLUMNS, "span_bin"],
    )
    sides = [
        (_filter_valid_intervals(left, left_interval), left_interval),
        (_filter_valid_intervals(right, right_interval), right_interval),
    ]
    if bin_width is None:
        lengths = [
            df.select(
                (_bound_as_long(df, end) - _bound_as_long(df, start) + 1).alias("n")
            )
            for df, (start, end) in sides
        ]
        bin_width = math.ceil(
            lengths[0].union(lengths[1]).agg(avg("n")).first()[0] or 1
        )
    if bin_width < 1:
        raise ValueError(f"bin_width must be at least 1, not {bin_width}")

    def floor_to_bin(df: DataFrame, col_name: str) -> Column:
        return _bound_as_long(df, col_name) - pmod(
            _bound_as_long(df, col_name), lit(bin_width)
        )

    binned_left, binned_right = (
        df.withColumn(
            "span_bin",
            explode(
                sequence(floor_to_bin(df, start), floor_to_bin(df, end), lit(bin_width))
            ),
        )
        for df, (start, end) in sides
    )
    starts, ends = (map(column, names) for names in zip(left_interval, right_interval))
    joined = binned_left.join(binned_right, [*keys, "span_bin"])
    pairs = joined.withColumns(
        dict(zip(_OVERLAP_COLUMNS, (greatest(*starts), least(*ends))))
    )
    return (
        _filter_valid_intervals(pairs, _OVERLAP_COLUMNS)
        .filter(floor_to_bin(pairs, "overlap_start") == col("span_bin"))
        .drop("span_bin")
    )
