"""As-of join: match each row to the version of another table that was current at its timestamp.

A join on ``right.time <= left.time`` would pair every row with every earlier version. Instead, both sides are
unioned and sorted by keys and time, and each row takes the last preceding version. The union is range-partitioned
into balanced blocks, so a hot key is split by time. Each block needs only one version carried over from the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from panelcast.functions.expressions import column
from panelcast.operators.columns import check_distinct_names
from panelcast.operators.ordering import (
    get_num_blocks,
    range_block_id,
    sample_range_bounds,
)
from panelcast.session import materialize

DIRECTIONS = ("backward", "forward")

# Odd, like the IDs of blocks whose rows tie on keys and time. Rows in such blocks can be processed independently.
_NULL_BLOCK_ID = -1


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tie_break: Sequence[str] = (),
    tolerance: timedelta | float | None = None,
    direction: str = "backward",
    strict: bool = False,
    blocks: int | None = None,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same ``keys`` at or before its time, adding the
    non-key columns of ``right``, or nulls if there is no match. Left rows are never dropped or duplicated.

    ``forward`` matches the earliest row at or after that time instead, ``strict`` excludes equal times, and matches
    more than ``tolerance`` away are discarded. Right rows with the same keys and time are deduplicated by keeping
    the greatest by ``tie_break``, which defaults to all columns in order. Null keys and times never match.

    ``left`` is shuffled once, and its keys are scanned twice before that, so materialise it if it is expensive.
    """
    if direction not in DIRECTIONS:
        raise ValueError(
            f"direction must be one of {', '.join(DIRECTIONS)}, not {direction!r}"
        )
    value_cols = [name for name in right.columns if name not in keys]
    check_distinct_names(left.columns, value_cols)
    key_cols = [f"key_{i}" for i in range(len(keys))]
    sort_cols = [*key_cols, "time"]
    sort_order, last_by = (asc, max_by) if direction == "backward" else (desc, min_by)

    def pack_rows(
        df: DataFrame, time_col: str, payload_cols: Sequence[str], struct_name: str
    ) -> DataFrame:
        return df.select(
            *map(column, [*keys, time_col]), struct(*map(column, payload_cols))
        ).toDF(*sort_cols, struct_name)

    right_grouped = (
        pack_rows(right, right_time, value_cols, "version")
        .dropna(subset=sort_cols)
        .groupBy(*sort_cols)
    )
    top_version = max_by(
        "version", struct(*[col("version")[name] for name in tie_break or value_cols])
    )
    candidates = materialize(right_grouped.agg(top_version.alias("version"))).select(
        *sort_cols, struct(*sort_cols, "version").alias("offer")
    )
    unioned = pack_rows(left, left_time, left.columns, "row").unionByName(
        candidates, allowMissingColumns=True
    )

    blocks = blocks or get_num_blocks(left.sparkSession)
    has_sort_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in sort_cols))
    block_id = when(
        has_sort_key, range_block_id(sample_range_bounds(unioned, sort_cols, blocks))
    ).otherwise(_NULL_BLOCK_ID)
    blocked = unioned.withColumn("block", block_id)
    is_tie_block = pmod("block", 2) == 1

    # These DataFrames have one row per block, so a single-partition window and a broadcast are safe.
    last_per_block = (
        blocked.filter("offer IS NOT NULL")
        .groupBy("block")
        .agg(last_by("offer", struct(*sort_cols)).alias("edge"))
    )
    all_blocks = (
        left.sparkSession.range(2 * blocks, numPartitions=1)
        .toDF("block")
        .join(last_per_block, "block", "left")
    )
    prev_candidate = last("edge", True).over(
        Window.orderBy(sort_order("block")).rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        prev_candidate
        if strict
        else coalesce(when(is_tie_block, col("edge")), prev_candidate)
    )
    carryover_df = broadcast(all_blocks.select("block", carryover.alias("carried")))

    equal_time_order = isnull("offer") != strict
    block_window = Window.partitionBy("block", "spread").orderBy(
        *map(sort_order, sort_cols), equal_time_order
    )
    local_matches = blocked.withColumn(
        "spread", when(is_tie_block, spark_partition_id())
    ).withColumn(
        "met",
        last("offer", True).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    left_rows = local_matches.filter("row IS NOT NULL").join(
        carryover_df, "block", "left"
    )
    match = coalesce("met", "carried")
    time_diff = (
        col("time") - match["time"]
        if direction == "backward"
        else match["time"] - col("time")
    )
    is_valid = lit(True) if tolerance is None else time_diff <= lit(tolerance)
    for name in key_cols:
        is_valid &= match[name] == col(name)
    return left_rows.select(
        "row", when(is_valid, match["version"]).alias("version")
    ).select("row.*", "version.*")
