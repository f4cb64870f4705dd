"""Sorting and row numbering. Work that needs a total order is range-partitioned into blocks that run in parallel."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    get,
    lit,
    row_number,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from panelcast.functions.expressions import ColumnOrName, column, build_column_exprs
from panelcast.session import collect_bounded, create_local_df
from panelcast.spec import SEED, PanelSpec

MAX_BLOCKS = 32_768
MAX_GROUPS = 16
_SAMPLES_PER_BLOCK = 20
_PRIVATE_USE_CODE_POINT = 0xE000


def sort_panel(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Sort ascending by entity and period, nulls last. Only needed for final outputs."""
    return df.orderBy(*[column(key).asc_nulls_last() for key in spec.keys])


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, nulls last."""
    return df.orderBy(*[column(name).asc_nulls_last() for name in order_by]).limit(n)


def distinct_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return the distinct non-null values of a column in ascending order."""
    return (
        df.select(column(col_name))
        .filter(column(col_name).isNotNull())
        .distinct()
        .orderBy(column(col_name))
    )


def get_num_blocks(spark: SparkSession) -> int:
    """Return a block count large enough to balance the load across all shuffle partitions."""
    return min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BLOCKS)


def sample_range_bounds(
    df: DataFrame, order_by: Sequence[str], blocks: int | None = None
) -> dict[str, Column]:
    """Return fewer than ``blocks`` sorted bounds that split ``df`` into balanced ranges, as a literal array per column.

    The bounds come from a random sample. They only affect load balancing, never the results,
    and as literals they stay the same across task retries.
    """
    blocks = min(blocks or get_num_blocks(df.sparkSession), MAX_BLOCKS)
    sample_size = blocks * _SAMPLES_PER_BLOCK
    keys_df = df.select(*map(column, order_by))
    sample_df = keys_df.dropna().sample(
        min(1.0, sample_size / max(keys_df.count(), 1)), SEED
    )
    sample_rows = (
        preview(sample_df, order_by, 2 * sample_size)
        .select(*build_column_exprs("string({value})", order_by))
        .collect()
    )
    bounds = (
        [sample_rows[len(sample_rows) * i // blocks] for i in range(1, blocks)]
        if sample_rows
        else []
    )

    # One delimited string that Spark constant-folds into an array is much faster to plan than thousands of literals.
    used_chars = {char for bound in bounds for value in bound for char in value}
    separator = next(
        chr(code)
        for code in count(_PRIVATE_USE_CODE_POINT)
        if chr(code) not in used_chars
    )
    string_arrays = [
        split(lit(separator.join(values)), separator) for values in zip(*bounds)
    ] or [F.array()] * len(order_by)
    return {
        field.name: array.cast(ArrayType(field.dataType))
        for field, array in zip(keys_df.schema, string_arrays)
    }


def range_block_id(bounds: Mapping[str, Column]) -> Column:
    """Compute each row's block ID by binary search over ``bounds``. IDs are non-decreasing in sort order.

    Even blocks hold the rows between two bounds. Odd blocks hold the rows equal to a bound, so a
    hot key gets its own block.
    """
    key = struct(*map(column, bounds))
    n_bounds = F.size(next(iter(bounds.values())))

    def get_bound(position: Column) -> Column:
        fields = [
            get(values, position - 1).alias(name) for name, values in bounds.items()
        ]
        return when(position.between(1, n_bounds), struct(*fields))

    return aggregate(
        lit([1 << bit for bit in reversed(range((MAX_BLOCKS - 1).bit_length()))]),
        lit(0),
        lambda acc, step: when(get_bound(acc + step) <= key, acc + step).otherwise(acc),
        lambda acc: 2 * acc - get_bound(acc).eqNullSafe(key).cast("int"),
    )


def add_row_numbers_by_block(
    df: DataFrame,
    block_id: Column,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``row_pos`` in ``order_by`` order and a ``row_count`` within each low-cardinality ``by`` group.

    ``block_id`` must be non-decreasing in ``order_by`` order. Each block is numbered independently and
    offset by the total size of the preceding blocks. ``df`` is scanned twice.
    """
    keys = [*by, "block"]
    blocked = df.withColumn("block", block_id)
    block_sizes = collect_bounded(
        blocked.groupBy(*keys).count(), 2 * MAX_BLOCKS * MAX_GROUPS, "block sizes"
    )
    totals, offsets = Counter(), []
    for *group, block, size in sorted(block_sizes, key=lambda row: row.block):
        offsets.append((tuple(group), block, totals[tuple(group)]))
        totals[tuple(group)] += size
    schema = (
        StructType([blocked.schema[key] for key in keys])
        .add("rows_before", "long")
        .add("row_count", "long")
    )
    offsets_df = create_local_df(
        df.sparkSession,
        [(*g, block, offset, totals[g]) for g, block, offset in offsets],
        schema,
    )
    row_pos = col("rows_before") + row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    joined = blocked.join(broadcast(offsets_df), keys)
    return joined.select(
        *map(column, df.columns), row_pos.alias("row_pos"), "row_count"
    )


def add_row_numbers_presorted(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`add_row_numbers_by_block` with partitions as blocks. ``df`` must be materialised in ``order_by`` order."""
    return add_row_numbers_by_block(df, spark_partition_id(), order_by, by).drop(
        "row_count"
    )


def add_global_row_numbers(
    df: DataFrame, order_by: Sequence[str], blocks: int | None = None
) -> DataFrame:
    """Add a global row number, ``row_pos``, without a single-partition sort."""
    return add_row_numbers_by_block(
        df, range_block_id(sample_range_bounds(df, order_by, blocks)), order_by
    ).drop("row_count")
