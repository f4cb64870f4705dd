"""Impute missing values from each entity's own history.

Gaps are forward-filled, then backfilled. Only leading gaps need a backfill, and they always take
the first value of the series. This needs just one sort and avoids a window frame from the current
row to the end of the partition, which Spark evaluates in quadratic time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    year,
)

from panelcast.functions.expressions import finite_sql, build_column_exprs, quoted
from panelcast.operators.joins import join_group_columns
from panelcast.operators.ordering import range_block_id, sample_range_bounds
from panelcast.session import materialize
from panelcast.spec import PanelSpec

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Use RANGE because a ROWS frame would make Spark compile a separate evaluator for every column.
_UNBOUNDED_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str], frame: str
) -> str:
    return f"OVER (PARTITION BY {', '.join(map(quoted, partition_by))} ORDER BY {', '.join(map(quoted, order_by))} {frame})"


def _replace(
    df: DataFrame, replacements: dict[str, str], keep: Sequence[str] | None = None
) -> DataFrame:
    return df.selectExpr(
        *[
            f"{replacements.get(name, quoted(name))} AS {quoted(name)}"
            for name in keep or df.columns
        ]
    )


def fill_gaps(
    df: DataFrame, spec: PanelSpec, columns: Sequence[str], backward: bool = True
) -> DataFrame:
    """Forward-fill, then backfill, nulls, NaNs and infinities per entity. No rows are added and no other values change.

    Set ``backward=False`` where future values must not leak into earlier rows.
    """
    cumulative_window, full_window = (
        _over_clause(spec.entity, [spec.period], frame)
        for frame in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
    )

    def build_fill_sql(value_sql: str) -> str:
        forward_fill = f"last({value_sql}, true) {cumulative_window}"
        return (
            f"coalesce({forward_fill}, first({value_sql}, true) {full_window})"
            if backward
            else forward_fill
        )

    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return _replace(
        df,
        {
            name: build_fill_sql(
                finite_sql(name) if name in float_cols else quoted(name)
            )
            for name in columns
        },
    )


def fill_gaps_skewed(
    df: DataFrame,
    entity: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    blocks: int | None = None,
) -> DataFrame:
    """Fill gaps like :func:`fill_gaps` in skewed raw data, where one entity may hold a large share of the rows.

    Entities with more than an even share of the rows are range-partitioned into blocks by ``order_by``,
    and each block is filled independently. Values carried between blocks are aggregated into at most three
    rows per range bound and broadcast. Keys must not be null, and rows that tie on them must be exact duplicates.
    """
    bounds = sample_range_bounds(df, [entity, *order_by], blocks)
    bound_entities = df.sparkSession.range(1, numPartitions=1).select(
        explode(bounds[entity]).alias(entity)
    )
    hot_entities = broadcast(
        bound_entities.groupBy(entity)
        .agg(expr("count(*) > 1 AS is_hot"))
        .filter("is_hot")
    )
    block_id = range_block_id(bounds)
    blocked = df.join(hot_entities, entity, "left").withColumn(
        "block", when(col("is_hot"), block_id).otherwise(0)
    )

    sort_key_template = "if({value} IS NULL, null, place)"
    block_endpoints = (
        df.join(hot_entities, entity, "left_semi")
        .withColumns({"block": block_id, "place": struct(*order_by)})
        .groupBy(entity, "block")
        .agg(
            *build_column_exprs(
                f"min_by({{value}}, {sort_key_template})", columns, "{}_first"
            ),
            *build_column_exprs(
                f"max_by({{value}}, {sort_key_template})", columns, "{}_last"
            ),
        )
    )
    preceding_window, full_window = (
        _over_clause([entity], ["block"], frame)
        for frame in (_PRECEDING_FRAME, _UNBOUNDED_FRAME)
    )
    carryover_df = block_endpoints.selectExpr(
        quoted(entity),
        "block",
        *[
            f"coalesce(last({quoted(name + '_last')}, true) {preceding_window},"
            f" first({quoted(name + '_first')}, true) {full_window}) AS {quoted(name + '_carried')}"
            for name in columns
        ],
    )

    # Rows in an odd block are independent duplicates, so salt them by input partition to avoid skew.
    partition_cols = [entity, "block", "spread"]
    salted = blocked.withColumn(
        "spread", expr("if(block % 2 = 1, spark_partition_id(), 0)")
    )
    locally_filled = salted.select(
        *[quoted(name) for name in blocked.columns if name not in columns],
        *build_column_exprs(
            f"last({{value}}, true) {_over_clause(partition_cols, order_by, _CUMULATIVE_FRAME)}",
            columns,
        ),
        *build_column_exprs(
            f"first({{value}}, true) {_over_clause(partition_cols, order_by, _UNBOUNDED_FRAME)}",
            columns,
            "{}_first",
        ),
    )
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {quoted(name + '_carried')}, {quoted(name + '_first')})"
        for name in columns
    }
    return _replace(
        locally_filled.join(broadcast(carryover_df), [entity, "block"], "left"),
        fill_exprs,
        keep=df.columns,
    )


def trace_fill_origins(
    df: DataFrame, spec: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Report where :func:`fill_gaps` would source the value of each row and ``measure``.

    ``origin`` is ``observed``, ``forward``, ``back`` or ``missing``, and ``age`` is the number of
    periods since the latest observation.
    """
    cumulative_window, full_window = (
        _over_clause(spec.entity, [spec.period], frame)
        for frame in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
    )
    period = quoted(spec.period)
    observation_stats = [
        expr(
            f"named_struct('age', {period} - max(if({quoted(name)} IS NULL, null, {period})) {cumulative_window},"
            f" 'ever', count({quoted(name)}) {full_window} > 0)"
        )
        for name in columns
    ]
    unpivoted = df.select(*spec.keys, array(*observation_stats).alias("cells")).select(
        *spec.keys, posexplode("cells")
    )
    origin_sql = """CASE WHEN col.age = 0 THEN 'observed' WHEN col.age > 0 THEN 'forward'
                     WHEN col.ever THEN 'back' ELSE 'missing' END AS origin"""
    return unpivoted.select(
        *spec.keys,
        get(lit(list(columns)), "pos").alias("measure"),
        expr(origin_sql),
        "col.age",
    )


def forward_fill_missing_months(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Forward-fill each row of a monthly panel into the missing months after it, adding a ``months_stale`` count."""
    month = col(spec.period)
    month_index = year(month) * 12 + F.month(month)
    n_missing_months = coalesce(
        lead(month_index).over(spec.series) - month_index - 1, lit(0)
    )
    return (
        df.withColumn("months_stale", n_missing_months)
        .withColumn("months_stale", explode(sequence(lit(0), "months_stale")))
        .withColumn(spec.period, add_months(month, col("months_stale")))
    )


def impute_entity_mean(
    df: DataFrame, entity: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace non-finite values with the entity's mean, or with null if the entity key is null.

    The means are aggregated and joined back, since a window would put a hot entity in a single task.
    """
    entity_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in entity)
    means = df.groupBy(*entity).agg(
        count("*").alias("group_rows"),
        *build_column_exprs(
            f"if({entity_not_null}, avg({{finite}}), null)", columns, "{}_of_group"
        ),
    )
    joined = join_group_columns(df, materialize(means), entity, size="group_rows")
    impute_exprs = {
        name: f"coalesce({finite_sql(name)}, {quoted(name + '_of_group')})"
        for name in columns
    }
    return _replace(joined, impute_exprs, keep=df.columns)
