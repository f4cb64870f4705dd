"""Grouped aggregations.

Means are unweighted and use finite values only; a group without any has a null mean, and rows with
a null key are dropped. Every aggregate here is partially aggregated before the shuffle, so a
hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lower, max_by, struct

from panelcast.functions.expressions import (
    ColumnOrName,
    column,
    build_column_exprs,
    quoted,
)
from panelcast.functions.labels import classify_by_substring
from panelcast.functions.numbers import is_finite, nullify_nonfinite
from panelcast.operators.columns import check_columns, select_numeric
from panelcast.operators.filters import drop_missing
from panelcast.operators.ordering import distinct_values
from panelcast.session import collect_bounded

MAX_GRID_COLUMNS = 10_000


def mean_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and return ``extra_aggs`` followed by the mean of each of ``columns``."""
    return (
        drop_missing(df, keys)
        .groupBy(*map(column, keys))
        .agg(*extra_aggs, *build_column_exprs("avg({finite})", columns))
    )


def mean_available_columns(
    df: DataFrame, keys: Sequence[str], required: Sequence[str], optional: Sequence[str]
) -> DataFrame:
    """Average the ``required`` columns and any ``optional`` columns that exist, per key."""
    check_columns(df.columns, required, "The table")
    return mean_columns(
        df, keys, [*required, *(name for name in optional if name in df.columns)]
    )


def mean_all_numeric(
    df: DataFrame, keys: Sequence[str], exclude: Collection[str] = ()
) -> DataFrame:
    """Average every numeric column that is not in ``keys`` or ``exclude``, per key."""
    return mean_columns(df, keys, select_numeric(df, [*keys, *exclude]).columns)


def mean_with_count(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Return the mean of ``value_col`` as ``alias`` and its count of finite values as ``n_values``, per key."""
    return mean_columns(
        df,
        keys,
        [value_col],
        *build_column_exprs("count({finite})", [value_col], "n_values"),
    ).select(*keys, column(value_col).alias(alias), "n_values")


def partial_aggregates(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return mergeable aggregates per key: ``n_rows``, ``extra_aggs``, and each column's sum and count.

    The result replaces the raw rows in lookups, and can be stored and updated incrementally.
    """
    return (
        drop_missing(df, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            *extra_aggs,
            *build_column_exprs("sum({finite})", columns, "{}_sum"),
            *build_column_exprs("count({finite})", columns, "{}_count"),
        )
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[str], greatest: Collection[str] = ()
) -> DataFrame:
    """Merge :func:`partial_aggregates` rows per key, taking the maximum of ``greatest`` columns and summing the rest."""
    agg_funcs = {
        quoted(name): "max" if name in greatest else "sum"
        for name in totals.columns
        if name not in keys
    }
    return totals.groupBy(*keys).agg(
        *[expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()]
    )


def finalize_means(totals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column's sum and count with its mean."""
    sum_count_cols = {name: (f"{name}_sum", f"{name}_count") for name in columns}
    partial_cols = {col_name for pair in sum_count_cols.values() for col_name in pair}
    return totals.selectExpr(
        *[quoted(name) for name in totals.columns if name not in partial_cols],
        *[
            f"try_divide({quoted(total)}, {quoted(count)}) AS {quoted(name)}"
            for name, (total, count) in sum_count_cols.items()
        ],
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values; nulls rank lowest."""
    payload = struct(*[column(name) for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*")


def build_lookup(df: DataFrame, name_col: str, code_col: str) -> DataFrame:
    """Build a lookup table with one code per lower-cased name, so that joining on it never duplicates rows."""
    valid_df = drop_missing(df, [name_col, code_col])
    return valid_df.groupBy(lower(column(name_col)).alias(name_col)).agg(
        F.max(column(code_col)).alias(code_col)
    )


def pivot_mean(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Return a pivot table of means with a row per ``index_col`` and a column per ``pivot_col`` value, sorted ascending.

    Rows and columns without a finite value are omitted.
    """
    valid_df = drop_missing(df, [index_col, pivot_col]).filter(is_finite(value_col))
    labels = [
        label
        for (label,) in collect_bounded(
            distinct_values(valid_df, pivot_col), MAX_GRID_COLUMNS, "grid columns"
        )
    ]
    return (
        valid_df.groupBy(index_col)
        .pivot(pivot_col, labels)
        .agg(avg(value_col))
        .orderBy(index_col)
    )


def mean_effects_by_family(
    scenarios: DataFrame, rules: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean ``avg_delta`` per pollutant family and target.

    This averages separate scenarios; it is not the joint effect of increasing all of a family's features.
    """
    classified = scenarios.withColumn(
        "family", classify_by_substring("pollutant", rules)
    )
    return mean_columns(classified, [*by, "family", "target"], ["avg_delta"])


def value_range(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``range_min`` and ``range_max`` of a column's finite values, and the total row count ``n_rows``."""
    value = nullify_nonfinite(value_col)
    return df.groupBy(*by).agg(
        F.min(value).alias("range_min"),
        F.max(value).alias("range_max"),
        F.count("*").alias("n_rows"),
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``keys`` are not unique, reporting one duplicate key."""
    duplicate_key = df.groupBy(*keys).count().filter("count > 1").drop("count").first()
    if duplicate_key is not None:
        raise ValueError(f"More than one row has the key {duplicate_key.asDict()}")
