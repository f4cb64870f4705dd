"""Windowing of panel time series into model inputs.

Offsets count rows, not calendar periods, so gaps are not detected unless missing periods have been
added to the panel first. Inputs ``x`` are arrays of rows, oldest first, with nulls for missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    expr,
    get,
    isnull,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from panelcast.functions.expressions import ColumnOrName, column, finite_sql
from panelcast.operators.columns import check_columns
from panelcast.spec import HORIZON, LOOKBACK, PanelSpec


def count_nulls(values: ColumnOrName) -> Column:
    """Count the null elements in an array column."""
    return size(F.filter(values, isnull))


def lead_values(value: ColumnOrName, spec: PanelSpec, horizon: int = HORIZON) -> Column:
    """Return an array of the column's values in the entity's next ``horizon`` rows."""
    series_window = spec.series
    return array(
        *[
            lead(column(value), step).over(series_window)
            for step in range(1, horizon + 1)
        ]
    )


def _feature_array(df: DataFrame, features: Sequence[str] | Column) -> Column:
    if isinstance(features, Column):
        return features
    check_columns(df.columns, features, "The panel")
    return expr(f"cast(array({', '.join(map(finite_sql, features))}) AS array<double>)")


def sliding_windows(
    df: DataFrame,
    spec: PanelSpec,
    features: Sequence[str] | Column,
    *extra_cols: ColumnOrName,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return one row per sliding window of ``lookback + horizon`` rows of an entity, with a stride of one.

    ``x`` holds the first ``lookback`` rows of ``features`` (column names, or one array column). ``anchor``
    is the period of the last input row, on which ``extra_cols`` are evaluated, and ``end`` is the last
    period of the window.
    """
    series_window = spec.series
    lagged_inputs = [
        F.lag("input_row", offset).over(series_window)
        for offset in range(lookback - 1, 0, -1)
    ]
    windows_df = df.withColumn("input_row", _feature_array(df, features)).select(
        *spec.entity,
        *spec.attrs,
        col(spec.period).alias("anchor"),
        lead(spec.period, horizon).over(series_window).alias("end"),
        array(*lagged_inputs, "input_row").alias("x"),
        *extra_cols,
    )
    return windows_df.filter("x[0] IS NOT NULL AND `end` IS NOT NULL")


def build_training_windows(
    df: DataFrame,
    spec: PanelSpec,
    features: Sequence[str] | Column,
    target: str,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build training samples from the :func:`sliding_windows` whose ``x`` and ``y`` values are all finite.

    ``y`` holds the target's next ``horizon`` values and ``last_value`` its value at the anchor.
    """
    inputs_df = df.withColumn("input_row", _feature_array(df, features)).withColumn(
        "row_nulls", count_nulls("input_row")
    )
    series_window = spec.series
    target_value = expr(finite_sql(target))
    windows_df = sliding_windows(
        inputs_df,
        spec,
        col("input_row"),
        lead_values(target_value, spec, horizon).alias("y"),
        target_value.alias("last_value"),
        F.sum("row_nulls")
        .over(series_window.rowsBetween(1 - lookback, 0))
        .alias("input_nulls"),
        count(target_value)
        .over(series_window.rowsBetween(1, horizon))
        .alias("known_steps"),
        lookback=lookback,
        horizon=horizon,
    )
    return windows_df.filter(f"input_nulls = 0 AND known_steps = {horizon}").drop(
        "input_nulls", "known_steps"
    )


def latest_rows(
    df: DataFrame, spec: PanelSpec, n: int = LOOKBACK, whole_periods: bool = False
) -> DataFrame:
    """Return each entity's latest ``n`` rows, or with ``whole_periods`` all rows in its latest ``n`` periods."""
    recency_window = Window.partitionBy(*spec.entity).orderBy(desc(spec.period))
    rank = dense_rank() if whole_periods else row_number()
    return (
        df.withColumn("recency", rank.over(recency_window))
        .filter(f"recency <= {n}")
        .drop("recency")
    )


def latest_window(
    df: DataFrame, spec: PanelSpec, features: Sequence[str], lookback: int = LOOKBACK
) -> DataFrame:
    """Return the latest ``lookback`` rows as ``x``, with ``periods`` and ``anchor``, per entity with enough rows."""
    entry = struct(
        col(spec.period).alias("period"), _feature_array(df, features).alias("inputs")
    )
    grouped_df = (
        latest_rows(df, spec, lookback)
        .groupBy(*spec.entity)
        .agg(
            *[min_by(attr, spec.period).alias(attr) for attr in spec.attrs],
            F.max(spec.period).alias("anchor"),
            sort_array(collect_list(entry)).alias("entries"),
        )
    )
    return grouped_df.filter(size("entries") == lookback).selectExpr(
        *spec.entity,
        *spec.attrs,
        "anchor",
        "entries.period AS periods",
        "entries.inputs AS x",
    )


def summarize_entities(
    df: DataFrame, spec: PanelSpec, *extra_aggs: Column, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return each entity's ``first_period``, ``last_period``, ``n_rows`` and the attributes of its earliest row.

    ``tie_break`` orders rows within a period, so this also works on raw rows.
    """
    earliest_row = min_by(
        struct(spec.period, *spec.attrs), struct(spec.period, *tie_break)
    )
    summary_df = df.groupBy(*spec.entity).agg(
        earliest_row.alias("earliest"),
        F.max(spec.period).alias("last_period"),
        count("*").alias("n_rows"),
        *extra_aggs,
    )
    return (
        summary_df.select("*", "earliest.*")
        .drop("earliest")
        .withColumnRenamed(spec.period, "first_period")
    )


def lag_features(
    df: DataFrame, spec: PanelSpec, columns: Sequence[str], lookback: int = LOOKBACK
) -> DataFrame:
    """Return one row per input row and ``feature``, with its ``value``, ``lags`` (most recent first) and their mean."""
    series_window = spec.series
    inputs_df = df.withColumn("lag_0", _feature_array(df, columns))
    offsets = range(1, lookback + 1)
    lagged_df = inputs_df.select(
        *spec.keys,
        "lag_0",
        *[F.lag("lag_0", k).over(series_window).alias(f"lag_{k}") for k in offsets],
    )
    lag_exprs = [f"lag_{k}[pos]" for k in offsets]
    sum_sql = " + ".join(f"coalesce({lag}, 0)" for lag in lag_exprs)
    count_sql = " + ".join(f"int({lag} IS NOT NULL)" for lag in lag_exprs)
    return lagged_df.select("*", posexplode("lag_0").alias("pos", "value")).select(
        *spec.keys,
        get(lit(list(columns)), "pos").alias("feature"),
        "value",
        expr(f"array({', '.join(lag_exprs)}) AS lags"),
        expr(f"try_divide({sum_sql}, {count_sql}) AS lag_mean"),
    )
