"""Forecast accuracy metrics, computed from ``step``, ``actual`` and ``predicted`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from panelcast.operators.splits import SPLITS

# Constant actuals have no variance to explain, so R2 is 1 for a perfect prediction and 0 otherwise.
_R2_SQL = """CASE WHEN count(*) < 2 THEN null
              WHEN min(actual) = max(actual) THEN double(max(abs(error)) = 0)
              ELSE 1 - try_divide(avg(error * error), var_pop(actual)) END AS r2"""


def compute_step_metrics(
    predictions: DataFrame, by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute ``n_samples, mae, rmse, bias, r2`` per group and step, ignoring rows with a null actual or prediction."""
    errors = predictions.withColumn("error", expr("predicted - actual")).filter(
        "error IS NOT NULL"
    )
    metric_exprs = [
        "count(*) AS n_samples",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
    ]
    return errors.groupBy(*by, "step").agg(
        *map(expr, [*metric_exprs, "avg(error) AS bias", _R2_SQL]), *extra_aggregates
    )


def evaluate_forecast(
    predictions: DataFrame, by: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute ``n_samples, n_pairs, n_steps, mae, rmse, r2`` per group.

    ``mae`` and ``rmse`` are pooled over all ``n_pairs`` rows. ``r2`` is averaged over the ``n_steps`` steps
    where it is defined, because a pooled value would be inflated by the variance between steps.
    """
    metric_exprs = [
        "max(n_samples) AS n_samples",
        "sum(n_samples) AS n_pairs",
        "count(r2) AS n_steps",
        "sum(mae * n_samples) / sum(n_samples) AS mae",
        "sqrt(sum(rmse * rmse * n_samples) / sum(n_samples)) AS rmse",
        "avg(r2) AS r2",
    ]
    return (
        compute_step_metrics(predictions, by).groupBy(*by).agg(*map(expr, metric_exprs))
    )


def format_metrics_report(metrics: DataFrame) -> DataFrame:
    """Format one model's :func:`evaluate_forecast` result for display, with one row per split in ``SPLITS`` order."""
    ordered = metrics.orderBy(array_position(lit(list(SPLITS)), col("split")))
    return ordered.selectExpr(
        "initcap(split) AS Split", "mae AS MAE", "rmse AS RMSE", "r2 AS R2"
    )
