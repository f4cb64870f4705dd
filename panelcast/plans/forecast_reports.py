"""Reports on archived forecast runs: heatmap grids, map tables and accuracy metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from panelcast.domain import FORECAST_COLUMNS, OUTCOME_LABELS
from panelcast.functions.codes import pad_code
from panelcast.functions.expressions import quoted
from panelcast.functions.numbers import is_finite, nullify_nonfinite
from panelcast.operators.aggregates import pivot_mean, value_range
from panelcast.operators.columns import select_outcome, unpivot_columns, union_by_name
from panelcast.operators.filters import drop_missing
from panelcast.operators.joins import join_group_columns
from panelcast.operators.metrics import evaluate_forecast
from panelcast.operators.ordering import add_row_numbers_presorted
from panelcast.plans.state_panel import aggregate_cardio_rates, aggregate_resp_rates
from panelcast.session import resolve_output_dir, materialize, run_concurrently
from panelcast.sources.csv import write_csv
from panelcast.sources.tables import Tables, write_table


def select_valid_forecasts(archive: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per valid archived forecast, with padded ``state_fips``, ``year``, ``target`` and ``value``."""
    normalized = drop_missing(archive, ["state_fips", "year"]).withColumn(
        "state_fips", pad_code("state_fips")
    )
    return unpivot_columns(
        normalized, ["state_fips", "year", *extra_cols], FORECAST_COLUMNS, "target"
    ).filter(is_finite("value"))


def write_forecast_grid(forecasts: DataFrame, target: str, out: str) -> DataFrame:
    """Write one target's state-by-year grid of mean forecasts as CSV, and return it."""
    grid = materialize(pivot_mean(forecasts, "state", "year", FORECAST_COLUMNS[target]))
    write_csv(grid, f"{out}/grid_{target}")
    return grid


def write_forecast_grids(archive: DataFrame, out: str) -> DataFrame:
    """Write both targets' grids, and return their cells in long format with row and column positions."""

    def write_and_unpivot_grid(target: str) -> DataFrame:
        grid = write_forecast_grid(archive, target, out)
        year_structs = ", ".join(
            f"struct(bigint('{year}') AS year, {quoted(year)} AS value)"
            for year in grid.columns[1:]
        )
        unpivot_expr = f"posexplode(cast(array({year_structs}) AS array<struct<year: bigint, value: double>>))"
        return (
            add_row_numbers_presorted(grid, ["state"])
            .select(lit(target).alias("target"), "state", "row_pos", expr(unpivot_expr))
            .selectExpr(
                "target",
                "state",
                "col.year",
                "int(row_pos) AS row_pos",
                "pos + 1 AS col_pos",
                "col.value",
            )
        )

    return union_by_name(
        run_concurrently(
            archive.sparkSession,
            *[partial(write_and_unpivot_grid, target) for target in FORECAST_COLUMNS],
        )
    )


def forecast_grids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the archived forecasts into a state-by-year grid per target, and return each grid's cells."""
    archive = Tables(spark, data_dir)["forecast_archive"]
    return write_forecast_grids(
        archive, resolve_output_dir(spark, "forecast_grids", out_dir)
    )


def write_map_table(
    forecasts: DataFrame, path: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write one value per state, year and outcome, with the outcome's color scale range in each ``by`` group."""
    outcome_cols = {
        OUTCOME_LABELS[target]: name for target, name in FORECAST_COLUMNS.items()
    }
    keys = [*by, "outcome"]
    values = select_outcome(
        drop_missing(forecasts, ["state", "year"]),
        None,
        outcome_cols,
        keep=[*by, "state", "year"],
    )
    values = values.select(
        *keys, "state", "year", nullify_nonfinite("value").alias("value")
    )
    ranges = materialize(value_range(values, "value", by=keys))
    return write_table(
        join_group_columns(values, ranges, keys, size="n_rows"),
        path,
        partition_by=["outcome"],
    )


def forecast_map_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's forecasts by outcome for the animated map, with one color scale range per run and outcome."""
    path = f"{resolve_output_dir(spark, 'forecast_map_table', out_dir)}/map"
    return write_map_table(
        Tables(spark, data_dir)["forecast_archive"], path, by=["run_id"]
    )


def archive_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every archived run against the mortality observed later, using MAE, RMSE and step-averaged R2."""
    tables = Tables(spark, data_dir)
    observed = union_by_name(
        [
            aggregate_resp_rates(tables).selectExpr(
                "code AS state_fips",
                "year",
                "'resp_rate' AS target",
                "resp_rate AS actual",
            ),
            aggregate_cardio_rates(tables).selectExpr(
                "state_fips", "year", "'cardio_rate' AS target", "cardio_rate AS actual"
            ),
        ]
    )
    forecasts = select_valid_forecasts(
        drop_missing(tables["forecast_archive"], ["base_year"]), "run_id", "base_year"
    )
    # Many runs share a few join keys, so filter the actuals to those keys before joining them to the forecasts.
    keys = ["state_fips", "year", "target"]
    actuals = materialize(forecasts.groupBy(*keys).count().join(observed, keys))
    pairs = join_group_columns(forecasts, actuals, keys, size="count").selectExpr(
        "run_id", "target", "year - base_year AS step", "actual", "value AS predicted"
    )
    return evaluate_forecast(pairs, ["run_id", "target"]).drop("n_samples")
