"""Reports on archived what-if results, grouped by pollutant family.

A single run has at most as many families as its model has features. Across runs the number is unbounded,
because each unrecognised feature name becomes its own family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, when

from panelcast.domain import OUTCOME_LABELS, POLLUTANT_FAMILIES, TARGETS
from panelcast.functions.labels import (
    describe_effect,
    effect_direction,
    effect_size,
    folder_name,
    map_labels,
)
from panelcast.operators.aggregates import mean_effects_by_family
from panelcast.operators.filters import filter_category
from panelcast.operators.ordering import add_row_numbers_presorted
from panelcast.session import resolve_output_dir, materialize
from panelcast.sources.tables import Tables, write_table


def summarize_scenarios(
    scenarios: DataFrame, by: tuple[str, ...] = ("run_id",)
) -> DataFrame:
    """Return the mean change, that change times 100, a bubble size and a description per family and target."""
    family_effects = mean_effects_by_family(
        scenarios, POLLUTANT_FAMILIES, by
    ).withColumns(
        {
            "outcome": map_labels("target", OUTCOME_LABELS),
            "effect": effect_size("avg_delta"),
        }
    )
    change = col("effect.change")
    return family_effects.select(
        *by,
        "family",
        "target",
        "outcome",
        "avg_delta",
        change.alias("change_pct"),
        col("effect.size").alias("bubble_size"),
        effect_direction(change).alias("direction"),
        describe_effect("family", "outcome", change).alias("sentence"),
    )


def _summarize_archived_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_scenarios(Tables(spark, data_dir)["scenario_archive"])


def what_if_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each run's scenario results by pollutant family, with a plain-language description of each effect."""
    return write_table(
        _summarize_archived_scenarios(spark, data_dir),
        f"{resolve_output_dir(spark, 'what_if_report', out_dir)}/what_if_report",
    )


def family_effect_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot both outcomes into columns per run and family, add the menu position, and write partitioned by family."""
    change_cols = [
        F.max(when(col("target") == target, col("change_pct"))).alias(
            target.replace("rate", "change_pct")
        )
        for target in TARGETS
    ]
    pivoted_df = (
        _summarize_archived_scenarios(spark, data_dir)
        .groupBy("run_id", "family")
        .agg(count("*").alias("n_targets"), *change_cols)
    )
    menu_pos = (
        row_number()
        .over(Window.partitionBy("run_id").orderBy("family"))
        .alias("menu_pos")
    )
    views = pivoted_df.select(
        "run_id",
        "family",
        menu_pos,
        *pivoted_df.columns[2:],
        folder_name("family").alias("view"),
    )
    path = f"{resolve_output_dir(spark, 'family_effect_views', out_dir)}/family_views"
    return write_table(views, path, partition_by=["view"], rebalance=True).drop("view")


def read_family_view(spark: SparkSession, out_dir: str, family: str) -> DataFrame:
    """Read one family's rows from the :func:`family_effect_views` output, using partition pruning."""
    views = spark.read.parquet(f"{out_dir}/family_views").filter(
        col("view") == folder_name(lit(family))
    )
    return filter_category(views, "family", family).drop("view")


def family_effect_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pollutant families by absolute mean effect across all runs, and report the variation between runs."""
    effects = _summarize_archived_scenarios(spark, data_dir).filter(
        col("avg_delta").isNotNull() & col("target").isin(*TARGETS)
    )
    agg_exprs = ["count(*) AS n_runs", "count_if(avg_delta > 0) AS n_increase"]
    agg_exprs += ["avg(avg_delta) AS mean_delta", "stddev_samp(avg_delta) AS sd_delta"]
    family_stats = effects.groupBy("target", "family").agg(*map(expr, agg_exprs))
    sort_keys = [F.abs("mean_delta").desc(), "family"]
    ranked_df = add_row_numbers_presorted(
        materialize(family_stats.orderBy(*sort_keys)), sort_keys, by=["target"]
    )
    return ranked_df.selectExpr(
        "target", "family", "int(row_pos) AS effect_rank", *family_stats.columns[2:]
    )
