"""Model-ready features and samples from the state and county panels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.domain import COUNTY_YEAR_SPEC, PANEL_MEASURES, TARGETS
from panelcast.functions.numbers import is_finite
from panelcast.models.forecaster import Models
from panelcast.models.samples import (
    TargetStats,
    fit_target_stats,
    read_target_stats,
    build_training_samples,
    write_target_stats,
)
from panelcast.models.scoring import predict_samples
from panelcast.operators.columns import (
    check_columns,
    select_numeric,
    unpivot_columns,
    union_by_name,
)
from panelcast.operators.filters import drop_missing, filter_category
from panelcast.operators.gaps import fill_gaps
from panelcast.operators.metrics import evaluate_forecast
from panelcast.operators.scaling import (
    apply_scaling,
    drop_constant_columns,
    fit_feature_stats,
    impute_median,
    scaled_feature_array,
    standardize,
    standardize_target,
)
from panelcast.operators.sequences import count_nulls, sliding_windows
from panelcast.operators.splits import split_samples
from panelcast.plans.county_panel import (
    build_unfilled_county_panel,
    load_or_build_county_panel,
)
from panelcast.plans.state_panel import load_or_build_state_panel, get_panel_measures
from panelcast.session import (
    resolve_output_dir,
    materialize,
    create_local_df,
    run_concurrently,
)
from panelcast.sources.csv import write_csv
from panelcast.sources.feature_stats import load_feature_stats, save_feature_stats
from panelcast.sources.tables import Tables, write_table
from panelcast.spec import HORIZON, PanelSpec


def build_county_samples(
    panel: DataFrame, targets: Sequence[str] = TARGETS, dealt: bool = False
) -> tuple[dict[str, TargetStats], DataFrame]:
    """Return per-target statistics for all measures of a stored panel, and samples with a deterministic ``split``."""
    stats = fit_target_stats(panel, get_panel_measures(panel), targets)
    return stats, split_samples(
        build_training_samples(panel, COUNTY_YEAR_SPEC, stats, dealt),
        ["county_fips", "anchor"],
    )


def load_or_build_county_samples(
    spark: SparkSession,
    data_dir: str,
    samples_dir: str | None = None,
    dealt: bool = False,
) -> tuple[DataFrame, dict[str, TargetStats], DataFrame]:
    """Return the county panel with its statistics and samples from :func:`build_county_samples`.

    If ``samples_dir`` points to the output of :func:`county_training_samples`, all three are loaded from it and no
    source table is read. ``dealt`` applies only to samples built here; see :func:`build_training_samples`.
    """
    if samples_dir is None:
        panel = load_or_build_county_panel(Tables(spark, data_dir), read_often=True)
        return panel, *build_county_samples(panel, dealt=dealt)
    if not (stats := read_target_stats(spark, f"{samples_dir}/scaling")):
        raise FileNotFoundError(f"No finished samples in {samples_dir}")
    samples = spark.read.parquet(f"{samples_dir}/samples").withColumnRenamed(
        "anchor_year", "anchor"
    )
    return spark.read.parquet(f"{samples_dir}/sampled_panel"), stats, samples


def build_yearly_predictions(
    samples: DataFrame, entity_col: str, models: Models
) -> DataFrame:
    """Return one row per sample and forecast step, with its split and standardized actual and predicted values."""
    columns = [
        "target",
        entity_col,
        "anchor AS anchor_year",
        "step",
        "split",
        "actual",
        "predicted",
    ]
    return predict_samples(
        samples.drop("end", "last_value", "bucket"), models
    ).selectExpr(*columns)


def write_predictions_and_metrics(
    predictions: DataFrame, targets: Sequence[str], out: str
) -> DataFrame:
    """Write each target's predictions and metrics without overwriting other targets, and return the predictions."""

    def write_target(target: str) -> DataFrame:
        target_predictions = filter_category(predictions, "target", target).drop(
            "target"
        )
        stored = write_table(
            target_predictions, f"{out}/predictions/target={target}"
        ).select(lit(target).alias("target"), "*")
        metrics = evaluate_forecast(stored, ["target", "split"]).drop(
            "n_pairs", "n_steps"
        )
        write_csv(
            metrics.coalesce(1).sortWithinPartitions("split"), f"{out}/metrics/{target}"
        )
        return stored

    return union_by_name(
        run_concurrently(
            predictions.sparkSession,
            *[partial(write_target, target) for target in targets],
        )
    )


def save_target_stats(
    spark: SparkSession, stats: Mapping[str, TargetStats], path: str
) -> DataFrame:
    """Write and return the statistics by target and feature, overwriting only the given targets' partitions.

    The ordinal, mean and scale are null for dropped features.
    """
    rows = []
    for target, target_stats in stats.items():
        ordinals = {
            s.feature: ordinal for ordinal, s in enumerate(target_stats.inputs, start=1)
        }
        for s in target_stats.features:
            scaling = (s.mean, s.scale) if s.kept else (None, None)
            rows.append(
                (
                    target,
                    s.feature,
                    s.kept,
                    ordinals.get(s.feature),
                    s.n_missing,
                    s.median,
                    *scaling,
                )
            )
    schema = """target string, feature string, kept boolean, ordinal int, n_missing bigint,
                median double, mean double, scale double"""
    stats_df = create_local_df(spark, rows, schema)
    stats_df.coalesce(1).write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy="target"
    )
    return stats_df


def training_feature_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the state models' feature order, medians, means and scales for each target."""
    panel = load_or_build_state_panel(Tables(spark, data_dir), read_often=True)
    path = (
        f"{resolve_output_dir(spark, 'training_feature_stats', out_dir)}/feature_stats"
    )
    return save_target_stats(
        spark, fit_target_stats(panel, get_panel_measures(panel), TARGETS), path
    )


def state_model_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = "cardio_rate",
) -> DataFrame:
    """Write the preprocessed state panel for inspection or for training with other tools.

    Rows missing the target are dropped, nulls are imputed with the median, constant measures are dropped and the
    rest are standardized. ``y_scaled`` is the standardized target, whose statistics are saved separately.
    """
    out = resolve_output_dir(spark, "state_model_table", out_dir)
    panel = materialize(
        drop_missing(load_or_build_state_panel(Tables(spark, data_dir)), [target])
    )
    imputed, medians = impute_median(panel, PANEL_MEASURES)
    labeled, target_stats = standardize_target(imputed, target, "y_scaled")
    non_constant = drop_constant_columns(labeled, PANEL_MEASURES)
    scaled, stats = standardize(
        non_constant, select_numeric(non_constant, exclude=["year", "y_scaled"]).columns
    )
    save_feature_stats(
        spark,
        [replace(s, median=medians[s.feature]) for s in stats],
        f"{out}/feature_stats",
    )
    save_feature_stats(spark, [target_stats], f"{out}/target_stats")
    return write_table(scaled, f"{out}/model_table")


def county_training_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write standardized county samples for both targets, along with their scaling statistics.

    Pass the output directory to the county training jobs as ``samples_dir``.
    """
    out = resolve_output_dir(spark, "county_training_samples", out_dir)
    # The statistics act as the completion marker, so clear them first and write them last.
    write_target_stats(spark, {}, f"{out}/scaling")
    stats, samples = build_county_samples(
        write_table(
            load_or_build_county_panel(Tables(spark, data_dir)), f"{out}/sampled_panel"
        )
    )
    save_target_stats(spark, stats, f"{out}/feature_stats")
    stored = write_table(
        samples.withColumnRenamed("anchor", "anchor_year"), f"{out}/samples"
    )
    write_target_stats(spark, stats, f"{out}/scaling")
    return stored.select("target", "county_fips", "anchor_year", "x", "y")


def sample_split_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split county samples about 70/15/15 into train, validation and test, keeping assignments stable as data grows.

    The set of samples depends only on which rows have a target value, so no features are computed.
    """
    panel = load_or_build_county_panel(Tables(spark, data_dir))
    labels = unpivot_columns(
        panel, COUNTY_YEAR_SPEC.keys, {target: target for target in TARGETS}, "target"
    )
    windows = sliding_windows(
        labels.filter(is_finite("value")),
        PanelSpec(("target", "county_fips"), "year"),
        ["value"],
    )
    samples = split_samples(windows, ["county_fips", "anchor"])
    return samples.selectExpr(
        "target", "county_fips", "anchor AS anchor_year", "bucket", "split"
    )


def apply_saved_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the county panel with the saved model's statistics, in its feature order."""
    tables = Tables(spark, data_dir)
    stats = load_feature_stats(spark, tables.path("model_features"))
    panel = load_or_build_county_panel(tables)
    check_columns(panel.columns, [s.feature for s in stats], "The county panel")
    return panel.select(
        *COUNTY_YEAR_SPEC.keys, scaled_feature_array(stats).alias("x")
    ).withColumn("n_missing", count_nulls("x"))


def time_split_scaling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_years: int = HORIZON,
) -> DataFrame:
    """Prepare county features without leakage: forward-fill only, and exclude the last ``holdout_years`` from the fit."""
    observed = build_unfilled_county_panel(Tables(spark, data_dir))
    filled = materialize(
        fill_gaps(observed, COUNTY_YEAR_SPEC, PANEL_MEASURES, backward=False)
    )
    cutoff_year = (filled.agg(F.max("year")).first()[0] or 0) - holdout_years
    with_split = filled.selectExpr(
        *COUNTY_YEAR_SPEC.keys,
        f"if(year <= {cutoff_year}, 'fit', 'holdout') AS split",
        *PANEL_MEASURES,
    )
    stats = fit_feature_stats(
        filter_category(with_split, "split", "fit"), PANEL_MEASURES
    )
    save_feature_stats(
        spark,
        stats,
        f"{resolve_output_dir(spark, 'time_split_scaling', out_dir)}/feature_stats",
    )
    return apply_scaling(with_split, stats, eps=0.0, impute=True)
