"""Linear county forecasters: training, tuning, rolling-origin backtesting, and scoring with saved models.

When ``samples_dir`` (the output directory of ``county_training_samples``) is given, a job reads no input tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, expr, lit, size, try_divide

from panelcast.domain import (
    COUNTY_YEAR_SPEC,
    GAS_MEASURES,
    PANEL_MEASURES,
    READING_MEASURES,
    TARGETS,
)
from panelcast.functions.labels import map_labels
from panelcast.models.absolute import fit_absolute_error
from panelcast.models.forecaster import Models, load_models, save_models
from panelcast.models.passes import add_arrays
from panelcast.models.ridge import cross_products, fit_forecaster, solve_ridge
from panelcast.models.samples import shuffle_samples
from panelcast.models.scenarios import scenario_effects
from panelcast.models.scoring import (
    forecast_panel,
    build_latest_windows,
    predict_candidates,
    predict_windows,
)
from panelcast.operators.metrics import evaluate_forecast, compute_step_metrics
from panelcast.operators.splits import SPLITS
from panelcast.plans.county_panel import write_county_panel
from panelcast.plans.features import (
    build_county_samples,
    load_or_build_county_samples,
    save_target_stats,
    write_predictions_and_metrics,
    build_yearly_predictions,
)
from panelcast.session import (
    collect_bounded,
    resolve_output_dir,
    materialize,
    create_local_df,
)
from panelcast.sources.csv import write_csv
from panelcast.sources.tables import Tables, write_table

log = logging.getLogger(__name__)

MAX_ORIGINS = 1_000


def _fit_save_and_reload(
    spark: SparkSession, data_dir: str, samples_dir: str | None, models_dir: str
) -> tuple[DataFrame, Models]:
    panel, stats, samples = load_or_build_county_samples(spark, data_dir, samples_dir)
    save_models(
        spark,
        fit_forecaster(materialize(samples.filter("split = 'train'")), stats),
        models_dir,
    )
    return panel, load_models(spark, models_dir, TARGETS)


def county_ridge_forecaster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    samples_dir: str | None = None,
) -> DataFrame:
    """Fit and save a ridge forecaster per target, write its predictions, and return metrics per split and step."""
    output_dir = resolve_output_dir(spark, "county_ridge_forecaster", out_dir)
    _, stats, samples = load_or_build_county_samples(spark, data_dir, samples_dir)
    samples = materialize(samples)
    models = fit_forecaster(samples, stats)
    save_models(spark, models, f"{output_dir}/models")
    predictions = build_yearly_predictions(samples, "county_fips", models)
    return compute_step_metrics(
        write_table(predictions, f"{output_dir}/predictions"), ["target", "split"]
    ).drop("bias")


def saved_model_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    samples_dir: str | None = None,
) -> DataFrame:
    """Fit and save the ridge forecasters, then forecast every county with the models reloaded from disk."""
    models_dir = f"{resolve_output_dir(spark, 'saved_model_forecast', out_dir)}/models"
    panel, models = _fit_save_and_reload(spark, data_dir, samples_dir, models_dir)
    return forecast_panel(panel, COUNTY_YEAR_SPEC, models).drop(
        "state_fips", "n_imputed"
    )


def further_measures_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    targets: Sequence[str] = TARGETS,
    readings_dir: str | None = None,
) -> DataFrame:
    """Forecast every county with ridge models that also use numeric reading columns outside the declared schema.

    The readings files, read from ``readings_dir`` if given, may have different schemas. The panel is written with
    every discovered measure, and each of ``targets`` overwrites only its own model, statistics and metrics.
    """
    output_dir = resolve_output_dir(spark, "further_measures_forecast", out_dir)
    path_overrides = {"pollution_readings": readings_dir} if readings_dir else {}
    tables = Tables(spark, data_dir, further_measures=True, elsewhere=path_overrides)
    used_cols = {*tables.reading_measures(), "date", "state", "county"}
    log.info(
        "Reading columns that are not used: %s",
        ", ".join(sorted({*tables["pollution_readings"].columns} - used_cols)),
    )
    panel = write_county_panel(tables, output_dir)
    stats, samples = build_county_samples(panel, targets)
    samples = materialize(samples)
    save_models(spark, fit_forecaster(samples, stats), f"{output_dir}/models")
    save_target_stats(spark, stats, f"{output_dir}/feature_stats")

    models = load_models(spark, f"{output_dir}/models", tuple(targets))
    write_predictions_and_metrics(
        build_yearly_predictions(samples, "county_fips", models), targets, output_dir
    )
    features = {
        target: sorted(s.feature for s in model.inputs) if model else None
        for target, model in models.items()
    }
    features_col = map_labels(
        "target",
        {
            target: lit(names).cast("array<string>")
            for target, names in features.items()
        },
    )
    forecasts = predict_windows(
        build_latest_windows(panel, COUNTY_YEAR_SPEC, models), models
    ).filter(features_col.isNotNull())
    return forecasts.select(
        *map(
            expr,
            [
                "target",
                "county_fips",
                "anchor + step AS year",
                "step",
                "predicted AS forecast",
            ],
        ),
        size(features_col).alias("n_features"),
        array_except(features_col, lit(list(PANEL_MEASURES))).alias("further_features"),
    )


def pollutant_ablation(
    spark: SparkSession, data_dir: str, samples_dir: str | None = None
) -> DataFrame:
    """Run an ablation study on the pollution features: refit without each gas, and without all air-quality measures.

    All refits are solved from one pass of cross products. ``mae_ratio`` above 1 means that the excluded features help.
    """
    panel, stats, samples = load_or_build_county_samples(spark, data_dir, samples_dir)
    ablations = {gas: {gas, *measures} for gas, measures in GAS_MEASURES.items()}
    ablations |= {"none": set(), "all": {*panel.columns} - {*TARGETS}}
    samples = materialize(samples.select("target", "split", "x", "y"))
    candidates = {
        (target, ablation): solve_ridge(
            products, stats[target], without=excluded_features
        )
        for (target,), products in cross_products(
            samples.filter("split = 'train'"), ["target"]
        ).items()
        for ablation, excluded_features in ablations.items()
    }
    keys = ["target", "left_out", "split"]
    metrics_df = evaluate_forecast(
        predict_candidates(samples, candidates, "target string, left_out string"), keys
    )
    baseline_mae = F.max(expr("if(left_out = 'none', mae, null)")).over(
        Window.partitionBy("target", "split")
    )
    return metrics_df.select(
        *keys,
        "n_samples",
        "mae",
        "rmse",
        try_divide("mae", baseline_mae).alias("mae_ratio"),
    )


def trained_model_what_if(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    samples_dir: str | None = None,
) -> DataFrame:
    """Fit the ridge forecasters and compute the forecast change, per 100,000, for a 10% increase in each measure."""
    models_dir = f"{resolve_output_dir(spark, 'trained_model_what_if', out_dir)}/models"
    panel, models = _fit_save_and_reload(spark, data_dir, samples_dir, models_dir)
    effects = scenario_effects(
        build_latest_windows(panel, COUNTY_YEAR_SPEC, models), models, READING_MEASURES
    )
    return effects.selectExpr(
        "pollutant",
        "target",
        "n_entities AS n_counties",
        "avg_delta",
        "max_delta",
        "min_delta",
    )


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exponents: Sequence[int] = (-4, -3, -2, -1, 0),
    samples_dir: str | None = None,
) -> DataFrame:
    """Grid-search penalties of ``10 ** exponent``, and save the model with the lowest validation MAE per target.

    All candidates share one pass for fitting and one for scoring. Ties go to the larger penalty.
    """
    output_dir = resolve_output_dir(spark, "ridge_penalty_search", out_dir)
    _, stats, samples = load_or_build_county_samples(spark, data_dir, samples_dir)
    samples = materialize(samples.select("target", "split", "x", "y"))
    products = cross_products(samples.filter("split = 'train'"), ["target"])
    candidates = {
        (t, e): solve_ridge(products[t,], stats[t], 10.0**e)
        for (t,) in products
        for e in exponents
    }
    predictions = predict_candidates(
        samples, candidates, "target string, penalty_exp int"
    )
    metrics_df = evaluate_forecast(predictions, ["target", "penalty_exp", "split"])
    mae = {
        row[:3]: row.mae
        for row in collect_bounded(
            metrics_df, len(candidates) * len(SPLITS), "candidate errors"
        )
    }

    rows = []
    test_errors = []
    best_models = dict.fromkeys(stats)
    for (target,) in products:
        best_exponent = -min(
            (mae.get((target, exponent, "validation"), np.inf), -exponent)
            for exponent in exponents
        )[1]
        best_models[target] = candidates[target, best_exponent]
        test_errors.append(
            (target, best_exponent, mae.get((target, best_exponent, "test")))
        )
        for exponent in exponents:
            errors = [
                mae.get((target, exponent, split)) for split in ("train", "validation")
            ]
            weight_norm = np.linalg.norm(
                candidates[target, exponent].params["weights"][:-1]
            )
            rows.append(
                (target, exponent, *errors, weight_norm, exponent == best_exponent)
            )
    save_models(spark, best_models, f"{output_dir}/models")
    test_errors_df = create_local_df(
        spark, test_errors, "target string, penalty_exp int, test_mae double"
    )
    write_csv(test_errors_df.coalesce(1), f"{output_dir}/test_errors")
    schema = """target string, penalty_exp int, train_mae double, validation_mae double,
                weight_norm double, is_best boolean"""
    return create_local_df(spark, rows, schema)


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, samples_dir: str | None = None
) -> DataFrame:
    """Refit the ridge forecaster at each origin year on the samples ending by then, and evaluate it at that origin.

    Cross products are additive, so one pass that groups them by the samples' end year serves all refits.
    """
    _, stats, samples = load_or_build_county_samples(spark, data_dir, samples_dir)
    samples = materialize(samples)
    origins = collect_bounded(
        samples.select("target", "anchor").distinct(), MAX_ORIGINS, "origin years"
    )
    products_by_end_year = sorted(cross_products(samples, ["target", "end"]).items())
    candidates = {}
    for target, origin in origins:
        train_products = [
            products
            for (name, end), products in products_by_end_year
            if name == target and end <= origin
        ]
        if train_products:
            products = reduce(add_arrays, train_products)
            candidates[target, origin, int(products["n"])] = solve_ridge(
                products, stats[target]
            )
    key_schema = "target string, anchor bigint, n_train bigint"
    metric_exprs = [
        "count_if(step = 1) AS n_test",
        "avg(abs(predicted - actual)) AS mae",
        "sqrt(avg(pow(predicted - actual, 2))) AS rmse",
        "avg(abs(last_value - actual)) AS naive_mae",
    ]
    predictions = predict_candidates(
        samples.select("target", "anchor", "last_value", "x", "y"),
        candidates,
        key_schema,
    )
    return predictions.groupBy(
        "target", col("anchor").alias("origin_year"), "n_train"
    ).agg(*map(expr, metric_exprs))


def absolute_error_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    samples_dir: str | None = None,
) -> DataFrame:
    """Fit and save the linear forecaster with absolute-error (L1) loss, and return its weights per step."""
    _, stats, samples = load_or_build_county_samples(spark, data_dir, samples_dir)
    train = shuffle_samples(
        samples.filter("split = 'train'"), ["county_fips", "anchor"], stats
    )
    fits = fit_absolute_error(train, stats)
    models = {
        target: fits[target].model if target in fits else None for target in stats
    }
    save_models(
        spark,
        models,
        f"{resolve_output_dir(spark, 'absolute_error_fit', out_dir)}/models",
    )
    rows = [
        (
            target,
            step + 1,
            fit.n_train,
            len(weights),
            intercept,
            weights,
            float(fit.objective[step]),
        )
        for target, fit in fits.items()
        for step, (*weights, intercept) in enumerate(
            fit.model.params["weights"].T.tolist()
        )
    ]
    schema = """target string, step int, n_train bigint, n_inputs int,
                intercept double, weights array<double>, objective double"""
    return create_local_df(spark, rows, schema)
