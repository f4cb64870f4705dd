"""Test the training jobs against NumPy reference fits and check their accuracy on held-out samples."""

import hashlib
import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from panelcast.domain import PANEL_MEASURES, READING_MEASURES, TARGETS
from panelcast.models.forecaster import load_forecaster
from panelcast.plans import linear_models
from panelcast.plans.sql import expand_subqueries, load_sql
from tests.helpers import assert_rows, run_duckdb

FORECAST_STEPS = range(1, 6)


@pytest.fixture(scope="module")
def panel(medium_dir):
    return run_duckdb(
        medium_dir, load_sql("county_year_panel") + " ORDER BY county_fips, year"
    ).df()


@pytest.fixture(scope="module")
def samples(medium_dir):
    """Map each target to its sample keys, feature matrix (with an intercept column) and labels."""
    from_clause = "FROM {{county_training_samples}} JOIN {{sample_split_stable}} USING (target, county_fips, anchor_year)"
    pdf = run_duckdb(
        medium_dir,
        expand_subqueries(f"SELECT * REPLACE (flatten(x) || [1.0] AS x) {from_clause}"),
    ).df()
    return {
        target: (keys, np.stack(keys.x), np.stack(keys.y))
        for target, keys in pdf.groupby("target")
    }


@pytest.fixture(scope="module")
def samples_dir(run_job, medium_dir):
    return str(run_job("county_training_samples", medium_dir)[1])


def fit_ridge(x, y, penalty=1e-4):
    """Fit ridge regression by least squares, augmenting the samples with one row per penalised weight."""
    penalty_rows = math.sqrt(penalty * len(x)) * np.eye(x.shape[1])[:-1]
    return np.linalg.lstsq(
        np.vstack([x, penalty_rows]),
        np.vstack([y, np.zeros((len(penalty_rows), y.shape[1]))]),
    )[0]


def select_train_split(keys, x, y):
    return x[keys.split == "train"], y[keys.split == "train"]


def compute_expected_forecasts(panel, samples, target, perturbed_measure=None):
    labelled = panel[panel[target].notna()][list(PANEL_MEASURES)]
    labelled = labelled.loc[:, labelled.nunique() > 1]
    imputed = labelled.fillna(labelled.median())
    recent = (
        panel.groupby("county_fips")
        .filter(lambda group: len(group) >= 8)
        .groupby("county_fips")
        .tail(8)
    )
    inputs = recent[labelled.columns].fillna(labelled.median()) * np.where(
        labelled.columns == perturbed_measure, 1.1, 1.0
    )
    x = (
        ((inputs - imputed.mean()) / (imputed.std(ddof=0) + 1e-9))
        .to_numpy()
        .reshape(len(recent) // 8, -1)
    )
    weights = fit_ridge(*select_train_split(*samples[target]))
    return (
        recent[7::8],
        (x @ weights[:-1] + weights[-1]) * imputed[target].std(ddof=0)
        + imputed[target].mean(),
    )


def compute_relative_test_mae(predictions, baseline=0.0):
    is_test = predictions.split == "test"
    return (predictions.predicted - predictions.actual)[is_test].abs().mean() / (
        (predictions.actual - baseline)[is_test].abs().mean()
    )


def test_ridge_metrics_match_numpy_reference(run_job, medium_dir, samples):
    expected = []
    for target, (keys, x, y) in samples.items():
        errors = x @ fit_ridge(*select_train_split(keys, x, y)) - y
        for split in set(keys.split):
            for step, e, y_true in zip(
                FORECAST_STEPS, errors[keys.split == split].T, y[keys.split == split].T
            ):
                mse = np.mean(e**2)
                expected.append(
                    (
                        target,
                        split,
                        step,
                        len(e),
                        np.abs(e).mean(),
                        mse**0.5,
                        1 - mse / y_true.var(),
                    )
                )
    assert_rows(run_job("county_ridge_forecaster", medium_dir)[0], expected, 1e-7)


def test_trained_model_sensitivity(run_job, medium_dir, panel, samples):
    expected = []
    for target in TARGETS:
        _, baseline = compute_expected_forecasts(panel, samples, target)
        for measure in READING_MEASURES:
            step_deltas = (
                compute_expected_forecasts(panel, samples, target, measure)[1]
                - baseline
            ).mean(axis=0)
            expected.append(
                (
                    measure,
                    target,
                    len(baseline),
                    step_deltas.mean(),
                    step_deltas.max(),
                    step_deltas.min(),
                )
            )
    assert_rows(run_job("trained_model_what_if", medium_dir)[0], expected, 1e-7)


def test_ridge_penalty_search(spark, run_job, medium_dir, samples):
    result_df, out_dir = run_job("ridge_penalty_search", medium_dir)
    expected = []
    for target, (keys, x, y) in samples.items():
        fits = {
            exponent: fit_ridge(*select_train_split(keys, x, y), 10.0**exponent)
            for exponent in range(-4, 1)
        }
        mae = {
            e: [
                np.abs(x @ w - y)[keys.split == s].mean()
                for s in ("train", "validation")
            ]
            for e, w in fits.items()
        }
        best_exponent = min(fits, key=lambda exponent: mae[exponent][1])
        expected += [
            (target, e, *mae[e], np.linalg.norm(fits[e][:-1]), e == best_exponent)
            for e in fits
        ]
        saved_model = load_forecaster(spark, f"{out_dir}/models/{target}")
        np.testing.assert_allclose(
            saved_model.params["weights"], fits[best_exponent], atol=1e-7
        )
    assert_rows(result_df, expected, 1e-7)


def test_rolling_origin_backtest(run_job, medium_dir, panel, samples):
    expected = []
    for target, (keys, x, y) in samples.items():
        rates = panel[panel[target].notna()].set_index(
            ["county_fips", "year"], drop=False
        )
        anchors = list(zip(keys.county_fips, keys.anchor_year))
        label_end_years = rates.year.groupby(level=0).shift(-5)[anchors].to_numpy()
        naive_pred = (
            (rates[target] - rates[target].mean()) / rates[target].std(ddof=0)
        )[anchors].to_numpy()
        for origin in set(keys.anchor_year):
            is_train = label_end_years <= origin
            is_test = (keys.anchor_year == origin).to_numpy()
            if is_train.any():
                errors = (x @ fit_ridge(x[is_train], y[is_train]) - y)[is_test]
                metrics = (
                    np.abs(errors).mean(),
                    np.mean(errors**2) ** 0.5,
                    np.abs(y - naive_pred[:, None])[is_test].mean(),
                )
                expected.append(
                    (target, origin, int(is_train.sum()), int(is_test.sum()), *metrics)
                )
    assert_rows(run_job("rolling_origin_backtest", medium_dir)[0], expected, 1e-7)


def compute_admm_lad_objective(x, y, penalty=1e-4, rho=10.0):
    """Return the penalised least absolute deviations objective per step, using ADMM as an independent solver."""
    solver = np.linalg.solve(
        x.T @ x + np.diag([2 * penalty * len(x) / rho] * (x.shape[1] - 1) + [0.0]), x.T
    )
    residuals = dual = np.zeros_like(y)
    for _ in range(3000):
        weights = solver @ (y + residuals - dual)
        shifted_residuals = x @ weights - y + dual
        dual = np.clip(shifted_residuals, -1 / rho, 1 / rho)
        residuals = shifted_residuals - dual
    return np.abs(x @ weights - y).mean(axis=0) + penalty * (weights[:-1] ** 2).sum(
        axis=0
    )


def test_absolute_error_fit_is_near_optimal(run_job, medium_dir, samples):
    rows = run_job("absolute_error_fit", medium_dir)[0].collect()
    admm_objectives = {
        target: compute_admm_lad_objective(*select_train_split(*samples[target]))
        for target in TARGETS
    }
    assert sorted(row[:2] for row in rows) == [
        (target, step) for target in sorted(TARGETS) for step in FORECAST_STEPS
    ]
    for row in rows:
        x, y = select_train_split(*samples[row.target])
        errors = x @ [*row.weights, row.intercept] - y[:, row.step - 1]
        assert (row.n_train, row.n_inputs + 1) == x.shape
        assert row.objective == pytest.approx(
            np.abs(errors).mean() + 1e-4 * np.square(row.weights).sum()
        )
        assert row.objective <= 1.005 * admm_objectives[row.target][row.step - 1]


def test_stored_samples_reproduce_model_without_raw_tables(
    spark, run_job, medium_dir, samples_dir, tmp_path
):
    result_df = linear_models.county_ridge_forecaster(
        spark, f"{tmp_path}/no_tables", str(tmp_path), samples_dir
    )
    expected_df, out_dir = run_job("county_ridge_forecaster", medium_dir)
    assert_rows(result_df, expected_df, 1e-7)
    actual_model, expected_model = (
        load_forecaster(spark, f"{path}/models/resp_rate")
        for path in (tmp_path, out_dir)
    )
    np.testing.assert_allclose(
        actual_model.params["weights"], expected_model.params["weights"], atol=1e-7
    )
    with pytest.raises(FileNotFoundError, match="No finished samples"):
        linear_models.rolling_origin_backtest(
            spark, medium_dir, samples_dir=str(tmp_path)
        )


def test_ablation_matches_refit_on_remaining_features(
    spark, medium_dir, samples_dir, samples
):
    prefixes = np.tile([name.partition("_")[0] for name in PANEL_MEASURES], 8)
    feature_masks = {
        excluded: prefixes != excluded
        for excluded in ("none", "o3", "co", "so2", "no2")
    }
    feature_masks["all"] = np.isin(prefixes, ["resp", "cardio"])
    expected = []
    for target, (keys, x, y) in samples.items():
        inputs = {name: x[:, [*mask, True]] for name, mask in feature_masks.items()}
        errors = {
            name: x_sub @ fit_ridge(*select_train_split(keys, x_sub, y)) - y
            for name, x_sub in inputs.items()
        }
        for name, split in product(errors, set(keys.split)):
            ablated_errors, full_errors = (
                np.abs(errors[variant][keys.split == split])
                for variant in (name, "none")
            )
            metrics = (
                ablated_errors.mean(),
                np.mean(ablated_errors**2) ** 0.5,
                ablated_errors.mean() / full_errors.mean(),
            )
            expected.append((target, name, split, len(ablated_errors), *metrics))
    assert_rows(
        linear_models.pollutant_ablation(spark, medium_dir, samples_dir), expected, 1e-7
    )


def test_undeclared_measures_become_features_and_other_targets_are_not_overwritten(
    spark, run_job, medium_dir, tmp_path
):
    baseline_df, out_dir = run_job("further_measures_forecast", medium_dir)
    pivoted_df = (
        baseline_df.groupBy("county_fips", "year", "step")
        .pivot("target", TARGETS)
        .max("forecast")
    )
    assert_rows(pivoted_df, run_job("saved_model_forecast", medium_dir)[0], 1e-7)
    resp_mtimes = {
        path: path.stat().st_mtime_ns
        for path in out_dir.rglob("*")
        if "resp_rate" in str(path)
    }

    readings_df = spark.read.parquet(f"{medium_dir}/pollution_readings.parquet")
    extended_df = readings_df.selectExpr(
        "*", "co_mean * no2_mean AS `PM2.5 Mean`", "1 AS samplers", "'auto' AS method"
    )
    for batch_df in (
        readings_df.filter("row_no % 3 = 0"),
        extended_df.filter("row_no % 3 > 0"),
    ):
        batch_df.write.parquet(str(tmp_path), mode="append")
    result_df = linear_models.further_measures_forecast(
        spark, medium_dir, str(out_dir), ["cardio_rate"], str(tmp_path)
    )
    features_df = result_df.select(
        "target", "n_features", "further_features"
    ).distinct()
    assert_rows(features_df, [("cardio_rate", 25, ["pm2.5_mean"])])
    assert {path.relative_to(out_dir).parts[0] for path in resp_mtimes} == {
        "models",
        "feature_stats",
        "predictions",
        "metrics",
    }
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in resp_mtimes.items())
