"""Test model fitting, stopping, resuming and scoring on a synthetic panel with a known signal."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, expr, spark_partition_id

from panelcast import PanelSpec
from panelcast.models import recurrent
from panelcast.models.absolute import ReweightedLearner
from panelcast.models.forecaster import Forecaster, models_from_tables
from panelcast.models.passes import add_arrays, sum_over_samples
from panelcast.models.samples import (
    fit_target_stats,
    shuffle_samples,
    build_training_samples,
)
from panelcast.models.scoring import forecast_panel, predict_samples
from panelcast.operators.metrics import evaluate_forecast
from panelcast.operators.scaling import FeatureStats
from panelcast.operators.splits import split_samples
from panelcast.session import materialize
from panelcast.sources import files
from tests.helpers import assert_rows, physical_plan

SPEC = PanelSpec(("k",), "t")
SMALL_NETWORK = recurrent.RecurrentLearner(
    units=(16, 16, 16), dropout=(0.05,) * 3, learning_rate=0.01, batch_size=16
)


@pytest.fixture(scope="module")
def panel(table):
    """Return a panel where ``line`` is linear in ``dose`` lagged two rows and ``curve`` is that lag's absolute value."""
    rng, rows = np.random.default_rng(0), []
    for k in range(60):
        dose = rng.normal(size=22)
        rows += [
            (k, t, dose[t + 2], 1.0, 50 + 3 * dose[t], abs(dose[t])) for t in range(20)
        ]
    return table(
        "k int, t bigint, dose double, flat double, line double, curve double", *rows
    )


@pytest.fixture(scope="module")
def stats(panel):
    return fit_target_stats(
        panel, ["dose", "flat"], ["line", "curve"], lookback=3, horizon=2
    )


@pytest.fixture(scope="module")
def samples(panel, stats):
    split_df = split_samples(
        build_training_samples(panel, SPEC, stats), ["k", "anchor"]
    )
    return materialize(
        shuffle_samples(split_df, ["k", "anchor"], stats).repartition(3, "k")
    )


def compute_holdout_mae(samples, models):
    metrics_df = evaluate_forecast(
        predict_samples(samples.filter("split = 'test'"), models), ["target"]
    )
    return {row.target: row.mae for row in metrics_df.collect()}


def test_tree_aggregation_is_unaffected_by_fan_in_and_task_retry(samples):
    def accumulate(key, sums, x, y):
        context = TaskContext.get()
        if (context.partitionId(), context.attemptNumber(), key) == (1, 0, ("test",)):
            raise OSError("made-up loss of a task")
        return add_arrays(sums, {"n": np.array(len(x)), "y": y.sum(axis=0)})

    repartitioned_df = materialize(samples.repartition(7, "k"))
    expected_df = repartitioned_df.groupBy("split").agg(
        count("*"), expr("sum(y[0])"), expr("sum(y[1])")
    )
    for fan_in in (2, 32):
        sums = sum_over_samples(repartitioned_df, ["split"], accumulate, fan_in)
        assert_rows(
            [(*key, int(total["n"]), *total["y"]) for key, total in sums.items()],
            expected_df,
        )


def test_network_gradients_match_finite_differences(stats):
    learner = replace(SMALL_NETWORK, units=(4, 3, 5), dropout=(0.0,) * 3, penalty=0.0)
    rng = np.random.default_rng(1)
    initial_params = learner.params(learner.start(stats["line"]))
    params = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in initial_params.items()
    }
    x = rng.normal(size=(6, 3, len(stats["line"].inputs)))
    y = rng.normal(size=(6, 2))
    gradients = learner.gradients(params, x, y, rng)
    assert gradients.keys() == params.keys()
    for name, gradient in gradients.items():
        eps = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            np.abs(recurrent.predict(params | {name: params[name] + d}, x) - y).mean()
            for d in (eps, -eps)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * eps).sum(), rel=1e-4
        )


@pytest.fixture(params=["in the JVM", "in batches"])
def doubling(request):
    """Build a model that forecasts twice the latest unscaled ``v``. Adding a nonlinear model forces Arrow scoring."""
    input_stats = FeatureStats("v", median=7.0, mean=5.0, scale=4.0)
    output_stats = FeatureStats("y", median=None, mean=10.0, scale=8.0)
    models = {
        "y": Forecaster(
            "linear",
            (input_stats,),
            output_stats,
            {"weights": np.array([[0.0], [1.0], [0.0]])},
            2,
            1,
        )
    }
    if request.param == "in batches":
        params = {
            "weights": np.ones((8, 1)),
            "is_target": np.ones(1),
            "hidden": np.ones((4, 1)),
        }
        return models | {"other": replace(models["y"], kind="nonlinear", params=params)}
    return models


def test_missing_inputs_are_median_imputed_or_yield_null(table, doubling):
    df = table(
        "k int, t int, v double",
        (1, 1, 1.0),
        (1, 2, None),
        (2, 1, None),
        (2, 5, 3.0),
        (3, 1, 0.0),
        (3, 2, 9.0),
    )
    imputed_df = forecast_panel(df, SPEC, doubling).select(
        "k", "t", "pred_y", "n_imputed"
    )
    assert_rows(imputed_df, [(1, 3, 14.0, 1), (2, 6, 6.0, 1), (3, 3, 18.0, 0)])
    unimputed_df = forecast_panel(
        df, SPEC, doubling, impute=False, units="scaled"
    ).select("k", "pred_y")
    assert_rows(unimputed_df, [(1, None), (2, None), (3, 1.0)])


def test_forecast_dates_advance_by_panel_time_unit(table, doubling):
    df = table(
        "k int, t date, v double",
        (1, date(2019, 11, 1), 1.0),
        (1, date(2019, 12, 1), 3.0),
    )
    for unit, next_date in {
        "month": date(2020, 1, 1),
        "week": date(2019, 12, 8),
    }.items():
        assert_rows(
            forecast_panel(df, replace(SPEC, unit=unit), doubling).select(
                "t", "pred_y"
            ),
            [(next_date, 6.0)],
        )
    with pytest.raises(ValueError, match="needs a unit"):
        forecast_panel(df, SPEC, doubling)


def test_stored_weights_require_feature_statistics(table):
    features_df = table(
        "feature string, ordinal int, median double, mean double, scale double",
        ("y", 1, 0.0, 0.0, 1.0),
    )
    weights_df = table(
        "target string, step int, rows_back int, feature string, weight double",
        ("y", 1, 0, "z", 1.0),
    )
    with pytest.raises(ValueError, match="no statistics for: z"):
        models_from_tables(features_df, weights_df)


def test_repartitioning_preserves_samples_and_shuffles_only_panel_rows(panel, stats):
    large_stats = {
        target: replace(target_stats, n_rows=40_000)
        for target, target_stats in stats.items()
    }
    repartitioned_df = build_training_samples(panel, SPEC, large_stats, dealt=True)
    plan = physical_plan(repartitioned_df)
    assert plan.count("Exchange") == 1 and plan.rindex("Window") < plan.index(
        "Exchange"
    )
    assert sorted(repartitioned_df.collect()) == sorted(
        build_training_samples(panel, SPEC, stats).collect()
    )
    partition_targets = (
        repartitioned_df.select(spark_partition_id(), "target").distinct().collect()
    )
    assert sorted(partition_id for partition_id, _ in partition_targets) == list(
        range(6)
    )


def test_packed_triangular_gram_matrix_reproduces_least_squares_fit(stats):
    learner = ReweightedLearner("linear", penalty=0.0)
    rng = np.random.default_rng(2)
    state = learner.start(stats["line"])
    x = rng.normal(size=(50, 3, 3))
    y = rng.normal(size=(50, 2))
    sums = learner.gather(state, None, x, y)
    assert sums["xx"].shape == (2, 55)
    expected = np.linalg.lstsq(np.column_stack([x.reshape(50, -1), np.ones(50)]), y)[0]
    np.testing.assert_allclose(learner.update(state, sums, ())["weights"], expected)
