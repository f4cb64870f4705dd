"""Tests for medians, scaling, splits, metrics and correlations against hand-computed values and NumPy."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr, lit

from panelcast.operators import correlation, metrics, scaling, splits, statistics
from panelcast.sources.feature_stats import load_feature_stats, save_feature_stats
from tests.helpers import assert_rows


def make_single_column_df(table, *values):
    return table(
        "v double", *[(None if value is None else float(value),) for value in values]
    )


def test_column_stats(table):
    df = table(
        "a double, b double, c double",
        (1.0, nan, 0.1),
        (2.0, None, inf),
        (3.0, None, None),
        (10.0, None, None),
    )
    expected = [
        ("a", 1, 4, 0, 2.5, 4.0, (50 / 3) ** 0.5, 12.5**0.5, 1.0, 10.0),
        ("b", 2, 0, 4, None, None, None, None, None, None),
        ("c", 3, 1, 3, 0.1, 0.1, None, 0.0, 0.1, 0.1),
    ]
    assert_rows(statistics.column_stats(df, df.columns), expected)


@pytest.mark.parametrize("n", [2000, 2001])
def test_median_is_exact_for_columns_too_large_for_one_task(table, monkeypatch, n):
    monkeypatch.setattr(statistics, "MAX_VALUES_IN_ONE_TASK", 10)
    monkeypatch.setattr(statistics, "SLICES", 32)
    rng = np.random.default_rng(n)
    data = {
        "smooth": rng.normal(size=n),
        "tied": rng.integers(0, 3, n).astype(float),
        "spiked": np.append(rng.random(n - 2), [1.7e308, -1.7e308]),
        "halves": np.where(np.arange(n) % 2, 1e6, 0) + rng.random(n),
        "adjacent": np.where(np.arange(n) % 3, 0.1, np.nextafter(0.1, 1)),
        "constant": np.full(n, -0.0),
    }
    df = table(", ".join(f"{name} double" for name in data), *zip(*data.values()))
    medians = {
        name: profile.median
        for name, profile in statistics.profile_columns(df, list(data)).items()
    }
    assert medians == {name: np.median(values) for name, values in data.items()}


def test_approx_quantiles_rank_error_is_within_tolerance(spark):
    n = 400_000
    df = spark.range(n, numPartitions=8).selectExpr(
        f"double(id * 7919 % {n}) AS v", "double(null) AS absent"
    )
    (row,) = statistics.approx_quantiles(
        df, df.columns, {"q25": 0.25, "q75": 0.75}
    ).collect()
    assert (row.measure, row.n_finite) == ("v", n)
    assert (row.q25 / n, row.q75 / n) == pytest.approx((0.25, 0.75), abs=0.001)


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 3, 10, None], [1, 2, 3, 10, 2.5]),
        ([1, 2, 3, inf, nan], [1, 2, 3, 2.5, 2.5]),
        ([-inf, 1, 5], [1, 1, 5]),
        ([1, inf], [1, None]),
        ([nan], [None]),
    ],
)
def test_impute_median_includes_infinities_when_computing_median(
    table, values, expected
):
    imputed_df, _ = scaling.impute_median(make_single_column_df(table, *values), ["v"])
    assert [row.v for row in imputed_df.collect()] == expected


def test_standardize_uses_population_stddev_and_stats_round_trip(
    spark, table, tmp_path
):
    df = make_single_column_df(table, 1, 2, 3, 10, nan).withColumn("flat", lit(0.1))
    scaled_df, stats = scaling.standardize(df, ["v", "flat"])
    assert_rows(
        scaled_df, [*(((v - 4) / 12.5**0.5, 0.0) for v in (1, 2, 3, 10)), (None, 0.0)]
    )
    save_feature_stats(spark, stats, str(tmp_path))
    assert load_feature_stats(spark, str(tmp_path)) == stats
    assert_rows(scaling.apply_scaling(df, stats), scaled_df, tolerance=1e-8)
    assert_rows(
        scaling.standardize_target(df, "v", "y")[0].select("y"), scaled_df.select("v")
    )
    with pytest.raises(ValueError, match="flat"):
        scaling.apply_scaling(df.drop("flat"), stats)


def test_fitted_feature_stats_match_imputed_column(table):
    (stats,) = scaling.fit_feature_stats(
        make_single_column_df(table, 1, 2, 3, 10, None, None), ["v"]
    )
    imputed_values = np.array([1, 2, 3, 10, 2.5, 2.5])
    assert (stats.n_missing, stats.mean, stats.scale) == pytest.approx(
        (2, imputed_values.mean(), imputed_values.std())
    )


def test_constant_column_detection_is_unaffected_by_rounding_error(table):
    rows = [(1, 0.1, 0.0, None, 1.0)] * 7 + [(1, 0.1, -0.0, nan, np.nextafter(1.0, 2))]
    df = table("k int, flat double, zero double, absent double, close double", *rows)
    assert scaling.drop_constant_columns(df, df.columns[1:]).columns == ["k", "close"]
    assert_rows(
        scaling.detect_constant_columns(df, ["k"], df.columns[1:]),
        [(1, ["close"], ["flat", "zero"], ["absent"])],
    )


def test_minmax_scale_handles_extreme_and_zero_ranges(table):
    df = make_single_column_df(table, -1.7e308, 0, 1.7e308, inf).withColumn(
        "flat", lit(3.0)
    )
    assert_rows(
        scaling.minmax_scale(df, df.columns),
        [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0), (None, 0.0)],
    )


@pytest.mark.parametrize("split", [splits.split_samples, splits.split_exact])
def test_splits_are_independent_of_partitioning_and_unbiased_by_key(spark, split):
    df = spark.range(4000)
    split_df = split(df, ["id"])
    assert_rows(
        split_df, split(df.repartition(5).sortWithinPartitions(desc("id")), ["id"])
    )
    train_fractions = (
        split_df.groupBy(expr("id DIV 1000"))
        .agg(expr("avg(int(split = 'train'))"))
        .collect()
    )
    assert all(0.64 < fraction < 0.76 for _, fraction in train_fractions)
    with pytest.raises(ValueError, match="add up to 100"):
        split(df, ["id"], shares=(70, 20, 20))


def test_split_exact_rounds_holdout_up_and_validation_down(table):
    df = table("n int, id int", *[(n, i) for n in (1, 10, 101) for i in range(n)])
    counts_df = (
        splits.split_exact(df, ["id"], by=["n"])
        .groupBy("n")
        .pivot("split", splits.SPLITS)
        .count()
    )
    assert_rows(counts_df, [(1, None, None, 1), (10, 7, 1, 2), (101, 70, 15, 16)])


def test_r2_is_averaged_over_forecast_steps(table):
    rows = [
        ("a", 1, 1.0, 2.0),
        ("a", 1, 3.0, 2.0),
        ("a", 2, 10.0, 10.0),
        ("a", 2, 30.0, 30.0),
        ("a", 2, None, 1.0),
    ]
    rows += (
        [("exact", 1, 0.1, 0.1)] * 3
        + [("off", 1, 0.1, 1.1)] * 3
        + [("alone", 1, 1.0, 3.0)]
    )
    predictions_df = table(
        "split string, step int, actual double, predicted double", *rows
    )
    expected = [
        ("a", 2, 4, 2, 0.5, 0.5**0.5, 0.5),
        ("exact", 3, 3, 1, 0.0, 0.0, 1.0),
        ("off", 3, 3, 1, 1.0, 1.0, 0.0),
        ("alone", 1, 1, 0, 2.0, 2.0, None),
    ]
    assert_rows(metrics.evaluate_forecast(predictions_df), expected)


def test_correlation_operators_match_pandas(spark, settings, monkeypatch):
    for limit_name, value in {
        "_ROWS_PER_CHUNK": 100,
        "_ROWS_PER_SLAB": 8,
        "_MAX_GROUPS_HELD": 3,
    }.items():
        monkeypatch.setattr(correlation, limit_name, value)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = np.random.default_rng(0)
    base = rng.normal(size=900)
    pdf = pd.DataFrame(
        {"a": base, "b": 1e6 + base + rng.normal(size=900), "c": -2 * base, "flat": 0.1}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    # An extreme outlier must not affect column pairs that exclude its row because the other value is missing.
    pdf.loc[0] = [1e30, nan, inf, nan]
    pdf["k"] = ["single" if i == 1 else f"k{i % 3}" for i in range(900)]
    value_cols, expected = ["a", "b", "c", "flat"], []
    for key, group in pdf.replace(inf, nan).groupby("k"):
        for left in value_cols:
            for right in value_cols:
                complete_rows = group.dropna(subset=[left, right])
                has_variance = (
                    min(complete_rows[left].nunique(), complete_rows[right].nunique())
                    > 1
                )
                expected.append(
                    (
                        key,
                        left,
                        right,
                        len(complete_rows),
                        (
                            complete_rows[left].corr(complete_rows[right])
                            if has_variance
                            else None
                        ),
                    )
                )
    df = spark.createDataFrame(pdf).repartition(4)
    assert_rows(correlation.correlation_matrix(df, value_cols, by=["k"]), expected)
    assert_rows(
        correlation.cross_correlation(df, value_cols, value_cols, by=["k"]), expected
    )
