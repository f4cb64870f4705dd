"""Tests for the gap filling and sequence window operators."""

import random
from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast import PanelSpec
from panelcast.operators import gaps, sequences
from tests.helpers import assert_rows, physical_plan

SPEC = PanelSpec(("k",), "t")
SERIES_SCHEMA = "k string, t int, v double"


def series(key, values):
    return [
        (key, t, None if value is None else float(value))
        for t, value in enumerate(values)
    ]


def compute_expected_fill(rows):
    """Forward-fill nulls within each entity, then backfill any leading nulls."""

    def get_fill_value(key, t, col_index):
        observations = sorted(
            (row[1], row[col_index])
            for row in rows
            if row[0] == key and row[col_index] is not None
        )
        candidates = [entry for entry in observations if entry[0] <= t][
            -1:
        ] or observations[:1]
        return candidates[0][1] if candidates else None

    return [
        (key, t, *(get_fill_value(key, t, i + 2) for i in range(len(values))))
        for key, t, *values in rows
    ]


def test_fill_gaps_forward_fills_then_backfills(table):
    df = table(
        SERIES_SCHEMA,
        *series("a", [None, 2, None, None, 5, None]),
        *series("b", [None]),
    )
    filled_df = gaps.fill_gaps(df, SPEC, ["v"])
    assert physical_plan(filled_df).count("Sort [") == 1
    assert_rows(filled_df, series("a", [2, 2, 2, 2, 5, 5]) + series("b", [None]))
    assert_rows(gaps.fill_gaps(filled_df, SPEC, ["v"]), filled_df)
    forward_filled_df = gaps.fill_gaps(df, SPEC, ["v"], backward=False)
    assert_rows(
        forward_filled_df, series("a", [None, 2, 2, 2, 5, 5]) + series("b", [None])
    )


def test_non_finite_values_are_filled_and_excluded_from_targets(table):
    df = table(SERIES_SCHEMA, *series("a", [nan, 2, 3, inf, 5, nan])).withColumn(
        "one", lit(1.0)
    )
    assert_rows(
        gaps.fill_gaps(df, SPEC, ["v"]).drop("one"), series("a", [2, 2, 3, 3, 5, 5])
    )
    samples_df = sequences.build_training_windows(
        df, SPEC, ["one"], "v", lookback=1, horizon=2
    )
    assert_rows(samples_df.select("anchor", "y", "last_value"), [(0, [2.0, 3.0], None)])


@pytest.mark.parametrize("blocks", [1, 6, 50, 2000])
def test_fill_gaps_skewed_matches_reference_implementation(table, blocks):
    rng = random.Random(blocks)

    def random_or_none(non_null_prob):
        return rng.random() if rng.random() < non_null_prob else None

    rows = [
        ("hot", t, random_or_none(0.5), random_or_none(0.02), 7.0 if t == 290 else None)
        for t in range(300)
    ]
    rows += [
        (f"k{t % 9}", t, random_or_none(0.3), None, random_or_none(0.1))
        for t in range(90)
    ]
    rows += [rows[100]] * 200
    rng.shuffle(rows)
    df = table("k string, t int, a double, b double, c double", *rows)
    assert_rows(
        gaps.fill_gaps_skewed(df, "k", ["t"], ["a", "b", "c"], blocks),
        compute_expected_fill(rows),
    )


def test_trace_fill_origins_reports_fill_method_and_age(table):
    df = table(
        SERIES_SCHEMA, ("a", 1, None), ("a", 2, 1.0), ("a", 7, None), ("b", 1, None)
    )
    expected = [
        ("a", 1, "back", None),
        ("a", 2, "observed", 0),
        ("a", 7, "forward", 5),
        ("b", 1, "missing", None),
    ]
    assert_rows(gaps.trace_fill_origins(df, SPEC, ["v"]).drop("measure"), expected)


def test_forward_fills_missing_months_across_year_boundary(table):
    df = table(
        "k int, t date, v int", (1, date(2019, 12, 1), 5), (1, date(2020, 2, 1), 6)
    )
    expected = [
        (1, date(2019, 12, 1), 5, 0),
        (1, date(2020, 1, 1), 5, 1),
        (1, date(2020, 2, 1), 6, 0),
    ]
    assert_rows(gaps.forward_fill_missing_months(df, SPEC), expected)


def test_mean_imputation_is_scoped_to_each_entity(table):
    df = table(
        SERIES_SCHEMA,
        *series("a", [1, 3, None, inf]),
        *series("b", [None]),
        *series(None, [9, None]),
    )
    expected = series("a", [1, 3, 2, 2]) + series("b", [None]) + series(None, [9, None])
    assert_rows(gaps.impute_entity_mean(df, ["k"], ["v"]), expected)


def test_default_windows_yield_row_count_minus_twelve_samples(table):
    df = table(
        SERIES_SCHEMA, *[row for n in (12, 13, 14) for row in series(str(n), range(n))]
    )
    samples_df = sequences.build_training_windows(df, SPEC, ["v"], "v")
    assert_rows(samples_df.groupBy("k").count(), [("13", 1), ("14", 2)])
    sample = samples_df.filter("k = '14' AND anchor = 8").first()
    assert (sample.x, sample.y) == ([[v] for v in range(1, 9)], [9, 10, 11, 12, 13])
    assert (sample.last_value, sample.end) == (8, 13)


def test_training_windows_containing_nulls_are_dropped(table):
    df = table(SERIES_SCHEMA, *series("a", [0, 1, 2, None, 4, 5, 6]))
    samples_df = sequences.build_training_windows(
        df, SPEC, ["v"], "v", lookback=2, horizon=1
    )
    assert_rows(samples_df.select("anchor"), [(1,), (5,)])


def test_latest_window_preserves_null_positions(table):
    df = table(SERIES_SCHEMA, *series("a", [1, 2, None, 4]), *series("short", [1, 2]))
    assert_rows(
        sequences.latest_window(df, SPEC, ["v"], lookback=3),
        [("a", 3, [1, 2, 3], [[2.0], [None], [4.0]])],
    )
    with pytest.raises(ValueError, match="lacks required columns: w"):
        sequences.latest_window(df, SPEC, ["w"])


def test_entity_summary_takes_labels_from_earliest_row(table):
    df = table(
        "k int, t int, id int, name string",
        (1, 5, 2, "second"),
        (1, 5, 1, None),
        (1, 9, 0, "last"),
    )
    summary_df = sequences.summarize_entities(
        df, PanelSpec(("k",), "t", ("name",)), F.sum("id").alias("s"), tie_break=["id"]
    )
    assert summary_df.first().asDict() == {
        "k": 1,
        "name": None,
        "first_period": 5,
        "last_period": 9,
        "n_rows": 3,
        "s": 3,
    }


def test_lag_features_use_only_preceding_rows(table):
    lags_df = sequences.lag_features(
        table(SERIES_SCHEMA, *series("a", [1, None, 4, 8])), SPEC, ["v"], lookback=2
    )
    expected = [
        (0, [None, None], None),
        (1, [1.0, None], 1.0),
        (2, [None, 1.0], 1.0),
        (3, [4.0, None], 4.0),
    ]
    assert_rows(lags_df.select("t", "lags", "lag_mean"), expected)
