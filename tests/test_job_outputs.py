"""Test the side outputs that jobs write and report, and the jobs that return approximate results."""

import math
import shutil
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from panelcast.domain import READING_MEASURES
from panelcast.plans.aqi_files import aqi_file_gate
from panelcast.plans.quality import mortality_quarantine
from panelcast.plans.runs import ArchivedRun, forecast_run_reports
from panelcast.plans.scenario_reports import read_family_view, what_if_report
from panelcast.plans.sql import expand_subqueries, load_sql
from panelcast.plans.state_panel import load_or_build_state_panel, state_year_panel
from panelcast.sources.tables import Tables
from tests.helpers import assert_rows, read_csv_folder, run_duckdb


def assert_approx_quantile(estimate, values, quantile, tolerance=0.001):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + tolerance) * len(values) + 1


def test_state_panel_is_written_sorted_and_rows_without_year_are_reported(run_job):
    panel_df, out_dir = run_job("state_year_panel")
    written = read_csv_folder(out_dir / "state_panel")
    keys = sorted((row.state_fips, str(row.year)) for row in panel_df.collect())
    assert list(zip(written.state_fips, written.year)) == keys and keys[0][
        0
    ].startswith("0")
    assert "201" in set(pd.read_parquet(out_dir / "cardio_without_year").year)
    assert pd.read_parquet(out_dir / "resp_without_year").year_id.isna().all()


@pytest.mark.parametrize("grain", ["state", "county"])
def test_stored_panel_gives_same_result_as_raw_tables(run_job, grain):
    _, panel_only_dir = run_job(f"{grain}_year_panel")
    job = f"{grain}_correlation_matrix"
    assert_rows(run_job(job, str(panel_only_dir))[0], run_job(job)[0])


def test_stored_panel_is_rebuilt_when_sources_change(spark, messy_dir, tmp_path):
    data_dir = str(shutil.copytree(messy_dir, tmp_path / "tables"))
    stored_df = state_year_panel(spark, data_dir, out_dir=data_dir)
    assert set(load_or_build_state_panel(Tables(spark, data_dir)).inputFiles()) == set(
        stored_df.inputFiles()
    )
    county_aqi_path = f"{data_dir}/county_aqi.parquet"
    pq.write_table(
        pq.read_table(county_aqi_path, filters=[("year", "=", 2010)]), county_aqi_path
    )
    assert {
        row.year for row in load_or_build_state_panel(Tables(spark, data_dir)).collect()
    } == {2010}


def test_run_is_archived_once_and_reported_from_archive(spark, messy_dir, tmp_path):
    out_dir = tmp_path
    first_report = forecast_run_reports(spark, messy_dir, str(out_dir)).collect()
    assert_rows(
        forecast_run_reports(spark, f"{out_dir}/no_tables", str(out_dir)), first_report
    )
    source_df, archived_df = (
        Tables(spark, path)["forecast_archive"] for path in (messy_dir, out_dir)
    )
    current_run = ArchivedRun(Tables(spark, messy_dir), str(out_dir), "own")
    assert_rows(archived_df, source_df.union(current_run.read("forecast_archive")))
    steps = {
        row.year - row.base_year
        for row in current_run.read("forecast_archive").collect()
        if row.issued_at
    }
    assert steps == {1, 2, 3, 4, 5}
    next_run = ArchivedRun(Tables(spark, messy_dir), str(out_dir), "another")
    assert next_run.run_id == current_run.run_id + 1
    with pytest.raises(
        FileNotFoundError, match="Missing forecast_archive rows of run another"
    ):
        next_run.report()


def test_reusing_run_name_with_different_inputs_raises(spark, run_job, medium_dir):
    _, out_dir = run_job("forecast_run_reports")
    with pytest.raises(
        ValueError, match="The run own was made of other .*pollution_readings"
    ):
        forecast_run_reports(spark, medium_dir, str(out_dir))


def test_outcome_and_family_partitions_can_be_read_individually(spark, run_job):
    map_df, out_dir = run_job("forecast_map_table")
    assert (
        2 * len(pd.read_parquet(out_dir / "map" / "outcome=Respiratory Mortality"))
        == map_df.count()
    )
    views_df, out_dir = run_job("family_effect_views")
    assert_rows(
        read_family_view(spark, str(out_dir), "O₃ (Ozone)"),
        views_df.where("family = 'O₃ (Ozone)'"),
    )
    assert (
        len(list((out_dir / "family_views").glob("view=*")))
        == views_df.select("family").distinct().count()
    )


def test_rejected_files_and_malformed_lines_are_recorded(run_job):
    rejected_files = pd.read_parquet(run_job("aqi_file_gate")[1] / "refused_files")
    assert set(rejected_files.status) == {"ignored", "missing_columns", "name_clash"}
    bad_lines = pd.read_parquet(run_job("aqi_file_rows")[1] / "bad_lines")
    assert sorted(bad_lines[bad_lines.file_name.str.contains("odd")].line_no) == [
        7,
        8,
        9,
        10,
    ]


def test_valid_and_quarantined_mortality_counts_sum_to_input_count(run_job, messy_dir):
    _, out_dir = run_job("mortality_quarantine")
    for source in ("cardio", "resp"):
        input_pdf = pd.read_parquet(f"{messy_dir}/{source}_deaths.parquet")
        valid_pdf, quarantined_pdf = (
            pd.read_parquet(out_dir / f"{source}_{kind}")
            for kind in ("valid", "quarantine")
        )
        assert len(valid_pdf) + len(quarantined_pdf) == len(input_pdf)
        assert list(quarantined_pdf.columns) == [*input_pdf.columns, "reason"]
    assert pd.read_parquet(out_dir / "cardio_valid").data_value.min() >= 0


def test_strict_validation_failures_and_missing_inputs_raise(
    spark, messy_dir, tmp_path
):
    with pytest.raises(
        ValueError, match=r"annual_aqi_by_county_\w+\.csv lacks required columns: "
    ):
        aqi_file_gate(spark, messy_dir, strict=True)
    with pytest.raises(ValueError, match="rows fail validation"):
        mortality_quarantine(spark, messy_dir, strict=True)
    with pytest.raises(FileNotFoundError, match="scenario_archive"):
        what_if_report(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job, folder, n_rows",
    [
        ("impute_median", "medians", 16),
        ("standardize_readings", "feature_stats", 16),
        ("time_split_scaling", "feature_stats", 24),
        ("county_training_samples", "feature_stats", 48),
    ],
)
def test_fitted_statistics_are_saved_per_feature(run_job, job, folder, n_rows):
    saved_stats = pd.read_parquet(run_job(job)[1] / folder)
    assert len(saved_stats) == n_rows and set(READING_MEASURES) <= set(
        saved_stats.feature
    )


def test_state_model_table_matches_pandas_reference(run_job, messy_dir):
    panel = (
        run_duckdb(messy_dir, load_sql("state_year_panel"))
        .df()
        .set_index(["state_fips", "state_abbr", "state", "year"])
    )
    labelled = panel[panel.cardio_rate.notna()]
    features = labelled.fillna(labelled.median()).loc[:, labelled.nunique() > 1]
    expected = (
        ((features - features.mean()) / features.std(ddof=0))
        .assign(y_scaled=lambda z: z.cardio_rate)
        .reset_index()
    )
    result_df, _ = run_job("state_model_table")
    assert result_df.columns == list(expected.columns)
    assert_rows(result_df, expected.itertuples(index=False))


def test_exact_split_assigns_every_sample_in_exact_proportions(run_job, messy_dir):
    result_df, out_dir = run_job("sample_split_exact")
    keys = run_duckdb(
        messy_dir,
        expand_subqueries(
            "SELECT site_id, anchor_month FROM {{site_sequence_windows}}"
        ),
    ).fetchall()
    assert_rows(result_df.drop("split"), keys)
    n_holdout = math.ceil(3 * len(keys) / 10)
    sizes = {
        "train": len(keys) - n_holdout,
        "validation": n_holdout // 2,
        "test": n_holdout - n_holdout // 2,
    }
    assert Counter(row.split for row in result_df.collect()) == sizes
    assert (
        len(pd.read_parquet(out_dir / "site_samples" / "split=test").x) == sizes["test"]
    )


def test_approx_quartiles_are_within_rank_tolerance(run_job, messy_dir):
    query = """SELECT state_fips, measure, list(value) FROM {{reading_values}}
                   JOIN states ON lower(state) = state_name WHERE value IS NOT NULL GROUP BY ALL"""
    groups = {
        (state, measure): values
        for state, measure, values in run_duckdb(
            messy_dir, expand_subqueries(query)
        ).fetchall()
    }
    rows = run_job("approx_measure_quantiles")[0].collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in rows:
        for estimate, quantile in zip(row[3:], (0.25, 0.5, 0.75), strict=True):
            assert_approx_quantile(estimate, groups[row[:2]], quantile)


def test_approx_medians_impute_only_nulls_left_after_forward_and_backward_fill(
    run_job, messy_dir
):
    keys = ["site_id", "month_start"]
    measures = list(READING_MEASURES)
    monthly = (
        run_duckdb(messy_dir, load_sql("site_month_panel") + " ORDER BY 1, 2")
        .df()
        .set_index("site_id")[measures]
    )
    filled = monthly.groupby("site_id").ffill().groupby("site_id").bfill()
    result_df, out_dir = run_job("approx_median_impute")
    medians = pd.read_parquet(out_dir / "medians").set_index("feature")["median"]
    for measure in measures:
        assert_approx_quantile(medians[measure], filled[measure].dropna(), 0.5)
    actual = result_df.orderBy(*keys).drop(*keys).toPandas()
    np.testing.assert_allclose(actual[measures], filled.fillna(medians))
    assert list(actual.n_imputed) == list(filled.isna().sum(axis=1))


def test_approx_coverage_is_within_five_percent(run_job, medium_dir):
    query = """SELECT state_fips, year(reading_date), count(*), count(DISTINCT site_id),
                          count(DISTINCT (site_id, reading_date))
                   FROM {{site_readings}} JOIN states ON lower(state) = state_name GROUP BY 1, 2 ORDER BY 1, 2"""
    estimates = sorted(run_job("approx_site_coverage", medium_dir)[0].collect())
    for estimate, exact in zip(
        estimates,
        run_duckdb(medium_dir, expand_subqueries(query)).fetchall(),
        strict=True,
    ):
        assert estimate[:3] == exact[:3] and estimate[3:] == pytest.approx(
            exact[3:], rel=0.05
        )
