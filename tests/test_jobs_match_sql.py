"""Test that every job expressible in SQL matches its reference query, including on edge-case rows."""

import pytest
from panelcast.plans.sql import load_sql
from tests.helpers import assert_matches_sql

# Jobs that enumerate a fixed set of combinations and therefore return rows even for empty inputs.
NON_NULL_OUTPUTS = (
    "cleaning_audit",
    "county_correlation_matrix",
    "lagged_exposure_correlation",
    "measure_stats",
    "pollutant_what_if",
    "training_feature_stats",
)


@pytest.mark.parametrize(
    "name", [*NON_NULL_OUTPUTS, "forecast_grids", "reading_gap_fill", "site_day_upsert"]
)
def test_job_matches_sql_on_empty_tables(run_job, empty_dir, name):
    assert_matches_sql(run_job(name, empty_dir)[0], empty_dir, load_sql(name))
