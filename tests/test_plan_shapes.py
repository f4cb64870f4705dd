"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from panelcast.jobs import BATCH_JOBS
from tests.helpers import physical_plan


@pytest.fixture
def plan_of(spark, messy_dir, settings):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda name: physical_plan(BATCH_JOBS[name](spark, messy_dir))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("minmax_readings", 0),
        ("impute_state_mean", 0),
        ("site_month_panel", 1),
        ("approx_measure_quantiles", 1),
        ("site_month_calendar", 2),
        ("site_sequence_windows", 2),
        ("site_latest_windows", 2),
        ("county_what_if", 8),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_county_join_broadcasts_only_states_and_prunes_unused_columns(plan_of):
    plan = plan_of("county_year_observed")
    broadcast_scans = [
        re.search(r"/(\w+)\.parquet", part)[1]
        for part in plan.split("BroadcastExchange")[1:]
    ]
    assert set(broadcast_scans) == {"states"}
    assert not re.search(
        "address|footnote|received_at", " ".join(re.findall("ReadSchema: .*", plan))
    )


def test_dates_are_parsed_once_and_site_filter_is_pushed_down(plan_of):
    plan = plan_of("site_month_panel")
    assert len([line for line in plan.splitlines() if "try_cast" in line]) == 1
    assert "PushedFilters: [IsNotNull(site_id)]" in plan


def test_gap_fill_window_splits_each_site_into_subpartitions(plan_of):
    assert re.search(
        r"hashpartitioning\(site_id#\w+, block#\w+, spread#\w+",
        plan_of("reading_gap_fill"),
    )
