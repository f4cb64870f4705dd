"""Test jobs on synthetic tables small enough to compute every expected result by hand.

County "Long" covers 2001 to 2014. Its ozone values are 1, 2, ... 14 and its respiratory rate is twice the
ozone. The stored model forecasts that rate as its latest value plus ``step / 10`` times the latest ozone.
It forecasts the cardiovascular rate, which is missing for every county, as 100 plus the latest CO, whose
stored median is 5.
"""

from datetime import datetime
from itertools import product
from math import nan, sqrt

import pytest

from tests.helpers import assert_rows, write_tables

STEPS = range(1, 6)
YEARS = range(2001, 2015)
ISSUED = datetime(2020, 1, 1)
WEIGHTS = [
    row
    for step in STEPS
    for row in [
        ("resp_rate", step, 0, "resp_rate", 1.0),
        ("resp_rate", step, 0, "o3_mean", step / 10),
        ("resp_rate", step, 7, "o3_mean", 0.0),
        ("cardio_rate", step, 0, "bias", 100.0),
        ("cardio_rate", step, 0, "co_mean", 1.0),
    ]
]
TABLES = {
    "states": ("state_name state_abbr state_fips", [("avalon", "AV", "01")]),
    "counties": (
        "county_fips state_fips county",
        [("01000", "01", "Long"), ("01001", "01", "Short"), ("01002", "01", "None")],
    ),
    "county_aqi": (
        "state county year median_aqi",
        [("Avalon", "Long", year, 40.0) for year in YEARS]
        + [("AVALON", "Short", year, 9.0) for year in (2001, 2001, 2002, 2005, 2007)],
    ),
    "pollution_readings": (
        "state county date o3_mean",
        [
            ("Avalon", "Long", f"{year}-06-01", year - 2000.0)
            for year in (*YEARS, 2002, 2016)
        ],
    ),
    "resp_deaths": (
        "fips year_id rate",
        [
            *(("1000", y, 2 * (y - 2000.0)) for y in YEARS),
            ("1", 2002, 10.0),
            ("01", 2003, 20.0),
            ("01", 2004, nan),
        ],
    ),
    "cardio_deaths": (
        "locationid year data_value",
        [("1999", "2002", "300,0"), ("01999", "2002", "100")],
    ),
    "model_features": (
        "feature ordinal median mean scale",
        [
            (name, i, 5.0, 0.0, 1.0)
            for i, name in enumerate(
                ["o3_mean", "co_mean", "cardio_rate", "resp_rate"], 1
            )
        ],
    ),
    "model_weights": ("target step rows_back feature weight", WEIGHTS),
    "forecast_archive": (
        "run_id issued_at state_fips base_year year pred_resp_rate pred_cardio_rate",
        [
            (1, ISSUED, "1", 2001, 2002, 11.0, 190.0),
            (1, ISSUED, "01", 2002, 2003, 17.0, 1.0),
            (1, ISSUED, "01", 2001, 2003, 22.0, None),
            (1, ISSUED, "01", 2003, 2004, 1.0, nan),
        ],
    ),
    "scenario_archive": (
        "run_id pollutant target avg_delta",
        [
            (1, "o3_mean", "resp_rate", 1.0),
            (1, "O3_aqi", "resp_rate", 5.0),
            (2, "o3", "resp_rate", -1.0),
            (2, "co_mean", "resp_rate", -4.0),
            (2, "dust", "resp_rate", -1.0),
            (2, "dust", "cardio_rate", 0.5),
            (3, "dust", "other", 9.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def result_of(run_job, tmp_path_factory):
    data_dir = write_tables(TABLES, tmp_path_factory.mktemp("by_hand"))
    return lambda job: run_job(job, data_dir)[0]


def test_archive_accuracy(result_of):
    """Respiratory errors are 1 and -3 at step 1 (actuals 10 and 20, each 5 from their mean) and 2 at step 2."""
    expected = [
        (1, "resp_rate", 3, 1, 2.0, sqrt(14 / 3), 1 - 10 / 50),
        (1, "cardio_rate", 1, 0, 10.0, 10.0, None),
    ]
    assert_rows(result_of("archive_accuracy"), expected)


def test_county_what_if(result_of):
    """A 10% increase adds 1.4 to the latest ozone and 0.5 to the imputed CO."""
    deltas = {
        ("o3", "resp_rate"): (0.42, 0.7, 0.14, 42 / 32.2),
        ("co", "cardio_rate"): (0.5, 0.5, 0.5, 50 / 105),
    }
    baselines = {"resp_rate": 28 + 3 * 1.4, "cardio_rate": 105.0}
    pairs = product(["o3", "co", "so2", "no2"], baselines)
    expected = [
        ("01000", *pair, baselines[pair[1]], *deltas.get(pair, [0.0] * 4))
        for pair in pairs
    ]
    assert_rows(result_of("county_what_if"), expected, 1e-6)


def test_what_if_sweep(result_of):
    expected = []
    for gas, shift_pct, step in product(
        ["o3", "co", "so2", "no2", "all"], [-20, -10, 0, 10, 20], STEPS
    ):
        o3_factor, co_factor = (
            1 + shift_pct / 100 * (gas in (name, "all")) for name in ("o3", "co")
        )
        forecasts = {
            "resp_rate": 28 + 1.4 * step * o3_factor,
            "cardio_rate": 100 + 5 * co_factor,
        }
        expected += [
            ("01", gas, shift_pct, target, step, 1, *[value] * 3)
            for target, value in forecasts.items()
        ]
    assert_rows(result_of("what_if_sweep"), expected, 1e-6)


def test_lagged_exposure_correlation(result_of):
    """Both series are linear, and each year of lag drops one of the 14 pairs."""
    keys = product(
        ["o3_mean", "co_mean", "so2_mean", "no2_mean"],
        ["resp_rate", "cardio_rate"],
        range(9),
    )
    expected = [
        (*k, *((14 - k[2], 1.0) if k[:2] == ("o3_mean", "resp_rate") else (0, None)))
        for k in keys
    ]
    assert_rows(result_of("lagged_exposure_correlation"), expected)


def test_source_coverage(result_of):
    coverage = dict.fromkeys(YEARS, (True, 1, 0, 0, "gaps"))
    coverage |= {
        2002: (True, 2, 2, 1, "complete"),
        2003: (True, 1, 0, 1, "gaps"),
        2016: (False, 1, 0, 0, "lost"),
    }
    assert_rows(
        result_of("source_coverage"),
        [("01", year, *row) for year, row in coverage.items()],
    )


def test_county_series_check(result_of):
    expected = [
        ("long", 2001, 2014, 14, 14, 0, 0, 0, 2, 2),
        ("short", 2001, 2007, 5, 4, 1, 3, 2, 0, 0),
    ]
    assert_rows(
        result_of("county_series_check"), [("avalon", *row) for row in expected]
    )


def test_family_effect_ranking(result_of):
    """Ozone's per-run means are 3 and -1. It ties with dust in magnitude and ranks higher as uppercase sorts first."""
    expected = [
        ("resp_rate", "CO (Carbon Monoxide)", 1, 1, 0, -4.0, None),
        ("resp_rate", "O₃ (Ozone)", 2, 2, 1, 1.0, sqrt(8)),
        ("resp_rate", "dust", 3, 1, 0, -1.0, None),
        ("cardio_rate", "dust", 1, 1, 1, 0.5, None),
    ]
    assert_rows(result_of("family_effect_ranking"), expected)


def test_aqi_calibration(run_job, tmp_path):
    """Median daily maxima of 20 and 40 correspond to reported AQIs of 45 and 85, so the fit is y = 5 + 2x."""
    days = [
        ("2001-01-01", 10.0, 30.0),
        ("01/01/2001", 5.0, None),
        ("2001-01-02", 10.0, nan),
        ("2001-01-03", nan, None),
    ]
    days += [("2002-07-01", 40.0, 1.0), ("2003-07-01", None, 7.0)]
    overrides = {
        "pollution_readings": (
            "state county date o3_aqi co_aqi",
            [("Avalon", "LONG", *day) for day in days],
        ),
        "county_aqi": (
            TABLES["county_aqi"][0],
            [("Avalon", "Long", 2001, 45.0), ("Avalon", "Long", 2002, 85.0)],
        ),
    }
    expected = [
        (2001, 2, 20.0, 45.0, 45.0),
        (2002, 1, 40.0, 85.0, 85.0),
        (2003, 1, 7.0, None, 19.0),
    ]
    assert_rows(
        run_job("aqi_calibration", write_tables(TABLES | overrides, tmp_path))[0].drop(
            "county_fips"
        ),
        expected,
    )


def test_regional_anomalies(run_job, tmp_path):
    """2001 has median 12 and absolute deviations 2, 1, 0, 1 and 18. 2002 has no outliers, and 2003 has zero MAD."""
    rates = {
        2001: [10, 11, 12, 13, 30],
        2002: [10, 11, 12, 13, 14],
        2003: [5, 5, 5, 5, 99],
    }
    rows = [
        (f"0100{n}", year, float(rate))
        for year in rates
        for n, rate in enumerate(rates[year])
    ]
    overrides = {
        "counties": (
            TABLES["counties"][0],
            [(fips, "01", fips) for fips, _, _ in rows[:5]],
        ),
        "county_aqi": (
            TABLES["county_aqi"][0],
            [("Avalon", fips, year, 1.0) for fips, year, _ in rows],
        ),
        "resp_deaths": (TABLES["resp_deaths"][0], rows),
    }
    result_df = run_job(
        "regional_anomalies", write_tables(TABLES | overrides, tmp_path)
    )[0]
    assert_rows(
        result_df,
        [("01004", "01", 2001, "resp_rate", 30.0, 12.0, 1.0, 0.6745 * 18, 2, 1)],
    )
