"""Test two-way fixed effects against OLS with a dummy variable for every entity and period."""

import numpy as np
import pandas as pd
import pytest

from panelcast.domain import GAS_MEANS, TARGETS
from panelcast.models.fixed_effects import fit_fixed_effects
from panelcast.plans.sql import load_sql
from panelcast.spec import PanelSpec
from tests.helpers import assert_rows, run_duckdb

SPEC = PanelSpec(("county_fips",), "year")


def fit_dummy_variable_ols(pdf, y, regressors):
    design = np.hstack(
        [pdf[list(regressors)], *(pd.get_dummies(pdf[key]) for key in SPEC.keys)]
    ).astype(float)
    design_pinv = np.linalg.pinv(design)
    residuals = np.asarray(y - design @ (design_pinv @ y))
    influence = (
        pd.DataFrame((design_pinv * residuals)[: len(regressors)].T)
        .groupby(pdf.county_fips.to_numpy())
        .sum()
    )
    return (design_pinv @ y)[: len(regressors)], np.sqrt(
        (influence**2).sum().to_numpy()
    )


@pytest.fixture(scope="module")
def gappy():
    """Return a synthetic unbalanced panel with a singleton county and two county groups with disjoint years."""
    rng = np.random.default_rng(1)
    keys = [
        (county, year + 20 * (county % 2))
        for county in range(30)
        for year in range(8)
        if rng.random() < 0.7
    ]
    pdf = pd.DataFrame([*keys, (99, 77)], columns=SPEC.keys)
    pdf[["a", "b", "noise"]] = rng.normal(size=(len(pdf), 3))
    return pdf.assign(
        y=2 * pdf.a - pdf.b + pdf.county_fips + np.sin(pdf.year) + pdf.noise
    )


def test_slopes_and_std_errors_match_dummy_variable_ols(spark, gappy):
    nonfinite_pdf = gappy.head(2).assign(year=50, a=[np.nan, np.inf])
    fit = fit_fixed_effects(
        spark.createDataFrame(pd.concat([gappy, nonfinite_pdf])), SPEC, "y", ["a", "b"]
    )
    assert (fit.n_observations, fit.n_entities) == (len(gappy), 31)
    np.testing.assert_allclose(
        [fit.slopes, fit.std_errors],
        fit_dummy_variable_ols(gappy, gappy.y, "ab"),
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    "redundant", ["0.1 * county_fips + 0.3 * year ** 2", "3 * a - year / 7"]
)
def test_collinear_regressor_returns_no_slopes(spark, gappy, redundant):
    fit = fit_fixed_effects(
        spark.createDataFrame(gappy.assign(b=gappy.eval(redundant))),
        SPEC,
        "y",
        ["a", "b"],
    )
    assert fit.n_observations == len(gappy) and fit.slopes is None


def test_exposure_effects(run_job, medium_dir, empty_dir):
    observed = run_duckdb(medium_dir, load_sql("county_year_observed")).df()
    expected = []
    lagged_exposures = (
        observed[[*SPEC.keys, *GAS_MEANS]]
        .dropna()
        .assign(year=lambda pdf: pdf.year + 1)
    )
    for target in TARGETS:
        pdf = observed.loc[observed[target] > 0, [*SPEC.keys, target]].merge(
            lagged_exposures
        )
        for gas, slope, std_error in zip(
            GAS_MEANS, *fit_dummy_variable_ols(pdf, np.log(pdf[target]), GAS_MEANS)
        ):
            pct_change = 100 * (np.exp(0.1 * slope * pdf[gas].mean()) - 1)
            expected.append(
                (
                    target,
                    gas,
                    len(pdf),
                    pdf.county_fips.nunique(),
                    slope,
                    std_error,
                    pct_change,
                )
            )
    assert_rows(run_job("exposure_effects", medium_dir)[0], expected, 1e-8)
    assert_rows(
        run_job("exposure_effects", empty_dir)[0],
        [(*row[:2], 0, 0, None, None, None) for row in expected],
    )
