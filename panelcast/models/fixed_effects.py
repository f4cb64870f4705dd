"""Two-way (entity and period) fixed effects panel regression with clustered standard errors.

There are far too many entities for dummy variables, so entity effects are removed by demeaning within each entity.
Periods are few, so their effects are solved from a small linear system. By the Frisch-Waugh-Lovell theorem,
regressing on the residualised data gives the same slopes as the full model. This is exact for unbalanced panels too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from panelcast.functions.expressions import column, to_double_literal, finite_sql
from panelcast.session import collect_bounded, materialize, run_concurrently
from panelcast.spec import PanelSpec

MAX_PERIODS = 1_000

# Relative sum-of-squares tolerances. Below them, the residual variation in a regressor, or in a linear
# combination of regressors, is treated as rounding error.
_NO_VARIATION, _COLLINEAR = 1e-20, 1e-11


@dataclass(frozen=True)
class PanelFit:
    """Regression results with the sample mean, slope and standard error of each regressor.

    All three are None unless every slope is identified.
    """

    n_observations: int
    n_entities: int
    means: np.ndarray | None = None
    slopes: np.ndarray | None = None
    std_errors: np.ndarray | None = None


def fit_fixed_effects(
    panel: DataFrame, spec: PanelSpec, outcome: str, regressors: Sequence[str]
) -> PanelFit:
    """Regress ``outcome`` on ``regressors``, using only rows with finite values and non-null keys.

    Standard errors are sandwich estimates clustered by entity, with no small-sample correction.
    Only aggregates per period and per pair of periods are collected to the driver.
    """
    x_cols = [f"x_{i}" for i in range(len(regressors))]
    values = [expr(finite_sql(name)).cast("double") for name in (*regressors, outcome)]
    keyed = panel.dropna(subset=spec.keys).select(
        struct(*map(column, spec.entity)), column(spec.period), *values
    )
    observations = materialize(keyed.toDF("entity", "period", *x_cols, "y").dropna())
    count_exprs = [count("*"), count_distinct("entity")]
    n_rows, n_entities, means, raw_sum_squares = observations.agg(
        *count_exprs,
        array(*map(avg, x_cols)),
        array(*[F.sum(col(x) * col(x)) for x in x_cols]),
    ).first()
    if not n_rows:
        return PanelFit(0, 0)

    demeaned = materialize(
        _demean_by_entity(
            _remove_period_effects(observations, [*x_cols, "y"]), [*x_cols, "y"]
        )
    )
    cross_products = np.reshape(
        demeaned.agg(_sums_of_products(x_cols, [*x_cols, "y"])).first()[0],
        (len(x_cols), -1),
    )
    gram = cross_products[:, :-1]
    if not _has_full_rank(gram, np.array(raw_sum_squares)):
        return PanelFit(n_rows, n_entities)

    gram_inv = np.linalg.inv(gram)
    slopes = gram_inv @ cross_products[:, -1]
    residual_sql = "y" + "".join(
        f" - {to_double_literal(slope)} * {x}" for slope, x in zip(slopes, x_cols)
    )
    scores = demeaned.groupBy("entity").agg(
        *[expr(f"sum({x} * ({residual_sql})) AS {x}") for x in x_cols]
    )
    score_cov = np.reshape(
        scores.agg(_sums_of_products(x_cols, x_cols)).first()[0], gram.shape
    )
    variances = np.diag(gram_inv @ score_cov @ gram_inv).clip(0)
    return PanelFit(n_rows, n_entities, np.array(means), slopes, np.sqrt(variances))


def _sums_of_products(left: Sequence[str], right: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(f'sum({a} * {b})' for a, b in product(left, right))})"
    )


def _demean_by_entity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            name: col(name) - avg(name).over(Window.partitionBy("entity"))
            for name in columns
        }
    )


def _remove_period_effects(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Subtract the least-squares period effects from each column, controlling for entity effects.

    An entity observed in n periods adds an edge of weight 1/n between each pair of them. The Laplacian of this
    graph is the matrix of the normal equations. It identifies the period effects only up to a constant per
    connected component, which the entity effects absorb.
    """
    totals = _demean_by_entity(df, columns).groupBy("period").agg(*map(F.sum, columns))
    entity_periods = df.groupBy("entity").agg(
        sort_array(collect_list("period")).alias("periods")
    )
    patterns = entity_periods.groupBy("periods").agg(
        expr("count(*) / size(periods) AS weight")
    )
    pairs = (
        patterns.withColumn("a", explode("periods"))
        .withColumn("b", explode("periods"))
        .filter("a != b")
    )
    period_sums, edges = run_concurrently(
        df.sparkSession,
        lambda: collect_bounded(totals, MAX_PERIODS, "periods"),
        lambda: collect_bounded(
            pairs.groupBy("a", "b").agg(F.sum("weight")),
            MAX_PERIODS**2,
            "pairs of periods",
        ),
    )
    period_to_index = {row.period: i for i, row in enumerate(period_sums)}
    adjacency = np.zeros((len(period_to_index), len(period_to_index)))
    for a, b, weight in edges:
        adjacency[period_to_index[a], period_to_index[b]] = weight
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    period_effects = np.linalg.pinv(laplacian, rtol=1e-13, hermitian=True) @ np.array(
        [row[1:] for row in period_sums]
    )
    period_index = (
        array_position(lit(list(period_to_index)), col("period")).cast("int") - 1
    )
    return df.withColumns(
        {
            c: col(c) - lit(effects.tolist())[period_index]
            for c, effects in zip(columns, period_effects.T)
        }
    )


def _has_full_rank(gram: np.ndarray, raw_sum_squares: np.ndarray) -> bool:
    norms = np.sqrt(np.diag(gram))
    if (
        not np.isfinite(gram).all()
        or (norms**2 <= _NO_VARIATION * raw_sum_squares).any()
    ):
        return False
    return np.linalg.eigvalsh(gram / np.outer(norms, norms))[0] > _COLLINEAR
