"""Feature imputation, constant-column filtering and scaling.

Fit and transform are separate steps. Fitting computes a few statistics per column, which are inlined
into later query plans as literals, so the transform is a projection with no join or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit

from panelcast.functions.expressions import to_double_literal, finite_sql
from panelcast.operators.columns import check_columns
from panelcast.operators.statistics import ColumnProfile, profile_columns
from panelcast.session import create_local_df

# Added to the scale when saved statistics are applied to new rows.
SCORING_EPSILON = 1e-9


@dataclass(frozen=True)
class FeatureStats:
    """Imputation and standardisation parameters for one feature. Constant features have scale 1 and ``kept=False``."""

    feature: str
    median: float | None
    mean: float | None
    scale: float | None
    kept: bool = True
    n_missing: int = 0

    @classmethod
    def of(cls, feature: str, profile: ColumnProfile, imputed: bool) -> FeatureStats:
        """Build the statistics from a column profile. With ``imputed``, mean and scale reflect median imputation.

        The imputed values form a second group with zero variance, so pooling the two groups avoids another scan.
        """
        mean, variance = profile.mean, profile.variance
        if not profile.varies:
            return cls(
                feature,
                profile.median,
                mean,
                None if mean is None else 1.0,
                False,
                profile.n_missing,
            )
        if imputed and profile.n_missing:
            missing_frac = profile.n_missing / profile.n_rows
            delta = profile.median - mean
            mean = mean + missing_frac * delta
            variance = (1 - missing_frac) * (variance + missing_frac * delta * delta)
        return cls(
            feature,
            profile.median,
            mean,
            math.sqrt(variance) or 1.0,
            True,
            profile.n_missing,
        )

    def sql(self, impute: bool = False, eps: float = 0.0) -> str:
        """Return the SQL expression for the standardised feature."""
        value = finite_sql(self.feature)
        if impute:
            value = f"coalesce({value}, {to_double_literal(self.median)})"
        divisor = None if self.scale is None else self.scale + eps
        return (
            f"({value} - {to_double_literal(self.mean)}) / {to_double_literal(divisor)}"
        )


def _with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in exprs.items()})


def fit_feature_stats(
    df: DataFrame, columns: Sequence[str], impute: bool = True
) -> list[FeatureStats]:
    """Compute each column's mean and population standard deviation, plus its median if ``impute`` is set."""
    profiles = profile_columns(df, columns, medians=impute)
    return [
        FeatureStats.of(name, profile, impute) for name, profile in profiles.items()
    ]


def impute_constants(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Replace null, NaN and infinite values in each given column with that column's fill value."""
    return _with_sql_columns(
        df,
        {
            name: f"coalesce({finite_sql(name)}, {to_double_literal(v)})"
            for name, v in fill_values.items()
        },
    )


def impute_median(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, float | None]]:
    """Replace null, NaN and infinite values with the column's exact median, computed with infinities included."""
    medians = {
        name: p.median
        for name, p in profile_columns(df, columns, count_infinite=True).items()
    }
    return impute_constants(df, medians), medians


def drop_constant_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop any of ``columns`` with fewer than two distinct finite values."""
    return df.drop(
        *[
            name
            for name, p in profile_columns(df, columns, medians=False).items()
            if not p.varies
        ]
    )


def detect_constant_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Classify columns per group as varying (``kept``), ``constant`` or having no finite values (``absent``)."""
    varies_sql = ", ".join(
        f"min({finite_sql(name)}) < max({finite_sql(name)})" for name in columns
    )
    flags_df = df.groupBy(*keys).agg(expr(f"array({varies_sql}) AS varies"))

    def columns_with_flag(flag: bool | None) -> Column:
        return F.filter(
            lit(list(columns)), lambda _, i: get("varies", i).eqNullSafe(flag)
        )

    flag_by_category = {"kept": True, "constant": False, "absent": None}
    return flags_df.select(
        *keys,
        *[
            columns_with_flag(flag).alias(name)
            for name, flag in flag_by_category.items()
        ],
    )


def apply_scaling(
    df: DataFrame,
    stats: Sequence[FeatureStats],
    eps: float = SCORING_EPSILON,
    impute: bool = False,
) -> DataFrame:
    """Replace each feature with ``(value - mean) / (scale + eps)``, using previously fitted statistics."""
    check_columns(df.columns, [s.feature for s in stats], "The table")
    return _with_sql_columns(df, {s.feature: s.sql(impute, eps) for s in stats})


def scaled_feature_array(
    stats: Sequence[FeatureStats], eps: float = SCORING_EPSILON, impute: bool = False
) -> Column:
    """Return the features scaled as in :func:`apply_scaling` as one array column, in the order of ``stats``."""
    return expr(
        f"cast(array({', '.join(s.sql(impute, eps) for s in stats)}) AS array<double>)"
    )


def standardize(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[FeatureStats]]:
    """Z-score columns using the population standard deviation. Constant columns become 0, non-finite values null."""
    stats = fit_feature_stats(df, columns, impute=False)
    return apply_scaling(df, stats, eps=0.0), stats


def standardize_target(
    df: DataFrame, target: str, output_col: str
) -> tuple[DataFrame, FeatureStats]:
    """Add the z-score of ``target`` as ``output_col``, leaving the target column unchanged."""
    (stats,) = fit_feature_stats(df, [target], impute=False)
    return _with_sql_columns(df, {output_col: stats.sql()}), stats


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rescale columns to [0, 1]. Constant columns become 0 and non-finite values become null."""
    exprs = {}
    for name, profile in profile_columns(df, columns, medians=False).items():
        # Dividing by two is exact and prevents the range from overflowing.
        half_range = profile.high / 2 - profile.low / 2 if profile.varies else 1.0
        exprs[name] = (
            f"({finite_sql(name)} / 2 - {to_double_literal(profile.low)} / 2) / {to_double_literal(half_range or 1.0)}"
        )
    return _with_sql_columns(df, exprs)


def feature_stats_to_df(
    spark: SparkSession, stats: Sequence[FeatureStats]
) -> DataFrame:
    """Convert the statistics to a DataFrame keyed by ``feature``, with ``ordinal`` preserving their order."""
    rows = [
        (s.feature, i, s.median, s.mean, s.scale, s.kept, s.n_missing)
        for i, s in enumerate(stats, start=1)
    ]
    schema = "feature string, ordinal int, median double, mean double, scale double, kept boolean, n_missing bigint"
    return create_local_df(spark, rows, schema)
