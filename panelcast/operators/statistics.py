"""Column profiling, exact medians and quantile sketches for tables of any size.

Spark's ``median`` collects every distinct value of a column in one task, so values are only collected
here once a count has shown that there are few. Larger columns use an iterative histogram search: each
pass counts the values in equal-width bins over the range containing the median, then narrows the range
to the bin that contains it. Measurement data has limited precision and converges in one or two passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, lit, posexplode

from panelcast.functions.expressions import finite_sql, quoted
from panelcast.operators.ordering import MAX_GROUPS
from panelcast.session import collect_bounded, create_local_df

MAX_VALUES_IN_ONE_TASK = 50_000
SLICES = 16_384

# With this sketch size, the rank error stays below 0.0004 with 99% confidence.
SKETCH_SIZE = 8_192

_SERIES_KEYS = ["subset", "position"]
_SeriesKey = tuple[str, int]


@dataclass(frozen=True)
class ColumnProfile:
    """Counts for one column, and summary statistics of its finite values (None if it has none)."""

    n_rows: int = 0
    n_finite: int = 0
    n_minus_infinity: int = 0
    n_plus_infinity: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    variance: float | None = None
    median: float | None = None

    @property
    def n_missing(self) -> int:
        return self.n_rows - self.n_finite

    @property
    def varies(self) -> bool:
        """Whether min and max differ. Variance is not used, as rounding error can make it nonzero for equal values."""
        return self.n_finite > 0 and self.low < self.high


@dataclass(frozen=True)
class _MedianBracket:
    """A search interval of ``size`` values from ``low`` to ``high``, with the two middle values' ranks within it.

    Histogram bins cover ``focus``, where the median is expected; values outside it go to one overflow bin per side.
    """

    low: float
    high: float
    size: int
    lower_rank: int
    upper_rank: int
    focus: tuple[float, float]


def profile_subsets(
    df: DataFrame,
    columns: Sequence[str],
    subset: Column,
    medians: bool = True,
    count_infinite: bool = False,
    max_subsets: int = MAX_GROUPS,
) -> dict[str, dict[str, ColumnProfile]]:
    """Profile each column per subset, where ``subset`` labels each row with one of at most ``max_subsets`` names.

    With ``count_infinite``, infinities are included in the median as the smallest or largest values,
    and a median that falls on one is None. Computing medians scans ``df`` several times, so it should be a
    stored table or a checkpoint.
    """
    value_array = expr(
        f"cast(array({', '.join(map(quoted, columns))}) AS array<double>)"
    )
    values_df = df.select(
        subset.alias("subset"), posexplode(value_array).alias("position", "raw")
    )
    values_df = values_df.withColumn("value", expr(finite_sql("raw")))
    agg_exprs = [
        "count(*)",
        "count(value)",
        "count_if(raw = double('-inf'))",
        "count_if(raw = double('inf'))",
    ]
    agg_exprs += ["min(value)", "max(value)", "avg(value)", "var_pop(value)"]
    rows = collect_bounded(
        values_df.groupBy(*_SERIES_KEYS).agg(*map(expr, agg_exprs)),
        max_subsets * len(columns),
        "column profiles",
    )
    profiles = {
        (name, position): ColumnProfile(*stats) for name, position, *stats in rows
    }
    median_by_key = (
        _exact_medians(values_df.filter("value IS NOT NULL"), profiles, count_infinite)
        if medians
        else {}
    )
    result: dict[str, dict[str, ColumnProfile]] = {}
    for (name, position), profile in sorted(profiles.items()):
        if profile.n_finite and not profile.varies:
            profile = replace(profile, mean=profile.low, variance=0.0)
        result.setdefault(name, {})[columns[position]] = replace(
            profile, median=median_by_key.get((name, position))
        )
    return result


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    medians: bool = True,
    count_infinite: bool = False,
) -> dict[str, ColumnProfile]:
    """Profile each of ``columns`` over all rows."""
    subsets = profile_subsets(df, columns, lit("all"), medians, count_infinite)
    return subsets.get("all") or dict.fromkeys(columns, ColumnProfile())


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise each column's finite values: counts, exact median, mean, sample and population SD, min and max."""
    rows = []
    for ordinal, (name, p) in enumerate(profile_columns(df, columns).items(), start=1):
        sample_sd = (
            math.sqrt(p.variance * p.n_finite / (p.n_finite - 1))
            if p.n_finite > 1
            else None
        )
        population_sd = math.sqrt(p.variance) if p.n_finite else None
        rows.append(
            (
                name,
                ordinal,
                p.n_finite,
                p.n_missing,
                p.median,
                p.mean,
                sample_sd,
                population_sd,
                p.low,
                p.high,
            )
        )
    schema = """measure string, ordinal int, n_finite bigint, n_missing bigint, median double, mean double,
                sample_sd double, population_sd double, min_value double, max_value double"""
    return create_local_df(df.sparkSession, rows, schema)


def _exact_medians(
    values_df: DataFrame,
    profiles: dict[_SeriesKey, ColumnProfile],
    count_infinite: bool,
) -> dict[_SeriesKey, float]:
    brackets = {}
    for key, profile in profiles.items():
        n_below, n_above = (
            (profile.n_minus_infinity, profile.n_plus_infinity)
            if count_infinite
            else (0, 0)
        )
        total = n_below + profile.n_finite + n_above
        lower = (total + 1) // 2 - n_below
        upper = total // 2 + 1 - n_below
        if lower >= 1 and upper <= profile.n_finite:
            brackets[key] = _MedianBracket(
                profile.low,
                profile.high,
                profile.n_finite,
                lower,
                upper,
                _median_search_range(profile),
            )

    medians: dict[_SeriesKey, float] = {}
    while brackets:
        bounds_df = create_local_df(
            values_df.sparkSession,
            [
                (*key, b.low, b.high, b.lower_rank, b.upper_rank, *b.focus)
                for key, b in brackets.items()
            ],
            """subset string, position int, low double, high double, lower_rank bigint, upper_rank bigint,
               start double, stop double""",
        )
        candidates_df = values_df.join(broadcast(bounds_df), _SERIES_KEYS).filter(
            "value BETWEEN low AND high"
        )
        if all(bracket.size <= MAX_VALUES_IN_ONE_TASK for bracket in brackets.values()):
            return medians | _medians_by_sorting(candidates_df)
        resolved, brackets = _narrow_brackets(candidates_df, brackets)
        medians |= resolved
    return medians


def _median_search_range(profile: ColumnProfile) -> tuple[float, float]:
    """Bound the median to one standard deviation around the mean, much tighter than min/max when there are outliers."""
    stddev = math.sqrt(profile.variance)
    start = profile.mean - stddev
    stop = profile.mean + stddev
    return (
        (max(start, profile.low), min(stop, profile.high))
        if start < stop
        else (profile.low, profile.high)
    )


def _midpoint(lower: float, upper: float) -> float:
    return lower if lower == upper else lower / 2 + upper / 2


def _medians_by_sorting(candidates_df: DataFrame) -> dict[_SeriesKey, float]:
    """Compute medians by sorting each bracket's values. Brackets must be small enough for one task."""
    sorted_df = candidates_df.groupBy(*_SERIES_KEYS, "lower_rank", "upper_rank").agg(
        expr("sort_array(collect_list(value)) AS v")
    )
    middle_values = sorted_df.selectExpr(
        *_SERIES_KEYS, "v[lower_rank - 1]", "v[upper_rank - 1]"
    ).collect()
    return {
        (name, position): _midpoint(lower, upper)
        for name, position, lower, upper in middle_values
    }


def _narrow_brackets(
    candidates_df: DataFrame, brackets: dict[_SeriesKey, _MedianBracket]
) -> tuple[dict[_SeriesKey, float], dict[_SeriesKey, _MedianBracket]]:
    """Run one histogram pass, returning the resolved medians and narrower brackets for the remaining series."""
    # Dividing by two prevents overflow. Each endpoint gets a separate bin, so the search always makes progress.
    bin_sql = f"""CASE WHEN value >= stop THEN {SLICES + 1} WHEN value <= start THEN -1
                     ELSE coalesce(floor(try_divide(value / 2 - start / 2, stop / 2 - start / 2) * {SLICES}), 0) END"""
    histogram_df = candidates_df.groupBy(
        *_SERIES_KEYS, expr(f"{bin_sql} AS slice")
    ).agg(
        *map(expr, ["count(*) AS size", "min(value) AS low", "max(value) AS high"]),
        *map(
            expr, ["first(lower_rank) AS lower_rank", "first(upper_rank) AS upper_rank"]
        ),
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("slice")
    ) - col("size")
    median_bins_df = histogram_df.withColumn("before", n_preceding).filter(
        "before < upper_rank AND before + size >= lower_rank"
    )
    bins_by_key: dict[_SeriesKey, list] = {}
    for row in sorted(median_bins_df.collect(), key=lambda row: row.slice):
        bins_by_key.setdefault((row.subset, row.position), []).append(row)

    resolved, narrowed = {}, {}
    for key, bracket in brackets.items():
        first_bin = bins_by_key[key][0]
        last_bin = bins_by_key[key][-1]
        if first_bin is not last_bin or first_bin.low == first_bin.high:
            resolved[key] = _midpoint(first_bin.high, last_bin.low)
        else:
            ranks = (
                bracket.lower_rank - first_bin.before,
                bracket.upper_rank - first_bin.before,
            )
            narrowed[key] = _MedianBracket(
                first_bin.low,
                first_bin.high,
                first_bin.size,
                *ranks,
                focus=(first_bin.low, first_bin.high),
            )
    return resolved, narrowed


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: dict[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_finite`` and the named quantile estimates for each group and ``measure`` with finite values.

    Runs in a single pass, using one fixed-size KLL sketch per group and column, merged across tasks.
    """
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double(double({finite_sql(name)}), {SKETCH_SIZE})"
        for name in columns
    )
    sketches_df = (
        df.groupBy(*by)
        .agg(expr(f"array({sketches_sql}) AS sketches"))
        .select(*by, posexplode("sketches"))
    )
    estimates = [
        expr(f"kll_sketch_get_quantile_double(col, double({rank})) AS {quoted(name)}")
        for name, rank in quantiles.items()
    ]
    nonempty_df = sketches_df.withColumn(
        "n_finite", expr("kll_sketch_get_n_double(col)")
    ).filter("n_finite > 0")
    return nonempty_df.select(
        *by, get(lit(list(columns)), "pos").alias("measure"), "n_finite", *estimates
    )
