"""Pairwise-complete Pearson correlations: each column pair uses the rows where both values are finite.

``r`` is null, never NaN or an error, if there are fewer than two such rows or either column is constant
on them. Constant columns are detected by comparing min and max, which is immune to rounding error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, posexplode, try_divide

from panelcast.functions.expressions import finite_sql, quoted
from panelcast.tasks import group_row_indices

_MOMENTS = (
    "n",
    "mean_x",
    "mean_y",
    "sxx",
    "syy",
    "sxy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)
_ROWS_PER_CHUNK = 250_000
_ROWS_PER_SLAB = 2_048
_MAX_GROUPS_HELD = 1_024


def _pearson_sql(has_variance: str, sxx: str, syy: str, sxy: str) -> str:
    r = f"try_divide({sxy}, sqrt({sxx}) * sqrt({syy}))"
    return f"CASE WHEN {has_variance} AND abs({r}) < 2 THEN greatest(-1D, least(1D, {r})) END AS r"


def correlate_pairs(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``r`` per group from the nullable columns ``x`` and ``y``."""
    complete_pairs = pairs.selectExpr(
        *by, "if(y IS NULL, null, x) AS x", "if(x IS NULL, null, y) AS y"
    )
    r = _pearson_sql(
        "min(x) < max(x) AND min(y) < max(y)",
        "var_pop(x)",
        "var_pop(y)",
        "covar_pop(x, y)",
    )
    return complete_pairs.groupBy(*by).agg(count("x").alias("n_pairs"), expr(r))


def cross_correlation(
    df: DataFrame,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``left_column, right_column, n_pairs, r`` for a small correlation submatrix, per non-empty group."""

    def unpivot(columns: Sequence[str], index_col: str, value_col: str):
        values_sql = ", ".join(f"double({finite_sql(name)})" for name in columns)
        return posexplode(expr(f"array({values_sql})")).alias(index_col, value_col)

    pairs = df.select("*", unpivot(left_cols, "i", "x")).select(
        "*", unpivot(right_cols, "j", "y")
    )
    return _label_column_pairs(
        correlate_pairs(pairs, [*by, "i", "j"]), by, left_cols, right_cols
    )


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    upper_only: bool = False,
) -> DataFrame:
    """Return ``left_column, right_column, n_pairs, r`` for all pairs of ``columns``, per non-empty group.

    Unpivoting would multiply the row count by the number of pairs. Instead, each task pre-aggregates its
    rows into centred moments per group and pair with NumPy, and Spark merges the partial results. With
    ``upper_only``, each pair of distinct columns is listed once, in the order of ``columns``.
    """
    inputs = df.selectExpr(
        *by, *[f"double({quoted(name)}) AS value_{i}" for i, name in enumerate(columns)]
    )
    fields = [f"{key} {dtype}" for key, dtype in inputs.dtypes[: len(by)]]
    fields += ["i bigint", "j bigint", *(f"{moment} double" for moment in _MOMENTS)]
    keys = list(by)
    partials = inputs.mapInArrow(
        lambda batches: _partial_moments(batches, keys), ", ".join(fields)
    )

    pair_window = Window.partitionBy(*by, "i", "j")
    pooled_means = {
        side: try_divide(
            expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "xy"
    }
    mean_deltas = {
        f"d{side}": col(f"mean_{side}") - mean for side, mean in pooled_means.items()
    }
    r = _pearson_sql(
        "min(min_x) < max(max_x) AND min(min_y) < max(max_y)",
        *(f"sum(s{a}{b} + n * d{a} * d{b})" for a, b in ("xx", "yy", "xy")),
    )
    upper_triangle = (
        partials.withColumns(mean_deltas)
        .groupBy(*by, "i", "j")
        .agg(expr("sum(bigint(n)) AS n_pairs"), expr(r))
    )
    if upper_only:
        return _label_column_pairs(upper_triangle.filter("i < j"), by, columns, columns)
    full_matrix = upper_triangle.selectExpr(
        *by,
        "inline(array_distinct(array(struct(i, j), struct(j AS i, i AS j))))",
        "n_pairs",
        "if(i = j AND r IS NOT NULL, 1D, r) AS r",
    )
    return _label_column_pairs(full_matrix, by, columns, columns)


def _label_column_pairs(
    df: DataFrame,
    by: Sequence[str],
    left_cols: Sequence[str],
    right_cols: Sequence[str],
) -> DataFrame:
    labels = get(lit(list(left_cols)), "i").alias("left_column"), get(
        lit(list(right_cols)), "j"
    ).alias("right_column")
    return df.select(*by, *labels, "n_pairs", "r")


def _partial_moments(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of ``_MOMENTS`` per group and pair in a partition, or several if too many groups force a flush."""
    moments_by_key: dict[tuple, _Moments] = {}
    key_types: list[pa.DataType] = []

    def flush() -> Iterator[pa.RecordBatch]:
        while moments_by_key:
            key, m = moments_by_key.popitem()
            i, j = np.triu_indices(len(m.n))
            key_arrays = [
                pa.repeat(pa.scalar(value, dtype), len(i))
                for value, dtype in zip(key, key_types)
            ]
            matrices = (
                m.n,
                m.mean,
                m.mean.T,
                m.sxx,
                m.sxx.T,
                m.sxy,
                m.low,
                m.high,
                m.low.T,
                m.high.T,
            )
            yield pa.record_batch(
                [*key_arrays, i, j, *(matrix[i, j] for matrix in matrices)],
                [*keys, "i", "j", *_MOMENTS],
            )

    for chunk in _coalesce_batches(batches):
        key_types = chunk.schema.types[: len(keys)]
        values = np.stack([column.to_numpy() for column in chunk.columns[len(keys) :]])
        for key, row_indices in group_row_indices(chunk, keys):
            for start in range(0, len(row_indices), _ROWS_PER_SLAB):
                partial = _Moments.of(
                    values.take(row_indices[start : start + _ROWS_PER_SLAB], axis=1)
                )
                moments_by_key[key] = (
                    moments_by_key[key].pool(partial)
                    if key in moments_by_key
                    else partial
                )
            if len(moments_by_key) > _MAX_GROUPS_HELD:
                yield from flush()
    yield from flush()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Concatenate small batches so that each group is aggregated in fewer, larger chunks."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class _Moments:
    """Pairwise moment matrices. Entry ``[x, y]`` describes column x on the rows where both x and y are finite."""

    n: np.ndarray
    mean: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _Moments:
        """Compute moments from a (columns, rows) array, centring each pair on its own means for numerical stability."""
        is_finite = np.isfinite(values)
        values = np.where(is_finite, values, 0.0)
        m = cls(*np.zeros((6, len(values), len(values))))
        for y in range(len(values)):
            both_finite = is_finite & is_finite[y]
            m.n[:, y] = both_finite.sum(axis=1)
            divisor = np.maximum(m.n[:, y], 1)
            m.mean[:, y] = values @ is_finite[y] / divisor
            dx = (values - m.mean[:, y, None]) * both_finite
            dy = values[y] - (both_finite @ values[y] / divisor)[:, None]
            m.sxx[:, y], m.sxy[:, y] = np.vecdot(dx, dx), np.vecdot(dx, dy)
            m.low[:, y] = values.min(axis=1, where=both_finite, initial=np.inf)
            m.high[:, y] = values.max(axis=1, where=both_finite, initial=-np.inf)
        return m

    def pool(self, other: _Moments) -> _Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / np.maximum(n, 1)
        weighted_delta = self.n * other_weight * delta
        comoments = (
            self.sxx + other.sxx + weighted_delta * delta,
            self.sxy + other.sxy + weighted_delta * delta.T,
        )
        extrema = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return _Moments(n, self.mean + other_weight * delta, *comoments, *extrema)
