"""Row filters and audit counts of the rows they drop."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from panelcast.functions.expressions import column, quoted
from panelcast.spec import PanelSpec


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``, using predicates that push down to the Parquet scan."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"NOT isnan({quoted(name)})" for name in columns if name in float_cols
    ]
    return df.filter(" AND ".join(predicates)) if predicates else df


def is_known_entity(code_col: str, attr_col: str, sentinel: str = "00") -> Column:
    """Return true where a lookup matched the entity: ``attr_col`` is not null and ``code_col`` is not ``sentinel``."""
    return column(attr_col).isNotNull() & (column(code_col) != sentinel)


def filter_known_entities(
    df: DataFrame, code_col: str, attr_col: str, sentinel: str = "00"
) -> DataFrame:
    """Drop the rows for which a lookup fell back to its default values."""
    return df.filter(is_known_entity(code_col, attr_col, sentinel))


def filter_category(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Keep the rows where ``col_name`` equals ``value``."""
    return df.filter(column(col_name) == lit(value))


def filter_periods(
    df: DataFrame, spec: PanelSpec, start: object, end: object
) -> DataFrame:
    """Keep the periods from ``start`` to ``end``, inclusive."""
    return df.filter(column(spec.period).between(start, end))


def audit_filters(
    df: DataFrame, rules: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """Count the rows before and after each filter in a chain, in a single pass.

    Returns ``rule, rows_before, rows_after, rows_dropped``; rules are applied cumulatively, in order.
    If ``df`` is pre-aggregated, ``weight`` names the column that holds each group's row count.
    """
    row_weight = column(weight) if weight else lit(1)
    cumulative_predicates = accumulate(rules.values(), and_, initial=lit(True))
    counts = [
        coalesce(F.sum(when(predicate, row_weight)), lit(0)).alias(f"left_{i}")
        for i, predicate in enumerate(cumulative_predicates)
    ]
    rule_stats = [
        struct(
            lit(name).alias("rule"),
            col(f"left_{i}").alias("rows_before"),
            col(f"left_{i + 1}").alias("rows_after"),
        )
        for i, name in enumerate(rules)
    ]
    audit = df.agg(*counts).select(inline(array(*rule_stats)))
    return audit.withColumn("rows_dropped", expr("rows_before - rows_after"))
