"""Column selection and validation. These helpers only read the schema and never trigger a Spark job."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import NumericType

from panelcast.functions.expressions import column, quoted

log = logging.getLogger(__name__)


def normalize_names(names: Iterable[str], underscores: bool = False) -> list[str]:
    """Trim and lower-case names, raising ``ValueError`` if that produces duplicates."""
    normalized = [name.strip().lower() for name in names]
    if underscores:
        normalized = [name.replace(" ", "_") for name in normalized]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if duplicates:
        raise ValueError(
            f"Several headers become the same name: {', '.join(duplicates)}"
        )
    return normalized


def normalize_headers(df: DataFrame, underscores: bool = False) -> DataFrame:
    """Trim and lower-case the column names, optionally replacing spaces with underscores."""
    return df.toDF(*normalize_names(df.columns, underscores))


def check_columns(
    available: Collection[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``source_name``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source_name} lacks required columns: {', '.join(missing)}")


def check_distinct_names(*column_groups: Iterable[str]) -> None:
    """Raise ``ValueError`` if combining the column groups would produce duplicate names, ignoring case."""
    counts = Counter(name.lower() for group in column_groups for name in group)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise ValueError(
            f"The result would have several columns named: {', '.join(duplicates)}"
        )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There are no tables to append.")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_required_columns(
    dfs: Mapping[str, DataFrame], required: Sequence[str], on_missing: str = "raise"
) -> DataFrame:
    """Union the named inputs that have all ``required`` columns; ``skip`` or ``raise`` on the others."""
    if on_missing not in ("skip", "raise"):
        raise ValueError(f"on_missing must be 'skip' or 'raise', not {on_missing!r}")
    valid_dfs = []
    for name, df in dfs.items():
        try:
            check_columns(df.columns, required, name)
        except ValueError as exc:
            if on_missing == "raise":
                raise
            log.warning("Skipped: %s", exc)
        else:
            valid_dfs.append(df)
    return union_by_name(valid_dfs)


def select_existing(
    df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``rename``, then select ``columns`` in the given order, skipping any that don't exist."""
    source_names = {(rename or {}).get(name, name): name for name in df.columns}
    return df.selectExpr(
        *[
            f"{quoted(source_names[name])} AS {quoted(name)}"
            for name in columns
            if name in source_names
        ]
    )


def select_numeric(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Select the numeric columns, except those in ``exclude``."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return select_existing(df, [name for name in numeric_cols if name not in exclude])


def select_matching(
    df: DataFrame, substrings: Sequence[str], ignore_case: bool = True
) -> DataFrame:
    """Select the columns whose name contains any of ``substrings``."""
    fold_case = str.lower if ignore_case else str
    return select_existing(
        df,
        [
            name
            for name in df.columns
            if any(fold_case(s) in fold_case(name) for s in substrings)
        ],
    )


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, such as parsed text, so that each is evaluated only once per row.

    With ``withColumns``, Spark inlines the whole expression into every filter on the new column,
    including the null checks it infers from joins. A single-row generator prevents that, while
    filters on other columns are still pushed down to the scan.
    """
    return df.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def unpivot_columns(
    df: DataFrame, keep: Sequence[str], columns: Mapping[str, str], label_col: str
) -> DataFrame:
    """Unpivot to one row per input row and ``columns`` entry, with its key in ``label_col`` and its data in ``value``."""
    entries = [
        struct(lit(key).alias(label_col), column(name).alias("value"))
        for key, name in columns.items()
    ]
    return df.select(*map(column, keep), inline(array(*entries)))


def select_outcome(
    df: DataFrame,
    outcome: str | None,
    columns_by_outcome: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns, ``outcome`` and ``value`` for one outcome, or for all if ``outcome`` is None."""
    selected = (
        columns_by_outcome
        if outcome is None
        else {outcome: columns_by_outcome[outcome]}
    )
    return unpivot_columns(df, keep, selected, "outcome")
