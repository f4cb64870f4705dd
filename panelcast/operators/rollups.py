"""Single-scan hierarchical subtotals, and day bitmaps for exact distinct-day counts that can be rolled up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    get,
    grouping_id,
    lit,
    when,
)

from panelcast.functions.expressions import column, quoted

# A day bitmap is an array of 64-bit words, with one bit per day of the year.
_BITMAP_WORD_INDEXES = range(366 // 64 + 1)


def roll_up(
    df: DataFrame,
    top_level: str,
    levels: Mapping[str, str],
    *aggregates: Column,
    by: Sequence[str] = (),
    total: object = None,
    unknown: object = None,
) -> DataFrame:
    """Compute ``aggregates`` per ``by`` group for ``top_level`` and each of ``levels``, given from coarsest to finest.

    ``levels`` maps each level name to the grouping key it adds, and the ``level`` column identifies each row's level.
    Rolled-up keys are labelled ``total``. Null keys in the data form their own group, labelled ``unknown``.
    """
    level_cols = [column(key) for key in levels.values()]
    by_cols = [column(name) for name in by]
    grouping_sets = [
        [*by_cols, *level_cols[:depth]] for depth in range(len(level_cols) + 1)
    ]
    depth = len(level_cols) - bit_count(grouping_id())
    grouped = df.groupingSets(grouping_sets, *by_cols, *level_cols).agg(
        depth.alias("level"), *aggregates
    )
    key_labels = {
        key: when(col("level") > i, coalesce(column(key), lit(unknown))).otherwise(
            lit(total)
        )
        for i, key in enumerate(levels.values())
    }
    leading_cols = ["level", *key_labels, *by]
    labelled = grouped.withColumns(
        {**key_labels, "level": get(lit([top_level, *levels]), "level")}
    )
    return labelled.select(
        *map(
            column,
            [
                *leading_cols,
                *(name for name in labelled.columns if name not in leading_cols),
            ],
        )
    )


def day_bitmap_agg(day_of_year: str, condition: str = "true") -> Column:
    """Aggregate the days of rows matching the SQL ``condition`` into a 48-byte bitmap. All must be in the same year."""
    day = quoted(day_of_year)
    word_exprs = (
        f"bit_or(if(({condition}) AND {day} DIV 64 = {word}, shiftleft(1L, {day} % 64), 0L))"
        for word in _BITMAP_WORD_INDEXES
    )
    return expr(f"array({', '.join(word_exprs)})")


def count_bitmap_days(bitmap_col: str) -> Column:
    """Aggregate a column of :func:`day_bitmap_agg` bitmaps into a count of distinct days."""
    return expr(
        f"bigint({' + '.join(f'bit_count(bit_or({quoted(bitmap_col)}[{word}]))' for word in _BITMAP_WORD_INDEXES)})"
    )
