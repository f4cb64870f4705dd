"""Compute cell-level diffs between two versions of a keyed table, and apply them as patches.

Each version must have one row per key. Keys are compared null-safely, and a null cell is treated as absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    map_contains_key,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from panelcast.functions.expressions import column
from panelcast.operators.columns import check_distinct_names

SIDES = ("old", "new")


def _to_keyed_structs(df: DataFrame, keys: Sequence[str], payload: Column) -> DataFrame:
    """Pack ``keys`` into a ``key`` struct. Null struct fields compare equal, so a join on ``key`` is null-safe."""
    return df.select(struct(*map(column, keys)).alias("key"), payload)


def diff_cells(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sides: tuple[str, str] = SIDES,
) -> DataFrame:
    """Return one row per key and ``measure`` whose value differs between the tables. ``columns`` must share a type.

    Each row has both values, named after ``sides``, a ``change`` of ``added``, ``removed`` or ``changed``, and
    ``key_in``, the side that contains the key or ``both``. Values are compared exactly. Whole rows are joined
    first, and only those that differ are unpivoted.
    """
    old_value_col, new_value_col = (f"{side}_value" for side in sides)
    check_distinct_names(
        keys, ["measure", old_value_col, new_value_col, "change", "key_in"]
    )
    values = array(*map(column, columns))
    joined = _to_keyed_structs(old, keys, values.alias("old")).join(
        _to_keyed_structs(new, keys, values.alias("new")), "key", "full"
    )
    unpivoted = joined.filter("NOT old <=> new").select(
        "*", posexplode(lit(list(columns))).alias("place", "measure")
    )
    old_value = get("old", "place")
    new_value = get("new", "place")
    return unpivoted.filter(~old_value.eqNullSafe(new_value)).select(
        "key.*",
        "measure",
        old_value.alias(old_value_col),
        new_value.alias(new_value_col),
        when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        when(isnull("new"), sides[0])
        .when(isnull("old"), sides[1])
        .otherwise("both")
        .alias("key_in"),
    )


def apply_cell_diffs(
    old: DataFrame,
    diffs: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sides: tuple[str, str] = SIDES,
) -> DataFrame:
    """Apply all or part of a :func:`diff_cells` result to ``old``, returning ``keys`` and ``columns``.

    Rows whose values all end up null are dropped. The operation is idempotent.
    """
    change = struct("measure", column(f"{sides[1]}_value")).alias("change")
    patch = map_from_entries(collect_list("change")).alias("patch")
    patches = _to_keyed_structs(diffs, keys, change).groupBy("key").agg(patch)
    joined = _to_keyed_structs(
        old, keys, struct(*map(column, columns)).alias("old")
    ).join(patches, "key", "full")
    patched_values = [
        when(map_contains_key("patch", name), col("patch")[name]).otherwise(
            col("old")[name]
        )
        for name in columns
    ]
    non_empty_rows = joined.filter(coalesce(*patched_values).isNotNull())
    return non_empty_rows.select(
        "key.*", *[value.alias(name) for value, name in zip(patched_values, columns)]
    )
