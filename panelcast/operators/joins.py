"""Lookups by name, panel assembly and skew-aware joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    lower,
    octet_length,
    struct,
    to_json,
)

from panelcast.functions.expressions import column

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 << 20


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark a materialised DataFrame for broadcast if its estimated size fits ``max_bytes``. Otherwise joins shuffle."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def join_group_columns(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add group-level columns to each row with a null-safe inner join on ``keys``.

    ``groups`` should be materialised, and its ``size`` column holds each group's row count. If there
    are few groups, all are broadcast. Otherwise only the hot keys are: fewer than ``max_broadcast_rows``
    groups can each hold more than ``1 / max_broadcast_rows`` of the rows. The remaining keys go
    through a shuffle join without skew.
    """
    n_groups, n_rows = groups.agg(count("*"), F.sum(size)).first()
    aliases = {key: f"group_{key}" for key in keys}
    lookup = groups.withColumnsRenamed(aliases)
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if n_groups <= max_broadcast_rows:
        joined = df.join(broadcast(lookup), join_condition)
    else:
        hot_groups = broadcast(lookup.filter(col(size) > n_rows / max_broadcast_rows))
        cold_rows = df.join(hot_groups, join_condition, "left_anti")
        joined = df.join(hot_groups, join_condition).unionByName(
            cold_rows.join(lookup, join_condition)
        )
    return joined.drop(*aliases.values(), size)


def enrich_with_default(
    df: DataFrame, dim: DataFrame, name_col: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Left-join ``dim`` on its first column of lower-case names. ``name_col`` is lower-cased but not trimmed.

    ``defaults`` maps each column to add to its fallback value for unmatched names.
    """
    lookup = dim.select(column(dim.columns[0]).alias("lookup_name"), *defaults)
    joined = df.join(
        lookup, lower(column(name_col)) == col("lookup_name"), "left"
    ).drop("lookup_name")
    return joined.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )


def resolve_key(df: DataFrame, lookup: DataFrame, name_col: str) -> DataFrame:
    """Join the lower-cased ``name_col`` to the first column of ``lookup``, adding the rest and dropping unmatched rows."""
    renamed = lookup.withColumnRenamed(lookup.columns[0], "lookup_name")
    return df.join(renamed, lower(column(name_col)) == col("lookup_name")).drop(
        "lookup_name"
    )


def left_join_to_spine(
    spine: DataFrame, sources: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join sources with one row per key onto the spine, which defines the rows of the panel."""
    panel = spine
    for source in sources:
        duplicate_cols = sorted(set(panel.columns) & set(source.columns) - set(keys))
        if duplicate_cols:
            raise ValueError(
                f"Two sources both have the columns: {', '.join(duplicate_cols)}"
            )
        panel = panel.join(source, list(keys), "left")
    return panel
