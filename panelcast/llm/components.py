"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from panelcast.llm.frames import checkpoint
from panelcast.session import resolve_output_dir
from panelcast.sources.files import WriterOwnedFiles
from panelcast.sources.tables import write_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` and its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted. In each iteration, a node hooks onto the smallest node
    adjacent to its smaller neighbours, and each edge is relabelled with the minimum neighbours of its endpoints,
    so path lengths halve until only star graphs remain. Every step is an aggregation or join that Spark can
    split across tasks, so node degree is not limited.
    """
    spark = pairs_df.sparkSession
    temp_files = WriterOwnedFiles(pairs_df.sparkSession)
    edges_df = pairs_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    while True:
        # Write to storage rather than checkpointing. A checkpoint keeps Spark's size estimate, which the joins
        # cube on every iteration until query planning stalls.
        edges_dir = resolve_output_dir(spark, "links")
        edges_df = write_table(edges_df, edges_dir)
        temp_files.supersede(edges_dir)
        adjacency_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        ).filter("node != other")
        nodes_df = checkpoint(
            adjacency_df.groupBy("node").agg(
                F.min("other").alias("first"), F.max("other").alias("last")
            )
        )
        if not nodes_df.filter("first < node AND first < last").count():
            temp_files.remove_all_but(set())
            return nodes_df.filter("first < node").select(
                "node", col("first").alias("component")
            )
        edges_df = _contract_edges(
            edges_df, nodes_df.select("node", least("node", "first"))
        )


def _contract_edges(edges_df: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Run one contraction step, keeping every relabelled edge but only the smallest hook target per node."""
    joined_df = edges_df.join(min_neighbours_df.toDF("high", "x"), "high").join(
        min_neighbours_df.toDF("low", "y"), "low"
    )
    hook_and_edge_expr = (
        "stack(2, high, null, greatest(x, y), least(x, y)) AS (high, moved)"
    )
    candidates_df = joined_df.selectExpr(
        hook_and_edge_expr, "least(x, y) AS low"
    ).filter("high != low")
    return (
        candidates_df.groupBy("high", "moved")
        .agg(F.min("low").alias("low"))
        .drop("moved")
    )
