"""Persist fitted feature statistics as tables, so that scoring uses the same values as training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.columns import normalize_headers, select_existing
from panelcast.operators.scaling import FeatureStats, feature_stats_to_df
from panelcast.session import collect_bounded, create_local_df
from panelcast.sources import files
from panelcast.sources.tables import write_table

MAX_FEATURES = 4_096


def save_feature_stats(
    spark: SparkSession, stats: Sequence[FeatureStats], path: str
) -> None:
    write_table(feature_stats_to_df(spark, stats).coalesce(1), path)


def load_feature_stats(spark: SparkSession, path: str) -> list[FeatureStats]:
    return feature_stats_from_df(
        normalize_headers(
            spark.read.parquet(files.require_path(spark, path, "feature statistics"))
        )
    )


def feature_stats_from_df(df: DataFrame) -> list[FeatureStats]:
    """Collect ``feature, ordinal, median, mean, scale`` rows as :class:`FeatureStats`, sorted by ascending ordinal."""
    stats_df = select_existing(
        df, ["ordinal", *(field.name for field in fields(FeatureStats))]
    )
    rows = sorted(
        collect_bounded(stats_df, MAX_FEATURES, "feature statistics"),
        key=lambda row: row[:2],
    )
    return [FeatureStats(**dict(zip(stats_df.columns[1:], row[1:]))) for row in rows]


def save_medians(
    spark: SparkSession, medians: Mapping[str, float | None], path: str
) -> None:
    write_table(
        create_local_df(
            spark, medians.items(), "feature string, median double"
        ).coalesce(1),
        path,
    )
