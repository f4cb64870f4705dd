"""Build standardised training samples from a gap-filled panel, for several targets at once."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, pmod, xxhash64

from panelcast.functions.numbers import is_finite
from panelcast.models.forecaster import Forecaster
from panelcast.models.passes import Arrays
from panelcast.operators.columns import unpivot_columns, union_by_name
from panelcast.operators.scaling import FeatureStats, scaled_feature_array
from panelcast.operators.sequences import build_training_windows
from panelcast.operators.statistics import ColumnProfile, profile_subsets
from panelcast.session import materialize
from panelcast.sources import files
from panelcast.spec import HORIZON, LOOKBACK, SEED, PanelSpec

# Approximate range of samples per partition for learners with additive statistics; partitions grow with the data.
_FEW_SAMPLES, _MANY_SAMPLES = 2_000, 100_000
# Each task sends its cross products on every pass. Pre-shuffled partitions skip the sample sort,
# so they can be larger, which reduces that overhead.
_PRESHUFFLE_SCALE = 4


@dataclass(frozen=True)
class TargetStats:
    """The window shape and scaling statistics for one target's samples.

    ``features`` includes the target itself, and is fitted on the ``n_rows`` rows where the target is finite.
    """

    target: str
    n_rows: int
    features: tuple[FeatureStats, ...]
    lookback: int = LOOKBACK
    horizon: int = HORIZON

    @classmethod
    def from_dict(cls, fields: Mapping) -> TargetStats:
        return cls(
            **{
                **fields,
                "features": tuple(FeatureStats(**s) for s in fields["features"]),
            }
        )

    @property
    def inputs(self) -> tuple[FeatureStats, ...]:
        """The non-constant features, in order. Only these are used as model inputs."""
        return tuple(stats for stats in self.features if stats.kept)

    @property
    def output(self) -> FeatureStats:
        return next(stats for stats in self.features if stats.feature == self.target)

    def forecaster(self, kind: str, params: Arrays) -> Forecaster:
        return Forecaster(
            kind, self.inputs, self.output, params, self.lookback, self.horizon
        )


def fit_target_stats(
    panel: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
) -> dict[str, TargetStats]:
    """Fit medians, means and scales for every target in shared passes. Lagged targets are also used as features."""
    features = list(dict.fromkeys([*features, *targets]))
    long_df = unpivot_columns(
        panel, features, {target: target for target in targets}, "target"
    ).filter(is_finite("value"))
    profiles = profile_subsets(long_df, features, col("target"))
    stats_by_target = {}
    for target in targets:
        column_profiles = profiles.get(target) or dict.fromkeys(
            features, ColumnProfile()
        )
        stats = tuple(
            FeatureStats.of(name, profile, imputed=True)
            for name, profile in column_profiles.items()
        )
        stats_by_target[target] = TargetStats(
            target, column_profiles[target].n_rows, stats, lookback, horizon
        )
    return stats_by_target


def write_target_stats(
    spark: SparkSession, stats: Mapping[str, TargetStats], directory: str
) -> None:
    files.write_arrays(
        spark, directory, [asdict(target_stats) for target_stats in stats.values()], {}
    )


def read_target_stats(spark: SparkSession, directory: str) -> dict[str, TargetStats]:
    """Return the statistics most recently written to ``directory``, or an empty dict if there are none."""
    metadata, _ = files.read_arrays(spark, directory) or ([], {})
    return {stats.target: stats for stats in map(TargetStats.from_dict, metadata)}


def build_training_samples(
    panel: DataFrame,
    spec: PanelSpec,
    stats: Mapping[str, TargetStats],
    dealt: bool = False,
) -> DataFrame:
    """For each ``target``, drop rows where it is missing, impute, standardise, and build sliding windows.

    If ``dealt`` is set, whole series are first hash-partitioned as in :func:`shuffle_samples`. This suffices for
    learners with additive statistics, and avoids shuffling or sorting the samples, which repeat each row many times.
    """
    ((lookback, horizon),) = {
        (target_stats.lookback, target_stats.horizon) for target_stats in stats.values()
    }
    scaled_df = union_by_name(
        panel.filter(is_finite(target)).select(
            lit(target).alias("target"),
            *spec.keys,
            scaled_feature_array(target_stats.inputs, eps=0.0, impute=True).alias(
                "inputs"
            ),
            expr(target_stats.output.sql()).alias("scaled_target"),
        )
        for target, target_stats in stats.items()
    )
    series_spec = replace(spec, entity=("target", *spec.entity), attrs=())
    if not dealt:
        return build_training_windows(
            scaled_df, series_spec, col("inputs"), "scaled_target", lookback, horizon
        )
    n_partitions, partition_id = _assign_partitions(
        xxhash64(lit(SEED + 1), *spec.entity), stats, scale=_PRESHUFFLE_SCALE
    )
    scaled_df = scaled_df.withColumn("training_task", partition_id).repartitionById(
        n_partitions, "training_task"
    )
    series_spec = replace(series_spec, entity=("training_task", *series_spec.entity))
    return build_training_windows(
        scaled_df, series_spec, col("inputs"), "scaled_target", lookback, horizon
    ).drop("training_task")


def shuffle_samples(
    samples: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, TargetStats],
    shards: int | None = None,
) -> DataFrame:
    """Shuffle samples evenly into single-target partitions and checkpoint them for repeated passes.

    Each target gets ``shards`` partitions, or by default a number based on the row count. Partition contents
    and order depend only on that number and the data, so training is reproducible on any cluster.
    """
    key_hash = xxhash64(lit(SEED + 1), *keys)
    return materialize(
        samples.repartitionById(
            *_assign_partitions(key_hash, stats, shards)
        ).sortWithinPartitions(key_hash)
    )


def _assign_partitions(
    key_hash: Column,
    stats: Mapping[str, TargetStats],
    shards: int | None = None,
    scale: int = 1,
) -> tuple[int, Column]:
    """Return the partition count and a partition ID column derived from each row's target and ``key_hash``."""
    n_rows = max(target_stats.n_rows for target_stats in stats.values()) // scale
    n_shards = shards or 1 + max(
        math.isqrt(n_rows // _FEW_SAMPLES), n_rows // _MANY_SAMPLES
    )
    partition_id = (
        pmod(key_hash, lit(n_shards)) * len(stats)
        + array_position(lit(list(stats)), col("target"))
        - 1
    )
    return n_shards * len(stats), partition_id.cast("int")
