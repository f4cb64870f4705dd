"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Vectors are sorted along each of several random projections. A vector collides with a query on a projection if it
falls in a bucket centred on the query's projected value, which is more likely for near vectors than for far ones.
Widening the buckets replaces coarser hash tables (virtual rehashing), so one set of sorted arrays serves every
radius. Exact distances are computed only for vectors that reach the collision threshold. Based on Huang et al.,
"Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from panelcast.spec import SEED
from panelcast.tasks import batch_builder

# Approximate number of vector components per task. Queries get a separate budget of the same size.
SHARD_VALUES = 1 << 19

# Bucket half-width in radii. This value best separates vectors at the radius from slightly more distant ones.
_BUCKET_HALF_WIDTH = 1.5
# Initial search radius as a fraction of the vectors' spread, and its minimum growth factor.
_FIRST_RADIUS, _GROWTH = 1 / 8, 1.4
# Identical vectors must collide even if floating-point rounding makes their projections differ.
_ROUNDING_TOLERANCE = 1e-9
# Per-row memory overhead of the sorted arrays, in vector components. It applies even to very short vectors.
_MIN_ROW_VALUES = 64
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CollisionCountingParams:
    """LSH parameters.

    A true neighbour is found with probability at least ``recall``. More ``projections`` mean fewer false
    positives to verify.
    """

    projections: int = 96
    recall: float = 0.95
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.projections <= 1000 or not 0 < self.recall <= 1:
            raise ValueError(
                "There must be 1 to 1000 projections, and recall must be above 0 and at most 1."
            )

    def threshold(self) -> int:
        """Return the highest collision count that a vector at the radius reaches with probability ``recall``."""
        m = self.projections
        p_collision = math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2))
        cdf = accumulate(
            math.comb(m, n) * p_collision**n * (1 - p_collision) ** (m - n)
            for n in range(m)
        )
        return sum(p_miss < 1 - self.recall for p_miss in cdf)

    def directions(self, dim: int) -> np.ndarray:
        return np.random.default_rng([self.seed, dim]).standard_normal(
            (self.projections, dim)
        )


class SortedProjectionIndex:
    """Index over one shard, storing the sorted projected values and each vector's rank for every projection."""

    def __init__(self, vectors: np.ndarray, hashing: CollisionCountingParams):
        self.vectors, self.n_verified = vectors, 0
        self._directions = hashing.directions(vectors.shape[1])
        self._threshold = hashing.threshold()
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        projected = np.take_along_axis(projected, order, axis=1)
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._ranks, order, np.arange(len(vectors)), axis=1)
        self._spread = np.mean(
            projected[:, 3 * len(vectors) // 4] - projected[:, len(vectors) // 4]
        )
        # Complex numbers sort by real part first, so a single binary search covers all projections.
        self._lines = np.arange(hashing.projections)[:, None]
        self._sorted = (self._lines + 1j * projected).ravel()

    def nearest(
        self, query: np.ndarray, k: int, is_excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the ``k`` nearest vectors found, sorted by distance, then index.

        The radius grows until it contains ``k`` verified vectors, at which point it also contains any closer ones.
        """
        distances = np.full(len(self.vectors), np.inf)
        is_pending = ~is_excluded
        projected_query = (self._directions @ query)[:, None]
        k = min(k, len(distances))
        tolerance = _ROUNDING_TOLERANCE * np.abs(query).max() + np.finfo(float).tiny
        radius = _FIRST_RADIUS * self._spread + tolerance
        while True:
            collisions = self._collisions(
                projected_query, _BUCKET_HALF_WIDTH * radius + tolerance
            )
            candidates = np.flatnonzero((collisions >= self._threshold) & is_pending)
            diffs = self.vectors[candidates] - query
            distances[candidates], is_pending[candidates] = (
                np.sqrt(np.square(diffs, out=diffs).sum(axis=1)),
                False,
            )
            self.n_verified += len(candidates)
            kth_distance = np.partition(distances, k - 1)[k - 1]
            if kth_distance <= radius or not is_pending.any():
                neighbours = np.flatnonzero((distances <= kth_distance) & ~is_excluded)
                neighbours = neighbours[
                    np.argsort(distances[neighbours], kind="stable")[:k]
                ]
                return neighbours, distances[neighbours]
            # Collision counts grow at most linearly with bucket width, so skip radii that cannot reach the threshold.
            radius = min(
                radius * max(_GROWTH, self._threshold / max(int(collisions.max()), 1)),
                kth_distance,
            )

    def _collisions(self, projected_query: np.ndarray, half_width: float) -> np.ndarray:
        bounds = np.searchsorted(
            self._sorted,
            self._lines + 1j * (projected_query + [-half_width, half_width]),
        )
        bounds = (bounds - self._lines * len(self.vectors)).astype(self._ranks.dtype)
        # Unsigned subtraction wraps around, so ranks below the bucket become large and fail the comparison.
        in_bucket = self._ranks - bounds[:, :1] < bounds[:, 1:] - bounds[:, :1]
        return in_bucket.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(bounds))
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: CollisionCountingParams = CollisionCountingParams(),
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Find up to ``k`` approximate nearest ``vectors`` for each row of ``queries``, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``,
    the exact Euclidean distance in double precision. Ties are broken by smaller id, and a ``recall`` of 1 is exact.
    Vectors are hash-partitioned by id, so duplicate embeddings cause no skew. Each query block searches every shard.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros, contains a null or has a
    non-finite norm. Only vectors of the same dimension are compared. Rows that share an id are deduplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    to_batch = batch_builder(_HITS_SCHEMA)

    def search_shard(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        direction = hashing.directions(key[0].as_py())[0]
        (ids, matrix), (query_ids, query_matrix) = (
            _get_valid_vectors(rows, direction) for rows in (shard, block)
        )
        if not len(ids) or not len(query_ids):
            return pa.Table.from_batches([to_batch([], [], [])])
        index = SortedProjectionIndex(matrix, hashing)
        matches, distances = zip(
            *(
                index.nearest(query, k, ids == qid)
                for qid, query in zip(query_ids, query_matrix)
            )
        )
        hit_query_ids = np.repeat(query_ids, [len(indices) for indices in matches])
        return pa.Table.from_batches(
            [
                to_batch(
                    hit_query_ids,
                    ids[np.concatenate(matches)],
                    np.concatenate(distances),
                )
            ]
        )

    shards, n_shards = _assign_shards(vectors, "shard", shard_values)
    blocks, n_blocks = _assign_shards(queries, "block", shard_values)
    group_keys = ["length", "shard", "block"]
    vector_groups = shards.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    ).groupBy(group_keys)
    query_groups = blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    ).groupBy(group_keys)
    # Spark applies the rank limit before the window's shuffle, so each task emits at most k rows per query.
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    hits = (
        vector_groups.cogroup(query_groups)
        .applyInArrow(search_shard, _HITS_SCHEMA)
        .withColumn("rank", rank)
    )
    return hits.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _assign_shards(
    df: DataFrame, shard_col: str, shard_values: int
) -> tuple[DataFrame, int]:
    """Return the non-empty vectors that have an id, with ``length`` and ``shard_col`` added, and the shard count."""
    with_length = df.select(
        col("vec_id").cast("long"), "embedding", array_size("embedding").alias("length")
    )
    valid_df = with_length.filter("vec_id IS NOT NULL AND length > 0")
    n_values = valid_df.agg(F.sum(greatest("length", lit(_MIN_ROW_VALUES)))).first()[0]
    n_shards = math.ceil((n_values or 1) / shard_values)
    return (
        valid_df.withColumn(
            shard_col, pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
        ),
        n_shards,
    )


def _get_valid_vectors(
    rows: pa.Table, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique ids and their valid vectors, keeping the lowest projection onto ``direction`` per id."""
    values = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(float).reshape(-1, len(direction))
    valid_indices = np.flatnonzero(
        np.isfinite(np.einsum("ij,ij->i", matrix, matrix)) & matrix.any(axis=1)
    )
    valid_indices = valid_indices[np.argsort(matrix[valid_indices] @ direction)]
    ids, first_indices = np.unique(
        rows["vec_id"].to_numpy()[valid_indices], return_index=True
    )
    return ids, matrix[valid_indices[first_indices]]
