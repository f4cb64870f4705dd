"""Single-pass aggregation of training samples: per-partition partial sums, merged by a tree reduction."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from panelcast.session import materialize
from panelcast.tasks import group_row_indices, to_tensor

Arrays = dict[str, np.ndarray]

# Maximum number of partial results that any one task, or the driver, merges.
REDUCE_FAN_IN = 32

_BLOCK_ROWS = 2_048
_PARTIAL_SUMS_SCHEMA = "task bigint, sums binary"


def add_arrays(total: Arrays | None, more: Arrays) -> Arrays:
    return (
        more
        if total is None
        else {name: total[name] + value for name, value in more.items()}
    )


def compute_error_totals(errors: np.ndarray) -> np.ndarray:
    """Return the sample count and the sums of per-sample MAE and MSE, each averaged over the steps."""
    return len(errors) * np.array(
        [1.0, np.abs(errors).mean(), np.square(errors).mean()]
    )


def pack_samples(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint samples as dense blocks grouped by ``keys`` for repeated passes, preserving partitioning and order.

    Converting nested arrays to a tensor costs more than most aggregations over it. A ``packed`` block only needs a copy.
    """
    schema = StructType(list(samples.select(*keys).schema)).add("packed", "binary")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, indices in group_row_indices(batch, keys):
                for block_indices in np.array_split(
                    indices, -(-len(indices) // _BLOCK_ROWS)
                ):
                    packed = pa.array(
                        [
                            pickle.dumps(
                                _batch_to_tensors(batch, block_indices),
                                pickle.HIGHEST_PROTOCOL,
                            )
                        ]
                    )
                    yield batch.take(block_indices[:1]).append_column(
                        "packed", packed
                    ).select(schema.names)

    return materialize(
        samples.select(*keys, "x", "y").mapInArrow(pack_partition, schema)
    )


def sum_over_samples(
    samples: DataFrame,
    keys: Sequence[str],
    accumulate: Callable[[tuple, Arrays | None, np.ndarray, np.ndarray], Arrays],
    fan_in: int = REDUCE_FAN_IN,
) -> dict[tuple, Arrays]:
    """Aggregate checkpointed samples into named sums, grouped by low-cardinality ``keys``.

    Within a partition, ``accumulate(key, running sums or None, x, y)`` is called for one Arrow batch at
    a time, or one block at a time if the samples come from :func:`pack_samples` with the same keys.
    It must have no side effects, so that failed tasks can be retried. Partial sums are merged in
    partition order, which makes the result bitwise reproducible.
    """
    is_packed = "x" not in samples.columns

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, Arrays] = {}
        for batch in batches:
            for key, indices in group_row_indices(batch, keys):
                blocks = (
                    pickle.loads(batch["packed"][i].as_buffer())
                    for i in indices.tolist()
                )
                for x, y in (
                    blocks if is_packed else [_batch_to_tensors(batch, indices)]
                ):
                    sums[key] = accumulate(key, sums.get(key), x, y)
        yield pa.record_batch(
            {"task": [TaskContext.get().partitionId()], "sums": [pickle.dumps(sums)]}
        )

    def merge_partials(key: tuple, partials: pa.Table) -> pa.Table:
        merged = _merge(zip(partials["task"].to_pylist(), partials["sums"].to_pylist()))
        return pa.table({"task": [key[0].as_py()], "sums": [pickle.dumps(merged)]})

    partials = samples.select(
        *keys, *(["packed"] if is_packed else ["x", "y"])
    ).mapInArrow(reduce_partition, _PARTIAL_SUMS_SCHEMA)
    n_partials = samples.rdd.getNumPartitions()
    while n_partials > fan_in:
        grouped = partials.withColumn("branch", expr(f"task DIV {fan_in}")).groupBy(
            "branch"
        )
        partials, n_partials = grouped.applyInArrow(
            merge_partials, _PARTIAL_SUMS_SCHEMA
        ), -(-n_partials // fan_in)
    return _merge(partials.collect())


def _batch_to_tensors(batch: pa.RecordBatch, indices: np.ndarray) -> list[np.ndarray]:
    return [to_tensor(batch.column(name).take(indices)) for name in "xy"]


def _merge(partials: Iterable[tuple[int, bytes]]) -> dict[tuple, Arrays]:
    total: dict[tuple, Arrays] = {}
    for _, blob in sorted(partials, key=lambda partial: partial[0]):
        for key, sums in pickle.loads(blob).items():
            total[key] = add_arrays(total.get(key), sums)
    return total
