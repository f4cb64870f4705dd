"""Arrow and NumPy helpers that run inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def batch_builder(schema: str) -> Callable[..., pa.RecordBatch]:
    """Return a function that tasks can call to build an Arrow batch from columns given in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda *columns: pa.RecordBatch.from_arrays(
        list(columns), schema=arrow_schema
    )


def group_row_indices(
    batch: pa.RecordBatch | pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Group an Arrow batch by ``keys`` and yield each key with its row indices in ascending order."""
    row_indices = np.arange(batch.num_rows)
    if not keys:
        yield (), row_indices
        return
    table = pa.table({**{key: batch.column(key) for key in keys}, "row": row_indices})
    groups = table.group_by(list(keys), use_threads=False).aggregate([("row", "list")])
    for *key, group_indices in zip(
        *(groups.column(name).to_pylist() for name in keys), groups.column("row_list")
    ):
        yield tuple(key), group_indices.values.to_numpy()


def to_tensor(values: pa.Array) -> np.ndarray:
    """Convert nested, equal-length Arrow lists to a dense NumPy array, mapping nulls to NaN."""
    shape = [len(values)]
    while pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        shape.append(len(values[0]))
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(shape)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel(), pa.float64(), from_pandas=True)
    )
