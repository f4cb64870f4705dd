"""Store a corpus as compressed blocks of whole documents, for operators that make multiple passes.

Each block has a stable id that other tasks can use to route results to it. Shuffling a block costs
a third as much as shuffling its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from panelcast.llm.frames import checkpoint, map_chunks
from panelcast.tasks import batch_builder

BLOCK_BYTES = 8 << 20


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: pa.Buffer | bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def to_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Serialize ``df`` into checkpointed ``(block, payload)`` rows with about ``block_bytes`` of text each.

    The ``text`` column must be non-null.
    """
    payloads_df = map_chunks(
        df,
        lambda chunk: [[serialize_batch(chunk)]],
        "payload binary",
        chunk_bytes=block_bytes,
    )
    return checkpoint(
        payloads_df.select(monotonically_increasing_id().alias("block"), "payload")
    )


def map_blocks(
    blocks_df: DataFrame,
    side_df: DataFrame,
    func: Callable[[int, pa.RecordBatch, pa.Table], Iterable],
    schema: str,
) -> DataFrame:
    """Cogroup on ``block`` and call ``func`` with each block's id, its rows and the matching rows of ``side_df``.

    ``func`` must return the columns of ``schema`` in order.
    """
    to_batch = batch_builder(schema)

    def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
        rows = deserialize_batch(block["payload"][0].as_buffer())
        return pa.Table.from_batches(
            [to_batch(*func(block["block"][0].as_py(), rows, side_rows))]
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(side_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
