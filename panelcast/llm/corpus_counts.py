"""Compute corpus-wide counts for the hashes in each block.

This is a group-by and a join back in one round trip. There are about as many distinct n-grams as words,
far too many to broadcast and expensive to shuffle as rows. Instead, each block sends its sorted hashes and
counts as compressed messages, one per hash range, and each range replies with the totals in the same order.
A frequent hash is sent only once per block, so it does not become a hot key.

A block sends at most ``max_messages`` messages, and a receiver gets about as many. With more blocks than that,
receivers merge their messages and recursively query narrower ranges, which keeps messages large and tasks small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, pmod, xxhash64

from panelcast.llm.arrays import sizes_to_offsets, find_run_offsets
from panelcast.llm.blocks import deserialize_batch
from panelcast.llm.frames import checkpoint
from panelcast.tasks import batch_builder

MAX_SHUFFLE_MESSAGES = 4096

Counts = tuple[np.ndarray, np.ndarray]
TallyFn = Callable[[np.ndarray, np.ndarray], list[int]]

_MESSAGE_SCHEMA = "receiver long, block long, content binary"
_MERGED_SCHEMA = "block long, payload binary"
_REPLY_SCHEMA = "receiver long, block long, totals binary, tally array<long>"


def compute_corpus_counts(
    blocks_df: DataFrame,
    count_block: Callable[[pa.RecordBatch], Counts],
    tally_fn: TallyFn = lambda hashes, totals: [],
    max_messages: int = MAX_SHUFFLE_MESSAGES,
) -> DataFrame:
    """Return each block's replies, which :func:`read_totals` decodes into the corpus totals of its hashes.

    ``count_block`` returns a block's distinct 64-bit hashes in ascending order and a count for each.
    ``tally_fn`` is called per hash range and receives every distinct hash in the corpus, with its total,
    exactly once. Use :func:`sum_tallies` to sum its results.
    """
    n_blocks = max(blocks_df.count(), 1)
    levels = next(level for level in count(1) if max_messages**level >= n_blocks)
    fanout = math.ceil(n_blocks ** (1 / levels))
    senders_df = blocks_df.withColumn("hash_range", lit(0))
    return _shuffle_counts(
        senders_df,
        lambda payload: count_block(deserialize_batch(payload)),
        tally_fn,
        fanout,
        fanout,
        fanout ** (levels - 1),
    )


def read_totals(replies: pa.Table) -> np.ndarray:
    """Decode a block's replies into the total for each hash, in the order the hashes were sent."""
    parts = [
        _decompress_columns(totals.as_buffer(), 1)[0]
        for totals in replies.sort_by("receiver")["totals"]
    ]
    return np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)


def sum_tallies(replies_df: DataFrame, n_metrics: int) -> list[int]:
    """Sum each of the ``n_metrics`` tallied metrics over all replies. ``replies_df`` should be materialised."""
    return [
        total or 0
        for total in replies_df.agg(
            *[F.sum(get("tally", i)) for i in range(n_metrics)]
        ).first()
    ]


def _shuffle_counts(
    senders_df: DataFrame,
    get_counts: Callable[[pa.Buffer], Counts],
    tally_fn: TallyFn,
    fanout: int,
    n_ranges: int,
    n_shards: int,
) -> DataFrame:
    """Shuffle counts by hash range and return the replies, recursing until each range has a single receiver.

    Each sender splits its hash range into ``fanout`` of the ``n_ranges`` ranges, each with ``n_shards`` receivers.
    """
    to_message_batch, to_merged_batch, to_reply_batch = map(
        batch_builder, (_MESSAGE_SCHEMA, _MERGED_SCHEMA, _REPLY_SCHEMA)
    )

    def build_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parent_range, shard, payload in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            hashes, counts = get_counts(payload.as_buffer())
            subranges = range(
                parent_range.as_py() * fanout, (parent_range.as_py() + 1) * fanout
            )
            split_points = np.searchsorted(
                hashes,
                np.array(
                    [(range_id << 64) // n_ranges for range_id in subranges], np.uint64
                ),
            )
            messages = {
                range_id * n_shards
                + shard.as_py(): _serialize_counts(
                    hashes[start:stop], counts[start:stop]
                )
                for range_id, (start, stop) in zip(
                    subranges, pairwise([*split_points, len(hashes)])
                )
                if stop > start
            }
            yield to_message_batch(
                list(messages), [block.as_py()] * len(messages), list(messages.values())
            )

    def build_replies(
        messages: pa.Table,
        merged: _MergedCounts,
        totals: np.ndarray,
        metrics: list[int] | None,
    ) -> pa.Table:
        contents = [
            _compress_columns(totals[positions]) for positions in merged.positions
        ]
        tally_column = [metrics, *[None] * (len(contents) - 1)]
        key_columns = messages["receiver"].to_numpy(), messages["block"].to_numpy()
        return pa.Table.from_batches(
            [to_reply_batch(*key_columns, contents, tally_column)]
        )

    def aggregate_and_reply(messages: pa.Table) -> pa.Table:
        merged = _MergedCounts(messages)
        return build_replies(
            messages, merged, merged.totals, tally_fn(merged.hashes, merged.totals)
        )

    def merge_messages(messages: pa.Table) -> pa.Table:
        merged = _MergedCounts(messages)
        receiver = messages["receiver"][0].as_py()
        return pa.Table.from_batches(
            [
                to_merged_batch(
                    [receiver], [_serialize_counts(merged.hashes, merged.totals)]
                )
            ]
        )

    def forward_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
        metrics = [
            sum(values) for values in zip(*filter(None, replies["tally"].to_pylist()))
        ]
        return build_replies(
            messages, _MergedCounts(messages), read_totals(replies), metrics
        )

    sharded_df = senders_df.select(
        "block",
        "hash_range",
        pmod(xxhash64("block"), n_shards).alias("peer"),
        "payload",
    )
    messages_df = sharded_df.mapInArrow(build_messages, _MESSAGE_SCHEMA)
    if n_shards == 1:
        return messages_df.groupBy("receiver").applyInArrow(
            aggregate_and_reply, _REPLY_SCHEMA
        )
    by_receiver = checkpoint(messages_df).groupBy("receiver")
    merged_df = by_receiver.applyInArrow(merge_messages, _MERGED_SCHEMA).withColumn(
        "hash_range", expr(f"block div {n_shards}")
    )
    replies_df = checkpoint(
        _shuffle_counts(
            merged_df,
            _deserialize_counts,
            tally_fn,
            fanout,
            n_ranges * fanout,
            n_shards // fanout,
        )
    )
    return by_receiver.cogroup(replies_df.groupBy("block")).applyInArrow(
        forward_replies, _REPLY_SCHEMA
    )


class _MergedCounts:
    """The distinct ``hashes`` in a group of messages, their ``totals``, and each message's ``positions`` in them."""

    def __init__(self, messages: pa.Table):
        hashes, counts = zip(
            *(
                _deserialize_counts(content.as_buffer())
                for content in messages["content"]
            )
        )
        split_points = sizes_to_offsets([len(part) for part in hashes])[1:-1]
        hashes, counts = np.concatenate(hashes), np.concatenate(counts)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        run_offsets = find_run_offsets(hashes)
        self.hashes = hashes[run_offsets[:-1]]
        self.totals = np.add.reduceat(counts[order], run_offsets[:-1])
        positions = np.empty(len(order), np.int32)
        positions[order] = np.repeat(
            np.arange(len(self.hashes), dtype=np.int32), np.diff(run_offsets)
        )
        self.positions = np.split(positions, split_points)


def _serialize_counts(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    return _compress_columns(np.diff(hashes, prepend=np.uint64(0)), counts)


def _deserialize_counts(content: pa.Buffer) -> Counts:
    deltas, counts = _decompress_columns(content, 2)
    return np.cumsum(deltas), counts.astype(np.int64)


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Compress 64-bit columns one byte plane at a time, so the zero high bytes of small values take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        8 * len(columns) * len(columns[0])
    )
    parts = []
    for plane in (
        plane for column in columns for plane in column.view(np.uint8).reshape(-1, 8).T
    ):
        parts += compressor.compress(plane.copy()), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, compressor.flush()])


def _decompress_columns(content: pa.Buffer, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(
        n_columns, 8, -1
    )
    return np.stack([planes[:, byte] for byte in range(8)], axis=-1).view(np.uint64)[
        ..., 0
    ]
