"""Per-document word shingle sets, sorted by ascending corpus frequency."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from panelcast.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    combine_hashes,
    unique_with_counts,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    to_list_array,
)
from panelcast.llm.blocks import map_blocks, to_blocks
from panelcast.llm.corpus_counts import compute_corpus_counts, read_totals
from panelcast.llm.frames import checkpoint, doc_id, row_key, text_as_bytes
from panelcast.llm.words import split_words

SKETCH_FIELDS = [f"suffix_{i}" for i in range(8)]
_SKETCH_BITS = 64 * len(SKETCH_FIELDS)
_ENTRY_FIELDS = ["shingle", "position", *SKETCH_FIELDS]
_SHINGLE_SET_SCHEMA = (
    "doc_id long, row_key string, size long, set_id binary, commonness double, shared array<long>,"
    f" prefix array<struct<{', '.join(f'{name}: long' for name in _ENTRY_FIELDS)}>>"
)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``width``-word shingle hashes and per-text offsets. Shorter non-empty texts yield one shingle."""
    words = split_words(texts)
    word_hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    text_ends = np.repeat(words.bounds[1:], shingle_counts)
    shingles = word_hashes[starts]
    for step in range(1, width):
        shingles = combine_hashes(
            shingles,
            word_hashes.take(starts + step, mode="clip") * (starts + step < text_ends),
        )
    return shingles, sizes_to_offsets(shingle_counts)


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per document with its set ``size`` and the prefix filter data for a Jaccard join at ``threshold``.

    Sets that meet the threshold share a shingle in their prefixes, the first ``size - ceil(threshold * size) + 1``
    shingles of each. Singletons (shingles that occur once in the corpus) sort first and cannot match, so they are
    only counted. If the prefix contains only singletons, ``set_id`` is null. Otherwise it is a digest of the set,
    ``shared`` lists the non-singleton shingles, ``commonness`` is the mean log count over the prefix, and ``prefix``
    holds each shared shingle in the prefix with its position and a sketch of the suffix that follows it.
    """

    def build_block_sets(block_id: int, rows: pa.RecordBatch, totals: pa.Table) -> list:
        shingles, counts, offsets = _sort_shingles_by_frequency(
            *hash_shingles(rows["text"], width), read_totals(totals)
        )
        sizes = np.diff(offsets)
        n_singletons = np.diff(sizes_to_offsets(counts == 1)[offsets])
        prefix_sizes = np.minimum(
            sizes + (-sizes * threshold.numerator) // threshold.denominator + 1, sizes
        )
        entry_counts = np.maximum(prefix_sizes - n_singletons, 0)
        shared_counts = (sizes - n_singletons) * (entry_counts > 0)
        shared = shingles[concat_ranges(offsets[:-1] + n_singletons, shared_counts)]
        entries = concat_ranges(offsets[:-1] + n_singletons, entry_counts)
        entry_offsets = sizes_to_offsets(entry_counts)

        sets = zip(np.split(shingles, offsets[1:-1]), entry_counts)
        set_ids = [
            xxhash.xxh3_128_digest(members) if n_entries else None
            for members, n_entries in sets
        ]
        mean_log_counts = reduce_segments(
            np.add, np.log(counts[entries]), entry_offsets
        ) / prefix_sizes.clip(1)
        sketches = _build_suffix_sketches(shared, shared_counts, entry_counts)
        fields = [
            shingles[entries].view(np.int64),
            concat_ranges(n_singletons, entry_counts),
            *sketches.view(np.int64),
        ]
        prefixes = to_list_array(
            pa.StructArray.from_arrays(fields, _ENTRY_FIELDS), entry_offsets
        )
        shared_lists = to_list_array(
            shared.view(np.int64), sizes_to_offsets(shared_counts)
        )
        return [
            rows["doc_id"],
            rows["row_key"],
            sizes,
            set_ids,
            mean_log_counts,
            shared_lists,
            prefixes,
        ]

    blocks = to_blocks(docs.select(doc_id(), row_key(), text_as_bytes()), block_bytes)
    totals_df = compute_corpus_counts(
        blocks, lambda rows: unique_with_counts(hash_shingles(rows["text"], width)[0])
    )
    return map_blocks(
        blocks, checkpoint(totals_df), build_block_sets, _SHINGLE_SET_SCHEMA
    )


def _sort_shingles_by_frequency(
    shingles: np.ndarray, offsets: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct shingles sorted by corpus count and hash, their counts, and per-text offsets."""
    distinct, _ = unique_with_counts(shingles)
    frequency_order = np.argsort(totals, kind="stable")
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    packed_keys, _ = unique_with_counts(
        offsets_to_segment_ids(offsets) << 32
        | ranks[HashIndex(distinct).find(shingles)]
    )
    indices = frequency_order[packed_keys & 0xFFFFFFFF]
    return (
        distinct[indices],
        totals[indices],
        np.searchsorted(packed_keys, np.arange(len(offsets)) << 32),
    )


def _build_suffix_sketches(
    shingles: np.ndarray, set_sizes: np.ndarray, entry_counts: np.ndarray
) -> np.ndarray:
    """Build a parity bitmap of the suffix after each of the first ``entry_counts`` shingles of each set.

    There is one bit per hash bucket, set if an odd number of the suffix's shingles fall in it. The Hamming
    distance between two sketches is a lower bound on the size of the suffixes' symmetric difference.
    """
    offsets = sizes_to_offsets(set_sizes)
    entries = concat_ranges(offsets[:-1], entry_counts)
    last_indices = np.repeat(offsets[1:] - 1, entry_counts)
    field_indices = shingles % _SKETCH_BITS >> 6
    bit_masks = np.uint64(1) << (shingles & np.uint64(63))
    parities = (
        np.bitwise_xor.accumulate(bit_masks * (field_indices == i))
        for i in range(len(SKETCH_FIELDS))
    )
    return np.array(
        [
            cumulative_xor[last_indices] ^ cumulative_xor[entries]
            for cumulative_xor in parities
        ]
    )
