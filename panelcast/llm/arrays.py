"""Vectorized helpers for processing text within a task: byte-span hashing, run detection and hash lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd-valued constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_SPAN_BATCH_SIZE = 1 << 16
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on their order."""
    return mix64(first * GOLDEN_GAMMA + second)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element covered by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = find_run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` with ``ufunc``. Empty segments yield 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    results = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    results[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return results


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, which must be non-null, and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_byte_planes(values: np.ndarray) -> pa.StructArray:
    """Encode numbers as a single struct row with one list per byte position.

    Each plane is compressed separately, so unused bytes take almost no space.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    plane_arrays = [
        to_list_array(plane.copy(), sizes_to_offsets([len(values)])) for plane in planes
    ]
    return pa.StructArray.from_arrays(
        plane_arrays,
        names=[f"{values.dtype.str} {byte}" for byte in range(len(plane_arrays))],
    )


def from_byte_planes(planes: pa.StructArray) -> np.ndarray:
    """Decode the output of :func:`to_byte_planes`, restoring the original dtype."""
    dtype, _ = planes.type[0].name.split()
    return (
        np.column_stack([plane.values.to_numpy() for plane in planes.flatten()])
        .view(dtype)
        .ravel()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i : i + 8]``, zero-padded and read as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Clear all but the lowest ``byte_counts`` bytes of each value."""
    return values & _LOW_BYTE_MASKS.take(byte_counts, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    view = sliding_uint64_view(data)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        hashes[batch] = _hash_span_batch(view, starts[batch], sizes[batch])
    return hashes


def _hash_span_batch(
    view: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    hashes = mix64(
        keep_low_bytes(view[starts], sizes) + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_chunk_counts = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_chunk_counts)
    byte_offsets = concat_ranges(1, tail_chunk_counts) << 3
    tail_hashes = mix64(
        keep_low_bytes(
            view[starts[span_ids] + byte_offsets], sizes[span_ids] - byte_offsets
        )
        + byte_offsets.astype(np.uint64) * _MIX_MULTIPLIER_1
    )
    hashes[long_spans] += reduce_segments(
        np.add, tail_hashes, sizes_to_offsets(tail_chunk_counts)
    )
    return hashes


class HashIndex:
    """Lookup index over sorted, distinct hashes, bucketed by their top bits since they are uniformly distributed."""

    def __init__(self, hashes: np.ndarray):
        bits = max(len(hashes).bit_length(), 16)
        self.size = len(hashes)
        self._shift = 64 - bits
        self._hashes = np.append(hashes, ~np.uint64(0))
        self._first = sizes_to_offsets(
            np.bincount(self._slots(hashes), minlength=1 << bits)
        ).astype(np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or -1 if it is not in the index."""
        positions = self._first.take(self._slots(queries))
        candidates = self._hashes.take(positions)
        pending = np.flatnonzero(candidates < queries)
        while len(pending):
            next_positions = positions[pending] + 1
            positions[pending] = next_positions
            candidates[pending] = next_hashes = self._hashes.take(next_positions)
            pending = pending[next_hashes < queries[pending]]
        positions[(candidates != queries) | (positions == self.size)] = -1
        return positions
