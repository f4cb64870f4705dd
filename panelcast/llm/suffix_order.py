"""Suffix sorting for highly repetitive text using prefix-free parsing.

A trigger is a position where the hash of the next eight bytes is below a threshold, and a phrase spans from one
trigger through the next. Identical text is split into identical phrases, so repetitive text has a small
dictionary and a short parse. No phrase suffix is a proper prefix of another, so text suffixes can be sorted by
the remainder of their phrase, with ties broken by the parse that follows. Based on Boucher et al.,
"Prefix-Free Parsing for Building Big BWTs" (2019).
"""

from __future__ import annotations

import numpy as np

from panelcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sliding_uint64_view,
    keep_low_bytes,
    hash_spans,
    concat_ranges,
    find_run_offsets,
)

TRIGGER_BYTES = 8
_MEAN_PHRASE_BYTES = 32
_PHRASES_PER_DEPTH = 8
_SLICE_BYTES = 1 << 16


def find_triggers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return trigger positions in ``data``, dense enough that any ``depth`` bytes likely contain a full phrase.

    Each 8-byte sliding window is read as a 64-bit integer and hashed with a multiplicative hash.
    """
    windows = sliding_uint64_view(data)[: max(len(data) - TRIGGER_BYTES + 1, 0)]
    threshold = (1 << 64) // min(
        max(depth // _PHRASES_PER_DEPTH, TRIGGER_BYTES), _MEAN_PHRASE_BYTES
    )
    triggers = [
        offset
        + np.flatnonzero(
            (windows[offset : offset + _SLICE_BYTES] + np.uint64(1)) * GOLDEN_GAMMA
            < threshold
        )
        for offset in range(0, len(windows), _SLICE_BYTES)
    ]
    return np.concatenate([np.empty(0, np.int64), *triggers])


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes starting at ``positions`` by their first ``depth`` bytes.

    ``positions`` must be ascending, and each suffix must be at least ``depth`` bytes long. Returns the sort order
    and a mask, in that order, of the suffixes whose first ``depth`` bytes equal those of their predecessor.
    """
    starts = np.union1d(0, find_triggers(data, depth))
    sizes = np.append(starts[1:] + TRIGGER_BYTES, len(data)) - starts
    _, first_indices, parse = np.unique(
        hash_spans(data, starts, sizes), return_index=True, return_inverse=True
    )
    entry_offsets = sizes_to_offsets(sizes[first_indices])
    dictionary_ranks = _rank_phrase_suffixes(
        data[concat_ranges(starts[first_indices], sizes[first_indices])],
        entry_offsets,
        depth,
    )
    parse_ranks = rank_suffixes(
        dictionary_ranks[entry_offsets[parse]], 1, np.arange(len(parse), 0, -1), depth
    )

    suffix_counts = np.diff(np.searchsorted(positions, np.append(starts, len(data))))
    phrase_suffix_ranks = dictionary_ranks[
        np.repeat(entry_offsets[parse] - starts, suffix_counts) + positions
    ]
    order = np.argsort(
        phrase_suffix_ranks * (len(parse) + 1)
        + np.repeat(np.append(parse_ranks[1:] + 1, 0), suffix_counts)
    )
    return (
        order,
        _equals_predecessor(data, positions, order, phrase_suffix_ranks, depth)[order],
    )


def rank_suffixes(
    keys: np.ndarray, prefix_len: int, sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Compute each suffix's rank in the suffix array by prefix doubling.

    Suffix ``i`` has ``sizes[i]`` symbols, and ``keys[i]`` is the sort key of its first ``prefix_len`` symbols.
    Suffixes with the same first ``depth`` symbols share a rank. Each iteration sorts only those still tied.
    """
    ranks = np.empty(len(keys), np.int64)
    tied = np.arange(len(keys))
    rank_slots = np.arange(len(keys))
    while True:
        order = np.argsort(keys)
        tied = tied[order]
        group_offsets = find_run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[tied] = np.repeat(rank_slots[group_offsets[:-1]], group_sizes)
        unresolved = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        unresolved = unresolved[sizes[tied[unresolved]] >= prefix_len]
        if prefix_len >= depth or not len(unresolved):
            return ranks
        tied = tied[unresolved]
        rank_slots = rank_slots[unresolved]
        step = min(prefix_len, depth - prefix_len)
        keys = ranks[tied] * (len(ranks) + 1) + (
            ranks.take(tied + step, mode="clip") + 1
        ) * (sizes[tied] > step)
        prefix_len += step


def _rank_phrase_suffixes(
    dictionary: np.ndarray, entry_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank the dictionary's suffixes, each truncated at the end of its phrase.

    The initial sort key packs up to seven leading bytes together with their count.
    """
    sizes = -concat_ranges(-np.diff(entry_offsets), np.diff(entry_offsets))
    prefix_lengths = np.minimum(sizes, 7)
    keys = keep_low_bytes(
        sliding_uint64_view(dictionary)[:-1], prefix_lengths
    ).byteswap() | prefix_lengths.view(np.uint64)
    return rank_suffixes(keys, 7, sizes, depth)


def _equals_predecessor(
    data: np.ndarray,
    positions: np.ndarray,
    order: np.ndarray,
    phrase_suffix_ranks: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return whether each suffix shares its first ``depth`` bytes with its predecessor in ``order``.

    Only suffixes with equal phrase suffixes can match. When consecutive suffixes have consecutive predecessors,
    each match is one byte longer than the next, so only the last pair in such a run needs to be compared.
    """
    predecessors = np.full(len(order), -1)
    tied = np.flatnonzero(np.diff(phrase_suffix_ranks[order]) == 0)
    predecessors[order[tied + 1]] = order[tied]
    candidates = np.flatnonzero(predecessors >= 0)
    starts = positions[candidates]
    prev_starts = positions[predecessors[candidates]]
    run_offsets = find_run_offsets(
        starts - np.arange(len(starts)), prev_starts - starts
    )
    last_in_run = run_offsets[1:] - 1
    match_ends = starts[last_in_run] + _common_prefix_lengths(
        data, starts[last_in_run], prev_starts[last_in_run], depth
    )
    is_equal = np.zeros(len(order), bool)
    is_equal[candidates] = np.repeat(match_ends, np.diff(run_offsets)) - starts >= depth
    return is_equal


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of positions, capped at ``limit`` bytes."""
    view = sliding_uint64_view(data)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = view[left[active] + offset] ^ view[right[active] + offset]
        lengths[active] += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        active = active[diff_bits == 0]
    return np.minimum(lengths, limit)
