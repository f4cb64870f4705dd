"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

Equal strings are adjacent in suffix order. Only part of that order is needed, and it is built per partition:

1. Split the corpus into phrases by prefix-free parsing and count each phrase. A window (the ``min_bytes``
   bytes starting at a position) cannot be a duplicate if it contains a phrase that occurs only once.
2. Partition the remaining windows by an anchor so that equal windows are co-located. The anchor is the minimum
   hash of the phrases in the window or, if it contains no full phrase, of its 8-byte substrings. Consecutive
   windows usually share an anchor and are shuffled as a single segment.
3. Each task receives highly repetitive input. It sorts the windows of its distinct segments using the suffix
   arrays of their dictionary and parse, then compares adjacent windows byte by byte.
4. Skewed anchors, with too many segments for one task, are salted across several tasks. Each task then emits one
   representative window per distinct string, and the representatives are matched across tasks by digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    sequence,
    substring,
    unhex,
    xxhash64,
)

from panelcast.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    unique_with_counts,
    sliding_uint64_view,
    flatten_text_bytes,
    hash_spans,
    mix64,
    concat_ranges,
    find_run_offsets,
    to_binary_array,
    to_list_array,
)
from panelcast.llm.blocks import BLOCK_BYTES, map_blocks, to_blocks
from panelcast.llm.corpus_counts import compute_corpus_counts, read_totals
from panelcast.llm.frames import (
    checkpoint,
    assign_balanced_buckets,
    doc_id,
    map_chunks,
    text_as_bytes,
)
from panelcast.llm.suffix_order import TRIGGER_BYTES, find_triggers, sort_suffixes
from panelcast.llm.words import KEEP_CASE_TABLE, split_words
from panelcast.tasks import batch_builder

BUCKET_BYTES = 2 << 20
_MAX_SEGMENT_WINDOWS = 1 << 14
_SEGMENTS_SCHEMA = "block long, start long, anchor long, text binary"
_MATCHES_SCHEMA = "block long, start long, stop long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    block_bytes: int = BLOCK_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs at another position.

    Substrings may overlap but never cross document boundaries. All occurrences are removed, so no copy of a
    duplicated row's text is retained. Null text is treated as empty, and text shorter than ``min_bytes`` is
    left unchanged. Other columns are ignored, and empty input yields empty output.

    Returns one row per input row, regardless of its id, with ``doc_id``, ``n_bytes`` (UTF-8 length), ``spans``
    (the maximal removed spans, in order) and ``kept`` (the remaining bytes, which may end mid-character).
    """
    if min_bytes < TRIGGER_BYTES:
        raise ValueError(f"Repeats must be at least {TRIGGER_BYTES} bytes long.")

    def extract_segments(
        block: int, rows: pa.RecordBatch, block_counts: pa.Table
    ) -> list:
        data, text_offsets = flatten_text_bytes(rows["text"])
        starts, stops, anchors = _find_candidate_segments(
            data, text_offsets, read_totals(block_counts), min_bytes
        )
        return [
            np.full(len(starts), block),
            starts,
            anchors.view(np.int64),
            _slice_bytes(data, starts, stops),
        ]

    blocks = to_blocks(docs.select(doc_id(), text_as_bytes()), block_bytes)
    phrase_counts = compute_corpus_counts(
        blocks,
        lambda rows: unique_with_counts(
            _split_phrases(flatten_text_bytes(rows["text"])[0], min_bytes)[2]
        ),
    )
    segments = checkpoint(
        map_blocks(blocks, phrase_counts, extract_segments, _SEGMENTS_SCHEMA)
    )
    return map_blocks(
        blocks,
        _find_repeated_spans(segments, min_bytes, bucket_bytes),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def find_repeated_word_spans(
    docs: DataFrame, min_words: int = 51, **size_options: int
) -> DataFrame:
    """Return ``doc_id`` and the word ``spans`` of repeated passages for each row.

    This is the word-level counterpart of :func:`remove_repeated_substrings`. It catches passages that differ in
    whitespace, or whose words are too short to reach any practical ``min_bytes``. Each word is encoded as a
    2-byte hash, so collisions extend about one in 30,000 matches by an extra word.
    """

    def encode_words(chunk: pa.RecordBatch) -> list:
        words = split_words(chunk["text"], KEEP_CASE_TABLE)
        return [
            chunk["doc_id"],
            to_binary_array((words.hashes() >> 48).astype(np.uint16), words.bounds),
        ]

    encoded = map_chunks(
        docs.select(doc_id(), text_as_bytes()), encode_words, "doc_id long, text binary"
    )
    word_spans_sql = "transform(spans, span -> struct((span.start + 1) DIV 2 AS start, span.stop DIV 2 AS stop)) AS spans"
    return remove_repeated_substrings(
        encoded, 2 * min_words, **size_options
    ).selectExpr("doc_id", word_spans_sql)


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[bytes]:
    buffer = data.tobytes()
    return [buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]


def _split_phrases(
    data: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and hash of each phrase delimited by two consecutive triggers."""
    triggers = find_triggers(data, width)
    starts = triggers[:-1]
    stops = triggers[1:] + TRIGGER_BYTES
    return starts, stops, hash_spans(data, starts, stops - starts)


def _find_candidate_segments(
    data: np.ndarray, text_offsets: np.ndarray, phrase_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and anchor of each segment whose windows may be duplicates and share an anchor."""
    starts, stops, hashes = _split_phrases(data, width)
    singleton_cumsum = sizes_to_offsets(
        phrase_counts[HashIndex(unique_with_counts(hashes)[0]).find(hashes)] == 1
    )

    # Between consecutive edges, all windows contain the same phrases, and either all or none fit in their document.
    breakpoints = starts + 1, stops - width, text_offsets, text_offsets - width + 1
    edges, _ = unique_with_counts(
        np.concatenate(
            [*breakpoints, np.arange(0, len(data), _MAX_SEGMENT_WINDOWS)]
        ).clip(0)
    )
    window_starts = edges[:-1]
    first_phrase = np.searchsorted(starts, window_starts)
    end_phrase = np.maximum(
        np.searchsorted(stops, window_starts + width, "right"), first_phrase
    )
    fits_in_text = (
        window_starts + width
        <= text_offsets[np.searchsorted(text_offsets, window_starts, "right")]
    )
    is_candidate = fits_in_text & (
        singleton_cumsum[first_phrase] == singleton_cumsum[end_phrase]
    )
    with_phrase, no_phrase = (
        np.flatnonzero(is_candidate & mask)
        for mask in (end_phrase > first_phrase, end_phrase == first_phrase)
    )

    phrase_ranges = np.column_stack(
        [first_phrase[with_phrase], end_phrase[with_phrase]]
    ).ravel()
    min_phrase_hashes = np.minimum.reduceat(
        np.append(hashes, np.uint64(0)), phrase_ranges
    )[::2]
    by_phrase = _merge_adjacent_ranges(
        edges[with_phrase], edges[with_phrase + 1], min_phrase_hashes
    )
    by_minimizer = _merge_adjacent_ranges(
        *_compute_minimizer_anchors(
            data, edges[no_phrase], np.diff(edges)[no_phrase], width
        )
    )
    range_starts, range_stops, anchors = map(
        np.concatenate, zip(by_phrase, by_minimizer)
    )
    return range_starts, range_stops - 1 + width, anchors


def _compute_minimizer_anchors(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Expand ranges into single-window ranges, each anchored by the minimum hash of its 8-byte substrings."""
    sizes = counts + width - TRIGGER_BYTES
    min_hashes = mix64(sliding_uint64_view(data)[concat_ranges(starts, sizes)])
    covered = 1
    while step := min(covered, width - TRIGGER_BYTES + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    windows = concat_ranges(starts, counts)
    return (
        windows,
        windows + 1,
        min_hashes[concat_ranges(sizes_to_offsets(sizes)[:-1], counts)],
    )


def _merge_adjacent_ranges(
    starts: np.ndarray, stops: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge contiguous window ranges that share an anchor, up to a maximum length."""
    cumulative_gaps = starts - sizes_to_offsets(stops - starts)[:-1]
    run_offsets = find_run_offsets(
        cumulative_gaps, anchors, starts // _MAX_SEGMENT_WINDOWS
    )
    return (
        starts[run_offsets[:-1]],
        stops[run_offsets[1:] - 1],
        anchors[run_offsets[:-1]],
    )


def _find_repeated_spans(
    segments: DataFrame, width: int, bucket_bytes: int
) -> DataFrame:
    """Return ``start`` to ``stop`` spans that together cover the repeated windows of each block."""
    to_batch = batch_builder(_MATCHES_SCHEMA)

    def find_bucket_matches(bucket: pa.Table) -> pa.Table:
        """Return runs of repeated windows, plus runs of representative windows (with text) for salted anchors."""
        text_codes = pc.dictionary_encode(
            bucket["text"].combine_chunks()
        ).indices.to_numpy()
        _, first_indices, text_counts = np.unique(
            text_codes, return_index=True, return_counts=True
        )
        distinct = bucket.take(first_indices)
        duplicates = bucket.filter(text_counts[text_codes] > 1)
        locations = [duplicates[name].to_numpy() for name in ("block", "start")]
        full_matches = to_batch(
            *locations,
            locations[1] + pc.binary_length(duplicates["text"]).to_numpy(),
            pa.nulls(len(duplicates)),
        )

        data, offsets = flatten_text_bytes(distinct["text"].combine_chunks())
        window_counts = np.diff(offsets) - width + 1
        windows = concat_ranges(offsets[:-1], window_counts)
        order, equals_previous = sort_suffixes(data, windows, width)
        is_repeated, is_representative = np.empty((2, len(order)), bool)
        is_repeated[order] = equals_previous | np.roll(equals_previous, -1)
        is_representative[order] = ~equals_previous

        def build_spans(positions: np.ndarray, with_text: bool) -> pa.RecordBatch:
            run_offsets = find_run_offsets(positions - np.arange(len(positions)))
            starts = positions[run_offsets[:-1]]
            stops = positions[run_offsets[1:] - 1] + width
            segment_ids = np.searchsorted(offsets, starts, "right") - 1
            shift = distinct["start"].to_numpy()[segment_ids] - offsets[segment_ids]
            texts = (
                _slice_bytes(data, starts, stops)
                if with_text
                else pa.nulls(len(starts))
            )
            return to_batch(
                distinct["block"].to_numpy()[segment_ids],
                starts + shift,
                stops + shift,
                texts,
            )

        is_representative &= np.repeat(distinct["is_split"].to_numpy(), window_counts)
        return pa.Table.from_batches(
            [
                full_matches,
                build_spans(windows[is_repeated], False),
                build_spans(windows[is_representative], True),
            ]
        )

    salt = xxhash64("block", "start")
    bucketed = assign_balanced_buckets(
        segments, "anchor", octet_length("text"), salt, bucket_bytes, bucket_bytes
    )
    matches = checkpoint(
        bucketed.groupBy("bucket").applyInArrow(find_bucket_matches, _MATCHES_SCHEMA)
    )

    window_offsets = explode(sequence(lit(0), octet_length("text") - width)).alias(
        "skip"
    )
    representatives = matches.filter("text IS NOT NULL").select("*", window_offsets)
    digest = unhex(md5(substring("text", col("skip") + 1, width))).alias("digest")
    digests = representatives.select("block", expr("start + skip AS start"), digest)
    duplicate_digests = digests.groupBy("digest").count().filter("count > 1")
    cross_bucket_matches = digests.join(duplicate_digests, "digest", "semi").select(
        "block", "start", col("start") + width
    )
    return matches.filter("text IS NULL").drop("text").union(cross_bucket_matches)


def _remove_spans(block: int, rows: pa.RecordBatch, spans: pa.Table) -> list:
    data, text_offsets = flatten_text_bytes(rows["text"])
    is_removed = np.zeros(len(data), bool)
    for start, stop in zip(spans["start"].to_numpy(), spans["stop"].to_numpy()):
        is_removed[start:stop] = True
    edges = np.union1d(find_run_offsets(is_removed), text_offsets)
    removed_runs = np.flatnonzero(is_removed[edges[:-1]])
    starts = edges[removed_runs]
    stops = edges[removed_runs + 1]
    span_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(span_offsets))
    relative_spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    kept_bytes = to_binary_array(
        data[~is_removed], text_offsets - sizes_to_offsets(stops - starts)[span_offsets]
    )
    return [
        rows["doc_id"],
        np.diff(text_offsets),
        to_list_array(relative_spans, span_offsets),
        kept_bytes,
    ]
