"""Lempel-Ziv fingerprints, which measure text similarity by the overlap between LZ78 phrase dictionaries.

Based on Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance" (2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    col,
    least,
    lit,
    sort_array,
    when,
)

from panelcast.llm.arrays import (
    sizes_to_offsets,
    unique_with_counts,
    hash_spans,
    to_list_array,
)
from panelcast.llm.frames import doc_id

SIGNATURE_SIZE = 128
_HASH_BITS = 31


def iter_lz78_phrase_ends(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield the phrase end offsets of each text's LZ78 parse. Each phrase extends an earlier one by one byte.

    Any trailing bytes repeat an existing phrase and add nothing to the dictionary. The parse has no
    lookahead, so each text reuses the phrases in the prefix it shares with the previous text.
    """
    phrases = {}
    ends = np.empty(0, np.int64)
    previous = b""
    for text in texts:
        reused_ends = ends[ends <= _common_prefix_length(previous, text)]
        phrases = dict.fromkeys(islice(phrases, len(reused_ends)))
        phrase = ""
        for byte in text[reused_ends.max(initial=0) :].decode("latin-1"):
            phrase += byte
            if phrase not in phrases:
                phrases[phrase] = None
                phrase = ""
        ends = np.fromiter(map(len, phrases), np.int64, len(phrases)).cumsum()
        previous = text
        yield ends


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return np.append(
        np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size),
        True,
    ).argmax()


def _bottom_k_hashes(text: bytes, ends: np.ndarray, size: int) -> np.ndarray:
    phrase_lengths = np.diff(ends, prepend=0)
    hashes = (
        hash_spans(np.frombuffer(text, np.uint8), ends - phrase_lengths, phrase_lengths)
        >> 64 - _HASH_BITS
    )
    return unique_with_counts(hashes.astype(np.int32))[0][:size].copy()


def compute_fingerprints(*texts: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return an array with the fingerprint of each full text: its ``size`` smallest phrase hashes, ascending.

    Short texts have fewer hashes, and null or empty texts have none. Equal texts have equal fingerprints. Each
    batch is deduplicated and sorted, so duplicates are parsed once and variants only from their first difference.
    Runtime is linear in text length, but degrades to O(n^1.5) for a text that repeats a single character.
    """

    @arrow_udf("array<array<int>>")
    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        flat_texts = batch.flatten().to_numpy(zero_copy_only=False)
        text_to_index = {
            text: index for index, text in enumerate(sorted(set(flat_texts)))
        }
        signatures = [
            _bottom_k_hashes(text, ends, size)
            for text, ends in zip(text_to_index, iter_lz78_phrase_ends(text_to_index))
        ]
        signature_array = to_list_array(
            np.concatenate(signatures),
            sizes_to_offsets([len(signature) for signature in signatures]),
        )
        return to_list_array(
            signature_array.take([text_to_index[text] for text in flat_texts]),
            sizes_to_offsets(batch.value_lengths().to_numpy()),
        )

    return fingerprint_batch(
        array(*[coalesce(text.cast("binary"), lit(b"")) for text in texts])
    )


def estimate_jaccard_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from their fingerprints of the given ``size``.

    The smallest hashes across both fingerprints are a uniform sample of the union, and the estimate is the
    fraction of that sample present in both. Two empty texts have similarity 1, and a null fingerprint gives null.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    shared_count = array_size(array_intersect(array_intersect(left, right), sample))
    sample_size = least(array_size(array_union(left, right)), lit(size))
    return when(array_size(left) + array_size(right) == 0, 1.0).otherwise(
        shared_count / sample_size
    )


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint`` (see :func:`compute_fingerprints`), without a shuffle.

    Each input row produces one output row, including duplicate rows and rows with null or duplicate ids.
    Other columns are ignored, and empty input gives empty output.
    """
    return docs.select(
        doc_id(), compute_fingerprints(col("text"), size=size)[0].alias("fingerprint")
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``, without a shuffle.

    Adds ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and the similarity ``near_<name>``.
    Existing columns with these names are replaced. Null texts are treated as empty, and the row count is preserved.
    """
    fingerprints = compute_fingerprints(*map(col, ["text", *other_cols]), size=size)
    new_columns = {"fingerprint": fingerprints[0]}
    for i, name in enumerate(other_cols, start=1):
        new_columns |= {
            f"{name}_fingerprint": fingerprints[i],
            f"near_{name}": estimate_jaccard_similarity(
                fingerprints[0], fingerprints[i], size
            ),
        }
    return df.withColumns(new_columns)
