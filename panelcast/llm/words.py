"""Vectorised word tokenisation within a task, without creating a Python object per word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import flatten_text_bytes, hash_spans

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

# Byte translation tables that map word delimiters to spaces.
KEEP_CASE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
LOWERCASE_TABLE = KEEP_CASE_TABLE.lower()
NO_PUNCTUATION_TABLE = LOWERCASE_TABLE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)


class WordSpans(NamedTuple):
    """Words stored as byte spans of ``data``. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.sizes)


def split_words(texts: pa.Array, table: bytes = LOWERCASE_TABLE) -> WordSpans:
    """Translate each byte with ``table``, then split on spaces. ``texts`` must not contain nulls."""
    padded, text_offsets = flatten_text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(padded.tobytes().translate(table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = np.ascontiguousarray(boundaries[::2])
    return WordSpans(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )
