import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.suffix_dedup import (
    remove_repeated_substrings,
    find_repeated_word_spans,
)
from panelcast.llm.suffix_order import sort_suffixes
from tests.helpers import assert_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    split_words,
)


def reference_remove_repeats(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + width])
        for text in texts
        for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[hash(text[i : i + width])] > 1:
                repeat_mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )


def reference_repeated_words(rows, width):
    texts = [tuple(split_words(text, lower=False)) for _, text in rows]
    counts = Counter(
        hash(words[i : i + width])
        for words in texts
        for i in range(len(words) - width + 1)
    )
    for (doc_id, _), words in zip(rows, texts):
        repeat_mask = bytearray(len(words))
        for i in range(len(words) - width + 1):
            if counts[hash(words[i : i + width])] > 1:
                repeat_mask[i : i + width] = b"\1" * width
        yield doc_id, [match.span() for match in re.finditer(b"\1+", repeat_mask)]


def repetitive_rows(rng, width):
    passage = random_text(rng, 400, "ka lo mi ne su ta ri vo")
    base_text = random_text(rng, 300)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(40)]
    texts += [
        f"{random_text(rng, 20)} {passage[rng.randrange(50) :][: width + rng.randint(-3, 30)]}"
        for _ in range(60)
    ]
    for size in (width - 1, width, width + 1):
        repeated = "".join(rng.choices("ABCDEFGH", k=size))
        texts += [f"<{repeated}>", f"[{repeated}]"]
    text_to_split = "".join(rng.choices("IJKLMNOP", k=width + 2))
    texts += [text_to_split, text_to_split[: width // 2], text_to_split[width // 2 :]]
    texts += [
        "x" * width,
        "y" * (width + 1),
        "z" * 40_000,
        "ab" * 900,
        random_text(rng, 50) * 4,
        "é" * width,
    ]
    return [*enumerate(texts), *edge_case_rows(rng, 5000)]


@pytest.mark.parametrize(
    "width, bucket_bytes", [(400, 1 << 20), (400, 5000), (61, 3000), (8, 50_000)]
)
def test_substring_removal_matches_sliding_window_reference(spark, width, bucket_bytes):
    rows = repetitive_rows(random.Random(width), width)
    result = remove_repeated_substrings(
        documents(spark, rows), width, block_bytes=20_000, bucket_bytes=bucket_bytes
    )
    assert_rows(result, reference_remove_repeats(rows, width))


def test_finds_repeated_word_spans_regardless_of_byte_length_and_whitespace(spark):
    rng = random.Random(1)
    passages = [random_text(rng, n, "a b c d e f").split() for n in (50, 51)]
    rows = [
        (-len(words), f"{bracket} {sep.join(words)} {bracket}")
        for words in passages
        for bracket, sep in ("( ", "[\n")
    ]
    rows += repetitive_rows(rng, 300)
    actual = find_repeated_word_spans(
        documents(spark, rows), block_bytes=10_000, bucket_bytes=5000
    ).collect()
    assert_rows(actual, reference_repeated_words(rows, 51))
    assert_rows(
        [row for row in actual if (row.doc_id or 0) < 0],
        [(-50, []), (-51, [(1, 52)])] * 2,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_removes_nothing_from_empty_null_or_short_input(spark, rows):
    assert_rows(
        remove_repeated_substrings(documents(spark, rows)),
        reference_remove_repeats(rows, 400),
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.binary(min_size=1, max_size=70), min_size=1, max_size=4),
    st.integers(8, 150),
    st.integers(0, 99),
)
def test_sort_suffixes_orders_windows_and_flags_duplicates(parts, depth, seed):
    text = b"".join(random.Random(seed).choices(parts, k=40)).ljust(depth, b"\0")
    order, equals_previous = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text) - depth + 1), depth
    )
    windows = [text[start : start + depth] for start in order]
    assert windows == sorted(windows)
    assert equals_previous.tolist() == [
        a == b for a, b in zip(windows, [None, *windows])
    ]
