import random
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from panelcast.llm.arrays import sizes_to_offsets, hash_spans
from panelcast.llm.fingerprints import (
    compare_texts,
    fingerprint_documents,
    compute_fingerprints,
    estimate_jaccard_similarity,
    iter_lz78_phrase_ends,
)
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpora import documents, apply_random_edits, edge_case_rows, random_text


def extract_phrases(text: bytes) -> list[bytes]:
    phrases, start = {}, 0
    for stop in range(1, len(text) + 1):
        if text[start:stop] not in phrases:
            phrases[text[start:stop]], start = None, stop
    return list(phrases)


@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab\0", max_size=60).map(str.encode),
        max_size=4,
    )
)
def test_lz78_parse_matches_reference_regardless_of_previous_text(parts):
    texts = [prefix + suffix for prefix in parts for suffix in parts]
    for text, ends in zip(texts, iter_lz78_phrase_ends(texts), strict=True):
        assert [
            text[start:stop] for start, stop in pairwise([0, *ends])
        ] == extract_phrases(text)


@pytest.mark.parametrize("size, tolerance", [(128, 0.15), (100_000, 1e-3)])
def test_estimate_approximates_exact_jaccard_similarity_of_phrases(
    table, size, tolerance
):
    rng = random.Random(1)
    text = random_text(rng, 1500)
    other_texts = [
        text,
        text[:6000] + random_text(rng, 300),
        apply_random_edits(rng, text, 40),
        random_text(rng, 1500, "zhu wix org"),
        "k",
        "",
    ]
    pairs = table(
        "i int, a string, b string",
        *[(i, text, other) for i, other in enumerate(other_texts)],
        (6, None, ""),
    )
    fingerprints = compute_fingerprints(col("a"), col("b"), size=size)
    estimated = dict(
        pairs.select(
            "i", estimate_jaccard_similarity(fingerprints[0], fingerprints[1], size)
        ).collect()
    )
    base_set, *other_sets = (
        set(extract_phrases(doc.encode())) for doc in (text, *other_texts)
    )
    exact = {
        i: len(base_set & other) / len(base_set | other)
        for i, other in enumerate(other_sets)
    } | {6: 1.0}
    assert estimated == pytest.approx(exact, abs=tolerance) and estimated[0] == 1


def test_fingerprint_depends_only_on_document_text(spark):
    rows = edge_case_rows(random.Random(2))
    actual = fingerprint_documents(documents(spark, rows)).collect()
    assert actual == fingerprint_documents(documents(spark, rows[::-1])).collect()[::-1]
    assert [len(row.fingerprint) for row in actual] == [
        min(len(extract_phrases((t or "").encode())), 128) for _, t in rows
    ]
    assert all(row.fingerprint == sorted(row.fingerprint) for row in actual)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_compare_texts_matches_reference(spark, medium_dir):
    def hash_phrases(text):
        phrases = extract_phrases((text or "").encode())
        sizes = np.array(list(map(len, phrases)), int)
        hashes = hash_spans(
            np.frombuffer(b"".join(phrases), np.uint8),
            sizes_to_offsets(sizes)[:-1],
            sizes,
        )
        return set((hashes >> 33).tolist())

    texts = [
        *pd.read_parquet(f"{medium_dir}/documents.parquet").text,
        *(t for _, t in edge_case_rows(random.Random(3))),
    ]
    expected = []
    for left, right in pairwise(map(hash_phrases, texts)):
        sample = sorted(left | right)[:128]
        similarity = (
            len((left & right).intersection(sample)) / len(sample) if sample else 1.0
        )
        expected.append((sorted(left)[:128], sorted(right)[:128], similarity))
    pairs_df = documents(spark, pairwise(texts), "text string, next string").withColumn(
        "near_next", lit("clash")
    )
    result_df = compare_texts(pairs_df, ["next"]).select(
        "fingerprint", "next_fingerprint", "near_next"
    )
    assert_rows(result_df, expected)
    assert physical_plan(result_df).count("least_phrase_hashes") == 1
