import random
import re
from collections import Counter, defaultdict
from itertools import chain, count, groupby, islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod, xxhash64

from panelcast.llm import arrays
from panelcast.llm.frames import row_key
from panelcast.llm.mixing import (
    sample_shard_counts,
    list_sources,
    mix_sources,
    permute,
    allocate_by_weight,
)
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpora import documents, edge_case_rows, split_words

SCHEMA = "doc_id long, text string, source string"


def test_allocation_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_by_weight(
        100, np.array([3.0, 2, 1, 1]), np.array([6.0, 30, 90, 90])
    ).tolist() == [6, 30, 32, 32]
    assert allocate_by_weight(
        100, np.array([1.0, 0]), np.array([6.0, 30])
    ).tolist() == [6, 0]


@settings(deadline=None)
@given(st.integers(0, 700), st.integers(0, 2**63))
def test_indexes_are_permuted(size, key):
    permuted = permute(
        np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(size + 1)) and permuted[-1] == size
    assert size < 20 or permuted != sorted(permuted)


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([30_000, 9_990, 0, 3])
    offsets, counts = map(
        np.array,
        zip(*(sample_shard_counts(quotas, shard, 100, seed=1) for shard in range(400))),
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist() and counts.sum(
        axis=1
    ).tolist() == [100] * 399 + [93]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.25)


def test_blocks_meet_source_targets_without_exceeding_repeat_limit(spark):
    """Every word is unique and encodes its source and document ID."""
    rng = random.Random(4)
    sources = ["hot"] * 80 + ["warm"] * 30 + ["rare"] * 2 + [None] * 14 + ["unweighted"]
    rows = [
        (i, " ".join(f"{s}/{i}/{k}" for k in range(rng.randint(1, 60))), s)
        for i, s in enumerate(sources)
    ]
    docs = documents(spark, rows, SCHEMA)
    weights = {"hot": 1, "warm": 2, "rare": 3, None: 1}
    mix = mix_sources(docs, weights, block_words=16, shard_blocks=25)
    blocks = mix.block_texts(docs).collect()
    usage = mix.usage().collect()
    assert re.search(
        r"SortMergeJoin \[source_no#\w+, block#", physical_plan(mix.pieces)
    )
    assert sorted(block.shard * 25 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.text.split()) != 16 for block in blocks) <= 3 * len(weights)

    word_counts = Counter(word for block in blocks for word in block.text.split())
    sampled_by_doc = {
        doc_id: sum(word_counts[word] for word in text.split())
        for doc_id, text, _ in rows
    }
    assert {row.doc_id: row.taken for row in usage} == sampled_by_doc
    targets, sizes = (
        {row.source: row[name] for row in usage} for name in ("target", "source_size")
    )
    words_per_weight = (sum(sizes.values()) - 3 * sizes["rare"]) / 4
    expected = {
        "hot": words_per_weight,
        "warm": 2 * words_per_weight,
        "rare": 3 * sizes["rare"],
        None: words_per_weight,
        "unweighted": 0,
    }
    assert targets == pytest.approx(expected)
    for source, target in targets.items():
        repeats = [
            word_counts[word]
            for _, text, doc_source in rows
            if doc_source == source
            for word in text.split()
        ]
        assert sum(repeats) == round(target) and max(repeats) <= min(
            min(repeats) + 1, 3
        )

    expected_docs = [
        row
        for row in rows
        for _ in range(word_counts[row[1].split()[len(row[1].split()) // 2]])
    ]
    assert_rows(mix.whole_documents(docs), documents(spark, expected_docs, SCHEMA))
    assert_rows(
        mix_sources(
            docs.repartition(3), weights, block_words=16, shard_blocks=25
        ).usage(),
        usage,
    )


def reference_source_blocks(words, source_no, word_budget, block_words):
    """Yield a source's blocks in sequential-loader order, epoch by epoch, until ``word_budget`` words are emitted."""
    blocks = [
        words[start : start + block_words]
        for start in range(0, len(words), block_words)
    ]
    n, n_full = len(blocks), len(words) // block_words
    for epoch in count():
        keys = np.zeros((3, n), np.uint64) + np.array(
            [[source_no], [epoch], [0]], np.uint64
        )
        for index in permute(
            np.arange(n),
            np.full(n, n_full),
            arrays.combine_hashes(arrays.combine_hashes(*keys[:2]), keys[2]),
        ):
            if word_budget <= 0:
                return
            yield blocks[index][:word_budget]
            word_budget -= len(blocks[index])


def test_mix_matches_sequential_loader(spark):
    rng = random.Random(6)
    weights = {"hot": 1, "rare": 2, "warm": 3, None: 1}
    sources = ["hot"] * 90 + ["rare"] * 3 + ["warm"] * 30 + [None] * 12
    rows = [
        (i, "word " * rng.randint(0, 50), source) for i, source in enumerate(sources)
    ]
    docs = documents(spark, rows, SCHEMA)
    key = row_key("source")
    words = defaultdict(list)
    for row in docs.orderBy(pmod(xxhash64(key, lit(0)), 256), key).collect():
        words[row.source] += [
            (row.doc_id, position) for position in range(len(row.text.split()))
        ]
    sizes = np.array([len(words[source]) for source in weights])
    targets = allocate_by_weight(
        sizes.sum(), np.array([*weights.values()], float), 3.0 * sizes
    )
    source_blocks = [
        list(reference_source_blocks(words[source], i, round(targets[i]), 16))
        for i, source in enumerate(weights)
    ]

    quotas = np.array([*map(len, source_blocks)])
    block_iters = [*map(iter, source_blocks)]
    expected = []
    for shard in range(-(-quotas.sum() // 25)):
        blocks = list(
            chain.from_iterable(
                map(
                    islice,
                    block_iters,
                    sample_shard_counts(quotas, shard, 25, 0)[1].tolist(),
                )
            )
        )
        for slot, block in zip(
            np.random.default_rng([0, shard]).permutation(len(blocks)).tolist(), blocks
        ):
            for _, (first, *rest) in groupby(block, key=lambda word: word[0]):
                expected.append(
                    (shard, slot, block.index(first), *first, 1 + len(rest))
                )
    spans_df = mix_sources(docs, weights, block_words=16, shard_blocks=25).pieces
    assert_rows(
        spans_df.select("shard", "slot", "offset", "doc_id", "start", "length"),
        expected,
    )


def test_single_source_samples_each_edge_case_row_once(spark):
    rows = [(*row, None) for row in edge_case_rows(random.Random(5))]
    docs = documents(spark, rows, SCHEMA)
    mix = mix_sources(docs, dict.fromkeys(list_sources(docs), 1))
    assert_rows(
        mix.usage().select("doc_id", "size", "taken"),
        [(i, *[len(split_words(text))] * 2) for i, text, _ in rows],
    )
    assert_rows(
        mix.whole_documents(docs),
        documents(spark, [row for row in rows if split_words(row[1])], SCHEMA),
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, [], SCHEMA), {}).usage().collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, [], SCHEMA), {"a": -1})
