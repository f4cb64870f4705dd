import random
from collections import Counter

import pytest

from panelcast.llm.arrays import HashIndex, unique_with_counts
from panelcast.llm.blocks import map_blocks, to_blocks
from panelcast.llm.corpus_counts import sum_tallies, compute_corpus_counts, read_totals
from panelcast.llm.frames import checkpoint
from panelcast.llm.words import split_words
from tests.helpers import assert_rows
from tests.llm.corpora import documents, random_text


@pytest.mark.parametrize("max_parcels", [100, 3])
def test_every_block_receives_corpus_totals_with_single_or_multi_stage_shuffle(
    spark, max_parcels
):
    words = random_text(random.Random(1), 1500).split() + ["hot"] * 700
    blocks = to_blocks(
        documents(spark, enumerate(words)).select("text"), block_bytes=10_000
    )

    def count_words(rows):
        return unique_with_counts(split_words(rows["text"]).hashes())

    def look_up_totals(block, rows, responses):
        positions = HashIndex(count_words(rows)[0]).find(
            split_words(rows["text"]).hashes()
        )
        return [rows["text"], read_totals(responses)[positions]]

    responses_df = checkpoint(
        compute_corpus_counts(
            blocks,
            count_words,
            lambda _, totals: [len(totals), totals.sum()],
            max_parcels,
        )
    )
    counts = Counter(words)
    assert blocks.count() > 9
    assert_rows(
        map_blocks(blocks, responses_df, look_up_totals, "word string, total long"),
        [(w, counts[w]) for w in words],
    )
    assert sum_tallies(responses_df, 2) == [len(counts), len(words)]
    assert (
        max(row["count"] for row in responses_df.groupBy("block").count().collect())
        <= max_parcels
    )
