import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm.backoff_automaton import Smoothing
from panelcast.llm.lm_scoring import score_documents
from tests.helpers import assert_rows
from tests.llm.corpora import documents, edge_case_rows, random_text, split_words

END_TOKEN = None


def reference_interpolated_scores(rows, is_training_doc, order, smoothing=Smoothing()):
    """Score documents by applying the smoothing formula to each token directly, without an automaton."""
    sequences = [
        (doc_id, (END_TOKEN, *split_words(text), END_TOKEN)) for doc_id, text in rows
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, tokens in sequences:
        for stop in range(2, len(tokens) + 1) if is_training_doc(doc_id) else ():
            for start in range(max(stop - order, 0), stop):
                ngram_counts[tokens[start:stop]] += 1
                context_counts[tokens[start : stop - 1]] += 1
    unigram_denominator = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / unigram_denominator
        context_count = context_counts[ngram[:-1]]
        prior = smoothing.strength * context_count**smoothing.growth
        return (
            (ngram_counts[ngram] + prior * probability(ngram[1:]))
            / (context_count + prior)
            if context_count
            else probability(ngram[1:])
        )

    for doc_id, tokens in sequences:
        ngrams = [
            tokens[max(stop - order, 0) : stop] for stop in range(2, len(tokens) + 1)
        ]
        base_score, score = (
            sum(math.log10(probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        n_in_vocab = sum(ngram_counts[ngram[-1:]] > 0 for ngram in ngrams)
        yield doc_id, len(ngrams), n_in_vocab, context_counts[
            ()
        ], base_score, score, 10 ** (-score / len(ngrams))


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_scores_match_smoothing_formula_across_blocks(spark, order):
    rng = random.Random(order)
    rows = [
        (i, random_text(rng, rng.randint(0, 90), "a b C")) for i in range(120)
    ] + edge_case_rows(rng, 3000)
    scores = score_documents(
        documents(spark, rows), col("doc_id") % 4 > 0, order, block_bytes=4000
    )
    assert_rows(
        scores,
        reference_interpolated_scores(
            rows, lambda doc_id: doc_id and doc_id % 4, order
        ),
    )


def test_word_order_affects_ngram_score_but_not_base_score(spark):
    rows = [(i, "the cat sat on the mat") for i in range(20)] + [
        (20, "mat the on sat cat the")
    ]
    scores = {
        row.doc_id: row
        for row in score_documents(documents(spark, rows), col("doc_id") < 19).collect()
    }
    assert scores[19].base_score == pytest.approx(scores[20].base_score)
    assert scores[19].score > scores[19].base_score > scores[20].score


def test_handles_empty_training_set_and_empty_input(spark):
    assert_rows(
        score_documents(documents(spark, [(1, "a b")]), lit(False)),
        [(1, 3, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(documents(spark, []), lit(True)).collect() == []
