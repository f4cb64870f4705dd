"""Score a corpus with an unpruned n-gram language model trained on that corpus.

The model is as large as the corpus, so it is never materialized on a single node. Each block of documents
receives the corpus-wide training counts for its n-grams, builds the part of the backoff automaton that its
texts can reach, and scores the texts with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from panelcast.llm.arrays import find_run_offsets
from panelcast.llm.backoff_automaton import (
    END_TOKEN,
    IS_TOKEN,
    SPARE_BIT,
    BackoffAutomaton,
    Smoothing,
    to_token_ids,
    iter_ngrams,
)
from panelcast.llm.blocks import BLOCK_BYTES, map_blocks, to_blocks
from panelcast.llm.corpus_counts import sum_tallies, compute_corpus_counts, read_totals
from panelcast.llm.frames import checkpoint, doc_id, text_as_bytes
from panelcast.llm.words import split_words

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each full text with a model trained on the rows where ``learn_from`` is true.

    Texts are tokenized on ASCII whitespace with A-Z lowercased, and an end token is appended.
    Returns one row per input row, regardless of its id: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, the log10 probabilities ``base_score`` (add-one unigram baseline) and ``score``
    (n-gram model), and the model's ``perplexity``.

    A null or empty text consists of just the end token. Rows where ``learn_from`` is null are excluded from
    training, and duplicate rows are counted each time. With no training data, every token is out of vocabulary and
    both scores are 0. Other columns are ignored, and empty input produces empty output. Words are identified by
    62-bit hashes and higher-order n-grams by 56-bit hashes.
    """
    if order < 1:
        raise ValueError("The order of an n-gram model is at least 1.")
    is_training = coalesce(learn_from, lit(False)).alias("teaches")
    blocks = to_blocks(docs.select(doc_id(), text_as_bytes(), is_training), block_bytes)
    ngram_counts = checkpoint(
        compute_corpus_counts(
            blocks, lambda batch: _count_training_ngrams(batch, order), _tally_tokens
        )
    )
    train_tokens, vocab_size = sum_tallies(ngram_counts, 2)
    unigram_total = train_tokens + vocab_size + 1

    def score_block(block_id: int, batch: pa.RecordBatch, messages: pa.Table) -> list:
        tokens, doc_lengths = _tokenize_block(batch)
        automaton = BackoffAutomaton(
            tokens,
            *_get_seen_ngrams(tokens, order, messages),
            unigram_total,
            order,
            smoothing,
        )
        counts = automaton.counts_of(tokens)
        doc_starts = np.cumsum(doc_lengths) - doc_lengths + 1
        token_metrics = (
            (counts > 0).astype(np.int64),
            np.log10((counts + 1) / unigram_total),
            automaton.traverse(tokens),
        )
        return [
            batch["doc_id"],
            doc_lengths,
            *(np.add.reduceat(values, doc_starts) for values in token_metrics),
        ]

    return map_blocks(blocks, ngram_counts, score_block, _SCORES_SCHEMA).select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _tokenize_block(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token ids, prefixed with an end token used only as context, and each text's token count."""
    words = split_words(batch["text"])
    return (
        np.insert(to_token_ids(words.hashes()), words.bounds, END_TOKEN),
        np.diff(words.bounds) + 1,
    )


def _count_training_ngrams(
    batch: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-grams and their counts in its training texts, which may be zero."""
    tokens, doc_lengths = _tokenize_block(batch)
    training_bits = (
        np.append(
            False,
            np.repeat(batch["teaches"].to_numpy(zero_copy_only=False), doc_lengths),
        )
        * SPARE_BIT
    )
    keys = np.concatenate(
        [
            (ids | training_bits)[is_complete]
            for ids, is_complete in iter_ngrams(tokens, order)
        ]
    )
    keys.sort()
    is_training = keys & SPARE_BIT > 0
    keys &= ~SPARE_BIT
    run_starts = find_run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(is_training, run_starts, dtype=np.int64)


def _get_seen_ngrams(
    tokens: np.ndarray, order: int, messages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's n-grams that occur anywhere in the training data, and their corpus-wide counts."""
    ngram_ids = np.concatenate(
        [ids[is_complete] for ids, is_complete in iter_ngrams(tokens, order)]
    )
    ngram_ids.sort()
    counts = read_totals(messages)
    return ngram_ids[find_run_offsets(ngram_ids)[:-1][counts > 0]], counts[counts > 0]


def _tally_tokens(names: np.ndarray, counts: np.ndarray) -> list[int]:
    token_counts = counts[names & IS_TOKEN > 0]
    return [int(token_counts.sum()), np.count_nonzero(token_counts)]
