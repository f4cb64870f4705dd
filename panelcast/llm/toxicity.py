"""Toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

In labelled data, identity terms occur mostly in attacks on those groups, so a naive classifier learns to flag
the terms themselves. To counter this, each labelled sentence containing an identity term is paired with copies
that swap the term, and training penalises the squared difference between their log-odds. Based on Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness" (2019).

The model is a logistic regression on binary unigram, stem and bigram features of bounded-length passages.
Weights are non-negative, so benign words cannot offset an insult. A document is scored by its most toxic passage,
with the odds divided by the number of passages because each one is another chance of a false positive.
This length correction is capped, so no amount of benign text can mask a clear insult.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    size,
    xxhash64,
)

from panelcast.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    combine_hashes,
    unique_with_counts,
    hash_spans,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from panelcast.llm.frames import (
    checkpoint,
    doc_id,
    map_chunks,
    rebatch_by_size,
    sanitize_text,
)
from panelcast.llm.logistic import SparseColumnMatrix, fit_paired_logistic, sigmoid
from panelcast.llm.words import NO_PUNCTUATION_TABLE, split_words

# English identity terms. Terms in the same group are interchangeable within a sentence.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
TOXICITY_THRESHOLD = 0.5
PASSAGE_WORDS = 128
MAX_FETCHED_VALUES = 20_000_000

# Cap on the length correction: a passage with at least these odds makes a document of any length toxic.
_CLEAR_ODDS = 90
_STEM_BYTES = range(4, 9)
_MIN_TOXIC_DOCUMENTS = 2
_CHUNK_BYTES = 512 << 10
_SENTENCE_RE = re.compile(r"[^.!?\n]+")
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model over hashed text features.

    A passage's log-odds are ``bias`` plus the weights of the features it contains. ``features`` is sorted ascending.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str = "text") -> Column:
        """Return a column with each document's toxicity probability. Null or empty text is scored on the bias alone."""

        @arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = HashIndex(self.features)
            for texts in batches:
                chunks = rebatch_by_size(
                    [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
                )
                yield pa.array(
                    sigmoid(
                        np.concatenate(
                            [self._log_odds(chunk["text"], index) for chunk in chunks]
                        )
                    )
                )

        return probability(sanitize_text(text))

    def _log_odds(self, texts: pa.Array, index: HashIndex) -> np.ndarray:
        """Return the length-corrected log-odds of each text's most toxic passage.

        Texts are split twice, offset by half a passage, so that nearby words share at least one passage.
        """
        occurrences = _FeatureOccurrences(texts, index)
        max_scores = np.zeros(len(texts))
        for shift in (0, PASSAGE_WORDS // 2):
            passage_ids, feature_ids, offsets = occurrences.by_passage(shift)
            passage_scores = np.bincount(
                passage_ids, self.weights[feature_ids], offsets[-1]
            )
            max_scores = np.maximum(
                max_scores, np.maximum.reduceat(passage_scores, offsets[:-1])
            )
        return (
            self.bias
            + max_scores
            - np.log(np.clip(occurrences.n_words / PASSAGE_WORDS, 1, _CLEAR_ODDS))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 8000,
    sparsity: float = 0.05,
    fairness: float = 1.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_per_class`` documents from each class (toxic and clean).

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Each passage inherits its document's label. Spark
    selects the features significantly associated with toxicity and vectorises the sample with them. Only the
    vectorised data is collected to the driver, and exceeding ``MAX_FETCHED_VALUES`` raises an error. ``sparsity``
    is the L1 penalty, and ``fairness`` is the penalty on the squared change in log-odds when identity terms are
    swapped. The bias is corrected for the per-class sampling rates, so scores reflect the toxic rate of all labels.

    Null ids and null labels are ignored. An id with multiple labels is toxic if any of them is, and an id with
    multiple texts contributes an arbitrary one. Without toxic examples, nothing is classified as toxic.
    """
    doc_labels = labels.groupBy(doc_id()).agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    eligible = checkpoint(doc_labels.join(docs.select(doc_id()), "doc_id", "semi"))
    class_dfs = (eligible.filter(col("toxic") == label) for label in (False, True))
    clean, toxic = (
        df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_per_class)
        for df in class_dfs
    )
    sampled_labels = clean.union(toxic)
    labelled = docs.select(doc_id(), sanitize_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = checkpoint(labelled.dropDuplicates(["doc_id"]).select("toxic", "text"))

    features = _select_features(sample)
    examples = _collect_bounded(_build_training_examples(sample, features), "features")
    diffs = _collect_bounded(
        _compute_counterfactual_diffs(sample, features, identity_groups),
        "lost",
        "gained",
    )
    weights, bias = fit_paired_logistic(
        SparseColumnMatrix.from_lists(len(features), examples["features"]),
        examples["toxic"].to_numpy().astype(float),
        SparseColumnMatrix.from_lists(len(features), diffs["lost"], diffs["gained"]),
        fairness * diffs["pairs"].to_numpy(),
        sparsity,
    )
    clean_rate, toxic_rate = _count_rows_per_class(sample) / _count_rows_per_class(
        eligible
    )
    return ToxicityModel(
        features[weights > 0],
        weights[weights > 0],
        bias + float(np.log(clean_rate / toxic_rate)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` of each document, without a shuffle.

    Produces one row per input row, including null ids, duplicate ids and duplicate rows. Null or empty text is
    scored on the bias alone. Long text is never truncated, and length alone does not raise its score. Other
    columns are ignored, and empty input yields empty output.
    """
    return docs.select(doc_id(), model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score strictly below ``threshold``, preserving all columns."""
    return docs.filter(model.score() < threshold)


def generate_counterfactuals(
    texts: Sequence[str], groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs by rotating each sentence's identity terms within their groups."""
    term_lookup = {
        term.casefold(): (group, position)
        for group in groups
        for position, term in enumerate(group)
    }
    if not term_lookup:
        return
    term_re = re.compile(
        rf"\b({'|'.join(map(re.escape, sorted(term_lookup, key=len, reverse=True)))})\b"
    )
    for sentence in (
        sentence for text in texts for sentence in _SENTENCE_RE.findall(text.lower())
    ):
        parts = term_re.split(sentence)
        matches = [term_lookup[term] for term in parts[1::2]]
        for rotation in range(1, max((len(group) for group, _ in matches), default=0)):
            parts[1::2] = [
                group[(position + rotation) % len(group)] for group, position in matches
            ]
            yield sentence, "".join(parts)


def _count_rows_per_class(rows: DataFrame) -> np.ndarray:
    """Count the clean and toxic rows. An empty class counts as one row so that its sampling rate is 1."""
    return np.maximum(rows.agg(count_if(~col("toxic")), count_if("toxic")).first(), 1)


def _collect_bounded(rows: DataFrame, *array_cols: str) -> pa.Table:
    """Collect ``rows`` as an Arrow table, raising if rows plus ``array_cols`` elements exceed ``MAX_FETCHED_VALUES``."""
    checkpointed = checkpoint(rows)
    if (
        checkpointed.agg(F.sum(sum(map(size, array_cols), lit(1)))).first()[0] or 0
    ) > MAX_FETCHED_VALUES:
        raise ValueError(
            f"The sample gives more than {MAX_FETCHED_VALUES} values. Lower max_per_class."
        )
    return checkpointed.toArrow().combine_chunks()


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word position and hash of each unigram, stem and bigram, plus each text's word offsets."""
    words = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        NO_PUNCTUATION_TABLE,
    )
    text_ids = offsets_to_segment_ids(words.bounds)
    hashes = words.hashes()
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    positions = [np.arange(len(text_ids)), bigram_starts]
    features = [
        hashes,
        combine_hashes(hashes[bigram_starts], hashes[bigram_starts + 1]),
    ]
    for stem_size in _STEM_BYTES:
        long_words = np.flatnonzero(words.sizes >= stem_size)
        positions.append(long_words)
        features.append(
            mix64(
                hash_spans(
                    words.data,
                    words.starts[long_words],
                    np.full(len(long_words), stem_size),
                )
            )
        )
    return np.concatenate(positions), np.concatenate(features), words.bounds


class _FeatureOccurrences:
    """Occurrences of indexed features in a batch of texts. ``n_words`` holds each text's word count."""

    def __init__(self, texts: pa.Array, index: HashIndex):
        positions, features, word_offsets = _extract_features(texts)
        feature_ids = index.find(features)
        matched = np.flatnonzero(feature_ids >= 0)
        self.n_words = np.diff(word_offsets)
        self._rows = np.searchsorted(word_offsets, positions[matched], "right") - 1
        self._places = positions[matched] - word_offsets[self._rows]
        self._columns = feature_ids[matched]

    def by_passage(
        self, shift: int = 0, words: int = PASSAGE_WORDS
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (passage id, feature id) pairs as two arrays, plus each text's passage offsets."""
        offsets = sizes_to_offsets(
            (np.maximum(self.n_words - 1, 0) + shift) // words + 1
        )
        passage_ids = offsets[self._rows] + (self._places + shift) // words
        return (
            *np.divmod(
                unique_with_counts(passage_ids << 32 | self._columns)[0], 1 << 32
            ),
            offsets,
        )

    def lists(self, words: int = PASSAGE_WORDS) -> tuple[pa.ListArray, np.ndarray]:
        """Return each passage's list of feature ids and the index of its source text."""
        passage_ids, feature_ids, offsets = self.by_passage(words=words)
        return to_list_array(
            feature_ids.astype(np.int32),
            np.searchsorted(passage_ids, np.arange(offsets[-1] + 1)),
        ), offsets_to_segment_ids(offsets)


def _select_features(sample: DataFrame) -> np.ndarray:
    """Select the features whose documents have a higher toxic rate than the sample overall.

    To correct for multiple testing, a feature's likelihood ratio must exceed the number of candidates.
    """

    def count_documents(chunk: pa.RecordBatch) -> list:
        positions, features, word_offsets = _extract_features(chunk["text"])
        distinct, _ = unique_with_counts(features)
        feature_ids = HashIndex(distinct).find(features).astype(np.int64)
        pairs, _ = unique_with_counts(
            feature_ids << 32 | offsets_to_segment_ids(word_offsets)[positions]
        )
        run_offsets = find_run_offsets(pairs >> 32)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[pairs & 0xFFFFFFFF]
        return [
            distinct.view(np.int64),
            np.bincount(pairs[is_toxic] >> 32, minlength=len(distinct)),
            np.diff(run_offsets),
        ]

    prior = sample.agg((count_if("toxic") + 0.5) / (count("*") + 1)).first()[0]
    counts = map_chunks(sample, count_documents, "feature long, toxic long, total long")
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic, total = col("toxic"), col("total")
    log_likelihood_ratio = toxic * log(toxic / total / prior)
    log_likelihood_ratio += coalesce(
        (total - toxic) * log((1 - toxic / total) / (1 - prior)), lit(0.0)
    )
    candidates = checkpoint(
        totals.filter((toxic >= _MIN_TOXIC_DOCUMENTS) & (toxic > total * prior))
    )
    selected = _collect_bounded(
        candidates.filter(
            log_likelihood_ratio > np.log1p(candidates.count()).item()
        ).select("feature")
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _build_training_examples(sample: DataFrame, features: np.ndarray) -> DataFrame:
    def vectorise(chunk: pa.RecordBatch) -> list:
        feature_lists, text_ids = _FeatureOccurrences(
            chunk["text"], HashIndex(features)
        ).lists()
        return [chunk["toxic"].take(text_ids), feature_lists]

    return map_chunks(sample, vectorise, "toxic boolean, features array<int>")


def _compute_counterfactual_diffs(
    sample: DataFrame, features: np.ndarray, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the features ``lost`` and ``gained`` by identity-term swaps, with the number of ``pairs`` per diff."""
    term_pattern = rf"(?:^|[^\pL\pN])(?:{'|'.join(re.escape(term) for group in groups for term in group)})(?:$|[^\pL\pN])"

    def vectorise_pairs(chunk: pa.RecordBatch) -> list:
        texts = chunk["text"].filter(
            pc.match_substring_regex(chunk["text"], term_pattern, ignore_case=True)
        )
        pairs = list(generate_counterfactuals(texts.to_pylist(), groups))
        index = HashIndex(features)
        sentence_arrays = (
            pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
        )
        return [
            _FeatureOccurrences(sentences, index).lists(words=sys.maxsize)[0]
            for sentences in sentence_arrays
        ]

    pairs = map_chunks(
        sample,
        vectorise_pairs,
        "before array<int>, after array<int>",
        chunk_bytes=_CHUNK_BYTES,
    )
    lost = array_except("before", "after").alias("lost")
    gained = array_except("after", "before").alias("gained")
    return (
        pairs.filter("before != after")
        .groupBy(lost, gained)
        .agg(count("*").alias("pairs"))
    )
