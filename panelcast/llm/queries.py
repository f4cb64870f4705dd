"""Queries that run each corpus operator on the full tables in a data directory and return auditable results."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    size,
)

from panelcast.llm.blocks import BLOCK_BYTES
from panelcast.llm.exact_dedup import DigestIndex
from panelcast.llm.fill_in_middle import fill_in_middle, restore_text
from panelcast.llm.frames import checkpoint, read_table
from panelcast.llm.html_extraction import extract_main_text
from panelcast.llm.jaccard_join import JaccardJoin
from panelcast.llm.language_id import fit_dictionaries, identify_languages
from panelcast.llm.lm_scoring import score_documents
from panelcast.llm.mixing import list_sources, mix_sources
from panelcast.llm.nearest_neighbours import find_nearest_neighbours
from panelcast.llm.suffix_dedup import (
    remove_repeated_substrings,
    find_repeated_word_spans,
)
from panelcast.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

INFILLING_SAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || sha256('7:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h,
           list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts
    FROM documents),
cut AS (
    SELECT *, CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                   WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(lines[1 : cuts[1]], ''), '') AS head,
           coalesce(array_to_string(lines[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(lines[cuts[2] + 1 : n], ''), '') AS tail
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def held_out(n_folds: int, fold: int) -> Column:
    """Return a boolean column marking rows in the held-out ``fold``, assigned by the CRC32 of ``doc_id``."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False)
    ).alias("held_out")


def assign_round_robin_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign the weights 1, 2 and 3 round-robin to the sources, sorted by name."""
    return dict(zip(list_sources(docs), cycle((1, 2, 3))))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    is_held_out = held_out(7, 2)
    scores = score_documents(
        read_table(spark, data_dir, "documents"), learn_from=~is_held_out
    )
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources using round-robin weights and report the number of words sampled from each document."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_round_robin_weights(docs)).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained with one fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", is_held_out, "score", predicted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all documents with a new digest index and report which exact duplicate is kept for each."""
    with DigestIndex(spark) as index:
        decisions = index.add(
            read_table(spark, data_dir, "documents"), batch="documents"
        )
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds, and flag low-margin predictions as ``rejected``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    scored = identify_languages(docs, fit_dictionaries(docs.filter(~is_held_out)))
    rejected = (col("lang_pred") != col("best_lang")).alias("rejected")
    return scored.select(
        "doc_id",
        is_held_out,
        col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        rejected,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", char_length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with four-word shingle Jaccard similarity >= 0.85."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report what is removed and kept per document.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, many of which are under 400 bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    spans = find_repeated_word_spans(
        docs, min_words=51, block_bytes=BLOCK_BYTES // 2
    ).filter("size(spans) > 0")
    n_words = expr(
        "max(aggregate(spans, 0L, (n, span) -> n + span.stop - span.start)) AS n_words"
    )
    passage_word_counts = checkpoint(
        spans.groupBy(col("doc_id").alias("owner")).agg(n_words)
    )
    dedup_stats = remove_repeated_substrings(docs, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    joined = dedup_stats.join(passage_word_counts, expr("doc_id <=> owner"), "left")
    return joined.select(
        *dedup_stats.columns, expr("coalesce(n_words, 0) AS n_passage_words")
    )


def infilling_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle to every document and return digests of the output and restored text."""
    samples = fill_in_middle(
        read_table(spark, data_dir, "documents"),
        "line",
        fim_percent=100,
        spm_percent=50,
        seed=7,
    )
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restore_text(), 256),
    }
    return samples.withColumns(digests).drop("output")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)
