"""Test the queries on the provided tables against SQL, brute-force references and held-out labels."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest

from panelcast.llm import queries
from panelcast.llm.toxicity import fit_toxicity
from tests.helpers import assert_rows
from tests.llm.corpora import split_words
from tests.llm.test_jaccard_join import brute_force_components
from tests.llm.test_lm_scoring import reference_interpolated_scores
from tests.llm.test_nearest_neighbours import brute_force_neighbours, compute_recall
from tests.llm.test_suffix_dedup import (
    reference_remove_repeats,
    reference_repeated_words,
)
from tests.llm.test_toxicity import score_texts


@pytest.fixture(scope="module")
def docs(medium_dir):
    return pd.read_parquet(f"{medium_dir}/documents.parquet")


@pytest.fixture(scope="module")
def rows(docs):
    return list(zip(docs.doc_id, docs.text))


def expected_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_lm_scores(spark, medium_dir, rows):
    scores = queries.lm_scores(spark, medium_dir).toPandas()
    expected = reference_interpolated_scores(
        rows, lambda doc_id: expected_fold(doc_id, 7) != 2, order=3
    )
    assert_rows(scores.drop(columns="held_out").itertuples(index=False), expected)
    assert list(scores.held_out) == [
        expected_fold(doc_id, 7) == 2 for doc_id in scores.doc_id
    ]
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9


def test_source_mix(spark, medium_dir, docs):
    usage = (
        queries.source_mix(spark, medium_dir).toPandas().merge(docs[["doc_id", "text"]])
    )
    assert list(usage["size"]) == [
        len(split_words(text)) for text in usage.text
    ] and len(usage) == len(docs)
    sources = usage.groupby("source").agg({"target": "max", "taken": "sum"})
    weights = np.resize([1, 2, 3], len(sources))
    np.testing.assert_allclose(
        sources.target, usage["size"].sum() * weights / weights.sum()
    )
    assert (sources.taken - sources.target).abs().max() <= 0.5 and (
        usage.taken <= 3 * usage["size"]
    ).all()


def test_toxicity_scores(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = (
        queries.toxicity_scores(spark, str(data_dir))
        .toPandas()
        .merge(pd.read_parquet(data_dir / "labels.parquet"))
    )
    assert list(scores.held_out) == [
        expected_fold(doc_id, 5) == 0 for doc_id in scores.doc_id
    ]
    flag_rates = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.8 and flag_rates[0] < 0.01


def test_long_texts_avoid_false_positives_and_single_insult_is_detected(
    spark, data_root
):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.where(~queries.held_out(5, 0)))
    holdout = (
        docs.join(labels, "doc_id")
        .where("toxic = 0")
        .where(queries.held_out(5, 0))
        .orderBy("doc_id")
        .toPandas()
    )
    long_docs = [
        " ".join(holdout.text.sample(200, random_state=seed)).split()[:20_000]
        for seed in range(60)
    ]
    clean, toxic = (
        [" ".join([*words[:9000], word, *words[9000:]]) for words in long_docs]
        for word in ("", "idiot")
    )
    assert np.mean(np.array(score_texts(spark, model, clean)) >= 0.5) < 0.05
    assert min(score_texts(spark, model, toxic)) >= 0.5


def test_exact_duplicates(spark, medium_dir, docs):
    expected = (
        duckdb.connect().register("documents", docs).sql(queries.EXACT_DUPLICATES_SQL)
    )
    result = queries.exact_duplicates(spark, medium_dir)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_languages(spark, medium_dir, docs):
    result = queries.languages(spark, medium_dir).toPandas().merge(docs)
    assert list(result.held_out) == [
        expected_fold(doc_id, 3) == 1 for doc_id in result.doc_id
    ]
    assert list(result.lang_pred == "und") == [
        not any(map(str.isalpha, text)) for text in result.text
    ]
    holdout = result[result.held_out & (result.lang_pred != "und")]
    is_correct = holdout.lang_pred == holdout.lang
    assert is_correct.mean() > 0.95 and is_correct[~holdout.rejected].mean() > 0.98


def test_page_texts(spark, medium_dir):
    expected = []
    for page in pd.read_parquet(f"{medium_dir}/pages.parquet").itertuples():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_texts(spark, medium_dir), expected)


def test_near_duplicate_groups(spark, medium_dir, rows):
    assert_rows(
        queries.near_duplicate_groups(spark, medium_dir),
        brute_force_components(rows, 4, 0.85),
    )


def test_repeated_passages(spark, medium_dir, rows):
    deduped = reference_remove_repeats(rows, 400)
    expected = [
        (doc_id, n, n - len(text), len(spans), sha256(text).hexdigest())
        for doc_id, n, spans, text in deduped
    ]
    repeated_word_counts = [
        sum(stop - start for start, stop in spans)
        for _, spans in reference_repeated_words(rows, 51)
    ]
    assert_rows(
        queries.repeated_passages(spark, medium_dir),
        [(*row, n) for row, n in zip(expected, repeated_word_counts)],
    )


def test_infilling_samples(spark, medium_dir, docs):
    expected = (
        duckdb.connect().register("documents", docs).sql(queries.INFILLING_SAMPLES_SQL)
    )
    result = queries.infilling_samples(spark, medium_dir)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_nearest_vectors(spark, data_root):
    vectors = pd.read_parquet(data_root / "sf0.1" / "embeddings.parquet")
    ids = vectors.vec_id.to_numpy()
    matrix = np.stack(vectors.embedding).astype(float)
    actual = queries.nearest_vectors(spark, str(data_root / "sf0.1")).collect()
    expected = brute_force_neighbours(ids, matrix, ids[ids % 100 == 0])
    assert (
        sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
        and compute_recall(actual, expected) >= 0.9
    )
