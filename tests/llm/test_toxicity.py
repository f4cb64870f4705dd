"""Toxicity tests on synthetic sentences. "blorg" and words starting with "snarf" are placeholder insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import logistic, toxicity
from panelcast.llm.logistic import SparseColumnMatrix, fit_paired_logistic, sigmoid
from panelcast.llm.toxicity import (
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import assert_rows
from tests.llm.corpora import documents, edge_case_rows, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model).collect()
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only next to insults."""
    rng = random.Random(1)
    insults = [
        "blorg",
        *(f"snarf{suffix}" for suffix in ("a", "ing", "ish", "o", "ette", "ful")),
    ]
    rows = [
        (
            i,
            f"{random_text(rng, 20)}. That gay {rng.choice(insults)}! {random_text(rng, 20)}",
        )
        for i in range(80)
    ]
    rows += [
        (
            i,
            f"{random_text(rng, 20)}. That {rng.choice(['straight', 'tall'])} {random_text(rng, 20)}",
        )
        for i in range(80, 400)
    ]
    labels = [(i, int(i < 80)) for i in range(400)] + [
        (0, 0),
        (None, 1),
        (9000, 0),
        (9001, None),
        (9006, 0),
        (7777, 1),
    ]
    return documents(spark, rows + edge_case_rows(rng)), documents(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased, max_per_class=200)


def test_generates_counterfactual_pair_for_each_identity_term_swap():
    pairs = generate_counterfactuals(
        ["No terms. An Old cat, a young cattle dog!"],
        [("old", "young"), ("cat", "dog", "eel")],
    )
    swapped = [" an young dog, a old cattle eel", " an old eel, a young cattle cat"]
    assert list(pairs) == [
        (" an old cat, a young cattle dog", sentence) for sentence in swapped
    ]


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults(
    spark, biased, model
):
    texts = [
        "I met that gay doctor.",
        "I met that straight doctor.",
        "That gay blorg.",
        "That straight blorg.",
    ]
    baseline = score_texts(spark, fit_toxicity(*biased, fairness=0), texts)
    debiased = score_texts(spark, model, texts)
    assert baseline[0] > 0.5 > baseline[1]
    assert (
        max(debiased[:2]) < 0.1
        and min(debiased[2:]) > 0.5
        and debiased[0] == pytest.approx(debiased[1], abs=0.01)
    )


def test_drops_insults_regardless_of_position_or_case_and_keeps_edge_case_rows(
    spark, model
):
    rng = random.Random(2)
    toxic = [(1, f"{random_text(rng, 30_000)} “BLORG”"), (None, "a snarfulous thing")]
    clean = edge_case_rows(rng)
    assert_rows(
        drop_toxic(documents(spark, toxic + clean), model), documents(spark, clean)
    )
    assert score_texts(spark, model, [None, ""]) == pytest.approx(
        [1 / (1 + np.exp(-model.bias))] * 2
    )


def test_downsampled_fit_is_calibrated_to_full_label_distribution(spark):
    # Of the 1000 texts that contain "blorg", 200 are toxic.
    docs = documents(
        spark, [(i, "blorg" if i < 1000 else "hello") for i in range(4000)]
    )
    labels = documents(spark, [(i, int(i < 200)) for i in range(4000)], LABELS_SCHEMA)
    model = fit_toxicity(docs, labels, max_per_class=150)
    assert score_texts(spark, model, ["blorg"]) == pytest.approx([0.2], abs=0.06)


def test_predicts_non_toxic_when_training_set_is_empty(spark):
    model = fit_toxicity(documents(spark, []), documents(spark, [], LABELS_SCHEMA))
    assert (
        score_texts(spark, model, ["blorg"])[0] < 0.5
        and score_texts(spark, model, []) == []
    )


def test_rejects_oversized_training_sample(biased, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_FETCHED_VALUES", 100)
    with pytest.raises(ValueError, match="Lower max_per_class"):
        fit_toxicity(*biased)


def test_fit_matches_dense_projected_gradient_descent(monkeypatch, caplog):
    rng = np.random.default_rng(1)
    x = rng.random((300, 8)) < 0.3
    pair_diffs = rng.integers(-1, 2, (3, 8))
    penalties = np.array([0.5, 1.0, 2.0])
    labels = (rng.random(300) < sigmoid(x @ np.linspace(-2, 3, 8) - 2)).astype(float)
    weights, bias = np.zeros(8), 0.0
    for _ in range(20_000):
        errors = sigmoid(x @ weights + bias) - labels
        weights = np.maximum(
            weights
            - 0.005
            * (
                errors @ x + 0.3 + 2 * (penalties * (pair_diffs @ weights)) @ pair_diffs
            ),
            0,
        )
        bias -= 0.005 * errors.sum()

    def to_sparse(*masks):
        return SparseColumnMatrix.from_lists(
            8, *(pa.chunked_array([list(map(np.flatnonzero, mask))]) for mask in masks)
        )

    fit_args = (
        to_sparse(x),
        labels,
        to_sparse(pair_diffs > 0, pair_diffs < 0),
        penalties,
        0.3,
    )
    assert (
        np.hstack(fit_paired_logistic(*fit_args))
        == pytest.approx([*weights, bias], abs=0.01)
        and 0 in weights
    )
    monkeypatch.setattr(logistic, "_MAX_SWEEPS", 1)
    fit_paired_logistic(*fit_args)
    assert caplog.text.count("still changing") == 1
