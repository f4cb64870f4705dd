"""Tests for the corpus pipeline on a synthetic corpus, with "blorg" as a placeholder insult."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    split_words,
)


def run_pipeline_on_rows(spark, data_dir, rows, labels):
    docs = documents(spark, rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, labels, "doc_id long, toxic long").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    segments = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_outputs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stage_outputs)
    return (
        *(Counter(row[:3] for row in stage.collect()) for stage in stage_outputs),
        segments.collect(),
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [(i, random_text(rng, 300), "abcccc"[i % 6]) for i in range(100, 220)]
    toxic = [
        (i, f"{random_text(rng, 100)} blorg {random_text(rng, 100)}", "a")
        for i in range(30)
    ]
    exact_dups = [(50 + i, *clean[0][1:]) for i in range(5)]
    near_dups = [
        (500 + i, apply_random_edits(rng, clean[i % 2][1], 3), "b") for i in range(8)
    ]
    edge_cases = [(*row, None) for row in edge_case_rows(rng, 6000)]
    labels = [(row[0], int(row in toxic)) for row in toxic[:20] + clean[:80]]
    non_toxic, exact_deduped, near_deduped, mixed, segments = run_pipeline_on_rows(
        spark, tmp_path, clean + toxic + exact_dups + near_dups + edge_cases, labels
    )

    assert non_toxic == Counter(clean + exact_dups + near_dups + edge_cases)
    assert non_toxic - exact_deduped == Counter(
        [*exact_dups, (9000, None, None), (None, None, None), edge_cases[-1]]
    )
    assert (
        exact_deduped - near_deduped == Counter(near_dups)
        and not near_deduped - exact_deduped
    )
    assert mixed.keys() < near_deduped.keys() and max(mixed.values()) == 2
    word_counts = Counter(
        source for _, text, source in mixed.elements() for _ in split_words(text)
    )
    assert [word_counts[source] for source in "abc"] == pytest.approx(
        [6000, 12_000, 18_000], rel=0.15
    )
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(row[0] for row in mixed.elements())


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    assert not any(run_pipeline_on_rows(spark, tmp_path, [], []))
