import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from panelcast.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpora import documents, edge_case_rows

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_keeps_one_row_per_text_including_edge_cases(spark):
    rows = [
        (1, "a"),
        (3, "a"),
        (None, "a"),
        (2, "A"),
        (4, "a "),
        *edge_case_rows(random.Random(1)),
    ]
    expected, seen = [], set()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(filter(None, group_ids), default=None)
        digest = sha256((text or "").encode()).digest()
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id and (doc_id, digest) not in seen,
                digest,
            )
        )
        seen.add((doc_id, digest))
    decisions = DigestIndex(spark).add(documents(spark, rows), "first")
    assert_rows(decisions.select(*DECISION_COLUMNS, "digest"), expected)
    expected_df = documents(
        spark, [row for row, decision in zip(rows, expected) if decision[3]]
    )
    assert_rows(
        drop_exact_duplicates(documents(spark, rows), DigestIndex(spark), "first"),
        expected_df,
    )


def test_reopened_index_retains_earlier_batches_and_replay_is_idempotent(
    spark, tmp_path
):
    index_dir = f"{tmp_path}/it's an index"
    original_index = DigestIndex(spark, index_dir, buckets=3)
    original_index.add(documents(spark, [(1, "a"), (2, "b")]), "monday")
    spark.sql(f"DROP TABLE {original_index.table}")
    index = DigestIndex(spark, index_dir)
    next_batch_df = documents(spark, [(7, "a"), (8, "c"), (9, "c"), (2, "b")])
    for _ in range(2):
        decisions = index.add(next_batch_df, "tuesday").select(*DECISION_COLUMNS)
        assert_rows(
            decisions,
            [(7, 1, 1, False), (8, 9, 2, False), (9, 9, 2, True), (2, 2, 1, False)],
        )
    assert_rows(
        index.entries().select("keep_id", "batch"),
        [(1, "monday"), (2, "monday"), (9, "tuesday")],
    )
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, index_dir, buckets=5)


def test_index_is_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(documents(spark, [(i, str(i)) for i in range(100)]), "first")
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    plan = physical_plan(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_dedup_results(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for day in range(2):
        index.add(
            documents(spark, [(i, str(i)) for i in range(40 * day, 40 * day + 60)]),
            f"day {day}",
        )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), buckets)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("compact/*.parquet")
    ]
    assert len(digests_per_file) == (buckets or 2) and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert len(list(tmp_path.glob("grown/*.parquet"))) == 4
    assert_rows(compacted_index.entries(), index.entries())
    decisions = compacted_index.add(
        documents(spark, [(500, "99"), (501, "100")]), "later"
    )
    assert_rows(
        decisions.select(*DECISION_COLUMNS), [(500, 99, 1, False), (501, 501, 1, True)]
    )


def test_closing_index_drops_catalog_table_but_keeps_files_and_decisions(
    spark, tmp_path
):
    with DigestIndex(spark, str(tmp_path)) as index:
        decisions = index.add(documents(spark, [(1, "a"), (2, "a")]), "first")
    assert not spark.catalog.tableExists(index.table)
    assert_rows(
        decisions.select(*DECISION_COLUMNS), [(1, 2, 2, False), (2, 2, 2, True)]
    )
    assert_rows(DigestIndex(spark, str(tmp_path)).entries().select("keep_id"), [(2,)])


def test_handles_empty_input(spark):
    assert DigestIndex(spark).add(documents(spark, []), "first").collect() == []
