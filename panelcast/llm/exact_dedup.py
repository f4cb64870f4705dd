"""Exact deduplication against a persistent index of text digests, using only DataFrame operations."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from panelcast.llm.frames import (
    checkpoint,
    doc_id,
    select_rows_by_key,
    row_key,
    text_as_bytes,
)
from panelcast.operators.joins import join_group_columns
from panelcast.session import resolve_output_dir
from panelcast.sources import files


class DigestIndex:
    """The SHA-256 digests of all texts added so far, stored as a Parquet table bucketed and sorted by digest.

    Joins against the index shuffle only the new digests, regardless of its size. It is stored in ``folder``,
    or by default in a new subdirectory of the shared directory, and can be reopened by later sessions.
    ``buckets`` is fixed at creation and defaults to the session's number of shuffle partitions. Concurrent
    writers are not supported. When used as a context manager, it drops the table from the catalog on exit.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, "digest_index", folder)
        self.buckets = self._stored_buckets(buckets)
        self.table = (
            f"digest_index_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint, batch string) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{folder}}",
            folder=self.folder,
        )

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        """Drop the table from the session's catalog. The table is external, so its files are not deleted."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def compacted(
        self, folder: str | None = None, buckets: int | None = None
    ) -> DigestIndex:
        """Return a copy in another ``folder`` with one sorted file per bucket instead of one per bucket and batch.

        Increase ``buckets`` if the index has outgrown its bucket count. The original is left unchanged for the caller
        to remove. Only entries missing from the copy are written, so an interrupted job can safely be rerun.
        """
        target = DigestIndex(self.spark, folder, buckets or self.buckets)
        target._append(checkpoint(target.unseen(self.entries())))
        return target

    def _stored_buckets(self, requested: int | None) -> int:
        path = f"{self.folder}/_layout.json"
        if not files.exists(self.spark, path):
            layout = {
                "buckets": requested
                or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            }
            files.write_bytes(self.spark, path, json.dumps(layout).encode())
        stored = json.loads(files.read_bytes(self.spark, path))["buckets"]
        if requested not in (None, stored):
            raise ValueError(
                f"The index in {self.folder} has {stored} buckets, not {requested}."
            )
        return stored

    def entries(self) -> DataFrame:
        """Return one row per distinct text: its ``digest``, and the ``keep_id`` and ``batch`` of the retained row."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a bucketed sort-merge anti-join."""
        return self._by_bucket(digests_df).join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def _by_bucket(self, digests_df: DataFrame) -> DataFrame:
        return digests_df.repartition(self.buckets, "digest")

    def _append(self, entries_df: DataFrame) -> None:
        self._by_bucket(
            entries_df.select("digest", "keep_id", "batch")
        ).write.insertInto(self.table)

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Deduplicate ``docs`` within the batch and against earlier batches, and append the new digests.

        Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the row retained for its text),
        ``group_size`` (rows with that text in this batch), ``kept``, ``digest`` and ``row_key``.

        Texts are compared byte for byte, and null equals empty. No row is kept for a text seen in an earlier
        batch. Otherwise exactly one row is kept, even among identical rows: one with the largest id, where
        null sorts lowest. Re-adding a batch under the same name is idempotent: it appends only missing digests
        and makes the same decisions, so an interrupted job can safely be rerun. Other columns are ignored, and
        empty input gives empty output.
        """
        digest = unhex(sha2(text_as_bytes(), 256)).alias("digest")
        hashed_df = checkpoint(
            docs.select(
                doc_id(), digest, row_key(), monotonically_increasing_id().alias("row")
            )
        )
        groups_df = checkpoint(
            hashed_df.groupBy("digest").agg(
                F.max(struct("doc_id", "row")).alias("best"),
                count("*").alias("group_size"),
            )
        )
        new_df = self.unseen(groups_df).withColumns(
            {"keep_id": col("best.doc_id"), "batch": lit(batch)}
        )
        existing_df = self._by_bucket(groups_df).join(
            self.entries().hint("merge"), "digest"
        )
        resolved_df = checkpoint(
            new_df.withColumn("is_new", lit(True)).unionByName(
                existing_df.withColumn("is_new", lit(False))
            )
        )
        self._append(resolved_df.filter("is_new"))

        joined_df = join_group_columns(
            hashed_df,
            resolved_df.withColumn("rows", col("group_size")),
            ["digest"],
            size="rows",
        )
        is_kept = (col("batch") == batch) & expr(
            "row = best.row AND doc_id <=> keep_id"
        )
        return joined_df.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "row_key",
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Return the rows retained by :meth:`DigestIndex.add`, with all their original columns."""
    return select_rows_by_key(docs, index.add(docs, batch).filter("kept"), row_key())
