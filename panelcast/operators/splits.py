"""Deterministic train/validation/test splits based on a hash of the sample keys.

Unlike ``randomSplit``, neither method depends on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright, when, xxhash64

from panelcast.functions.codes import stable_hash_bucket
from panelcast.operators.ordering import get_num_blocks, add_row_numbers_by_block
from panelcast.spec import SEED

SPLITS = ("train", "validation", "test")
SPLIT_PERCENTAGES = (70, 15, 15)


def _validate_split_percentages(shares: Sequence[int]) -> Sequence[int]:
    if len(shares) != len(SPLITS) or min(shares) < 0 or sum(shares) != 100:
        raise ValueError(f"Expected three percentages that add up to 100, not {shares}")
    return shares


def split_samples(
    df: DataFrame,
    keys: Sequence[str],
    shares: Sequence[int] = SPLIT_PERCENTAGES,
    seed: int = SEED,
) -> DataFrame:
    """Add ``bucket`` and ``split`` columns. Proportions are approximate, and assignments are stable as data grows."""
    train_pct, validation_pct, _ = _validate_split_percentages(shares)
    bucket = col("bucket")
    split = (
        when(bucket < train_pct, "train")
        .when(bucket < train_pct + validation_pct, "validation")
        .otherwise("test")
    )
    return df.withColumn("bucket", stable_hash_bucket(*keys, seed=seed)).withColumn(
        "split", split
    )


def split_exact(
    df: DataFrame,
    keys: Sequence[str],
    shares: Sequence[int] = SPLIT_PERCENTAGES,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``split`` column with exact proportions, stratified by low-cardinality ``by`` columns. Scans ``df`` twice.

    Samples are ranked by a seeded hash. The holdout size is rounded up, and its validation portion is rounded down.
    """
    _, validation_pct, test_pct = _validate_split_percentages(shares)
    key_hash = xxhash64(lit(seed), *keys)
    block = shiftright(key_hash, 64 - get_num_blocks(df.sparkSession).bit_length())
    ranked_df = add_row_numbers_by_block(df, block, [key_hash, *keys], by)
    holdout_size = f"(row_count * {validation_pct + test_pct} + 99) DIV 100"
    split_sql = f"""CASE WHEN row_pos > {holdout_size} THEN 'train'
                     WHEN row_pos * {validation_pct + test_pct} <= ({holdout_size}) * {validation_pct} THEN 'validation'
                     ELSE 'test' END"""
    return ranked_df.withColumn("split", expr(split_sql)).drop("row_pos", "row_count")
