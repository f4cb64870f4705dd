"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.session import create_local_df

# Extra input columns named after the operators' internal columns, to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "row",
    "row_key",
    "size",
    "score",
    "digest",
    "doc",
    "copies",
    "set_id",
    "start",
    "ids",
    "host",
)
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame from the rows, add the conflicting columns and coalesce to two partitions."""
    return (
        create_local_df(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
        .coalesce(2)
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER) if lower else text or ""
    )


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ré vo"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def edge_case_rows(rng: random.Random, long_text_words: int = 20_000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "Ünï CODE 東京\x00 😀 Ünï code"),
        (9004, random_text(rng, long_text_words)),
        (None, random_text(rng, 30)),
        (None, None),
        (9005, random_text(rng, 20)),
        (9005, random_text(rng, 25)),
        *[(9006, random_text(rng, 15))] * 2,
    ]
