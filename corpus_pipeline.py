"""Pipeline that turns raw documents into packed training sequences.

Toxic documents are filtered out first, then exact and near duplicates. The remaining documents are
resampled to the source weights and packed. Every stage takes the Spark session, the output of the
previous stage, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from panelcast.llm.frames import read_table
from panelcast.llm.jaccard_join import drop_near_duplicates
from panelcast.llm.mixing import mix_sources
from panelcast.llm.queries import packed_pieces, assign_round_robin_weights
from panelcast.llm.toxicity import drop_toxic, fit_toxicity
from panelcast.session import resolve_output_dir
from panelcast.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags.

    Null or empty text is scored as the model's bias, and very long text by its most toxic passage. Duplicate rows
    are kept or dropped together, and a score equal to the threshold counts as toxic. If there are no toxic labels,
    all documents are kept.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on the full text, regardless of length, keeping the row with the largest id.

    Identical rows collapse to one. Null and empty texts are treated as equal.
    """
    with DigestIndex(spark) as index:
        return drop_exact_duplicates(docs, index, batch="documents")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the smallest id per cluster.

    Identical rows collapse to one. Very long texts are compared in full, and texts with no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows (at most three times) to match round-robin source weights of 1, 2 and 3.

    Null is treated as its own source, and texts with no words are never sampled. Duplicate rows are sampled
    independently, and very long texts are never truncated.
    """
    return mix_sources(docs, assign_round_robin_weights(docs)).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including each duplicate, into segments of 2048-token sequences.

    Nearest neighbours are ranked by BM25 over all words, so the cost is quadratic in the corpus size.
    Null text is treated as empty, very long text spans multiple sequences, and ties are broken by length.
    """
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet under ``out_dir``.

    Every stage except the last passes extra columns through unchanged. Empty input produces empty output.
    """
    output_root = resolve_output_dir(spark, "corpus_pipeline", out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
