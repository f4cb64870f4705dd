"""Compression-based language identification.

Sample text from each language serves as a Zstandard raw-content dictionary. A text compresses best with the
dictionary for its own language, which provides the longest matches. Matching is case-insensitive.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    lower,
    octet_length,
    substring,
    when,
)

from panelcast.llm.frames import (
    CHUNK_BYTES,
    doc_id,
    sample_per_class,
    rebatch_by_size,
    sanitize_text,
)
from panelcast.session import collect_bounded
from panelcast.tasks import batch_builder

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 << 20

# Compress long texts in segments. In a single stream, back-references to the text itself would outweigh the dictionary.
_SEGMENT_BYTES = 2048
# Zstandard stores very short inputs uncompressed. Zero padding forces compression, so dictionary matches affect the size.
_PADDING = bytes(64)
_RESULT_SCHEMA = (
    "doc_id long, best_lang string, score double, margin double, margin_bytes long"
)


def fit_dictionaries(
    docs: DataFrame, max_samples: int = 512, sample_bytes: int = 512
) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang`` from the middle ``sample_bytes`` of up to ``max_samples`` texts.

    Texts without letters are skipped, so a language with only such texts gets no dictionary. Raises an error if
    the sample exceeds the ``MAX_MODEL_BYTES`` budget.
    """
    texts = docs.filter(_has_letter()).select(
        doc_id(), col("lang").cast("string").alias("lang"), _lowercase_text_bytes()
    )
    excerpt_start = (
        greatest((octet_length("text") - sample_bytes) / 2, lit(0)).cast("int") + 1
    )
    excerpts = texts.withColumn("text", substring("text", excerpt_start, sample_bytes))
    sample = sample_per_class(excerpts, "lang", max_samples).select("lang", "text")
    samples_by_lang = defaultdict(set)
    for lang, text in collect_bounded(
        sample, MAX_MODEL_BYTES // sample_bytes, "sample texts"
    ):
        samples_by_lang[lang].add(bytes(text))
    return {
        lang: b" ".join(sorted(samples_by_lang[lang]))
        for lang in sorted(samples_by_lang)
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    min_margin_bytes: int = 2,
) -> DataFrame:
    """Compress each full text with every dictionary and predict the language with the smallest output.

    Returns one row per input row, regardless of its id: ``doc_id``; ``best_lang``, with ties broken
    alphabetically; its ``score`` from 0 to 1; its lead over the runner-up, as a fraction of the runner-up's
    size (``margin``) and in bytes (``margin_bytes``); and ``lang_pred``, which is ``best_lang``, or ``und`` if
    either margin is below its minimum. Null texts, texts without letters, and all texts when ``dictionaries`` is
    empty get ``und`` in both language columns and a score of 0. Other columns are ignored, and empty input
    produces empty output.
    """
    languages = np.array([*sorted(dictionaries), UNDETERMINED], object)
    dicts_bc = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages[:-1]]
    )
    to_batch = batch_builder(_RESULT_SCHEMA)

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # With fewer than two languages, use compression without a dictionary as the baseline for the margin.
        compressors = [
            _build_compressor(content)
            for content in [*dicts_bc.value, b"", b""][: max(len(dicts_bc.value), 2)]
        ]
        for chunk in rebatch_by_size(batches, "text", CHUNK_BYTES):
            texts = chunk["text"].to_pylist()
            sizes = np.array(
                [
                    [_compressed_size(compressor, text) for text in texts]
                    for compressor in compressors
                ]
            )
            is_scorable = chunk["has_letter"].to_numpy(zero_copy_only=False) & bool(
                dicts_bc.value
            )
            best_idx = sizes[: max(len(dicts_bc.value), 1)].argmin(axis=0)
            min_size, second_size = np.sort(sizes, axis=0)[:2]
            score = is_scorable / np.exp(min_size - sizes).sum(axis=0)
            margin = is_scorable * (
                second_size - sizes[best_idx, np.arange(len(texts))]
            )
            yield to_batch(
                chunk["doc_id"],
                languages[np.where(is_scorable, best_idx, -1)],
                score,
                margin / second_size.clip(1),
                margin,
            )

    scored = docs.select(doc_id(), _lowercase_text_bytes(), _has_letter()).mapInArrow(
        classify, _RESULT_SCHEMA
    )
    is_confident = (col("margin") >= min_margin) & (
        col("margin_bytes") >= min_margin_bytes
    )
    return scored.withColumn(
        "lang_pred", when(is_confident, col("best_lang")).otherwise(UNDETERMINED)
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False)).alias("has_letter")


def _lowercase_text_bytes() -> Column:
    return lower(sanitize_text()).cast("binary").alias("text")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that accepts 4-byte matches, with tables large enough to find them anywhere in ``content``."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=1,
        min_match=4,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    segments = (
        text[offset : offset + _SEGMENT_BYTES]
        for offset in range(0, len(text), _SEGMENT_BYTES)
    )
    return sum(len(compressor.compress(segment + _PADDING)) for segment in segments)
