"""Weighted sampling of sources in fixed-size blocks of words.

Each source's documents are concatenated and split into equal-length blocks. Every output shard samples
how many of its slots each source fills. A source's slots, numbered across shards, are mapped to its
blocks by a pseudorandom permutation that changes each epoch, then joined to the blocks on block index.
Shards are computed independently, and permutations are never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.llm.arrays import combine_hashes, concat_ranges
from panelcast.llm.frames import (
    checkpoint,
    doc_id,
    map_chunks,
    select_rows_by_key,
    row_key,
    text_as_bytes,
)
from panelcast.llm.words import WORD_PATTERN, split_words
from panelcast.session import collect_bounded, create_local_df
from panelcast.tasks import batch_builder

MAX_SOURCES = 100_000
_ROWS_PER_RUN = 100_000
_MIN_RUNS = 256
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixResult:
    """The sample produced by :func:`mix_sources`.

    ``documents`` has one row per input row: doc_id, source, ``size`` in words, ``source_size`` and the
    source's ``target``. Each row of ``pieces`` maps ``length`` words of a document, beginning at word
    ``start``, to an ``offset`` in a ``slot`` of a ``shard``, and records the source's ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        usage = self.documents.join(words_taken, "row", "left").fillna({"taken": 0})
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def block_texts(self, docs: DataFrame) -> DataFrame:
        """Return the shard, slot, source and space-joined text of each sampled block."""
        pieces_by_doc = self.pieces.groupBy("row", "row_key").agg(
            collect_list(
                struct("shard", "slot", "source", "offset", "start", "length")
            ).alias("pieces")
        )
        texts = docs.select(row_key("source"), "text").dropDuplicates(["row_key"])
        words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
        exploded = (
            pieces_by_doc.join(texts, "row_key")
            .select(words, "pieces")
            .select("words", inline("pieces"))
        )
        piece = struct(
            "offset",
            array_join(F.slice("words", col("start") + 1, "length"), " ").alias("text"),
        )
        block_text = array_join(sort_array(collect_list(piece))["text"], " ")
        return exploded.groupBy("shard", "slot", "source").agg(block_text.alias("text"))

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` unsplit, once for every time its middle word was sampled."""
        middle_pieces = self.pieces.filter(
            "size div 2 BETWEEN start AND start + length - 1"
        )
        return select_rows_by_key(docs, middle_pieces, row_key("source"))


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return the distinct sources in code point order, null last. Raises if there are more than ``MAX_SOURCES``."""
    rows = collect_bounded(
        docs.select(col("source").cast("string")).distinct(), MAX_SOURCES, "sources"
    )
    return sorted(
        (row.source for row in rows), key=lambda source: (source is None, source)
    )


def allocate_by_weight(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Split ``total`` by weight, capping each share at its limit and redistributing the excess to the others."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        shares = np.where(
            is_capped,
            limits,
            (total - limits[is_capped].sum()) * weights / (uncapped_weight or 1.0),
        )
        if not (shares > limits).any():
            return shares
        is_capped |= shares > limits


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixResult:
    """Sample ``total_words`` words (default: the corpus size) from the sources in proportion to ``weights``.

    Each source contributes its target, rounded to a whole word. Sampling is without replacement within an
    epoch, for at most ``max_epochs`` epochs per source. It is deterministic given the rows and ``seed``.

    Null is treated as a regular source, and sources without a weight are not sampled. Null or empty texts
    have size 0 and are never sampled; long texts span multiple blocks. Rows with null or duplicate ids are
    treated as separate documents. Other columns are ignored, and empty input produces an empty mix.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    spark = docs.sparkSession
    doc_sizes = checkpoint(_count_words(docs))
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("documents")
    )
    sources = sorted(
        collect_bounded(totals, MAX_SOURCES, "sources"),
        key=lambda row: (row.source is None, row.source),
    )
    sizes = np.array([row.words for row in sources], np.int64)
    targets = allocate_by_weight(
        sizes.sum() if total_words is None else total_words,
        np.array([weights.get(row.source, 0) for row in sources], float),
        max_epochs * sizes.astype(float),
    )
    source_plan = create_local_df(
        spark,
        [
            (
                row.source,
                source_no,
                row.words,
                target,
                max(row.documents // _ROWS_PER_RUN, _MIN_RUNS),
            )
            for source_no, (row, target) in enumerate(zip(sources, targets))
        ],
        "name string, source_no long, source_size long, target double, runs long",
    )
    documents = doc_sizes.join(
        broadcast(source_plan), col("source").eqNullSafe(col("name"))
    ).drop("name")
    slots = _sample_shard_slots(
        spark, sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    # Force a sort-merge join: Spark estimates the size of slots from the small shard range and would broadcast it.
    sampled = _split_into_blocks(documents, block_words, seed).join(
        slots.hint("merge"), ["source_no", "block"]
    )
    pieces = sampled.filter("offset < room").withColumn(
        "length", least("length", col("room") - col("offset"))
    )
    return MixResult(
        documents.drop("source_no", "runs"), pieces.drop("source_no", "room")
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_chunk_words(chunk: pa.RecordBatch) -> list:
        return [
            chunk["doc_id"],
            chunk["source"],
            chunk["row_key"],
            np.diff(split_words(chunk["text"]).bounds),
        ]

    rows = docs.select(
        doc_id(),
        col("source").cast("string").alias("source"),
        row_key("source"),
        text_as_bytes(),
    )
    doc_sizes = map_chunks(
        rows, count_chunk_words, "doc_id long, source string, row_key string, size long"
    )
    return doc_sizes.withColumn("row", monotonically_increasing_id())


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents at block boundaries. Sources are hashed into small runs to spread large ones across tasks."""
    bucketed = documents.filter("size > 0").withColumn(
        "run", pmod(xxhash64("row_key", lit(seed)), "runs")
    )
    runs = bucketed.groupBy("source_no", "run").agg(F.sum("size").alias("words"))
    run_start = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("run")
    ) - col("words")
    run_window = (
        Window.partitionBy("source_no", "run")
        .orderBy("row_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(
            runs.select("source_no", "run", run_start.alias("run_start")),
            ["source_no", "run"],
        )
        .withColumn(
            "head", col("run_start") + F.sum("size").over(run_window) - col("size")
        )
        .withColumn(
            "block",
            expr(
                f"explode(sequence(head div {block_words}, (head + size - 1) div {block_words}))"
            ),
        )
        .withColumn("lead", col("head") - col("block") * block_words)
        .withColumns(
            {"offset": expr("greatest(lead, 0)"), "start": expr("greatest(-lead, 0)")}
        )
        .withColumn("length", expr(f"least(size - start, {block_words} - offset)"))
        .select(
            "source_no",
            "block",
            "offset",
            "doc_id",
            "start",
            "length",
            "source",
            "size",
            "row",
            "row_key",
        )
    )


def _sample_shard_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    targets: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a block to each slot of each shard, with the slot's capacity in words as ``room``.

    A source's trailing partial block stays last in every epoch, so the number of words before any slot
    is known and the source's final slot can be truncated at the target.
    """
    blocks_per_epoch = -(-sizes // block_words)
    full_epochs, remaining_words = np.divmod(targets, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch - (-remaining_words // block_words)
    schema = "shard long, slot long, source_no long, epoch long, block long, room long"
    to_batch = batch_builder(schema)

    def generate_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = sample_shard_counts(quotas, shard, shard_blocks, seed)
            source = np.repeat(np.arange(len(counts)), counts)
            epoch, position = np.divmod(
                concat_ranges(offsets, counts), blocks_per_epoch[source]
            )
            keys = combine_hashes(
                combine_hashes(source.view(np.uint64), epoch.view(np.uint64)),
                np.uint64(seed),
            )
            block = permute(position, sizes[source] // block_words, keys)
            capacity = np.minimum(
                targets[source] - epoch * sizes[source] - position * block_words,
                block_words,
            )
            slot = np.random.default_rng([seed, shard]).permutation(len(source))
            yield to_batch(
                np.full(len(source), shard), slot, source, epoch, block, capacity
            )

    return spark.range(math.ceil(quotas.sum() / shard_blocks)).mapInArrow(
        generate_slots, schema
    )


def sample_shard_counts(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in all preceding shards, and its slot count in ``shard``.

    Per-shard counts are multinomial, conditioned on summing to ``quotas``. The shard range is bisected until
    only ``shard`` remains: a binomial draw assigns slots to the left half, then a multinomial draw from the
    overfull half rebalances the two.
    """
    start = 0
    stop = math.ceil(quotas.sum() / shard_blocks)
    offsets, counts = np.zeros_like(quotas), quotas
    while stop - start > 1:
        middle = (start + stop) // 2
        rng = np.random.default_rng([seed, start, stop])
        left_capacity = (middle - start) * shard_blocks
        left_counts = rng.binomial(counts, left_capacity / counts.sum())
        while deficit := left_capacity - left_counts.sum():
            donor_counts = counts - left_counts if deficit > 0 else left_counts
            moved = np.minimum(
                rng.multinomial(abs(deficit), donor_counts / donor_counts.sum()),
                donor_counts,
            )
            left_counts = left_counts + np.sign(deficit) * moved
        if shard < middle:
            stop, counts = middle, left_counts
        else:
            start = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``. Out-of-range indexes are unchanged.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.flatnonzero(indexes < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                combine_hashes(keys[pending] + np.uint64(round_no), right) & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)
