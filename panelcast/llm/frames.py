"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from panelcast.operators.joins import broadcast_if_small
from panelcast.session import resolve_output_dir, get_shared_dir
from panelcast.sources import files
from panelcast.sources.tables import write_table
from panelcast.tasks import batch_builder

CHUNK_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64
_MIN_TASK_BYTES = 2 << 20

# Applied while materialising a DataFrame; results are unaffected. Spark's default Arrow batches are 8x this size.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_settings_lock = threading.Lock()
_settings_in_use = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_as_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b"")).alias(name)


def sanitize_text(name: str = "text") -> Column:
    """Make a text column safe to decode in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def row_key(*extra_cols: str) -> Column:
    """Build a join key from a row's id and content hash, so it can be matched even if ids are null or duplicated."""
    return concat_ws(
        ":", col("doc_id").cast("string"), xxhash64("text", *extra_cols)
    ).alias("row_key")


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """For each row of ``keys_df``, return the unchanged row of ``docs`` whose ``key`` matches its ``row_key``."""
    deduped_df = docs.select(struct("*").alias("doc"), key).dropDuplicates(["row_key"])
    return deduped_df.join(keys_df.select("row_key"), "row_key").select("doc.*")


@contextmanager
def _low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    """Apply ``_LOW_FOOTPRINT_CONF``, and restore the session's original values when the last thread using it exits."""
    with _settings_lock:
        ref_count, original_conf = _settings_in_use.get(
            spark, (0, {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF})
        )
        _settings_in_use[spark] = ref_count + 1, original_conf
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, _ = _settings_in_use.pop(spark)
            if ref_count > 1:
                _settings_in_use[spark] = ref_count - 1, original_conf
            else:
                for name, value in original_conf.items():
                    spark.conf.set(name, value)


class ScratchTable:
    """A table in the shared directory that each step replaces. Unlike a checkpoint, it has accurate size statistics."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written = files.WriterOwnedFiles(spark)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write ``df``, which may derive from the current table, then delete the old version and the shuffle files."""
        folder = resolve_output_dir(self._spark, "scratch")
        with _low_footprint_conf(self._spark):
            written_df = write_table(df.select("*"), folder, partition_by, **options)
        self._written.supersede(folder)
        return written_df

    def clear(self) -> None:
        self._written.remove_all_but(set())


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    A large shuffle with a small result leaves many tiny files, so partitions are coalesced as in a file scan.
    """
    spark = df.sparkSession
    get_shared_dir(spark)
    with _low_footprint_conf(spark):
        # Spark reads the shuffle cleanup setting when a DataFrame is created, so a new one is needed here.
        checkpointed_df = df.select("*").checkpoint()
    checkpoint_dir = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    return checkpointed_df.coalesce(
        max(
            files.size(spark, checkpoint_dir) // _MIN_TASK_BYTES,
            spark.sparkContext.defaultParallelism,
        )
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that each end at the row where the non-null ``column`` reaches ``chunk_bytes``."""
    pending, bytes_left = [], chunk_bytes
    for batch in batches:
        row_ends = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        start = bytes_used = 0
        while start < len(row_ends):
            stop = min(
                np.searchsorted(row_ends, bytes_used + bytes_left) + 1, len(row_ends)
            )
            pending.append(batch.slice(start, stop - start))
            start, bytes_used, bytes_left = (
                stop,
                row_ends[stop - 1],
                bytes_left - (row_ends[stop - 1] - bytes_used),
            )
            if bytes_left <= 0:
                yield pa.concat_batches(pending)
                pending, bytes_left = [], chunk_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows. ``func`` must return the columns of ``schema`` in order."""
    to_batch = batch_builder(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, column, chunk_bytes):
            yield to_batch(*func(chunk))

    return df.mapInArrow(apply, schema)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, Column]
) -> DataFrame:
    """Materialise ``df`` with the exclusive prefix sum of each of ``weights``. ``order_by`` must be a total order.

    Range partitions are summed in parallel. Only their totals, one row each, are moved to a single partition.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("part", spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("part").agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    offsets_df = totals_df.withColumns(
        {name: F.sum(name).over(Window.orderBy("part")) - col(name) for name in weights}
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        name: col(name) + F.sum(weight).over(running_window) - weight
        for name, weight in weights.items()
    }
    return checkpoint(
        partitioned_df.join(broadcast(offsets_df), "part")
        .withColumns(prefix_sums)
        .drop("part")
    )


def assign_balanced_buckets(
    df: DataFrame,
    key: str,
    weight: Column,
    salt: Column,
    bucket_weight: int,
    max_group_weight: int,
) -> DataFrame:
    """Add a ``bucket`` column to a materialised ``df``, with about ``bucket_weight`` and one partition per bucket.

    Rows with the same ``key`` share a bucket unless their total weight exceeds ``max_group_weight``. Such
    hot keys are salted across several buckets using the hash ``salt``, and their rows are flagged ``is_split``.
    """
    key_weights_df = checkpoint(df.groupBy(key).agg(F.sum(weight).alias("weight")))
    n_buckets = max(
        math.ceil(
            (key_weights_df.agg(F.sum("weight")).first()[0] or 0) / bucket_weight
        ),
        1,
    )
    n_splits = ceil(col("weight") / min(bucket_weight, max_group_weight)).alias(
        "shares"
    )
    hot_keys_df = broadcast_if_small(
        key_weights_df.filter(col("weight") > max_group_weight).select(key, n_splits)
    )
    bucket = (
        pmod(xxhash64(key), n_buckets) + coalesce(pmod(salt, "shares"), lit(0))
    ) % n_buckets
    new_columns = {"bucket": bucket.cast("int"), "is_split": col("shares").isNotNull()}
    return (
        df.join(hot_keys_df, key, "left")
        .withColumns(new_columns)
        .drop("shares")
        .repartitionById(n_buckets, "bucket")
    )


def sample_per_class(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows per non-null label, deterministically by a hash of ``doc_id``.

    Large classes are downsampled before the window shuffle, so no single task has to rank all their rows.
    """
    rates_df = (
        df.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .agg((2 * (max_rows + 10) / count("*")).alias("rate"))
    )
    uniform_hash = pmod(xxhash64("doc_id"), 1 << 52) / (1 << 52)
    downsampled_df = df.join(
        broadcast_if_small(checkpoint(rates_df)), label_col
    ).filter(uniform_hash < col("rate"))
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy(uniform_hash, *df.columns)
    )
    return (
        downsampled_df.withColumn("place", row_number)
        .filter(col("place") <= max_rows)
        .select(*df.columns)
    )
