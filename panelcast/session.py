"""Spark session utilities: shared storage, checkpointing and small, validated transfers to and from the driver."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings do not affect results. Jobs share wide query plans, so caching their generated code is worthwhile.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, overridden by ``conf``. Jobs also run on any other session."""
    return (
        SparkSession.builder.appName("panelcast")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's directory on storage accessible to all executors.

    The location comes from ``spark.checkpoint.dir``. That setting is optional only in local mode,
    which falls back to a temporary directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="panelcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for the job under the shared directory."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect parameters or statistics to the driver, raising an error if there are more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of parameters as a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
