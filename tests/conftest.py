import inspect
import os
import sys
from functools import cache
from pathlib import Path

import pytest

from panelcast.jobs import BATCH_JOBS
from panelcast.session import build_session, create_local_df
from tests.odd_rows import write_empty_tables, write_messy_tables

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with all edge-case rows added."""
    return write_messy_tables(data_root / "sf0.001", tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a dataset that is empty except for the lookup tables and the stored model."""
    return write_empty_tables(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def run_job(spark, messy_dir, tmp_path_factory):
    """Return a job runner that caches each job's result and output directory per input directory for the session."""

    @cache
    def run(name: str, data_dir: str = messy_dir):
        job = BATCH_JOBS[name]
        out_dir = tmp_path_factory.mktemp(name)
        options = (
            {"out_dir": str(out_dir)}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        return job(spark, data_dir, **options), out_dir

    return run


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
