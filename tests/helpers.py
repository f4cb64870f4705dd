"""Test helpers for comparing results with expected rows or DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.sources.tables import SCHEMAS, schema_ddl

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_duckdb(data_dir: str | Path, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.execute(statement)


def _spark_type(name: str) -> str:
    return (
        f"array<{_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else _SPARK_TYPES.get(name, name.lower())
    )


def _flatten(value) -> list:
    return (
        [leaf for item in value for leaf in _flatten(item)]
        if isinstance(value, list | tuple)
        else [value]
    )


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float fields first, so rounding differences cannot reorder distinct rows."""
    leaves = _flatten(row)
    exact_fields = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
    return exact_fields, [
        f"{round(leaf, 7) + 0:.5e}" if isinstance(leaf, float) else ""
        for leaf in leaves
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right, tolerance), f"\n   found {left}\nexpected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str | Path, statement: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_duckdb(data_dir, statement)
    expected_dtypes = [
        (name, _spark_type(str(duckdb_type)))
        for name, duckdb_type, *_ in expected.description
    ]
    assert (
        result.dtypes == expected_dtypes
    ), f"\n   found {result.dtypes}\nexpected {expected_dtypes}"
    assert_rows(result, expected.fetchall())


def write_tables(tables: Mapping[str, tuple[str, Sequence]], out_dir: Path) -> str:
    """Write input tables as Parquet from (space-separated column names, rows) pairs. Omitted columns are null."""
    for table, (columns, rows) in tables.items():
        records = [dict(zip(columns.split(), row)) for row in rows]
        schema = StructType.fromDDL(schema_ddl(table))
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            out_dir / f"{table}.parquet",
        )
    return str(out_dir)


def read_csv_folder(directory: str | Path) -> pd.DataFrame:
    """Read all CSV files under a directory recursively, in path order, keeping every field as a raw string."""
    part_files = sorted(Path(directory).rglob("*.csv"))
    return pd.concat(
        [pd.read_csv(path, dtype=str, keep_default_na=False) for path in part_files],
        ignore_index=True,
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedInterrupt(Exception):
    """Raised to simulate a job being killed."""


def interrupt_on_call(
    monkeypatch, target: object, name: str, call_number: int = 1
) -> None:
    """Patch a function to raise ``SimulatedInterrupt`` on the given call (1-based). Other calls run normally."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedInterrupt(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
