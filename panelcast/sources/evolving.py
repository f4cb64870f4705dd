"""Schema evolution for tables whose columns are added, dropped or change type between deliveries.

Each delivery is stored with its own inferred types and never rewritten. On read, each column is cast to the narrowest
type that holds the values of all deliveries: integers widen to doubles, and numeric types to strings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from panelcast.functions.expressions import column
from panelcast.functions.numbers import parse_decimal
from panelcast.operators.columns import union_by_name
from panelcast.sources import files

_INFERABLE_TYPES = ("bigint", "double", "string")


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given string columns to ``bigint`` or ``double`` where all values allow it. Inference takes one pass.

    Integers with leading zeros are treated as codes and remain strings. An all-null column gets the narrowest type.
    """
    if not columns:
        return df
    type_ranks = [
        when(value.isNull(), 0)
        .when(value.rlike(r"\A0[0-9]+\z"), 2)
        .when(value.try_cast("bigint").isNotNull(), 0)
        .when(
            parse_decimal(value).isNotNull() | value.rlike(r"(?i)\A[+-]?inf(inity)?\z"),
            1,
        )
        .otherwise(2)
        for value in map(column, columns)
    ]
    max_ranks = df.agg(*map(F.max, type_ranks)).first()
    return df.withColumns(
        {
            name: column(name).cast(_INFERABLE_TYPES[rank or 0])
            for name, rank in zip(columns, max_ranks)
        }
    )


def widest_type(types: Collection[DataType]) -> DataType:
    """Return a common type that can hold values of all the given types."""
    if len(set(types)) == 1:
        return next(iter(types))
    if all(isinstance(dtype, IntegralType) for dtype in types):
        return LongType()
    return (
        DoubleType()
        if all(isinstance(dtype, NumericType) for dtype in types)
        else StringType()
    )


def union_with_type_widening(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, casting each column to its :func:`widest_type`. Missing columns are null."""
    dfs, types_by_column = list(dfs), defaultdict(list)
    for field in (field for df in dfs for field in df.schema):
        types_by_column[field.name].append(field.dataType)
    widened_cols = {
        name: column(name).cast(widest_type(dtypes)).alias(name)
        for name, dtypes in types_by_column.items()
    }
    return union_by_name(
        df.select(*[widened_cols[name] for name in df.columns]) for df in dfs
    )


def read_parquet_with_type_widening(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files at ``path`` into one DataFrame, even if their columns and types differ.

    Spark runs a separate job to merge schemas. If the merge fails, the files are recursively bisected by write time,
    so each type change costs a logarithmic number of such jobs.
    """

    def read_or_bisect(paths: Sequence[str]) -> list[DataFrame]:
        try:
            return [spark.read.parquet(*paths, mergeSchema=True)]
        except Py4JJavaError as exc:
            if "CANNOT_MERGE" not in str(exc):
                raise
        file_paths = (
            paths if len(paths) > 1 else list(files.data_files(spark, path).values())
        )
        return read_or_bisect(file_paths[: len(file_paths) // 2]) + read_or_bisect(
            file_paths[len(file_paths) // 2 :]
        )

    return union_with_type_widening(read_or_bisect([path]))
