"""Read and write CSV files that share a header. For directories with differing headers, see ``deliveries``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.functions.expressions import column
from panelcast.functions.numbers import (
    MISSING_TOKENS,
    cast_lenient,
    cast_strict,
    nullify_tokens,
)
from panelcast.operators.columns import check_columns, normalize_names

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ROWS_PER_FILE = 100_000


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    na_values: Sequence[str] = MISSING_TOKENS,
    *,
    required: Sequence[str] = (),
    sep: str = ",",
    decimal: str = ".",
    blank_header: str = "row_no",
    infer: bool = False,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, normalizing column names to trimmed lower case with underscores for spaces.

    ``types`` maps normalized names to data types. Other columns remain strings, which preserves leading
    zeros in codes, unless ``infer`` enables schema inference at the cost of an extra pass. ``na_values``
    become null, as do values that fail to cast unless ``strict`` is set. Mismatched headers between
    files raise an error, because Spark would otherwise match their columns by position.
    ``multiline`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    options = {**_DIALECT, "sep": sep, "multiLine": multiline}
    header = spark.read.options(**options).csv(path).first()
    if header is None:
        raise ValueError(f"{path} has no header line")
    raw_names = [name or "" for name in header]
    names = normalize_names(
        [name if name.strip() else blank_header for name in raw_names], underscores=True
    )
    check_columns(names, required, path)

    column_types = dict.fromkeys(names, "string")
    if infer:
        inferred_df = spark.read.options(**options).csv(
            path, header=True, inferSchema=True, nullValue="NA"
        )
        column_types.update(
            zip(names, (dtype for _, dtype in inferred_df.dtypes), strict=True)
        )
    column_types.update(types or {})

    def cast_column(name: str) -> Column:
        string_col = nullify_tokens(name, na_values) if na_values else column(name)
        if column_types[name] == "string":
            return string_col.alias(name)
        if decimal != "." and column_types[name] in ("float", "double"):
            string_col = replace(string_col, lit(decimal), lit("."))
        return (cast_strict if strict else cast_lenient)(
            string_col, column_types[name]
        ).alias(name)

    string_schema = StructType([StructField(name, StringType()) for name in raw_names])
    raw_df = spark.read.options(**options).csv(
        path, string_schema, header=True, enforceSchema=False
    )
    return raw_df.toDF(*names).select(*map(cast_column, names))


def read_locale_csv(
    spark: SparkSession, path: str, sep: str = ";", decimal: str = ",", **options
) -> DataFrame:
    """Read semicolon-delimited files with decimal commas using :func:`read_csv`."""
    return read_csv(spark, path, sep=sep, decimal=decimal, **options)


def write_csv(
    df: DataFrame, path: str, order_by: Sequence[str] | None = None, sep: str = ","
) -> None:
    """Overwrite the directory ``path`` with CSV files that have headers and empty fields for nulls.

    With ``order_by``, rows are globally sorted when the files are read in name order. They are range-partitioned
    and written in parallel rather than through a single task. Otherwise each file holds at most
    ``ROWS_PER_FILE`` rows, because CSV files are not splittable when read in multiline mode.
    """
    output_df = (
        df.orderBy(*[column(name).asc_nulls_last() for name in order_by])
        if order_by
        else df
    )
    size_options = {} if order_by else {"maxRecordsPerFile": ROWS_PER_FILE}
    output_df.write.options(**_DIALECT, **size_options).csv(
        path, mode="overwrite", header=True, sep=sep
    )


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of :func:`write_csv` with a known schema, failing on any schema mismatch."""
    return spark.read.options(**_DIALECT).csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
