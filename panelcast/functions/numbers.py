"""Parse numbers from messy strings and normalize missing values to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_substr,
    replace,
    trim,
    when,
)

from panelcast.functions.expressions import ColumnOrName, column

# Strings that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def is_finite(c: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column(c)) < float("inf")


def nullify_nonfinite(c: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so they don't propagate through sum, min and max."""
    return when(is_finite(c), column(c))


def nullify_tokens(c: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace strings that exactly match one of ``tokens`` with null."""
    text = column(c)
    return when(~text.isin(*tokens), text)


def extract_first_match(c: ColumnOrName, pattern: str) -> Column:
    """Return the first match of ``pattern``, or null if there is none (an empty string would fail to cast)."""
    return regexp_substr(column(c), lit(pattern))


def parse_number(c: ColumnOrName, signed: bool = False) -> Column:
    """Extract the first number in a string, accepting a comma or a point as the decimal separator.

    ``345,6`` gives 345.6 and ``~88 est`` gives 88. A minus sign directly before the digits is ignored
    unless ``signed`` is set. Returns null if the string has no digits.
    """
    pattern = ("-?" if signed else "") + r"[0-9]+\.?[0-9]*"
    return extract_first_match(replace(column(c), lit(","), lit(".")), pattern).cast(
        "double"
    )


def parse_decimal(c: ColumnOrName) -> Column:
    """Parse a string as a double. Returns null unless the entire trimmed string is a finite decimal number."""
    text = trim(column(c))
    return when(
        text.rlike(_DECIMAL_PATTERN), nullify_nonfinite(text.try_cast("double"))
    )


def parse_whole(c: ColumnOrName) -> Column:
    """Parse a whole number as a bigint, accepting forms like ``2019.0`` that are common in exports."""
    number = parse_decimal(c)
    return when(
        number % 1 == 0,
        coalesce(column(c).try_cast("bigint"), number.try_cast("bigint")),
    )


def cast_lenient(c: ColumnOrName, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null for invalid values."""
    value = column(c).try_cast(data_type)
    if data_type in _INTEGER_TYPES:
        return coalesce(value, parse_whole(c).try_cast(data_type))
    return value


def cast_strict(c: ColumnOrName, data_type: str) -> Column:
    """Cast a string to ``data_type``, raising an error for invalid values regardless of ANSI mode."""
    return raise_if_unparsed(cast_lenient(c, data_type), c, f"Not a {data_type}")


def raise_if_unparsed(parsed: Column, source: ColumnOrName, message: str) -> Column:
    """Return ``parsed``, raising an error that includes the input if a non-null ``source`` parsed to null."""
    text = column(source).cast("string")
    return coalesce(
        parsed, when(text.isNotNull(), raise_error(concat(lit(f"{message}: "), text)))
    )
