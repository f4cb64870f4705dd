"""Helpers for quoting column names and applying one expression to many columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that names like ``pm2.5`` aren't parsed as struct fields."""
    return "`" + name.replace("`", "``") + "`"


def column(c: ColumnOrName) -> Column:
    """Return ``c`` as a Column, treating a string as a literal column name."""
    return col(quoted(c)) if isinstance(c, str) else c


def finite_sql(name: str) -> str:
    """Return SQL that replaces the column's non-finite values with null. Spark orders NaN above infinity."""
    return f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, null)"


def to_double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def build_column_exprs(
    template: str, columns: Iterable[str], alias: str = "{}"
) -> list[Column]:
    """Build one SQL expression per column, named using the ``alias`` format string.

    In ``template``, ``{value}`` expands to the column and ``{finite}`` to its finite values. Each SQL string
    takes one JVM call where the Column API takes dozens, which matters on wide tables.
    """
    return [
        expr(
            f"{template.format(value=quoted(c), finite=finite_sql(c))} AS {quoted(alias.format(c))}"
        )
        for c in columns
    ]
