"""Split CSV lines into fields using RFC 4180 quoting rules.

``from_csv`` requires a fixed schema and silently repairs bad quoting. These expressions are for files
whose headers vary and whose malformed lines must be quarantined. All regex quantifiers are
possessive, so matching is linear in the length of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from panelcast.functions.expressions import ColumnOrName, column

_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_csv_fields(c: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving their quotes. Returns null if the quoting is malformed."""
    line = column(c)
    prefixed_line = concat(lit(","), line)
    unquoted_case = when(~line.contains('"'), split(line, ","))
    return unquoted_case.when(
        prefixed_line.rlike(rf"\A(?:,(?:{_CSV_FIELD_PATTERN}))++\z"),
        regexp_extract_all(prefixed_line, lit(f",({_CSV_FIELD_PATTERN})"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_csv_fields` field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
