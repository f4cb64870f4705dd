"""Parse dates and years from string columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, substring, when

from panelcast.functions.expressions import ColumnOrName, column
from panelcast.functions.numbers import extract_first_match, raise_if_unparsed

ISO_DATE = "yyyy-MM-dd"
DATE_FORMATS = (ISO_DATE, "MM/dd/yyyy")


def parse_date(c: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string that exactly matches one of ``formats`` as a date. Invalid dates become null.

    A format consists of ``yyyy``, ``MM``, ``dd`` and separators. It may also contain the time fields ``HH``,
    ``mm`` and ``ss``, whose values are ignored. Unlike ``try_to_date``, the result doesn't depend on the
    session's parser policy or time zone.
    """
    text = column(c)
    return coalesce(
        *[_to_iso_date_string(text, date_format) for date_format in formats]
    ).try_cast("date")


def _to_iso_date_string(text: Column, date_format: str) -> Column:
    fields = ("yyyy", "MM", "dd")
    if any(date_format.count(field) != 1 for field in fields):
        raise ValueError(
            f"A date format needs yyyy, MM and dd once each: {date_format!r}"
        )
    pattern = re.sub("MM|dd|HH|mm|ss", "[0-9]{2}", re.escape(date_format)).replace(
        "yyyy", "(?!0000)[0-9]{4}"
    )
    matches = text.rlike(rf"\A{pattern}\z")
    if date_format == ISO_DATE:
        return when(matches, text)
    parts = [
        substring(text, date_format.index(field) + 1, len(field)) for field in fields
    ]
    return when(matches, concat_ws("-", *parts))


def date_to_year(
    c: ColumnOrName,
    formats: Sequence[str] = DATE_FORMATS,
    prefix_fallback: bool = False,
) -> Column:
    """Return the year of a date string. With ``prefix_fallback``, invalid dates use their four leading digits."""
    year = F.year(parse_date(c, formats)).cast("bigint")
    if prefix_fallback:
        return coalesce(year, extract_first_match(c, r"\A[0-9]{4}").cast("bigint"))
    return year


def extract_year(c: ColumnOrName, strict: bool = True) -> Column:
    """Extract the first four consecutive digits as a year: ``FY2015`` gives 2015 and ``2010-2019`` gives 2010.

    A string with no match raises an error, or returns null if ``strict`` is false.
    """
    year = extract_first_match(c, "[0-9]{4}").cast("bigint")
    return raise_if_unparsed(year, c, "No year in") if strict else year
