import csv
import hashlib
import io
from datetime import date
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import transform
from panelcast.functions.codes import pad_code, parent_code, stable_hash_bucket
from panelcast.functions.dates import date_to_year, extract_year, parse_date
from panelcast.functions.fields import split_csv_fields, unquote
from panelcast.functions.numbers import (
    cast_strict,
    nullify_nonfinite,
    nullify_tokens,
    parse_decimal,
    parse_number,
    parse_whole,
)
from tests.odd_rows import BAD_DATES

# The dot verifies that every function quotes its column name.
DOTTED_COLUMN_NAME = "pm2.5"


@pytest.fixture(scope="module")
def apply(table):
    def evaluate(expr, values, dtype="string"):
        return [
            row[0]
            for row in table(f"`{DOTTED_COLUMN_NAME}` {dtype}", *zip(values))
            .select(expr)
            .collect()
        ]

    return evaluate


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function, cases",
    [
        (pad_code, {"6": "06", "06": "06", "1001": "1001", "": "00"}),
        (parent_code, {"1001": "01", "48201": "48", "6": "00", "1001.0": "10"}),
        (
            parse_number,
            {
                "345,6": 345.6,
                "-2,5": 2.5,
                "1.234,5": 1.234,
                "~88 est": 88.0,
                "5.": 5.0,
                "n/a": None,
            },
        ),
        (
            lambda c: parse_number(c, signed=True),
            {"-2,5": -2.5, "- 2": 2.0, "3-4": 3.0},
        ),
        (
            lambda c: extract_year(c, strict=False),
            {"FY2015": 2015, "2010-2019": 2010, "unknown": None, "'15": None},
        ),
        (
            parse_decimal,
            {
                " 41 ": 41.0,
                ".5": 0.5,
                "3e2": 300.0,
                "1e999": None,
                "1d": None,
                "inf": None,
                "4\n": None,
            },
        ),
        (
            parse_whole,
            {
                "2019.0": 2019,
                "2019.5": None,
                "9007199254740993": 9007199254740993,
                "1e30": None,
            },
        ),
        (nullify_tokens, {"NA": None, "": None, "na": "na", " NA": " NA"}),
        (
            parse_date,
            {
                "2012-02-29": date(2012, 2, 29),
                "03/04/2010": date(2010, 3, 4),
                "0001-01-01": date.min,
            },
        ),
        (parse_date, dict.fromkeys(BAD_DATES)),
        (
            lambda c: parse_date(c, ["dd.MM.yyyy"]),
            {"04.03.2010": date(2010, 3, 4), "04x03x2010": None},
        ),
        (
            lambda c: parse_date(c, ["MM/dd/yyyy HH:mm"]),
            {"03/04/2010 23:59": date(2010, 3, 4), "03/04/2010": None},
        ),
        (date_to_year, {"2010-03-04": 2010, "2010-13-45": None}),
        (
            lambda c: date_to_year(c, prefix_fallback=True),
            {"2010-13-45": 2010, "junk 2010": None},
        ),
        (lambda c: cast_strict(c, "bigint"), {"2010": 2010, "2010.0": 2010}),
    ],
)
def test_string_functions(apply, settings, function, cases, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert apply(function(DOTTED_COLUMN_NAME), [*cases, None]) == [
        *cases.values(),
        None,
    ]


@pytest.mark.parametrize("function", [extract_year, lambda c: cast_strict(c, "double")])
def test_strict_parsing_error_includes_invalid_value(apply, function):
    with pytest.raises(SparkRuntimeException, match="unknown"):
        apply(function(DOTTED_COLUMN_NAME), ["2010", "unknown"])


def test_nonfinite_values_become_null(apply):
    assert apply(
        nullify_nonfinite(DOTTED_COLUMN_NAME), [1.5, nan, inf, -inf, None], "double"
    ) == [1.5, None, None, None, None]


def test_stable_hash_bucket_uses_md5_of_seed_and_key(apply):
    expected = int(hashlib.md5("42|é1".encode()).hexdigest()[:8], 16) % 100
    assert apply(stable_hash_bucket(DOTTED_COLUMN_NAME, seed=42), ["é1"]) == [expected]


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=5), min_size=2, max_size=5),
        min_size=1,
        max_size=20,
    )
)
def test_split_and_unquote_round_trip_csv_records(apply, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply(
            transform(split_csv_fields(DOTTED_COLUMN_NAME), unquote),
            buffer.getvalue().splitlines(),
        )
        == records
    )


def test_split_csv_fields_returns_null_for_malformed_quoting(apply):
    assert (
        apply(
            split_csv_fields(DOTTED_COLUMN_NAME),
            ['a,"b', 'a"b,c', '"a"b', ' "a"', '"a""'],
        )
        == [None] * 5
    )
