"""Edge-case rows for the input tables. All names, addresses and malformed lines are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import count
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.domain import READING_MEASURES
from panelcast.sources.tables import SCHEMAS

FIXED_TABLES = ("states", "counties", "model_features", "model_weights")

BAD_DATES = [
    *(
        "2010-02-30",
        "2011-02-29",
        "13/01/2010",
        "2010-1-05",
        "1/5/2010",
        "0000-01-01",
        "01/01/0000",
        "20100105",
    ),
    *(
        " 2010-01-05",
        "2010-01-05 ",
        "2010-01-05\n",
        "2010-01-5 ",
        "2010-01-5T",
        "2010-01-05T00:00",
        "+010-01-05",
    ),
    *("٢٠١٠-٠١-٠٥", "2010/01/05", "01-05-2010", "01/5 /2010", "01/05/201 ", "", None),
]


def _reading_rows() -> list[dict]:
    rng, row_numbers = random.Random(1), count(10**12)

    def make_row(
        date,
        site=1,
        state="Ødmark",
        county="Twin",
        received=datetime(2021, 1, 1),
        **overrides,
    ):
        measures = {name: round(rng.uniform(-1, 40), 3) for name in READING_MEASURES}
        location = {"address": "1 Main St", "state": state, "county": county}
        return {
            "row_no": next(row_numbers),
            "date": date,
            "site_id": site,
            "received_at": received,
        } | (location | measures | overrides)

    rows = [make_row(date) for date in BAD_DATES]
    rows += [
        make_row(f"{2004 + m // 12}-{m % 12 + 1:02d}-15", co_aqi=0.1, so2_aqi=None)
        for m in range(30)
        if m != 9
    ]
    rows += [
        make_row("2012-02-29", o3_mean=value, co_aqi=0.1, so2_aqi=nan)
        for value in (nan, inf, -inf, None, 1e6)
    ]
    rows += [
        make_row(
            "02/29/2012",
            received=datetime(2024, 5, 5),
            o3_mean=None,
            co_aqi=0.1,
            so2_aqi=inf,
        )
    ] * 40
    rows += [
        make_row("2015-06-01", site=2, state="ØDMARK", county="LONE", o3_aqi=zero)
        for zero in (0.0, -0.0)
    ]
    rows += [
        make_row("0001-01-01", site=3),
        make_row("1582-10-10", site=4),
        make_row("12/31/9999", site=5),
    ]
    rows += [
        make_row("2016-01-01", site=-6, state=name)
        for name in (" Ødmark", "Ødmark\t", "", "NA", "Nowhere", None)
    ]
    texts = (
        'He said "hi", twice',
        "two\nlines",
        "a\r\nb\rc",
        "back\\slash\\",
        " padded ",
        '"',
        "#1",
        "null",
        "",
        None,
    )
    rows += [
        make_row("2017-03-04", site=None, address=text, county=text) for text in texts
    ]
    return rows + [
        make_row("2018-01-01", site=7, address=None, **dict.fromkeys(READING_MEASURES))
    ]


def _county_rows() -> list[tuple]:
    rng = random.Random(2)
    years = {
        "Twin": [y for y in range(2001, 2021) if y != 2016],
        "Lone": range(2010, 2018),
        "Short": range(2011, 2018),
    }
    rows = [
        (
            "odd_a.csv",
            "Ødmark",
            county,
            year,
            rng.uniform(200, 365),
            rng.uniform(20, 60),
            None,
            0.25,
            None,
            nan,
        )
        for county in years
        for year in years[county]
    ]
    return rows + [
        ("odd_a.csv", "ØDMARK", "TWIN", 2005, inf, None, 3.0, None, None, None),
        ("odd_b.csv", "ødmark", "twin", 2006, 100.0, None, None, None, None, None),
        ("odd_b.csv", "ødmark", "twin", 2006, 90.0, -5.0, None, None, None, None),
        ("odd_b.csv", "Ødmark", None, 2022, 10.0, 20.0, None, None, None, None),
        ("odd_b.csv", "Ødmark", "Twin", None, 10.0, 20.0, None, None, None, None),
        ("odd_b.csv", "Nowhere", "Twin", 2016, 10.0, 20.0, None, None, None, None),
        ("odd_b.csv", "", "", 2016, nan, nan, nan, nan, nan, nan),
        ("odd_b.csv", None, None, None, None, None, None, None, None, None),
    ]


def _file_lines() -> list[tuple]:
    header = "State,County,Year,Median AQI,Days with AQI"
    files = {
        "annual_aqi_by_county_odd 1+é%.csv": [
            '" Year ",State,"Note, ""quoted""",MEDIAN AQI,Days with AQI,County,PM2.5',
            '2019.0,Ødmark,"a,b", 41 ,3e2,"Twin",.5',
            '2005,ØDMARK,,-4.,+7,"TWIN"',
            '2019,Ødmark,,inf,1d,"Say ""hi""",0x10',
            '2019.5,"NA",,1e999,"1,5","",N/A',
            "99999999999999999999,Ødmark,,1,1,Twin,1",
            "2020,Ødmark,,1,1,Twin,1,",
            '2020,"Ødmark,,1,1,Twin,1',
            '2020,Ød"mark,,1,1,Twin,1',
            '2020,"Ødmark" ,,1,1,Twin,1',
            "",
            " ",
            ",,,,,,",
            f'2021,Ødmark,"{"x," * 20_000}",5,6,Lone',
        ],
        "annual_aqi_by_county_.csv": [header, "Ødmark,Twin,2019,50,200", header],
        "annual_aqi_by_county_blank_twice.csv": [f"{header},,", "Ødmark,Twin,2019,1,1"],
        "annual_aqi_by_county_bad_header.csv": [f'"{header}', "Ødmark,Twin,2019,1,1"],
        "annual_aqi_by_county_empty_header.csv": ["", header],
        "Annual_aqi_by_county_case.csv": [header, "Ødmark,Twin,2019,1,1"],
        "annual_aqi_by_county_xcsv": [header, "Ødmark,Twin,2019,1,1"],
    }
    lines = [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    ]
    return lines + [("annual_aqi_by_county_headless.csv", 2, header)]


def _cardio_rows() -> list[tuple]:
    values = [
        "-2,5",
        "1.234,5",
        "~88 est",
        "-0,0",
        "5.",
        ",5",
        "a-b 3-4",
        "--7",
        " 12",
        "12\n",
        "1;2",
        "NA",
        "",
        None,
    ]
    keys = [("98003", "2012")] * len(values)
    edge_case_keys = [
        (code, "2012") for code in ("6", "", "98003.0", " 9800", "98003\n", None)
    ]
    edge_case_keys += [
        ("98003", year) for year in ("12345", "201", "2013\n", "1999-2010", "", None)
    ]
    rows = [*zip(keys, values), *((key, "300,5") for key in edge_case_keys)]
    return [
        (code, "x", year, None, None, value, None, 'a; "b"\nc')
        for (code, year), value in rows
    ] + [(None,) * 8]


def _resp_rows() -> list[tuple]:
    rows = [("98", year, 50.0) for year in (2004, 2005, 2012)] + [
        ("98002", 2003, 40.0),
        ("98002", 2014, 44.0),
    ]
    rows += [("98", 2010, rate) for rate in (nan, inf, -inf, -1.0, -0.0, None)]
    rows += [(code, 2010, 30.0) for code in ("", "6.0", " 6", "098", None)]
    rows += [("98", year, 1.0) for year in (-2010, 99, None)]
    return [(code, "x", 1, "Both", year, rate, None, None) for code, year, rate in rows]


def _archived_forecasts() -> list[tuple]:
    early = datetime(2015, 1, 1)
    late = datetime(2022, 1, 1)
    return [
        (9001, late, "98", "OD", "Ødmark", 2003, 2004, 50.0, None),
        (9001, late, "98", "OD", "Ødmark", 2004, 2005, 50.0, inf),
        (9002, early, "98", "OD", "ØDMARK", 2003, 2004, 49.0, nan),
        (9002, late, "98", "OD", "Ødmark", 2003, 2004, 48.0, None),
        (9002, late, "98", "OD", "Ødmark", 2003, 2004, 47.0, None),
        (9003, early, "", None, "", None, 2010, 1.0, 2.0),
        (9003, early, "6.0", None, "𝒜", 2009, 2010, 1.0, 2.0),
        (9003, early, None, None, "￮", 2009, 2031, 1.0, None),
        (9004, late, "98", None, "Blank", 2003, 2004, nan, None),
        (9004, late, "98", None, None, 2003, None, 1.0, 1.0),
    ]


def _archived_scenarios() -> list[tuple]:
    deltas = {
        "co_o3": 0.00125,
        "County": 0.0,
        "so2 no2": -123.456789,
        "": inf,
        "pm/2.5": -1e-9,
        "PM/2.5": 0.00375,
    }
    rows = [
        (9001, name, "resp_rate", delta, None, None) for name, delta in deltas.items()
    ]
    return rows + [
        (9001, "o3", "other", 1.0, 1.0, 1.0),
        (9001, None, "resp_rate", 1.0, 1.0, 1.0),
        (9002, "o3", None),
    ]


def edge_case_rows_by_table() -> dict[str, list]:
    counties = {
        "98001": "twin",
        "98002": "Twin",
        "98003": "Lone",
        "98004": "Short",
        "980005": "Unused",
    }
    return {
        "states": [("ødmark", "OD", "98")],
        "counties": [(code, "98", name) for code, name in counties.items()]
        + [("97001", "97", "Stateless")],
        "pollution_readings": _reading_rows(),
        "county_aqi": _county_rows(),
        "aqi_file_lines": _file_lines(),
        "cardio_deaths": _cardio_rows(),
        "resp_deaths": _resp_rows(),
        "forecast_archive": _archived_forecasts(),
        "scenario_archive": _archived_scenarios(),
    }


def write_messy_tables(source_dir: Path, out_dir: Path) -> str:
    edge_cases = edge_case_rows_by_table()
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row))
            for row in edge_cases.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            out_dir / f"{name}.parquet",
        )
    return str(out_dir)


def write_empty_tables(source_dir: Path, out_dir: Path) -> str:
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            table if name in FIXED_TABLES else table.slice(0, 0),
            out_dir / f"{name}.parquet",
        )
    return str(out_dir)


def write_aqi_files(data_dir: str, out_dir: Path) -> str:
    """Reconstruct the raw AQI files from the ``aqi_file_lines`` table and write them to ``out_dir``."""
    lines = pq.read_table(f"{data_dir}/aqi_file_lines.parquet").to_pandas()
    for name, rows in lines.groupby("file_name"):
        lines_by_number = dict(zip(rows.line_no, rows.line))
        text = "".join(
            f"{lines_by_number.get(line_no, '')}\n"
            for line_no in range(1, max(lines_by_number) + 1)
        )
        (out_dir / name).write_text(text, encoding="utf-8")
    return str(out_dir)
