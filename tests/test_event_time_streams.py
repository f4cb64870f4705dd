"""Tests for streaming sessions, watermarks, timers and joins: output after each micro-batch and after crash recovery.

All readings that the tests write to the landing directory are synthetic.
"""

import logging
import os
from datetime import date, datetime, timedelta
from itertools import count
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.plans.cleaning import filter_valid_site_readings
from panelcast.sources.tables import conform_to_schema, schema_ddl
from panelcast.streaming.corrections import find_candidate_pairs

# A multiple of ten days since the Unix epoch, and a month before DST starts in the session time zone.
START = datetime(2020, 2, 8, 2, 30)
TICK = timedelta(microseconds=1)


def timestamp_at(days: int) -> datetime:
    return START + timedelta(days)


def date_at(days: int) -> date:
    return timestamp_at(days).date()


def make_reading(day_offset: int, received_at: datetime, site_id=1, **values) -> dict:
    return {
        "date": str(date_at(day_offset)),
        "received_at": received_at,
        "site_id": site_id,
    } | values


@pytest.fixture(autouse=True)
def zone_with_summer_time(settings):
    settings(
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "2",
        }
    )


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes one readings file to the landing directory, with a later mtime on each call."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl("pollution_readings")))
    file_numbers = count(1)
    (tmp_path / "landing").mkdir()

    def write_file(rows) -> None:
        path = tmp_path / "landing" / f"{(file_number := next(file_numbers))}.parquet"
        pq.write_table(
            rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, schema),
            path,
        )
        os.utime(path, (file_number, file_number))

    return write_file


def simulate_uncommitted_batch(out_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in out_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_candidate_pairs_grow_linearly_with_readings_per_site_day(spark):
    readings = spark.range(3_000).selectExpr(
        "id AS row_no",
        "1 AS site_id",
        "'' AS state",
        "'2020-01-01' AS date",
        "'2020-01-02' AS received_at",
    )
    assert (
        find_candidate_pairs(
            filter_valid_site_readings(
                conform_to_schema(readings, "pollution_readings")
            ),
            90,
        ).count()
        == 2_999
    )
