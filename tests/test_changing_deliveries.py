"""Tests for schema evolution across deliveries. All files are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.cli import main
from panelcast.plans.loads import load_county_deliveries, read_county_deliveries
from panelcast.sources.tables import Tables
from tests.helpers import assert_rows

FILES = {
    "first": 'State,County,Year,Level,Code,Note,Unused\r\n Ohio ,"Two\r\nlines",2010,40,01001,7,\r\nNA,,,41,2,8,\r\n',
    "second": 'note,year,level,county,state,PM2.5\n"a,\n""b""",2019.0,0.5,"x\ry",Utah,1e-3\n',
}


def test_merges_columns_by_name_and_widens_types_while_preserving_delivery_schemas(
    spark, tmp_path
):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    out_dir = f"{tmp_path}/out"
    first_df = load_county_deliveries(spark, {"first": f"{tmp_path}/first"}, out_dir)
    assert first_df.dtypes[4:] == [
        ("level", "bigint"),
        ("code", "string"),
        ("note", "bigint"),
        ("unused", "bigint"),
    ]
    command = [
        "load",
        "county",
        f"--csv={tmp_path}/second",
        "--delivery=second",
        "--multiline",
        f"--out={out_dir}",
    ]
    assert main(command) == main(command) == 0
    merged_df = read_county_deliveries(spark, out_dir)
    assert [dtype for _, dtype in merged_df.dtypes[4:]] == [
        "double",
        "string",
        "string",
        "bigint",
        "double",
    ]
    expected = [
        ("first", " Ohio ", "Two\nlines", 2010, 40.0, "01001", "7", None, None),
        ("first", None, None, None, 41.0, "2", "8", None, None),
        ("second", "Utah", "x\ry", 2019, 0.5, None, 'a,\n"b"', None, 0.001),
    ]
    assert_rows(merged_df, expected)
    with pytest.raises(ValueError, match="visible folder"):
        load_county_deliveries(spark, {"../first": f"{tmp_path}/first"}, out_dir)


def test_reads_extra_measure_with_mixed_integer_and_float_types(spark, tmp_path):
    table_dir = tmp_path / "pollution_readings.parquet"
    table_dir.mkdir()
    for i, extra_cols in enumerate(
        [{"pm10": [3]}, {}, {"pm10": [0.5]}, {"pm10": pa.array([7], pa.int32())}]
    ):
        pq.write_table(
            pa.table({"state": ["Ohio"], "date": ["2020-01-01"], **extra_cols}),
            table_dir / f"{i}.parquet",
        )
    tables = Tables(spark, str(tmp_path), further_measures=True)
    assert_rows(
        tables["pollution_readings"].select("pm10"), [(3.0,), (None,), (0.5,), (7.0,)]
    )
    assert tables.reading_measures()[-1] == "pm10"
