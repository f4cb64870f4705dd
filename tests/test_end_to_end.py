"""End-to-end tests from raw CSV exports to forecasts, covering the loaders, the staged pipeline and the CLI."""

from pathlib import Path

import pandas as pd
import pytest

from panelcast.cli import main
from panelcast.domain import TARGETS
from panelcast.jobs import BATCH_JOBS, STREAMING_JOBS
from panelcast.plans.aqi_files import summarize_aqi_folder
from panelcast.plans.end_to_end import raw_to_forecast_run
from panelcast.plans.incremental import state_panel_refresh
from panelcast.plans.ingest import ExportConfig, ingest_raw_files, sync_readings_table
from panelcast.plans.loads import load_cardio_csv, load_pollution_csv, load_resp_csv
from panelcast.plans.sql import expand_subqueries
from panelcast.plans.state_panel import build_state_panel
from panelcast.sources.tables import Tables
from panelcast.sources.us_states import us_states
from tests.helpers import assert_rows, read_csv_folder, run_duckdb

# Synthetic exports in the four raw formats.
RAW_FILES = {
    "annual_aqi_by_county_2010.csv": "State,County,Year,Days with AQI,Median AQI\nOhio,A,2010,300,40\n"
    "Ohio,B,2010,100,50\nGuam,C,2010,1,1\n",
    "annual_aqi_by_county_2011.csv": '"Year","Median AQI","PM2.5","State","Days with AQI"\n2011,30,7.5,"OHIO",365\n',
    "annual_aqi_by_county_2012.csv": "State,Year\nOhio,2012\n",
    "pollution.csv": ',Date,Address,State,O3 Mean\n0,2011-05-01,"1, Elm",Ohio,0.02\n1,05/02/2011,NA,ohio,0.04\n'
    "2,never,,Ohio,9\n",
    "cardio.csv": "Year;LocationID;Data_Value\n2010;39001;345,5\n2010-2019;39003;-4,5\nunknown;1001;withheld\n",
    "resp.csv": "FIPS,year_id,rate\n39,2011,55.5\n39001,2011,99\n6,2011.0,NaN\n",
}


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> Path:
    raw_dir = tmp_path_factory.mktemp("raw")
    for name, text in RAW_FILES.items():
        (raw_dir / name).write_text(text)
    return raw_dir


def test_loaders(spark, raw, tmp_path):
    out_dir = str(tmp_path)
    for _ in range(2):
        readings = load_pollution_csv(spark, f"{raw}/pollution.csv", out_dir)
    expected = [(0, 2011, "1, Elm", 0.02, None), (1, 2011, None, 0.04, None)]
    assert_rows(
        readings.select("row_no", "year", "address", "o3_mean", "co_mean"), expected
    )
    assert len(pd.read_parquet(tmp_path / "readings/status=accepted/year=2011")) == 2
    assert spark.read.parquet(f"{out_dir}/readings/status=quarantined").select(
        "bad_date"
    ).collect() == [("never",)]

    cardio = load_cardio_csv(spark, f"{raw}/cardio.csv", out_dir).select(
        "state_fips", "year", "rate", "signed_rate"
    )
    assert_rows(
        cardio,
        [("39", 2010, 345.5, 345.5), ("39", 2010, 4.5, -4.5), ("01", None, None, None)],
    )
    resp = load_resp_csv(spark, f"{raw}/resp.csv", out_dir).select(
        "code", "year", "rate"
    )
    assert_rows(resp, [("39", 2011, 55.5), ("39001", 2011, 99.0), ("06", 2011, None)])

    summarize_aqi_folder(spark, str(raw), us_states(spark), out_dir)
    summary = read_csv_folder(tmp_path / "aqi_state")[
        ["state_fips", "state_abbr", "aqi_median", "pm25"]
    ]
    assert summary.values.tolist() == [
        ["00", "NA", "1.0", ""],
        ["39", "OH", "45.0", ""],
        ["39", "OH", "30.0", "7.5"],
    ]


def test_cli_builds_panel_from_raw_exports(spark, raw, tmp_path):
    assert (
        main(
            [
                "ingest",
                f"--aqi-dir={raw}",
                *export_arguments(raw),
                f"--data={tmp_path}/tables",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "run",
                "state_year_panel",
                f"--data={tmp_path}/tables",
                f"--out={tmp_path}/out",
            ]
        )
        == 0
    )
    panel = spark.read.parquet(f"{tmp_path}/out/result")
    assert_rows(
        panel.select(
            "state_abbr",
            "year",
            "aqi_median",
            "pm25",
            "o3_mean",
            "cardio_rate",
            "resp_rate",
        ),
        [
            ("OH", 2010, 45.0, 7.5, 0.03, 175.0, 55.5),
            ("OH", 2011, 30.0, 7.5, 0.03, 175.0, 55.5),
        ],
    )


def export_arguments(raw_dir: Path) -> list[str]:
    return [
        f"--{name}-csv={raw_dir}/{name}.csv" for name in ("pollution", "cardio", "resp")
    ]


def test_summarize_and_merge_run_as_separate_commands(spark, raw, tmp_path, capsys):
    merge_args = ["merge", *export_arguments(raw), f"--out={tmp_path}"]
    assert (
        main(merge_args) == 1
        and "Missing air-quality summary" in capsys.readouterr().err
    )
    assert main(["summarize", f"--aqi-dir={raw}", f"--out={tmp_path}"]) == 0
    assert (
        main([*merge_args, f"--resp-csv={raw}/none.csv"]) == 1
        and "Missing export" in capsys.readouterr().err
    )
    assert main([*merge_args, "--date-formats", "yyyy-MM-dd"]) == 0
    panel = read_csv_folder(tmp_path / "state_panel")[["state_fips", "year", "o3_mean"]]
    assert panel.values.tolist() == [["39", "2010", "0.02"], ["39", "2011", "0.02"]]
    reports = ("readings_without_date", "cardio_without_year", "resp_without_year")
    assert [len(pd.read_parquet(tmp_path / report)) for report in reports] == [2, 1, 0]


def test_incremental_refresh_counts_each_reading_once(spark, raw, tmp_path):
    data_dir = f"{tmp_path}/tables"
    exports = ExportConfig(
        f"{tmp_path}/pollution.csv", f"{raw}/cardio.csv", f"{raw}/resp.csv"
    )
    received_times = []
    for values in ([1], [1, 4, 4], [1, 6]):
        lines = [
            "Date,State,O3 Mean",
            *(f"2011-05-01,Ohio,{value}" for value in values),
        ]
        Path(exports.pollution_csv).write_text("\n".join(lines))
        ingest_raw_files(spark, data_dir, str(raw), exports, us_states(spark))
        refreshed = state_panel_refresh(spark, data_dir, f"{tmp_path}/stored").where(
            "year = 2011"
        )
        assert_rows(
            refreshed.select("o3_mean", "new_readings"),
            [(sum(values) / len(values), len(values))],
        )
        received_times += (
            Tables(spark, data_dir)["pollution_readings"]
            .where("o3_mean = 1")
            .select("received_at")
            .collect()
        )
    assert len(set(received_times)) == 1
    assert_rows(
        refreshed.drop("new_readings"),
        build_state_panel(Tables(spark, data_dir)).where("year = 2011"),
    )


def test_partial_export_appends_or_warns_about_deleted_rows(
    spark, table, tmp_path, caplog
):
    def sync_and_read(values, append):
        export_df = table(
            "o3_mean double, received_at timestamp_ntz",
            *[(value, None) for value in values],
        )
        sync_readings_table(export_df, f"{tmp_path}/readings", append)
        return sorted(pd.read_parquet(tmp_path / "readings").o3_mean)

    assert sync_and_read([1.0, 2.0], append=True) == [1, 2]
    assert (
        sync_and_read([2.0, 3.0], append=True) == [1, 2, 3]
        and "Removing" not in caplog.text
    )
    assert (
        sync_and_read([3.0, 4.0], append=False) == [3, 4]
        and "Removing 2 stored readings" in caplog.text
    )


def test_cli_lists_jobs_and_reports_errors(spark, messy_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * (
        len(BATCH_JOBS) + len(STREAMING_JOBS)
    )
    error_cases = {
        "Missing input table": ["run", "what_if_report", f"--data={tmp_path}"],
        "has no option colour": [
            "run",
            "aqi_file_gate",
            f"--data={messy_dir}",
            "--set",
            "colour=red",
        ],
        "lacks required columns": [
            "run",
            "aqi_file_gate",
            f"--data={messy_dir}",
            "--set",
            "strict=true",
        ],
        "Missing landing folder": [
            "follow",
            "latest_windows",
            f"--landing={tmp_path}/none",
            f"--out={tmp_path}",
        ],
        "needs --data": [
            "follow",
            "aqi_files",
            f"--landing={tmp_path}",
            f"--out={tmp_path}",
        ],
    }
    for message, arguments in error_cases.items():
        assert main(arguments) == 1
        assert message in capsys.readouterr().err


def test_full_run_forecasts_close_to_latest_actuals_and_writes_all_reports(
    run_job, medium_dir
):
    result, out_dir = run_job("raw_to_forecast_run", medium_dir)
    query = """SELECT state_fips, max(year) + 1 AS year, arg_max(COLUMNS('_rate$'), year)
                   FROM {{state_year_panel}} GROUP BY 1 HAVING count(*) >= 8"""
    latest_actuals = run_duckdb(medium_dir, expand_subqueries(query)).df()
    next_year = result.toPandas().merge(latest_actuals, on=["state_fips", "year"])
    assert len(next_year) == len(latest_actuals) == result.count() / 5
    for target in TARGETS:
        assert next_year[f"pred_{target}"].notna().all()
        assert (
            (next_year[f"pred_{target}"] / next_year[target] - 1).dropna().abs() < 0.2
        ).mean() > 0.9
    for report in (
        "forecasts",
        "what_if",
        "correlations",
        "grid_resp_rate",
        "grid_cardio_rate",
    ):
        assert len(read_csv_folder(out_dir / "reports" / report)) >= 20
    assert len(read_csv_folder(out_dir / "training" / "metrics")) == 6
    assert (
        read_csv_folder(out_dir / "reports" / "families")
        .sentence.str.contains("O₃")
        .sum()
        == 2
    )
    assert len(pd.read_parquet(out_dir / "reports" / "map")) == 2 * result.count()
