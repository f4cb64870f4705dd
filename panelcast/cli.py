"""Command-line interface. Run ``python -m panelcast --help`` to list the commands."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from panelcast.functions.dates import DATE_FORMATS
from panelcast.jobs import BATCH_JOBS, STREAMING_JOBS
from panelcast.plans.aqi_files import summarize_aqi_folder
from panelcast.plans.ingest import (
    ExportConfig,
    ingest_raw_files,
    merge_exports,
    build_panel_from_raw_files,
    store_aqi_summary,
)
from panelcast.plans.loads import (
    load_cardio_csv,
    load_county_deliveries,
    load_pollution_csv,
    load_resp_csv,
)
from panelcast.session import build_session
from panelcast.sources.tables import write_table
from panelcast.sources.us_states import us_states
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.feeds import Feed

_INJECTED_PARAMS = ("spark", "data_dir", "out_dir", "feed")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_option(text: str) -> tuple[str, object]:
    """Parse a job option such as ``strict=true`` or ``shifts=[-5,5]``. Non-JSON values stay strings."""
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value.lower() if value in ("True", "False") else value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Air-quality and mortality forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")

    ingest = subparsers.add_parser(
        "ingest", help="turn raw CSV exports into the input tables"
    )
    ingest.add_argument("--data", required=True, help="folder to write the tables to")
    ingest.add_argument(
        "--counties-csv",
        help="list of county_fips and county, which the county jobs need",
    )
    load = subparsers.add_parser(
        "load", help="turn one raw CSV export into a clean, typed table"
    )
    load.add_argument("source", choices=("pollution", "cardio", "resp", "county"))
    load.add_argument("--csv", required=True)
    load.add_argument(
        "--delivery",
        default="",
        help="the name under which county files join earlier deliveries",
    )
    summarize = subparsers.add_parser(
        "summarize", help="average a folder of county files per state and year"
    )
    summarize.add_argument(
        "--per-file",
        action="store_true",
        help="keep files and spellings apart, as CSV only",
    )
    merge = subparsers.add_parser(
        "merge", help="merge the exports with that summary into the state panel"
    )
    panel = subparsers.add_parser("panel", help="summarize and then merge")
    for subparser in (ingest, summarize, panel):
        subparser.add_argument(
            "--aqi-dir", required=True, help="folder of yearly county air-quality files"
        )
    for subparser in (ingest, merge, panel):
        for source in ("pollution", "cardio", "resp"):
            subparser.add_argument(f"--{source}-csv", required=True)
        subparser.add_argument(
            "--append",
            action="store_true",
            help="keep stored readings that the export lacks",
        )
    for subparser in (ingest, load, merge, panel):
        subparser.add_argument(
            "--date-formats",
            nargs="+",
            default=DATE_FORMATS,
            help="such as 'yyyy-MM-dd HH:mm:ss'",
        )
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks in quotes; one task per file",
        )
    for subparser in (load, summarize, merge, panel):
        subparser.add_argument("--out", required=True, help="folder for the outputs")

    obsolete = subparsers.add_parser(
        "obsolete", help="list what a table that is kept current no longer needs"
    )
    obsolete.add_argument("table", help="the folder that holds its commits and data")
    obsolete.add_argument("--keep-versions", type=int, default=20)

    run = subparsers.add_parser("run", help="run a batch job")
    run.add_argument("job", choices=BATCH_JOBS, metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out",
        help="folder for the job's outputs and its result; without it, some rows are shown",
    )

    follow = subparsers.add_parser(
        "follow", help="keep a table current from a landing folder"
    )
    follow.add_argument("job", choices=STREAMING_JOBS)
    follow.add_argument("--landing", required=True, help="folder in which files arrive")
    follow.add_argument(
        "--data", help="folder of the static tables, for the jobs that need some"
    )
    follow.add_argument(
        "--out", required=True, help="folder for the table and the stream's progress"
    )
    follow.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    follow.add_argument("--files-per-batch", type=int)

    repeatable_kwargs = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    for subparser in (run, follow):
        subparser.add_argument(
            "--set",
            type=_parse_option,
            help="an option of the job",
            **repeatable_kwargs,
        )
    for subparser in (ingest, load, summarize, merge, panel, obsolete, run, follow):
        subparser.add_argument(
            "--conf", type=_parse_key_value, help="a Spark setting", **repeatable_kwargs
        )
    return parser


def _get_job_options(job: Callable) -> dict[str, object]:
    return {
        name: p.default
        for name, p in inspect.signature(job).parameters.items()
        if name not in _INJECTED_PARAMS
    }


def _print_jobs() -> None:
    for command, jobs in (("run", BATCH_JOBS), ("follow", STREAMING_JOBS)):
        for name, job in jobs.items():
            options = "".join(
                f" [{option}={default}]"
                for option, default in _get_job_options(job).items()
            )
            print(
                f"{command} {name}{options}\n    {inspect.getdoc(job).splitlines()[0]}"
            )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    options = dict(args.set)
    job_params = inspect.signature(job).parameters
    if unknown := sorted(options.keys() - _get_job_options(job).keys()):
        raise ValueError(f"{args.job} has no option {', '.join(unknown)}")
    if "data_dir" in job_params and not args.data:
        raise ValueError(f"{args.job} needs --data")
    dir_kwargs = {"data_dir": args.data, "out_dir": args.out}
    return options | {
        name: path for name, path in dir_kwargs.items() if name in job_params
    }


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    def build_export_config() -> ExportConfig:
        paths = args.pollution_csv, args.cardio_csv, args.resp_csv
        return ExportConfig(*paths, args.date_formats, args.multiline, args.append)

    if args.command == "ingest":
        ingest_raw_files(
            spark,
            args.data,
            args.aqi_dir,
            build_export_config(),
            us_states(spark),
            args.counties_csv,
        )
    elif args.command == "load" and args.source == "county":
        load_county_deliveries(
            spark, {args.delivery: args.csv}, args.out, args.multiline
        ).printSchema()
    elif args.command == "load":
        load_pollution = partial(load_pollution_csv, date_formats=args.date_formats)
        loaders = {
            "pollution": load_pollution,
            "cardio": load_cardio_csv,
            "resp": load_resp_csv,
        }
        loaders[args.source](spark, args.csv, args.out, args.multiline)
    elif args.command == "summarize":
        summarize = summarize_aqi_folder if args.per_file else store_aqi_summary
        summarize(spark, args.aqi_dir, us_states(spark), args.out)
    elif args.command == "merge":
        merge_exports(spark, build_export_config(), args.out)
    elif args.command == "panel":
        build_panel_from_raw_files(
            spark, args.aqi_dir, build_export_config(), us_states(spark), args.out
        )
    elif args.command == "obsolete":
        for path in VersionedTable(spark, args.table).obsolete_paths(
            args.keep_versions
        ):
            print(path)
    elif args.command == "follow":
        job = STREAMING_JOBS[args.job]
        job(
            spark,
            Feed(args.landing, args.files_per_batch, args.every),
            **_build_job_kwargs(job, args),
        ).wait().show()
    else:
        job = BATCH_JOBS[args.job]
        result_df = job(spark, **_build_job_kwargs(job, args))
        if args.out:
            write_table(result_df, f"{args.out}/result")
        else:
            result_df.show()


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        _run_command(build_session(dict(args.conf)), args)
    except (FileNotFoundError, ValueError) as exc:
        print(f"panelcast: {exc}", file=sys.stderr)
        return 1
    return 0
