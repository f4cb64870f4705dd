"""Load raw CSV exports into typed tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from panelcast.functions.dates import DATE_FORMATS
from panelcast.functions.expressions import column, build_column_exprs
from panelcast.functions.numbers import nullify_nonfinite, parse_number
from panelcast.operators.columns import check_distinct_names
from panelcast.plans.cleaning import (
    parse_cardio_deaths,
    select_finite_measures,
    parse_resp_deaths,
    with_reading_date,
    normalize_dates,
)
from panelcast.session import materialize, run_concurrently
from panelcast.sources import files
from panelcast.sources.csv import read_csv, read_locale_csv
from panelcast.sources.evolving import union_with_type_widening, infer_column_types
from panelcast.sources.tables import (
    SCHEMAS,
    conform_to_schema,
    required_columns,
    write_table,
)
from panelcast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

COUNTY_KEY_TYPES = {"state": "string", "county": "string", "year": "bigint"}


def read_pollution_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Comma-separated readings in the shape of ``pollution_readings``. A blank header is the row number.

    Further columns follow, as numbers if all their values are. Finding that out takes one more pass.
    """
    table = "pollution_readings"
    path = files.require_path(spark, path, "export of readings")
    raw_df = read_csv(
        spark,
        path,
        SCHEMAS[table],
        required=required_columns(table),
        multiline=multiline,
    )
    readings = conform_to_schema(raw_df, table, keep_further=True)
    if extra_cols := readings.columns[len(SCHEMAS[table]) :]:
        is_numeric = readings.agg(
            *build_column_exprs(
                "count({value}) = count(try_cast({value} AS double))", extra_cols
            )
        ).first()
        readings = readings.withColumns(
            {
                name: column(name).cast("double")
                for name in extra_cols
                if is_numeric[name]
            }
        )
    return (
        readings
        if tuple(date_formats) == DATE_FORMATS
        else normalize_dates(readings, date_formats)
    )


def read_cardio_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the semicolon-delimited export into the ``cardio_deaths`` schema, keeping all values as raw strings."""
    table = "cardio_deaths"
    path = files.require_path(spark, path, "export of cardiovascular deaths")
    options = {
        "na_values": [""],
        "required": required_columns(table),
        "multiline": multiline,
    }
    return conform_to_schema(read_locale_csv(spark, path, **options), table)


def read_resp_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the comma-delimited export into the ``resp_deaths`` schema. A non-numeric year or rate is an error."""
    table = "resp_deaths"
    path = files.require_path(spark, path, "export of respiratory deaths")
    options = {
        "required": required_columns(table),
        "strict": True,
        "multiline": multiline,
    }
    return conform_to_schema(read_csv(spark, path, SCHEMAS[table], **options), table)


def load_pollution_csv(
    spark: SparkSession,
    path: str,
    out_dir: str,
    multiline: bool = False,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Load daily readings from CSV into a cleaned table partitioned by year, and return the accepted rows.

    Rows without a valid date are quarantined with the raw value in ``bad_date``. They go to the
    ``status=quarantined`` partition of the same write, so the CSV is parsed only once.
    """
    parsed_df = with_reading_date(
        read_pollution_csv(spark, path, multiline, date_formats)
    ).withColumns(
        {
            "year": expr("bigint(year(reading_date))"),
            "status": expr("if(reading_date IS NULL, 'quarantined', 'accepted')"),
            "bad_date": expr("if(reading_date IS NULL, date, null)"),
        }
    )
    keep_cols = [
        "status",
        "bad_date",
        "row_no",
        "reading_date",
        "year",
        "site_id",
        "address",
        "state",
        "county",
    ]
    written_df = write_table(
        select_finite_measures(parsed_df, *keep_cols),
        f"{out_dir}/readings",
        ["status", "year"],
        rebalance=True,
    )
    return written_df.filter("status = 'accepted'").drop("status", "bad_date")


def load_cardio_csv(
    spark: SparkSession, path: str, out_dir: str, multiline: bool = False
) -> DataFrame:
    """Load the cardiovascular export, and write each row's parsed state code, year and rate with the raw strings."""
    parsed_df = parse_cardio_deaths(read_cardio_csv(spark, path, multiline))
    signed_rate = parse_number("data_value", signed=True).alias("signed_rate")
    typed_df = parsed_df.select(
        "locationid",
        "year_text",
        "data_value",
        "state_fips",
        "year",
        "rate",
        signed_rate,
    )
    return write_table(typed_df, f"{out_dir}/cardio_rates")


def load_resp_csv(
    spark: SparkSession, path: str, out_dir: str, multiline: bool = False
) -> DataFrame:
    """Load the respiratory export, and write each row's padded FIPS code, year and rate (null if not finite)."""
    parsed_df = parse_resp_deaths(read_resp_csv(spark, path, multiline))
    typed_df = parsed_df.select(
        "fips",
        "code",
        "estimate_id",
        "sex",
        "year",
        nullify_nonfinite("rate").alias("rate"),
    )
    return write_table(typed_df, f"{out_dir}/resp_rates")


def store_county_delivery(
    spark: SparkSession, name: str, path: str, out_dir: str, multiline: bool = True
) -> None:
    """Create or replace the delivery ``name`` from the county files at ``path``, which must share a header.

    Only ``state``, ``county`` and ``year`` have declared types. Other column types are inferred from all their values.
    """
    if not name or name[0] in "._" or "/" in name:
        raise ValueError(
            f"A delivery's name must suit a visible folder, unlike {name!r}."
        )
    options = {"required": list(COUNTY_KEY_TYPES), "multiline": multiline}
    raw_df = read_csv(
        spark,
        files.require_path(spark, path, f"delivery {name}"),
        COUNTY_KEY_TYPES,
        **options,
    )
    check_distinct_names(raw_df.columns, ["delivery"])
    extra_cols = [
        col_name for col_name in raw_df.columns if col_name not in COUNTY_KEY_TYPES
    ]
    typed_df = infer_column_types(
        materialize(raw_df.select(*COUNTY_KEY_TYPES, *map(column, extra_cols))),
        extra_cols,
    )
    log.info("Delivery %s has the columns %s", name, typed_df.schema.toDDL())
    VersionedTable(spark, f"{out_dir}/county_deliveries/{name}").replace(typed_df)


def read_county_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union all committed deliveries by column name, tagging each row with its ``delivery``."""
    deliveries_dir = files.require_path(
        spark, f"{out_dir}/county_deliveries", "stored deliveries"
    )
    delivery_tables = {
        name: VersionedTable(spark, f"{deliveries_dir}/{name}")
        for name in files.list_names(spark, deliveries_dir)
    }
    committed_dfs = {
        name: table.read() for name, table in delivery_tables.items() if table.exists()
    }
    return union_with_type_widening(
        df.select(lit(name).alias("delivery"), "*")
        for name, df in committed_dfs.items()
    )


def load_county_deliveries(
    spark: SparkSession,
    deliveries: Mapping[str, str],
    out_dir: str,
    multiline: bool = True,
) -> DataFrame:
    """Write county deliveries, given as a name-to-path mapping, and return their union with all earlier deliveries.

    Undeclared columns may be added, dropped or change type between deliveries. With ``multiline``, quoted fields
    may contain line breaks, which limits parallelism to one task per file.
    """
    write_tasks = [
        partial(store_county_delivery, spark, *delivery, out_dir, multiline)
        for delivery in deliveries.items()
    ]
    run_concurrently(spark, *write_tasks)
    return read_county_deliveries(spark, out_dir)
