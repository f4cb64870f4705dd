"""Declared schemas and readers for Parquet input tables, and writers for job outputs."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from panelcast.domain import READING_ID_COLUMNS, READING_MEASURES
from panelcast.functions.expressions import quoted
from panelcast.operators.columns import (
    normalize_headers,
    union_with_required_columns,
    select_numeric,
)
from panelcast.session import materialize, run_concurrently
from panelcast.sources import files
from panelcast.sources.evolving import read_parquet_with_type_widening

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 1 << 20
_SOURCES_FILE = "_sources.json"


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


SCHEMAS: dict[str, dict[str, str]] = {
    "pollution_readings": {
        "row_no": "bigint",
        "date": "string",
        "site_id": "bigint",
        **_columns_of_type("string", "address", "state", "county"),
        **_columns_of_type("double", *READING_MEASURES),
        "received_at": "timestamp_ntz",
    },
    "county_aqi": {
        **_columns_of_type("string", "source_file", "state", "county"),
        "year": "bigint",
        **_columns_of_type(
            "double", "days_with_aqi", "median_aqi", "pm25", "ozone", "co", "no2"
        ),
    },
    "aqi_file_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "cardio_deaths": _columns_of_type(
        "string",
        "locationid",
        "locationdesc",
        "year",
        "topic",
        "sex",
        "data_value",
        "data_value_unit",
        "footnote",
    ),
    "resp_deaths": {
        **_columns_of_type("string", "fips", "location_name"),
        "estimate_id": "bigint",
        "sex": "string",
        "year_id": "bigint",
        **_columns_of_type("double", "rate", "rate_low", "rate_high"),
    },
    "states": _columns_of_type("string", "state_name", "state_abbr", "state_fips"),
    "counties": _columns_of_type("string", "county_fips", "state_fips", "county"),
    "model_features": {
        "feature": "string",
        "ordinal": "bigint",
        **_columns_of_type("double", "median", "mean", "scale"),
    },
    "model_weights": {
        "target": "string",
        **_columns_of_type("bigint", "step", "rows_back"),
        "feature": "string",
        "weight": "double",
    },
    "forecast_archive": {
        "run_id": "bigint",
        "issued_at": "timestamp_ntz",
        **_columns_of_type("string", "state_fips", "state_abbr", "state"),
        **_columns_of_type("bigint", "base_year", "year"),
        **_columns_of_type("double", "pred_resp_rate", "pred_cardio_rate"),
    },
    "scenario_archive": {
        "run_id": "bigint",
        **_columns_of_type("string", "pollutant", "target"),
        **_columns_of_type("double", "avg_delta", "max_delta", "min_delta"),
    },
}

# Optional columns are filled with nulls when missing from the input.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "pollution_readings": (
        "row_no",
        "site_id",
        "address",
        "county",
        *READING_MEASURES,
        "received_at",
    ),
    "county_aqi": ("source_file", "county", "pm25", "ozone", "co", "no2"),
    "cardio_deaths": ("locationdesc", "topic", "sex", "data_value_unit", "footnote"),
    "resp_deaths": ("location_name", "estimate_id", "sex", "rate_low", "rate_high"),
    "forecast_archive": ("state_abbr",),
    "scenario_archive": ("max_delta", "min_delta"),
}


def required_columns(table: str) -> list[str]:
    return [
        name for name in SCHEMAS[table] if name not in OPTIONAL_COLUMNS.get(table, ())
    ]


def schema_ddl(table: str) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def conform_to_schema(
    df: DataFrame, table: str, keep_further: bool = False
) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, ignoring case and surrounding whitespace in column names.

    Undeclared columns are dropped, or appended in name order if ``keep_further`` is set.
    """
    if df.dtypes == list(SCHEMAS[table].items()):
        return df
    normalized_df = union_with_required_columns(
        {table: normalize_headers(df, underscores=True)}, required_columns(table)
    )
    source_cols = {name: quoted(name) for name in normalized_df.columns}
    return normalized_df.selectExpr(
        *[
            f"cast({source_cols.get(name, 'null')} AS {dtype}) AS {quoted(name)}"
            for name, dtype in SCHEMAS[table].items()
        ],
        *[
            source_cols[name]
            for name in sorted(source_cols.keys() - SCHEMAS[table].keys())
            if keep_further
        ],
    )


class Tables:
    """Catalog of the input tables in a directory: ``tables["states"]`` reads ``<folder>/states.parquet``.

    The states lookup table gets a broadcast hint if it passes a size check, so raw rows can be joined
    to it without a shuffle. With ``further_measures``, the readings keep undeclared columns and columns
    present in only some files, each cast to its widest type across files. ``elsewhere`` overrides the
    paths of tables stored outside the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        further_measures: bool = False,
        elsewhere: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.further_measures = further_measures
        self._elsewhere = dict(elsewhere or {})
        self._opened: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return self._elsewhere.get(table, f"{self.folder}/{table}.parquet")

    def open(self, *tables: str) -> list[DataFrame]:
        """Open several tables concurrently, since each one triggers a small Spark job."""
        return run_concurrently(
            self.spark, *[partial(self.__getitem__, table) for table in tables]
        )

    def data_files(self, table: str) -> dict[str, str]:
        return files.data_files(
            self.spark,
            files.require_path(self.spark, self.path(table), f"input table {table}"),
        )

    def reading_measures(self) -> list[str]:
        """Return the numeric, non-identifier columns of the readings: the 16 declared measures plus any extras."""
        return select_numeric(
            self["pollution_readings"], exclude=[*READING_ID_COLUMNS, "year"]
        ).columns

    def versions(self, tables: Sequence[str]) -> dict[str, str]:
        """Return a digest for each existing table in ``tables`` that changes whenever any of its files changes."""
        existing_tables = [
            table for table in tables if files.exists(self.spark, self.path(table))
        ]
        listings = run_concurrently(
            self.spark, *[partial(self.data_files, table) for table in existing_tables]
        )
        return dict(
            zip(
                existing_tables,
                (
                    hashlib.sha256(repr(sorted(names)).encode()).hexdigest()
                    for names in listings
                ),
            )
        )

    def store(
        self, build: Callable[[Tables], DataFrame], sources: Sequence[str], path: str
    ) -> DataFrame:
        """Write the result of ``build`` to ``path``, with a manifest of the versions of its ``sources`` tables."""
        # Capture versions first, so a file that arrives during the build marks the result as stale.
        manifest = {
            "versions": self.versions(sources),
            "further_measures": self.further_measures,
        }
        stored_df = write_table(build(self), path)
        files.write_bytes(
            self.spark, f"{path}/{_SOURCES_FILE}", json.dumps(manifest).encode()
        )
        return stored_df

    def stored_or_built(
        self, name: str, build: Callable[[Tables], DataFrame], read_often: bool = False
    ) -> DataFrame:
        """Return the table saved by :meth:`store`, or else build it, materializing the result if ``read_often``.

        A stored table is ignored as stale if any source that still exists has changed since it was written.
        """
        tables = self
        manifest_path = f"{self.path(name)}/{_SOURCES_FILE}"
        if files.exists(self.spark, manifest_path):
            manifest = json.loads(files.read_bytes(self.spark, manifest_path))
            if changed := dict(
                self.versions(manifest["versions"]).items()
                - manifest["versions"].items()
            ):
                log.warning(
                    "Building %s anew, because these tables have changed: %s",
                    name,
                    ", ".join(sorted(changed)),
                )
            elif manifest["further_measures"] or not self.further_measures:
                log.info("Using the stored table %s", self.path(name))
                return self.spark.read.parquet(self.path(name))
            if manifest["further_measures"]:
                tables = Tables(
                    self.spark,
                    self.folder,
                    further_measures=True,
                    elsewhere=self._elsewhere,
                )
        return materialize(build(tables)) if read_often else build(tables)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            path = files.require_path(
                self.spark, self.path(table), f"input table {table}"
            )
            evolve_schema = self.further_measures and table == "pollution_readings"
            raw_df = (
                read_parquet_with_type_widening(self.spark, path)
                if evolve_schema
                else self.spark.read.parquet(path)
            )
            df = conform_to_schema(raw_df, table, keep_further=evolve_schema)
            is_small_lookup = (
                table == "states"
                and files.size(self.spark, path) <= MAX_BROADCAST_BYTES
            )
            self._opened[table] = broadcast(df) if is_small_lookup else df
        return self._opened[table]


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = False,
    **options: str,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` using the writer ``options``, then read it back and return it.

    With many partitions, ``rebalance`` adds a shuffle to avoid every task writing a small file
    to every partition. Spark splits skewed partitions across several tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if rebalance else df
    output_df.write.options(**options).parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(quoted, df.columns))
    )


def quarantine(rejected_df: DataFrame, path: str, description: str) -> int:
    """Write rejected rows to ``path``, then log and return the row count."""
    observation = Observation()
    rejected_df.observe(observation, F.count(lit(1)).alias("n")).write.parquet(
        path, mode="overwrite"
    )
    count = observation.get.get("n", 0)
    log.log(
        logging.WARNING if count else logging.INFO,
        "%d %s, kept in %s",
        count,
        description,
        path,
    )
    return count
