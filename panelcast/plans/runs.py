"""Archive new forecast and what-if runs, and build their reports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from panelcast.domain import FORECAST_COLUMNS, OUTCOME_LABELS
from panelcast.functions.labels import map_labels
from panelcast.operators.columns import union_by_name
from panelcast.plans.forecast_reports import write_forecast_grids, write_map_table
from panelcast.plans.forecasts import forecast_states, stored_models
from panelcast.plans.scenario_reports import summarize_scenarios
from panelcast.plans.state_panel import PANEL_SOURCES, load_or_build_state_panel
from panelcast.plans.what_if import compute_state_effects
from panelcast.session import resolve_output_dir, create_local_df, run_concurrently
from panelcast.sources import files
from panelcast.sources.tables import Tables, conform_to_schema, schema_ddl, write_table

ARCHIVES = FORECASTS, SCENARIOS = "forecast_archive", "scenario_archive"


class ArchivedRun:
    """A named run in the archives under ``folder``, which the report jobs can read as input tables.

    Missing archives are copied from ``source``, or created empty. The run ID, issue time and ``inputs``
    versions are recorded when ``name`` is first used; reusing it with different input versions is an error.
    The run writes one file per archive and commits it with a rename, so reruns and restarts are idempotent.
    """

    def __init__(
        self,
        source: Tables,
        folder: str,
        name: str,
        inputs: Mapping[str, str] | None = None,
    ):
        self.spark = source.spark
        self.archives = Tables(source.spark, folder)
        self.name = name
        self.folder = f"{self.archives.folder}/runs/{name}"
        inputs = dict(inputs or {})
        run_concurrently(
            self.spark,
            *[partial(self._start_archive, source, table) for table in ARCHIVES],
        )
        if not files.exists(self.spark, f"{self.folder}.json"):
            issued_at = f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}"
            metadata = {
                "run_id": self._unused_id(),
                "issued_at": issued_at,
                "inputs": inputs,
            }
            files.write_bytes(
                self.spark, f"{self.folder}.json", json.dumps(metadata).encode()
            )
        metadata = json.loads(files.read_bytes(self.spark, f"{self.folder}.json"))
        if changed_inputs := sorted(
            dict(inputs.items() - metadata.get("inputs", inputs).items())
        ):
            raise ValueError(
                f"The run {name} was made of other {', '.join(changed_inputs)}. Give this one a new name."
            )
        self.run_id = metadata["run_id"]
        self.issued_at = metadata["issued_at"]

    def has(self, table: str) -> bool:
        return files.exists(self.spark, self._file(table))

    def add(self, table: str, df: DataFrame) -> None:
        """Append the run's rows to an archive unless already present. Expects only a few rows per state or feature."""
        if not self.has(table):
            run_df = df.withColumns(
                {"run_id": lit(self.run_id), "issued_at": lit(self.issued_at)}
            )
            staging_dir = self._write_draft(
                conform_to_schema(run_df, table).repartition(1)
            )
            files.publish(
                self.spark,
                f"{staging_dir}/{files.list_names(self.spark, staging_dir)[0]}",
                self._file(table),
            )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            files.require_path(
                self.spark, self._file(table), f"{table} rows of run {self.name}"
            )
        )

    def report(self) -> DataFrame:
        """Write the run's grids, map table and what-if report from its archived rows, and return their union."""
        forecasts, scenarios = map(self.read, ARCHIVES)
        grids, map_table, family_effects = run_concurrently(
            self.spark,
            lambda: write_forecast_grids(forecasts, self.folder),
            lambda: write_map_table(forecasts, f"{self.folder}/map"),
            lambda: write_table(
                summarize_scenarios(scenarios), f"{self.folder}/what_if_report"
            ),
        )
        target_col = map_labels(
            "outcome", {label: target for target, label in OUTCOME_LABELS.items()}
        )
        state_exprs = ["target", "state AS label", "string(year) AS period", "value"]
        family_exprs = [
            "target",
            "family AS label",
            "'all' AS period",
            "change_pct AS value",
        ]
        reports = [
            grids.selectExpr("'grid' AS report", *state_exprs, "row_pos", "col_pos"),
            map_table.withColumn("target", target_col).selectExpr(
                "'map' AS report", *state_exprs, "range_min", "range_max"
            ),
            family_effects.selectExpr(
                "'what_if' AS report", *family_exprs, "bubble_size", "sentence"
            ),
        ]
        return union_by_name(reports).select(
            lit(self.run_id).cast("bigint").alias("run_id"), "*"
        )

    def _file(self, table: str) -> str:
        return f"{self.archives.path(table)}/run-{self.run_id}.parquet"

    def _write_draft(self, df: DataFrame) -> str:
        staging_dir = f"{self.archives.folder}/.drafts/{uuid.uuid4().hex}"
        df.write.parquet(staging_dir)
        return staging_dir

    def _start_archive(self, source: Tables, table: str) -> None:
        if not files.exists(self.spark, self.archives.path(table)):
            source_exists = files.exists(self.spark, source.path(table))
            initial_df = (
                source[table]
                if source_exists
                else create_local_df(self.spark, [], schema_ddl(table))
            )
            files.publish(
                self.spark, self._write_draft(initial_df), self.archives.path(table)
            )

    def _unused_id(self) -> int:
        """Return the highest run ID plus one, including IDs reserved by runs that have not written rows yet."""
        runs_dir = f"{self.archives.folder}/runs"
        metadata_paths = [
            f"{runs_dir}/{name}"
            for name in files.list_names(self.spark, runs_dir)
            if name.endswith(".json")
        ]
        archived_ids = union_by_name(
            archive.select("run_id") for archive in self.archives.open(*ARCHIVES)
        )
        reserved_ids = [
            json.loads(files.read_bytes(self.spark, path))["run_id"]
            for path in metadata_paths
        ]
        return (
            max([archived_ids.agg(F.max("run_id")).first()[0] or 0, *reserved_ids]) + 1
        )


def forecast_run_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str = "own",
    model_dir: str | None = None,
) -> DataFrame:
    """Archive the state forecasts and what-if results as a new run, and build its grids, map and report.

    The archives in ``out_dir`` retain all runs, so pass a unique ``run`` name for each new one. Reusing a
    name with different input tables or models is an error.
    """
    tables = Tables(
        spark, data_dir, elsewhere={"models": model_dir} if model_dir else {}
    )
    model_tables = ["models"] if model_dir else ["model_features", "model_weights"]
    input_versions = tables.versions([*PANEL_SOURCES, "state_panel", *model_tables])
    archived_run = ArchivedRun(
        tables,
        resolve_output_dir(spark, "forecast_run_reports", out_dir),
        str(run),
        input_versions,
    )
    if not all(map(archived_run.has, ARCHIVES)):
        models = stored_models(tables, model_dir)
        panel = load_or_build_state_panel(tables, read_often=True)
        rate_cols = {
            name: col(target.replace("rate", "per_100k"))
            for target, name in FORECAST_COLUMNS.items()
        }
        forecasts = forecast_states(panel, models).withColumns(
            rate_cols | {"base_year": expr("year - step")}
        )
        effects = compute_state_effects(panel, models)
        run_concurrently(
            spark,
            lambda: archived_run.add(FORECASTS, forecasts),
            lambda: archived_run.add(SCENARIOS, effects),
        )
    return archived_run.report()
