"""Resumable pipeline from the raw tables to trained state models, forecasts and reports.

Each stage reads upstream outputs, writes to its own directory and writes a completion marker
last. Rerunning with the same output directory skips completed stages and runs the rest.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.domain import READING_MEASURES, STATE_YEAR_SPEC, TARGETS
from panelcast.models.forecaster import Models, load_models
from panelcast.models.scenarios import scenario_effects
from panelcast.models.scoring import forecast_panel, build_latest_windows
from panelcast.plans.correlations import write_correlation_report
from panelcast.plans.forecast_reports import write_forecast_grid, write_map_table
from panelcast.plans.scenario_reports import summarize_scenarios
from panelcast.plans.state_panel import build_state_panel, build_state_spine
from panelcast.plans.trainers import train_state_models
from panelcast.session import resolve_output_dir, materialize, run_concurrently
from panelcast.sources import files
from panelcast.sources.csv import write_csv
from panelcast.sources.tables import Tables, write_table

log = logging.getLogger(__name__)

STAGES = ("spine", "panel", "training", "forecast", "reports")
_FINISHED = "_FINISHED"


class ForecastRun:
    """A pipeline run that writes to ``folder``. Each name in ``STAGES`` is a method implementing that stage."""

    def __init__(self, tables: Tables, folder: str, learner: str = "nonlinear"):
        self.spark = tables.spark
        self.tables = tables
        self.folder = folder
        self.learner = learner

    def run(self, stages: Sequence[str] = STAGES) -> None:
        for stage in stages:
            out = f"{self.folder}/{stage}"
            if files.exists(self.spark, f"{out}/{_FINISHED}"):
                log.info("Skipping the finished stage %s", stage)
                continue
            getattr(self, stage)(out)
            files.write_bytes(self.spark, f"{out}/{_FINISHED}", b"")

    def forecasts(self) -> DataFrame:
        return self._table("forecast")

    def spine(self, out: str) -> None:
        write_table(build_state_spine(self.tables), f"{out}/table")

    def panel(self, out: str) -> None:
        write_table(
            build_state_panel(self.tables, self._table("spine")), f"{out}/table"
        )

    def training(self, out: str) -> None:
        train_state_models(self._table("panel"), TARGETS, out, self.learner)

    def forecast(self, out: str) -> None:
        write_table(
            forecast_panel(self._table("panel"), STATE_YEAR_SPEC, self._models()).drop(
                "n_imputed"
            ),
            f"{out}/table",
        )

    def reports(self, out: str) -> None:
        panel = self._table("panel")
        forecasts = self.forecasts()
        models = self._models()
        windows = build_latest_windows(panel, STATE_YEAR_SPEC, models)
        effects = materialize(
            scenario_effects(windows, models, READING_MEASURES, units="scaled")
        )
        run_concurrently(
            self.spark,
            lambda: write_csv(
                forecasts, f"{out}/forecasts", order_by=STATE_YEAR_SPEC.keys
            ),
            lambda: write_csv(
                effects, f"{out}/what_if", order_by=["pollutant", "target"]
            ),
            lambda: write_correlation_report(panel, f"{out}/correlations"),
            lambda: write_csv(
                summarize_scenarios(effects, by=()),
                f"{out}/families",
                order_by=["family", "target"],
            ),
            lambda: write_map_table(forecasts, f"{out}/map"),
            *[
                partial(write_forecast_grid, forecasts, target, out)
                for target in TARGETS
            ],
        )

    def _output_of(self, stage: str) -> str:
        files.require_path(
            self.spark,
            f"{self.folder}/{stage}/{_FINISHED}",
            f"finished output of the stage {stage}",
        )
        return f"{self.folder}/{stage}"

    def _table(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._output_of(stage)}/table")

    def _models(self) -> Models:
        return load_models(self.spark, f"{self._output_of('training')}/models", TARGETS)


def raw_to_forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: str = "nonlinear",
    further_measures: bool = False,
) -> DataFrame:
    """Build the state panel, train both models, forecast rates per 100,000 and write all reports.

    Pass the same ``out_dir`` to resume an interrupted run. With ``further_measures``, the models also use
    the numeric columns of the readings that are not in the declared schema.
    """
    tables = Tables(spark, data_dir, further_measures)
    run = ForecastRun(
        tables, resolve_output_dir(spark, "raw_to_forecast_run", out_dir), learner
    )
    run.run()
    return run.forecasts()
