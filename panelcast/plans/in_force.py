"""Point-in-time lookup of the archived forecast that was current when each reading was received."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from panelcast.domain import TARGETS
from panelcast.operators.asof import asof_join
from panelcast.plans.cleaning import join_known_states, with_reading_year
from panelcast.plans.forecast_reports import select_valid_forecasts
from panelcast.plans.incremental import FORECAST_KEYS
from panelcast.session import materialize
from panelcast.sources.tables import Tables


def forecast_in_force(
    spark: SparkSession, data_dir: str, max_age_days: float = 365
) -> DataFrame:
    """Join each reading, per target, to the latest forecast for its state and year as of ``received_at``.

    Later forecasts never match, so audits have no look-ahead. Ties on ``issued_at`` go to the highest ``run_id``, and
    a null forecast does not mask an earlier one. Readings with no forecast within ``max_age_days`` are kept unmatched.
    """
    readings, states, archive = Tables(spark, data_dir).open(
        "pollution_readings", "states", "forecast_archive"
    )
    keyed_readings = with_reading_year(join_known_states(readings, states)).filter(
        "year IS NOT NULL"
    )
    distinct_readings = materialize(
        keyed_readings.select("row_no", "state_fips", "year", "received_at").distinct()
    )
    joined = asof_join(
        distinct_readings.withColumn("target", explode(lit(list(TARGETS)))),
        select_valid_forecasts(archive, "run_id", "issued_at").withColumnRenamed(
            "value", "forecast"
        ),
        FORECAST_KEYS,
        "received_at",
        "issued_at",
        tie_break=["run_id", "forecast"],
        tolerance=timedelta(days=max_age_days),
    )
    return joined.select(
        "row_no",
        "target",
        "state_fips",
        "year",
        "received_at",
        "run_id",
        "issued_at",
        "forecast",
    )
