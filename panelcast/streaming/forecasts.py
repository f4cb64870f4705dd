"""Published county forecasts, updated incrementally from the readings stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.domain import COUNTY_YEAR_SPEC, PANEL_MEASURES, READING_MEASURES
from panelcast.models.scoring import forecast_panel
from panelcast.operators.aggregates import (
    merge_totals,
    partial_aggregates,
    finalize_means,
)
from panelcast.operators.gaps import fill_gaps
from panelcast.operators.joins import broadcast_if_small, left_join_to_spine
from panelcast.plans.cleaning import with_reading_year
from panelcast.plans.county_panel import (
    COUNTY_NAME_YEAR,
    with_county_join_keys,
    build_county_base,
)
from panelcast.plans.forecasts import stored_models
from panelcast.session import collect_bounded, materialize
from panelcast.sources.tables import Tables
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.feeds import Feed, LiveTable

MAX_STATES = 1_000

_COUNTY_NAME_KEYS = ["state_fips", "county"]


def read_rows_for_counties(
    counties: DataFrame, *tables: VersionedTable
) -> list[DataFrame]:
    """Return each table's rows for ``counties``, which should be materialized, using partition pruning on state."""
    state_codes = [
        code
        for (code,) in collect_bounded(
            counties.select("state_fips").distinct(), MAX_STATES, "states"
        )
    ]
    county_keys_df = broadcast_if_small(counties.select(_COUNTY_NAME_KEYS))
    return [
        table.read()
        .filter(col("state_fips").isin(state_codes))
        .join(county_keys_df, _COUNTY_NAME_KEYS, "semi")
        for table in tables
    ]


def follow_county_forecasts(
    spark: SparkSession, feed: Feed, out_dir: str, data_dir: str
) -> LiveTable:
    """Maintain the stored model's county forecasts so they match a batch run over all readings received so far.

    Initial forecasts for all counties are published without readings. Each micro-batch then updates the
    stored totals per county and year exactly once. Affected counties are gap-filled and rescored over
    their full series, since an old reading can affect the lookback window through gap filling.
    """
    tables = Tables(spark, data_dir)
    models = stored_models(tables)
    readings = with_reading_year(
        with_county_join_keys(feed.readings(spark), tables["states"])
    )
    merge_fn = partial(merge_totals, keys=COUNTY_NAME_YEAR)
    base_table = VersionedTable(
        spark, f"{out_dir}/other_sources", partition_by=["state_fips"]
    )
    totals_table = VersionedTable(
        spark,
        f"{out_dir}/reading_totals",
        COUNTY_NAME_YEAR,
        merge_fn,
        partition_by=["state_fips"],
    )
    forecast_table = VersionedTable(
        spark, f"{out_dir}/county_forecasts", COUNTY_YEAR_SPEC.keys
    )

    def build_forecasts(base_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        observed_df = left_join_to_spine(
            base_df, [finalize_means(totals_df, READING_MEASURES)], COUNTY_NAME_YEAR
        )
        return forecast_panel(
            fill_gaps(observed_df, COUNTY_YEAR_SPEC, PANEL_MEASURES),
            COUNTY_YEAR_SPEC,
            models,
        )

    if not forecast_table.exists():
        base_table.replace(build_county_base(tables))
        totals_table.ensure(
            partial_aggregates(readings, COUNTY_NAME_YEAR, READING_MEASURES).schema
        )
        forecast_table.replace(build_forecasts(base_table.read(), totals_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = materialize(
            partial_aggregates(batch_df, COUNTY_NAME_YEAR, READING_MEASURES)
        )
        totals_table.merge(batch_totals_df, batch_id)
        forecast_table.merge(
            build_forecasts(
                *read_rows_for_counties(batch_totals_df, base_table, totals_table)
            ),
            batch_id,
        )

    writer = readings.selectExpr(
        *COUNTY_NAME_YEAR, *READING_MEASURES
    ).writeStream.foreachBatch(process_batch)
    return LiveTable(
        [feed.start(writer, f"{out_dir}/checkpoints/county_forecasts")],
        forecast_table.read,
    )
