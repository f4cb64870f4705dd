"""Pollution and air quality means by state and year, updated incrementally from streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from panelcast.domain import AQI_MEASURES, READING_MEASURES, STATE_YEAR_SPEC
from panelcast.operators.aggregates import (
    merge_totals,
    partial_aggregates,
    finalize_means,
)
from panelcast.operators.joins import enrich_with_default
from panelcast.plans.aqi_files import (
    FILE_PATTERN,
    REQUIRED_HEADERS,
    parse_aqi_lines,
    quarantine_bad_lines,
    quarantine_rejected_files,
)
from panelcast.plans.cleaning import select_aqi_measures, with_reading_year
from panelcast.plans.state_panel import with_state_codes
from panelcast.session import run_concurrently
from panelcast.sources.deliveries import number_lines, unread_files
from panelcast.sources.tables import Tables, quarantine
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.feeds import Feed, LiveTable


def follow_pollution_means(
    spark: SparkSession, feed: Feed, out_dir: str, data_dir: str
) -> LiveTable:
    """Maintain the mean of every measure per state and year, no matter how late readings arrive.

    The stored table holds sums and counts, and is committed together with the batch ID.
    Readings with an unknown state or an invalid date are written to ``quarantine``.
    """
    readings = feed.readings(spark)
    keys = STATE_YEAR_SPEC.keys
    states = Tables(spark, data_dir)["states"]
    enriched_df = enrich_with_default(
        with_reading_year(readings), states, "state", {"state_fips": None}
    )
    table = VersionedTable(
        spark,
        f"{out_dir}/pollution_totals",
        keys,
        lambda df: merge_totals(df, keys, greatest=["last_received_at"]),
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return partial_aggregates(
            df, keys, READING_MEASURES, F.max("received_at").alias("last_received_at")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch's files are scanned twice, because caching would hold all of a task's readings in memory.
        rejected_df = batch_df.filter("state_fips IS NULL OR year IS NULL").selectExpr(
            *readings.columns,
            "if(state_fips IS NULL, 'unknown_state', 'invalid_date') AS reason",
        )
        run_concurrently(
            spark,
            lambda: table.merge(aggregate_totals(batch_df), batch_id),
            lambda: quarantine(
                rejected_df,
                f"{out_dir}/quarantine/batch={batch_id}",
                "readings lack a state or a date",
            ),
        )

    def read_means() -> DataFrame:
        return finalize_means(table.read(), READING_MEASURES).withColumnRenamed(
            "n_rows", "n_readings"
        )

    table.ensure(aggregate_totals(enriched_df).schema)
    return LiveTable(
        [
            feed.start(
                enriched_df.writeStream.foreachBatch(process_batch),
                f"{out_dir}/checkpoints/totals",
            )
        ],
        read_means,
    )


def follow_aqi_files(
    spark: SparkSession, feed: Feed, out_dir: str, data_dir: str
) -> LiveTable:
    """Aggregate each new county AQI file into the state-year spine, regardless of its column order.

    The stored table holds sums and counts, and is committed together with the batch ID, so each file is
    counted exactly once even if its batch is replayed. Rejected files and bad lines are quarantined per batch.
    Files that are empty or don't match ``FILE_PATTERN`` are never read, and are reported once at job startup.
    """
    keys = ["state", "year"]
    states = Tables(spark, data_dir)["states"]
    fields = ["state string", "year bigint", "n_files bigint", "n_rows bigint"]
    fields += [f"{name}_sum double, {name}_count bigint" for name in AQI_MEASURES]
    table = VersionedTable(
        spark, f"{out_dir}/aqi_totals", keys, lambda df: merge_totals(df, keys)
    )
    table.ensure(", ".join(fields))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_aqi_lines(number_lines(batch_df))
        aqi_df = select_aqi_measures(parsed.rows).withColumn("state", lower("state"))
        per_file_df = partial_aggregates(aqi_df, [*keys, "file_name"], AQI_MEASURES)
        totals_df = per_file_df.withColumn("n_files", lit(1)).drop("file_name")
        run_concurrently(
            spark,
            lambda: table.merge(totals_df, batch_id),
            lambda: quarantine_rejected_files(
                parsed.files, f"{out_dir}/refused_files/batch={batch_id}"
            ),
            lambda: quarantine_bad_lines(
                parsed, f"{out_dir}/bad_lines/batch={batch_id}"
            ),
        )

    writer = feed.lines(spark, FILE_PATTERN).writeStream.foreachBatch(process_batch)
    skipped_files_df = unread_files(spark, feed.folder, FILE_PATTERN, REQUIRED_HEADERS)
    quarantine_rejected_files(skipped_files_df, f"{out_dir}/refused_files/batch=none")
    query = feed.start(writer, f"{out_dir}/checkpoints/aqi_totals")
    return LiveTable(
        [query],
        lambda: with_state_codes(finalize_means(table.read(), AQI_MEASURES), states),
    )
