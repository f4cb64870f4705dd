"""Data quality audits: rows dropped by cleaning, unmatched lookup keys, and observed versus imputed panel values."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    length,
    lit,
    lower,
    trim,
    when,
)

from panelcast.domain import COUNTY_YEAR_SPEC, PANEL_MEASURES, STATE_YEAR_SPEC
from panelcast.functions.numbers import is_finite, parse_number
from panelcast.operators.columns import with_columns_no_inline, union_by_name
from panelcast.operators.filters import drop_missing, audit_filters
from panelcast.operators.gaps import trace_fill_origins
from panelcast.operators.joins import enrich_with_default
from panelcast.plans.cleaning import (
    parse_cardio_deaths,
    parse_resp_deaths,
    lowercase_place_names,
    with_reading_year,
)
from panelcast.plans.county_panel import build_unfilled_county_panel
from panelcast.plans.state_panel import (
    aggregate_cardio_rates,
    aggregate_pollution_totals,
    aggregate_state_resp_rates,
    build_state_spine,
)
from panelcast.session import resolve_output_dir, run_concurrently
from panelcast.sources.tables import Tables, quarantine, write_table
from panelcast.spec import HORIZON, LOOKBACK

log = logging.getLogger(__name__)


def _with_failure_reason(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Add ``reason``: the name of the first check that is false or null, or null if all checks pass."""
    failures = [
        when(~coalesce(check, lit(False)), reason) for reason, check in checks.items()
    ]
    return with_columns_no_inline(df, {"reason": coalesce(*failures)})


def _key_checks(code: Column, year: Column) -> dict[str, Column]:
    return {
        "bad_code": code.rlike(r"\A[0-9]+\z"),
        "no_year": year.rlike("[0-9]{4}"),
        "loose_year": length(year) == 4,
    }


def _validate_cardio(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the rows with their failure ``reason``, if any, and the casts to apply to the valid rows."""
    raw_value = col("data_value")
    rate = parse_number("data_value", signed=True)
    checks = _key_checks(col("locationid"), col("year")) | {
        "no_value": raw_value.rlike("[0-9]"),
        "loose_value": raw_value.rlike(r"\A-?[0-9]+([.,][0-9]+)?\z"),
        "negative": rate >= 0,
    }
    return _with_failure_reason(df, checks), {
        "year": col("year").cast("bigint"),
        "data_value": rate,
    }


def _validate_resp(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    checks = _key_checks(col("fips"), col("year_id").cast("string"))
    checks |= {"no_value": is_finite("rate"), "negative": col("rate") >= 0}
    return _with_failure_reason(df, checks), {}


def _write_valid_and_rejected(
    checked_df: DataFrame,
    casts: Mapping[str, Column],
    source: str,
    output_dir: str,
    strict: bool,
) -> DataFrame:
    """Write the valid and rejected rows to separate tables, and return the rejected rows."""
    quarantine_path = f"{output_dir}/{source}_quarantine"
    n_rejected = quarantine(
        checked_df.filter("reason IS NOT NULL"),
        quarantine_path,
        f"{source} rows fail validation",
    )
    if strict and n_rejected:
        raise ValueError(
            f"{n_rejected} {source} rows fail validation; see {quarantine_path}"
        )
    valid_df = (
        checked_df.filter("reason IS NULL").drop("reason").withColumns(dict(casts))
    )
    n_valid = write_table(valid_df, f"{output_dir}/{source}_valid").count()
    n_rows = checked_df.count()
    if n_valid + n_rejected != n_rows:
        raise RuntimeError(
            f"{source}: {n_valid} passing and {n_rejected} failing rows don't add up to {n_rows}"
        )
    return checked_df.sparkSession.read.schema(checked_df.schema).parquet(
        quarantine_path
    )


def mortality_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate both mortality sources, cast and write the valid rows, and return the rejected rows with the reason.

    With ``strict``, any rejected row fails the job.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, "mortality_quarantine", out_dir)
    cardio, resp = run_concurrently(
        spark,
        lambda: _write_valid_and_rejected(
            *_validate_cardio(tables["cardio_deaths"]), "cardio", output_dir, strict
        ),
        lambda: _write_valid_and_rejected(
            *_validate_resp(tables["resp_deaths"]), "resp", output_dir, strict
        ),
    )
    rejected_dfs = [
        cardio.selectExpr(
            "'cardio' AS source",
            "locationid AS code",
            "year AS year_text",
            "data_value",
            "reason",
        ),
        resp.selectExpr(
            "'resp' AS source",
            "fips AS code",
            "string(year_id) AS year_text",
            "rate",
            "reason",
        ),
    ]
    return union_by_name(rejected_dfs).select(
        "source", "code", "year_text", "data_value", "rate", "reason"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw source's rows before and after filtering for non-null keys, and then for a known state."""
    tables = Tables(spark, data_dir)
    sources = {
        "county_aqi": (tables["county_aqi"], "lower(state)", "state_name"),
        "pollution_readings": (
            with_reading_year(tables["pollution_readings"]),
            "lower(state)",
            "state_name",
        ),
        "cardio_deaths": (
            parse_cardio_deaths(tables["cardio_deaths"]),
            "state_fips",
            "state_fips",
        ),
        "resp_deaths": (parse_resp_deaths(tables["resp_deaths"]), "code", "state_fips"),
    }
    rules = {
        "has_keys": expr("place IS NOT NULL AND has_year"),
        "known_state": col("is_listed"),
    }

    def audit_source(
        source: str, df: DataFrame, join_key_expr: str, lookup_key: str
    ) -> DataFrame:
        key_counts = df.groupBy(
            expr(f"{join_key_expr} AS place"), expr("year IS NOT NULL AS has_year")
        ).count()
        known_states = (
            tables["states"]
            .selectExpr(f"{lookup_key} AS place", "true AS is_listed")
            .distinct()
        )
        filter_counts = audit_filters(
            key_counts.join(known_states, "place", "left"), rules, weight="count"
        )
        return filter_counts.select(lit(source).alias("source"), "*")

    return union_by_name(
        audit_source(source, *args) for source, args in sources.items()
    )


def unmatched_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state names missing from the lookup table, with row counts and the FIPS code they match if trimmed."""
    tables = Tables(spark, data_dir)
    states = tables["states"]
    state_names = union_by_name(
        drop_missing(tables[source], ["state"]).select(
            lit(source).alias("source"), "state"
        )
        for source in ("county_aqi", "pollution_readings")
    )
    unmatched_df = (
        state_names.groupBy("source", "state")
        .agg(count("*").alias("n_rows"))
        .join(states, lower("state") == col("state_name"), "left_anti")
        .withColumn("trimmed", trim("state"))
    )
    suggestions_df = enrich_with_default(
        unmatched_df, states, "trimmed", {"state_fips": None}
    )
    return suggestions_df.selectExpr(
        "source", "state", "n_rows", "state_fips AS fips_if_trimmed"
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage per state and year, flagging data dropped because it has no matching air-quality row."""
    tables = Tables(spark, data_dir)
    spine = build_state_spine(tables)
    keys = STATE_YEAR_SPEC.keys
    sources = [
        spine.selectExpr(*keys, "true AS in_spine"),
        aggregate_pollution_totals(tables["pollution_readings"], spine).selectExpr(
            *keys, "n_rows AS n_readings"
        ),
        aggregate_cardio_rates(tables).selectExpr(*keys, "n_values AS cardio_values"),
        aggregate_state_resp_rates(tables).selectExpr(*keys, "n_values AS resp_values"),
    ]
    count_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_readings", "cardio_values", "resp_values")
    ]
    status = """CASE WHEN NOT in_spine THEN 'lost'
                     WHEN least(n_readings, cardio_values, resp_values) > 0 THEN 'complete' ELSE 'gaps' END"""
    return (
        union_by_name(sources)
        .groupBy(*keys)
        .agg(expr("count(in_spine) > 0 AS in_spine"), *count_exprs)
        .join(tables["states"].select("state_fips").distinct(), "state_fips")
        .withColumn("status", expr(status))
    )


def county_series_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing years in each county's time series, which row-based windows would not detect."""
    county_keys = ["state", "county"]
    span = LOOKBACK + HORIZON - 1
    aqi_df = lowercase_place_names(
        drop_missing(Tables(spark, data_dir)["county_aqi"], [*county_keys, "year"])
    )
    county_window = Window.partitionBy(*county_keys).orderBy("year")
    year_counts = aqi_df.groupBy(*county_keys, "year").agg(count("*").alias("copies"))
    gaps_df = year_counts.withColumns(
        {
            "gap": coalesce(col("year") - lag("year").over(county_window) - 1, lit(0)),
            "unbroken": col("year") - lag("year", span).over(county_window) == span,
        }
    )
    agg_exprs = [
        "min(year) AS first_year",
        "max(year) AS last_year",
        "sum(copies) AS n_rows",
        "count(*) AS n_years",
        "count_if(copies > 1) AS repeated_years",
        "sum(gap) AS missing_years",
        "max(gap) AS longest_gap",
        f"greatest(count(*) - {span}, 0) AS n_windows",
        "count_if(unbroken) AS unbroken_windows",
    ]
    return gaps_df.groupBy(*county_keys).agg(*map(expr, agg_exprs))


def copied_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed, forward-filled, backward-filled and missing county values per measure and year."""
    fill_origins = trace_fill_origins(
        build_unfilled_county_panel(Tables(spark, data_dir)),
        COUNTY_YEAR_SPEC,
        PANEL_MEASURES,
    )
    count_exprs = [
        f"count_if(origin = '{origin}') AS n_{origin}"
        for origin in ("observed", "forward", "back", "missing")
    ]
    return fill_origins.groupBy("measure", "year").agg(
        *map(expr, [*count_exprs, "max(nullif(age, 0)) AS oldest_forward"])
    )
