"""Tests for the column selection, filter, join, aggregation and ordering operators."""

import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, md5

from panelcast import PanelSpec
from panelcast.operators import aggregates, columns, filters, joins, ordering
from panelcast.sources.us_states import us_states
from tests.helpers import assert_rows, physical_plan

SPEC = PanelSpec(("k",), "t")


def test_normalizes_headers_and_rejects_name_collisions(table):
    df = table("` O3 Mean ` double, `PM2.5` double")
    assert columns.normalize_headers(df).columns == ["o3 mean", "pm2.5"]
    assert columns.normalize_headers(df, underscores=True).columns == [
        "o3_mean",
        "pm2.5",
    ]
    with pytest.raises(ValueError, match="same name: a_b"):
        columns.normalize_headers(table("`A b` int, a_b int"), underscores=True)


def test_selects_columns_by_presence_type_and_name(table):
    df = table("County_Code string, `pm2.5` double, year bigint, Resp double")
    assert columns.select_existing(
        df, ["year", "ozone", "pm25"], {"pm2.5": "pm25"}
    ).columns == ["year", "pm25"]
    assert columns.select_numeric(df, exclude=["year"]).columns == ["pm2.5", "Resp"]
    assert columns.select_matching(df, ["co", "pm"]).columns == ["County_Code", "pm2.5"]
    assert columns.select_matching(df, ["resp"], ignore_case=False).columns == []


def test_union_skips_or_rejects_inputs_missing_required_columns(table):
    dfs = {
        "a": table("x int, y int", (1, 2)),
        "b": table("y int", (3,)),
        "c": table("z int, x int", (4, 1)),
    }
    assert_rows(
        columns.union_with_required_columns(dfs, ["x"], on_missing="skip"),
        [(1, 2, None), (1, None, 4)],
    )
    with pytest.raises(ValueError, match="b lacks required columns: x"):
        columns.union_with_required_columns(dfs, ["x"])
    with pytest.raises(ValueError, match="no tables"):
        columns.union_by_name([])


def test_select_outcome_returns_one_or_all_outcomes(table):
    df = table("k int, a double, b double", (1, 2.0, None))
    outcome_cols = {"A": "a", "B": "b"}
    assert_rows(columns.select_outcome(df, "A", outcome_cols, ["k"]), [(1, "A", 2.0)])
    assert_rows(
        columns.select_outcome(df, None, outcome_cols, ["k"]),
        [(1, "A", 2.0), (1, "B", None)],
    )


def test_expensive_column_is_not_inlined_into_filters(spark):
    df = columns.with_columns_no_inline(
        spark.range(9), {"digest": md5(col("id").cast("string"))}
    )
    assert physical_plan(df.filter("digest > 'a'")).count("md5(") == 1


def test_filters(table):
    rows = [("01", "A", 1, nan), ("00", "B", 2, inf), ("02", None, 3, None)]
    df = table("k string, abbr string, t int, v double", *rows)
    assert_rows(filters.drop_missing(df, ["k", "v"]).select("t"), [(2,)])
    assert_rows(filters.filter_known_entities(df, "k", "abbr").select("t"), [(1,)])
    assert_rows(filters.filter_category(df, "abbr", "B").select("t"), [(2,)])
    assert_rows(filters.filter_periods(df, SPEC, 2, 3).select("t"), [(2,), (3,)])
    audit_df = filters.audit_filters(
        df, {"named": col("abbr") >= "A", "coded": col("k") != "00"}
    )
    assert_rows(audit_df, [("named", 3, 2, 1), ("coded", 2, 1, 1)])


def test_name_lookup_is_case_insensitive_but_does_not_trim(spark, table):
    names_df = table(
        "state string", ["ALABAMA"], ["District Of Columbia"], [" Ohio"], [None]
    )
    states_df = us_states(spark)
    assert states_df.select(*map(count_distinct, states_df.columns)).first() == (
        51,
        51,
        51,
    )
    matched_rows = [("ALABAMA", "AL", "01"), ("District Of Columbia", "DC", "11")]
    enriched_df = joins.enrich_with_default(
        names_df, states_df, "state", {"state_abbr": "NA", "state_fips": "00"}
    )
    assert_rows(enriched_df, [*matched_rows, (" Ohio", "NA", "00"), (None, "NA", "00")])
    assert_rows(joins.resolve_key(names_df, states_df, "state"), matched_rows)


def test_left_join_to_spine_keeps_only_spine_rows(table):
    spine_df = table("k int, t int", (1, 2010), (1, 2011))
    right_df = table("k int, t int, v int", (1, 2009, 5), (1, 2010, 6))
    assert_rows(
        joins.left_join_to_spine(spine_df, [right_df], SPEC.keys),
        [(1, 2010, 6), (1, 2011, None)],
    )
    with pytest.raises(ValueError, match="both have the columns: v"):
        joins.left_join_to_spine(spine_df, [right_df, right_df], SPEC.keys)


@pytest.mark.parametrize("max_broadcast", [5, 1000])
def test_join_group_columns_matches_skewed_null_and_rare_keys(
    table, settings, max_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [0] * 50 + [None] * 40 + list(range(1, 30))
    df = table("k int", *zip(keys))
    counts_df = df.groupBy("k").agg(count("*").alias("size"), count("*").alias("n"))
    joined_df = joins.join_group_columns(df, counts_df, ["k"], "size", max_broadcast)
    assert ("SortMergeJoin" in physical_plan(joined_df)) == (max_broadcast == 5)
    assert_rows(joined_df, [(key, keys.count(key)) for key in keys])


def test_means_skip_missing_values_and_null_keys(table):
    rows = [("a", 10.0), ("a", None), ("a", nan), ("a", 20.0), ("b", inf), (None, 1.0)]
    df = table("k string, `pm2.5` double", *rows)
    expected_means = [("a", 15.0), ("b", None)]
    assert_rows(
        aggregates.mean_with_count(df, ["k"], "pm2.5", "rate"),
        [("a", 15.0, 2), ("b", None, 0)],
    )
    assert_rows(
        aggregates.mean_available_columns(df, ["k"], ["pm2.5"], ["ozone"]),
        expected_means,
    )
    assert_rows(
        aggregates.mean_all_numeric(df.withColumn("id", lit(1)), ["k"], exclude=["id"]),
        expected_means,
    )
    totals_df = aggregates.partial_aggregates(df, ["k"], ["pm2.5"])
    merged_df = aggregates.finalize_means(
        aggregates.merge_totals(totals_df.union(totals_df), ["k"]), ["pm2.5"]
    )
    assert_rows(merged_df, [("a", 8, 15.0), ("b", 2, None)])
    assert_rows(aggregates.value_range(df, "pm2.5"), [(1.0, 20.0, 6)])
    with pytest.raises(ValueError, match="ozone"):
        aggregates.mean_available_columns(df, ["k"], ["ozone"], [])


def test_latest_per_key_keeps_entire_row_including_nulls(table):
    df = table(
        "k int, t int, v int", (1, 1, 5), (1, 2, None), (1, None, 9), (2, None, 3)
    )
    assert_rows(
        aggregates.latest_per_key(df, ["k"], ["t"]), [(1, 2, None), (2, None, 3)]
    )
    aggregates.check_unique(df, SPEC.keys)
    with pytest.raises(ValueError, match="'k': 1"):
        aggregates.check_unique(df, ["k"])


def test_build_lookup_returns_one_code_per_name(table):
    df = table(
        "name string, code string",
        ("Ohio", "39"),
        ("OHIO", "00"),
        (None, "01"),
        ("Utah", None),
    )
    assert_rows(aggregates.build_lookup(df, "name", "code"), [("ohio", "39")])


def test_pivot_mean_drops_empty_rows_and_columns(table):
    rows = [
        ("b", 10, 1.0),
        ("b", 10, 3.0),
        ("a", 9, 5.0),
        ("c", 9, nan),
        ("a", 8, None),
    ]
    pivoted_df = aggregates.pivot_mean(
        table("k string, t int, v double", *rows), "k", "t", "v"
    )
    assert pivoted_df.columns == ["k", "9", "10"]
    assert pivoted_df.collect() == [("a", 5.0, None), ("b", None, 2.0)]


def test_sorting_puts_nulls_last(table):
    df = table("k string, t int", (None, 1), ("b", 1), ("a", None), ("a", 2))
    assert ordering.sort_panel(df, SPEC).collect() == [
        ("a", 2),
        ("a", None),
        ("b", 1),
        (None, 1),
    ]
    assert ordering.preview(df, SPEC.keys, 1).collect() == [("a", 2)]
    assert ordering.distinct_values(df, "k").collect() == [("a",), ("b",)]


@pytest.mark.parametrize("blocks", [1, 7, 600])
def test_global_row_numbers_avoid_single_partition_shuffle(table, blocks):
    rng = random.Random(blocks)
    rows = [(rng.choice(["hot", "hot", 'q"é', f"k{i % 40}"]), i) for i in range(500)]
    numbered_df = ordering.add_global_row_numbers(
        table("k string, t int", *rows), SPEC.keys, blocks
    )
    assert "SinglePartition" not in physical_plan(numbered_df)
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted(rows), start=1)],
    )


def test_range_blocks_are_balanced_under_key_skew(spark):
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id) AS k", "id AS t")
    block_id = ordering.range_block_id(
        ordering.sample_range_bounds(df, SPEC.keys, blocks=40)
    )
    assert "split(" not in physical_plan(
        df.select(block_id.alias("b"))
    ), "the cuts must be folded into constants"
    assert df.groupBy(block_id).count().agg(F.max("count")).first()[0] < 2_500
