"""Audit trail of corrected readings, built with a stream-stream self-join.

Joining on site and day alone would pair each reading with every earlier one for that site and day, and put every
reading in the join state. Instead, consecutive readings within a micro-batch are first paired statelessly. The join
receives only the first and last reading of each site-day, and only if it is close enough to a batch boundary to match
a reading in another batch. These rows stay in state until the watermark rules out any further on-time correction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    get,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelcast.domain import READING_MEASURES
from panelcast.functions.expressions import build_column_exprs
from panelcast.operators.ordering import get_num_blocks
from panelcast.plans.cleaning import filter_valid_site_readings
from panelcast.plans.incremental import SITE_DAY_KEYS
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming.event_time import day_as_instant
from panelcast.streaming.feeds import Feed, LiveTable

_ARRIVAL_ORDER = ["received_at", "row_no"]
_READING_KEYS = ["row_no", *SITE_DAY_KEYS, "received_at"]
_PREVIOUS_READING_SCHEMA = (
    "previous_row_no long, previous_received_at timestamp_ntz, changed array<string>"
)


def find_candidate_pairs(
    readings: DataFrame, max_delay_days: int, keep_unpaired: bool = False
) -> DataFrame:
    """Pair dated readings with earlier ones for the same site and day received at most ``max_delay_days`` before.

    Each reading is paired with its immediate predecessor, if within the delay, and at most one more per earlier batch.
    ``changed`` lists the measures that differ, treating all non-finite values as equal. With ``keep_unpaired``,
    a reading with no match in its own batch also yields a row with nulls for the previous reading.
    Batches must arrive in ``received_at`` order.
    """
    bucket = pmod(
        xxhash64(*SITE_DAY_KEYS), lit(get_num_blocks(readings.sparkSession))
    ).alias("bucket")
    bucketed_df = readings.select(
        *_READING_KEYS, *build_column_exprs("{finite}", READING_MEASURES), bucket
    )
    buckets = bucketed_df.groupBy("bucket")
    max_delay = np.timedelta64(max_delay_days, "D")
    pair_schema = StructType(
        [
            *bucketed_df.select(_READING_KEYS).schema,
            *StructType.fromDDL(_PREVIOUS_READING_SCHEMA),
        ]
    )
    intra_batch_df = buckets.applyInArrow(
        lambda group: _pair_consecutive_readings(group, max_delay), pair_schema
    )
    boundary_schema = (
        StructType(list(bucketed_df.schema))
        .add("is_first", "boolean")
        .add("is_last", "boolean")
    )
    # Add a two-day margin, because the watermark lets batches overlap by just under that.
    boundary_df = buckets.applyInArrow(
        lambda group: _get_boundary_readings(group, max_delay + 2), boundary_schema
    )
    packed_df = boundary_df.select(
        *_READING_KEYS,
        array(*READING_MEASURES).alias("measures"),
        "is_first",
        "is_last",
    )
    # The join state uses the arrival date as event time. Its bounds are loose; received_at determines the exact match.
    event_time_df = packed_df.withColumn(
        "arrival", day_as_instant(col("received_at").cast("date"))
    )
    current_df = event_time_df.withWatermark("arrival", "1 day")
    previous_df = event_time_df.toDF(
        *[f"previous_{name}" for name in event_time_df.columns]
    ).withWatermark("previous_arrival", "1 day")
    # Use least(): with AND, the two flags would be pushed down as filters and hide the newest rows from a watermark.
    joined_df = current_df.join(
        previous_df,
        expr(f"""site_id = previous_site_id AND reading_date = previous_reading_date
            AND least(is_first, previous_is_last)
            AND arrival >= previous_arrival AND arrival <= previous_arrival + INTERVAL {max_delay_days + 1} DAYS
            AND received_at <= previous_received_at + INTERVAL {max_delay_days} DAYS
            AND (received_at > previous_received_at OR received_at = previous_received_at AND row_no > previous_row_no)
            """),
    )
    changed = F.filter(
        lit(list(READING_MEASURES)),
        lambda _, i: ~get("measures", i).eqNullSafe(get("previous_measures", i)),
    )
    cross_batch_df = joined_df.select(
        *_READING_KEYS,
        "previous_row_no",
        "previous_received_at",
        changed.alias("changed"),
    )
    return cross_batch_df.unionByName(
        intra_batch_df
        if keep_unpaired
        else intra_batch_df.filter("previous_row_no IS NOT NULL")
    )


def follow_reading_corrections(
    spark: SparkSession, feed: Feed, out_dir: str, max_delay_days: int = 90
) -> LiveTable:
    """Pair each correction with the reading it replaces and list the measures that changed.

    Each reading corrects the previously received one for the same site and day. The stored table also holds unpaired
    readings, so corrections that arrive more than ``max_delay_days`` later can be distinguished from original readings
    and reported as ``late_corrections``. Files must land in ``received_at``, then ``row_no`` order.
    """
    candidates_df = find_candidate_pairs(
        filter_valid_site_readings(feed.readings(spark)),
        max_delay_days,
        keep_unpaired=True,
    )

    def select_latest_predecessor(df: DataFrame) -> DataFrame:
        """Keep each reading's latest predecessor, partitioned by site and day so late corrections reuse the shuffle."""
        window = Window.partitionBy(*SITE_DAY_KEYS, *_ARRIVAL_ORDER).orderBy(
            *[desc(f"previous_{name}") for name in _ARRIVAL_ORDER]
        )
        ranked_df = df.repartition(*SITE_DAY_KEYS).withColumn(
            "rank", row_number().over(window)
        )
        return ranked_df.filter("rank = 1").drop("rank")

    table = VersionedTable(
        spark, f"{out_dir}/corrections", ["row_no"], select_latest_predecessor
    ).ensure(candidates_df.schema)

    def read_late_corrections() -> DataFrame:
        arrival_rank = row_number().over(
            Window.partitionBy(*SITE_DAY_KEYS).orderBy(*_ARRIVAL_ORDER)
        )
        return (
            table.read()
            .filter("previous_row_no IS NULL")
            .withColumn("turn", arrival_rank)
            .filter("turn > 1")
            .select(_READING_KEYS)
        )

    # A replayed batch must be recomputed for Spark's state store to advance, and the merge is idempotent.
    writer = candidates_df.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return LiveTable(
        [feed.start(writer, f"{out_dir}/checkpoints/corrections")],
        lambda: table.read(among="previous_row_no IS NOT NULL"),
        {"late_corrections": read_late_corrections},
    )


def _sort_and_deduplicate(readings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct row indices sorted by site, day and arrival, and a mask of the first row per site-day."""
    order = pc.sort_indices(
        readings, [(name, "ascending") for name in (*SITE_DAY_KEYS, *_ARRIVAL_ORDER)]
    ).to_numpy()
    row_numbers = readings["row_no"].to_numpy()[order]
    distinct_idx = order[np.append(True, row_numbers[1:] != row_numbers[:-1])]
    sites, days = (readings[name].to_numpy()[distinct_idx] for name in SITE_DAY_KEYS)
    return distinct_idx, np.append(
        True, (sites[1:] != sites[:-1]) | (days[1:] != days[:-1])
    )


def _pair_consecutive_readings(
    readings: pa.Table, max_delay: np.timedelta64
) -> pa.Table:
    """Return each distinct reading with its predecessor for the same site-day, if received within ``max_delay``."""
    keys = readings.select(_READING_KEYS).combine_chunks()
    order, is_first = _sort_and_deduplicate(keys)
    lagged_order = np.roll(order, 1)
    received_at = keys["received_at"].to_numpy()
    is_paired = ~is_first & (
        received_at[order] - received_at[lagged_order] <= max_delay
    )
    current_idx = order[is_paired]
    previous_idx = lagged_order[is_paired]
    value_pairs = (
        (measure[current_idx], measure[previous_idx])
        for measure in (readings[name].to_numpy() for name in READING_MEASURES)
    )
    is_changed = np.column_stack(
        [(new != old) & ~(np.isnan(new) & np.isnan(old)) for new, old in value_pairs]
    )
    offsets = np.append(0, np.cumsum(is_changed.sum(axis=1))).astype(np.int32)
    changed = pa.ListArray.from_arrays(
        offsets, pa.array(READING_MEASURES).take(np.nonzero(is_changed)[1])
    )
    pairs = keys.take(order)
    nullable_previous_idx = pa.array(lagged_order, mask=~is_paired)
    for name in ("row_no", "received_at"):
        pairs = pairs.append_column(
            f"previous_{name}", keys[name].take(nullable_previous_idx)
        )
    return pairs.append_column(
        "changed", changed.take(pa.array(np.cumsum(is_paired) - 1, mask=~is_paired))
    )


def _get_boundary_readings(readings: pa.Table, margin: np.timedelta64) -> pa.Table:
    """Return each site-day's first and last readings, if within ``margin`` of the earliest and latest arrival respectively."""
    received_at = readings["received_at"].to_numpy()
    is_near_start = received_at <= np.fmin.reduce(received_at) + margin
    is_near_end = received_at >= np.fmax.reduce(received_at) - margin
    candidate_idx = np.flatnonzero(is_near_start | is_near_end | np.isnat(received_at))
    order, is_first = _sort_and_deduplicate(
        readings.select(_READING_KEYS).take(candidate_idx)
    )
    order = candidate_idx[order]
    is_first, is_last = (
        is_first & is_near_start[order],
        np.roll(is_first, -1) & is_near_end[order],
    )
    flagged = (
        readings.take(order)
        .append_column("is_first", pa.array(is_first))
        .append_column("is_last", pa.array(is_last))
    )
    return flagged.filter(is_first | is_last)
