"""Skew-resistant window computations that split large groups across tasks.

A window partitioned only by IP address would send all of a gateway's traffic to a single task. These
helpers split each group into slices that are processed in parallel, using one of two strategies:

* time slices, for rows pre-aggregated by key and timestamp, so that the timestamp resolution bounds
  the size of a slice;
* equal-sized range slices, for data where any number of rows can share a timestamp.

Dependencies across slices are handled by duplicating a margin of rows from the adjacent slice, or by
a second pass over one or two rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lead,
    ntile,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from logloom.functions.lookup import search_sorted, constant_array
from logloom.functions.times import MICROS, MINUTE, floor_to
from logloom.session import get_shuffle_partitions
from logloom.workspace import checkpoint

# At millisecond resolution, a slice of this length holds at most 600,000 distinct timestamps per key.
SLICE_SECONDS = 10 * MINUTE

# Number of groups treated as skewed. Any group outside the largest 1,000 holds less than 0.1% of the rows.
LARGE_GROUPS = 1000

# Approximate number of rows sampled per range to estimate the range boundaries.
_SAMPLED_PER_RANGE = 100

FRAME_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


def _sample_range_boundaries(sort_keys: DataFrame, num_ranges: int) -> list[str]:
    """Return evenly spaced quantiles of ``place`` as JSON, from a sample whose size depends only on ``num_ranges``."""
    sample = sort_keys.sample(
        min(1.0, num_ranges * _SAMPLED_PER_RANGE / max(sort_keys.count(), 1)), seed=0
    )
    bucketed = sample.withColumn(
        "tile", ntile(num_ranges).over(Window.orderBy("place"))
    )
    return [
        row[1]
        for row in bucketed.filter("tile > 1")
        .groupBy("tile")
        .agg(to_json(F.min("place")))
        .collect()
    ]


def with_range_slices(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into similarly sized slices, adding a ``slice`` ID that follows ``order_by``, nulls first.

    The input is counted, sampled and then shuffled once. Each slice gets its own partition, so windows
    and aggregations by slice need no further shuffle. Even exact duplicates are distributed, by input
    partition ID, so checkpoint the result or anything derived from it before reading it twice.
    """
    num_slices = get_shuffle_partitions(df.sparkSession)
    keyed_df = df.withColumn("place", struct(*order_by, spark_partition_id()))
    sampled_bounds = _sample_range_boundaries(keyed_df.select("place"), num_slices)
    # JSON serialization may truncate a boundary, which is harmless as long as the boundaries are sorted.
    sorted_bounds = sort_array(
        constant_array(sampled_bounds, keyed_df.schema["place"].dataType)
    )
    sliced_df = keyed_df.withColumn(
        "slice", search_sorted(col("place"), sorted_bounds, len(sampled_bounds))
    )
    return sliced_df.drop("place").repartitionById(num_slices, col("slice"))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among all preceding rows with the same keys.

    Only the last key of a slice can continue into the next one, so one row per slice is carried over.
    As in :func:`with_range_slices`, ``df`` is read three times.
    """
    window = (
        Window.partitionBy("slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
    )
    is_last_row = (
        lead("slice")
        .over(Window.partitionBy("slice").orderBy(*keys, *order_by))
        .isNull()
    )
    sliced_df = with_range_slices(df, [*keys, *order_by])
    lagged_df = checkpoint(
        sliced_df.withColumns(
            {"previous": last(value, True).over(window), "is_end": is_last_row}
        )
    )

    last_value = last(coalesce(value, "previous"), True).over(
        Window.partitionBy(*keys).orderBy("slice")
    )
    carryover_df = lagged_df.filter("is_end").select(
        struct(*keys).alias("for_keys"),
        lead("slice").over(Window.orderBy("slice")).alias("for_slice"),
        last_value.alias("handed"),
    )
    join_condition = (struct(*keys) == col("for_keys")) & (
        col("slice") == col("for_slice")
    )
    joined_df = lagged_df.join(broadcast(carryover_df), join_condition, "left")
    return joined_df.select(
        *df.columns, coalesce("previous", "handed").alias("previous")
    )


def with_time_slices(
    df: DataFrame, margin_seconds: int, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Add a time-based ``slice`` from the ``at`` column (in microseconds), with overlap between adjacent slices.

    If shifting a row by ``margin_seconds`` puts it in another slice, it is duplicated there and
    flagged as ``in_margin``. A positive margin provides lookback, and a negative one lookahead.
    """
    width = max(slice_seconds, abs(margin_seconds)) * MICROS
    base_slice = floor_to(col("at"), width)
    shifted_slice = floor_to(col("at") + margin_seconds * MICROS, width)
    slices = when(shifted_slice == base_slice, array(base_slice)).otherwise(
        array(base_slice, shifted_slice)
    )
    return df.withColumn("slice", explode(slices)).withColumn(
        "in_margin", col("slice") != base_slice
    )


def slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by keys and slice. The leading hash avoids most string comparisons in the sort."""
    return Window.partitionBy(xxhash64(*keys, "slice"), *keys, "slice")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **measures: Column,
) -> DataFrame:
    """Add each measure's running total per key as ``<name>``, and its final total as ``<name>_final``.

    ``df`` is read twice and needs a ``slice`` column that is non-decreasing in ``order_by``. Keys must not be null.
    """
    partition_cols = [*keys, "slice"]
    key_window = Window.partitionBy(*keys)
    cross_slice_window = key_window.orderBy("slice").rowsBetween(
        *FRAME_THROUGH_CURRENT_ROW
    )
    within_slice_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(*FRAME_THROUGH_CURRENT_ROW)
    )

    subtotals = df.groupBy(*partition_cols).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    slice_offsets = subtotals.select(
        *partition_cols,
        *[
            (F.sum(name).over(cross_slice_window) - col(name)).alias(name)
            for name in measures
        ],
        *[F.sum(name).over(key_window).alias(f"{name}_final") for name in measures],
    )
    return df.join(slice_offsets, partition_cols).withColumns(
        {
            name: col(name) + F.sum(measure).over(within_slice_window)
            for name, measure in measures.items()
        }
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    large_groups: int = LARGE_GROUPS,
    **aggs: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, such as ``size=F.count("*")``. ``df`` is read twice.

    The largest groups get their aggregates from a broadcast join, bounded to ``large_groups`` rows, and
    are salted by ``salt_col`` to avoid skew. All other groups use a window. Keys must not be null.
    """
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    large_group_totals = (
        df.groupBy(*keys)
        .agg(count("*").alias("members"), struct(*agg_exprs).alias("large"))
        .orderBy(desc("members"))
        .limit(large_groups)
        .drop("members")
    )
    is_large = col("large").isNotNull()
    salted_window = Window.partitionBy(*keys, when(is_large, xxhash64(salt_col)))
    return (
        df.join(broadcast(large_group_totals), list(keys), "left")
        .withColumns(
            {
                name: when(is_large, col("large")[name]).otherwise(
                    agg.over(salted_window)
                )
                for name, agg in aggs.items()
            }
        )
        .drop("large")
    )
