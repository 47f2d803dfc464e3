"""Ranks, running totals and medians for groups of any size.

A window function sends each group to a single task. These operators instead range-partition the
rows into slices of the sort order, so a large group spans many slices. Each slice is aggregated
independently and then combined with the group's carry-over from the preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlake.storage.scratch import materialize

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add the range partition id as :data:`SLICE_COLUMN`. Slices remain valid after filtering.

    Range boundaries come from sampling, so the result is materialized to keep them stable.
    """
    sliced_df = df.repartitionByRange(*keys, *order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    return materialize(sliced_df, "slices")


def _with_running_aggregate(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    frame_start = Window.unboundedPreceding
    running_window = (
        Window.partitionBy(SLICE_COLUMN, *keys)
        .orderBy(*order)
        .rowsBetween(frame_start, 0)
    )
    prior_slices_window = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(frame_start, -1)
    )
    slice_key = F.struct(SLICE_COLUMN, *keys)
    carryover_df = (
        sliced_df.groupBy(SLICE_COLUMN, *keys)
        .agg(agg_fn(value).alias("_total"))
        .select(
            slice_key.alias("_piece"),
            agg_fn("_total").over(prior_slices_window).alias("_carried"),
        )
        .filter(F.isnotnull("_carried"))
    )
    # Partition by slice id, since hashing could send several slices of a large group to one task.
    num_partitions = int(
        sliced_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = sliced_df.repartitionById(num_partitions, SLICE_COLUMN)
    # Safe to broadcast: only a slice's first group can carry over, so at most one row per partition.
    return (
        repartitioned_df.withColumn(output_col, agg_fn(value).over(running_window))
        .join(F.broadcast(carryover_df), slice_key == F.col("_piece"), "left")
        .withColumn(output_col, combine_fn(F.col(output_col), F.col("_carried")))
        .drop("_piece", "_carried")
    )


def running_sum(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    return _with_running_aggregate(
        sliced_df,
        keys,
        order,
        value,
        output_col,
        F.sum,
        lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def running_max(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of non-null ``value`` per group, including the current row."""
    return _with_running_aggregate(
        sliced_df, keys, order, value, output_col, F.max, F.greatest
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, in the given order."""
    sliced_df = assign_range_slices(df, keys, order)
    return running_sum(sliced_df, keys, order, F.lit(1), output_col).drop(SLICE_COLUMN)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group with the exact median of its non-null values.

    Avoids Spark's built-in exact median, which holds all of a group's distinct values in the
    memory of one task.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    sliced_df = assign_range_slices(value_counts, keys, [value_col])
    group_key = F.struct(*keys).alias("_group")
    group_sizes = sliced_df.groupBy(group_key).agg(F.sum("_rows").alias("_size"))
    group_sizes_by_slice = (
        sliced_df.select(group_key, SLICE_COLUMN).distinct().join(group_sizes, "_group")
    )
    cumulative_df = running_sum(
        sliced_df, keys, [value_col], F.col("_rows"), "_through"
    ).select("*", group_key)
    spans_midpoint = F.expr("_size BETWEEN 2 * (_through - _rows) AND 2 * _through")
    midpoint_df = cumulative_df.join(
        group_sizes_by_slice, ["_group", SLICE_COLUMN]
    ).filter(spans_midpoint)
    return midpoint_df.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
