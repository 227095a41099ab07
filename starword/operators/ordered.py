"""Row numbers, running totals and consecutive pairs for groups too large for a window function.

A window sends each group to one task. These operators range-partition instead, splitting a large
group into one segment per partition it spans, and then propagate subtotals between segments.
Rows with equal keys and sort values stay in one partition, so aggregate such duplicates first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
)

from starword.operators.skew import Lanes
from starword.runtime.scratch import materialize
from starword.runtime.sizing import partitions_for

Order = Sequence[str | Column]

_GROUP_ID = "_group"
_RANGE_ID = "_range"
_SEQUENCE = "_sequence"
_GROUP_RANGE_KEYS = [_GROUP_ID, _RANGE_ID]
# monotonically_increasing_id stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 1. With no keys, all rows form one group."""
    sorted_df = _range_partition_and_sort(df, keys, order_by)
    segments = sorted_df.groupBy(*_GROUP_RANGE_KEYS).agg(
        count("*").alias("size"), F.max(_SEQUENCE).alias("last")
    )
    last_row_number = F.sum("size").over(
        Window.partitionBy(_GROUP_ID).orderBy(_RANGE_ID)
    )
    offsets = segments.select(
        *_GROUP_RANGE_KEYS, (last_row_number - col("last")).alias("_shift")
    )
    # Broadcast only for a single group, which has at most one segment per shuffle partition.
    joined_df = sorted_df.join(
        offsets if keys else broadcast(offsets), _GROUP_RANGE_KEYS
    )
    return joined_df.select(
        *df.columns, (col(_SEQUENCE) + col("_shift")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amount_cols: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_so_far`` (inclusive running total) and ``<amount>_overall`` (group total)."""
    sorted_df = _range_partition_and_sort(df, keys, order_by)
    subtotals = sorted_df.groupBy(*_GROUP_RANGE_KEYS).agg(
        *[F.sum(amount).alias(amount) for amount in amount_cols]
    )
    group_window = Window.partitionBy(_GROUP_ID).orderBy(_RANGE_ID)
    frames = {
        "before": group_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": group_window.rowsBetween(1, Window.unboundedFollowing),
    }
    offset_cols = {
        f"_{amount}_{side}": F.sum(amount).over(frame)
        for amount in amount_cols
        for side, frame in frames.items()
    }
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    offsets = (
        subtotals.withColumns(offset_cols)
        .drop(*amount_cols)
        .dropna("all", subset=list(offset_cols))
    )

    segment_window = Window.partitionBy(*_GROUP_RANGE_KEYS).orderBy(_SEQUENCE)
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for amount in amount_cols:
        before, after = (coalesce(f"_{amount}_{side}", lit(0)) for side in frames)
        totals.append(
            (before + F.sum(amount).over(segment_window)).alias(f"{amount}_so_far")
        )
        totals.append(
            (before + F.sum(amount).over(full_segment_window) + after).alias(
                f"{amount}_overall"
            )
        )
    return sorted_df.join(broadcast(offsets), _GROUP_RANGE_KEYS, "left").select(
        *df.columns, *totals
    )


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    distinct: bool = False,
) -> DataFrame:
    """Pair each row's value with that of the next row in its group, as ``next_<value_col>``.

    The last row of a group and rows with a null key produce no pair. With ``distinct``, rows are
    deduplicated first. Only groups with hot keys are range-partitioned; the others need a single
    shuffle. The input is read more than once.
    """

    def maybe_deduplicate(input_df: DataFrame) -> DataFrame:
        return input_df.distinct() if distinct else input_df

    valid_df = df.dropna(subset=list(keys))
    if not keys:
        return _pair_rows_across_ranges(
            maybe_deduplicate(valid_df), keys, order_by, value_col
        )
    partitions = partitions_for(df.sparkSession, valid_df.count())
    regular_df, hot_df = Lanes.measure(valid_df, keys, partitions).separate(valid_df)
    next_row = lead(struct(value_col)).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    pairs = (
        maybe_deduplicate(regular_df.repartition(partitions, *keys))
        .withColumn("_next", next_row)
        .filter(col("_next").isNotNull())
        .select(*keys, value_col, col("_next")[value_col].alias(f"next_{value_col}"))
    )
    if hot_df is None:
        return pairs
    return pairs.unionByName(
        _pair_rows_across_ranges(maybe_deduplicate(hot_df), keys, order_by, value_col)
    )


def _pair_rows_across_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str
) -> DataFrame:
    sorted_df = _range_partition_and_sort(df, keys, order_by)
    # Copy each partition's first row to the previous partition so pairs can cross the boundary.
    first_rows = sorted_df.filter(
        col(_SEQUENCE) == shiftleft(col(_RANGE_ID).cast("long"), _ROW_BITS)
    )
    boundary_rows = first_rows.withColumn(
        _RANGE_ID, lag(_RANGE_ID).over(Window.orderBy(_RANGE_ID))
    )
    next_row = lead(struct(_GROUP_ID, value_col)).over(
        Window.partitionBy(_RANGE_ID).orderBy(_SEQUENCE)
    )
    return (
        sorted_df.unionByName(boundary_rows)
        .withColumn("_next", next_row)
        .filter(col("_next")[_GROUP_ID] == col(_GROUP_ID))
        .select(*keys, value_col, col("_next")[value_col].alias(f"next_{value_col}"))
    )


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Sort, add group, range and sequence IDs, and materialize, as range bounds vary by run."""
    id_cols = {
        _GROUP_ID: struct(*keys) if keys else lit(0),
        _RANGE_ID: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*keys, *order_by).withColumns(id_cols))
