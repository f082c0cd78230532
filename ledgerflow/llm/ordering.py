"""Compute ranks and running totals over a global ordering without sending a whole group to a single task.

Rows are range-partitioned, sorted and materialized once. Each partition then only needs its starting offset, from
a table of at most one row per partition plus one per group. Callers must keep the number of groups bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import unique_column_name
from ledgerflow.sources.files import materialize

# monotonically_increasing_id stores the row index in its lower bits and the partition ID in its upper bits.
ROW_BITS = 33


def with_ranks(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive zero-based row numbers per group. The grouping columns `within` must be non-null."""
    df = df.drop(output_col)
    position_col, partition_col, shift_col = (
        unique_column_name(column, df) for column in ("position", "part", "shift")
    )
    sorted_df = _materialize_sorted(
        df, [*within, *order_by], position_col, partition_col
    )
    preceding_count = _exclusive_running_sum(F.count("*"), within, partition_col)
    shifts_df = sorted_df.groupBy(*within, partition_col).agg(
        (preceding_count - F.min(position_col)).alias(shift_col)
    )
    ranked_df = sorted_df.join(
        F.broadcast(shifts_df), [*within, partition_col]
    ).withColumn(output_col, F.col(position_col) + F.col(shift_col))
    return ranked_df.drop(position_col, partition_col, shift_col)


def with_offsets(
    df: DataFrame,
    output_col: str,
    size_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's start offset: the sum of `size_col` over the preceding rows in its group."""
    position_col, partition_col, base_col = (
        unique_column_name(column, df) for column in ("position", "part", "base")
    )
    sorted_df = _materialize_sorted(
        df, [*within, *order_by], position_col, partition_col
    )
    base_offsets_df = sorted_df.groupBy(*within, partition_col).agg(
        _exclusive_running_sum(F.sum(size_col), within, partition_col).alias(base_col)
    )
    offset = F.col(base_col) + _exclusive_running_sum(
        F.col(size_col), [*within, partition_col], position_col
    )
    return (
        sorted_df.join(F.broadcast(base_offsets_df), [*within, partition_col])
        .withColumn(output_col, offset)
        .drop(position_col, partition_col, base_col)
    )


def _materialize_sorted(
    df: DataFrame,
    order_by: Sequence[Column | str],
    position_col: str,
    partition_col: str,
) -> DataFrame:
    """Sort and materialize rows, breaking ties by source partition so that equal keys can span several partitions."""
    partitioned_df = (
        df.withColumn(partition_col, F.spark_partition_id())
        .repartitionByRange(*order_by, partition_col)
        .drop(partition_col)
    )
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumn(
            position_col, F.monotonically_increasing_id()
        )
    )
    return sorted_df.withColumn(partition_col, F.shiftright(position_col, ROW_BITS))


def _exclusive_running_sum(
    value: Column, within: Sequence[str], order_by: str
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))
