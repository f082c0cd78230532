"""First, last and top-N rows per group, reduced within each partition before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import ColumnOrName
from ledgerflow.operators import ColumnNames, as_column_names
from ledgerflow.operators.joins import lookup


def first_values(order_by: ColumnOrName, *columns: ColumnNames) -> list[Column]:
    """Build aggregates that select `columns`, including nulls, from each group's first row by a unique `order_by`.

    A column passed individually is pruned if unused. Columns passed together in a list share one
    aggregate, which is faster when all of them are used.
    """
    return _build_ordered_aggregates(F.min_by, order_by, columns)


def last_values(order_by: ColumnOrName, *columns: ColumnNames) -> list[Column]:
    """Like `first_values`, but for each group's last row."""
    return _build_ordered_aggregates(F.max_by, order_by, columns)


def _build_ordered_aggregates(
    agg_fn: Callable[..., Column],
    order_by: ColumnOrName,
    columns: Sequence[ColumnNames],
) -> list[Column]:
    aggregates = []
    for names in columns:
        if isinstance(names, str):
            aggregates.append(agg_fn(names, order_by).alias(names))
        else:
            row = agg_fn(F.struct(*names), order_by)
            aggregates.extend(row[name].alias(name) for name in names)
    return aggregates


def top_per_group(
    df: DataFrame, group_cols: ColumnNames, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number as `position`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold` rows (1,000), Spark applies the limit before the
    shuffle as well, so even the largest group shuffles at most `limit` rows per input partition.
    """
    position = F.row_number().over(
        Window.partitionBy(as_column_names(group_cols)).orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def rank_summary(summary: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort a summary whose size does not grow with the data, and number its rows as `position`."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return summary.withColumn("position", position).orderBy("position")


def number_within_group(
    df: DataFrame,
    group_cols: ColumnNames,
    id_col: str,
    output_col: str,
    slices: int = 1024,
) -> DataFrame:
    """Number each group's rows from 0 in an arbitrary but deterministic order, and add its size as `group_rows`.

    Each group is hashed into up to `slices` independently numbered slices; only their row counts go to a single task.
    """
    return _number_by_slice(
        df,
        as_column_names(group_cols),
        id_col,
        output_col,
        F.pmod(F.xxhash64(id_col), F.lit(slices)),
    )


def number_in_order(
    df: DataFrame, group_cols: ColumnNames, id_col: str, output_col: str
) -> DataFrame:
    """Like `number_within_group`, but ordered by the unique integer `id_col`, using slices of 65,536 ids."""
    return _number_by_slice(
        df, as_column_names(group_cols), id_col, output_col, F.shiftright(id_col, 16)
    )


def _number_by_slice(
    df: DataFrame, keys: list[str], id_col: str, output_col: str, slice_id: Column
) -> DataFrame:
    sliced = df.withColumn("_slice", slice_id)
    group_window = Window.partitionBy(keys)
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .count()
        .select(
            *keys,
            "_slice",
            (
                F.sum("count").over(group_window.orderBy("_slice")) - F.col("count")
            ).alias("_offset"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(id_col)
    )
    joined = lookup(sliced, offsets, [*keys, "_slice"], "inner", null_safe=True)
    return joined.withColumn(output_col, F.col("_offset") + slice_row_number - 1).drop(
        "_slice", "_offset"
    )
