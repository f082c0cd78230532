"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import ColumnNames, as_column_names
from ledgerflow.operators.joins import lookup


def lower_median(
    counts: DataFrame, group_cols: ColumnNames, amount_col: str
) -> DataFrame:
    """Return each group's `median` amount (the lower middle value for even counts) and row count, `group_rows`.

    `counts` is a frequency table: its `count` column holds the occurrences of each non-negative amount per group.

    Spark's built-in exact median holds all of a group's values in one task. This first counts the amounts per
    bucket, then searches only the bucket containing the median. Bucketing by the square root of the amount in
    cents keeps both the number of buckets and the distinct amounts per bucket small, regardless of row count.
    """
    keys = as_column_names(group_cols)
    bucketed = counts.select(
        *keys,
        amount_col,
        "count",
        F.floor(F.sqrt(F.col(amount_col) * 100)).alias("_band"),
    )
    group_window = Window.partitionBy(keys)
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    row_count = F.col("_rows")
    median_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_rows"))
        .withColumn("group_rows", F.sum(row_count).over(group_window))
        .withColumn(
            "_wanted",
            F.expr("(group_rows + 1) DIV 2")
            - F.sum(row_count).over(running_window.orderBy("_band"))
            + row_count,
        )
        .filter(F.col("_wanted").between(1, row_count))
        .drop("_rows")
    )
    return (
        lookup(bucketed, median_buckets, [*keys, "_band"], "inner", null_safe=True)
        .groupBy(*keys, "group_rows", "_wanted", amount_col)
        .agg(F.sum("count").alias("_rows"))
        .withColumn(
            "_wanted",
            F.col("_wanted")
            - F.sum(row_count).over(running_window.orderBy(amount_col))
            + row_count,
        )
        .filter(F.col("_wanted").between(1, row_count))
        .select(*keys, F.col(amount_col).alias("median"), "group_rows")
    )
