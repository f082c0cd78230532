"""Updates, upserts and nesting, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import ColumnOrName
from ledgerflow.operators import ColumnNames, as_column_names
from ledgerflow.operators.joins import drop_matching


def update_by_key(target: DataFrame, changes: DataFrame, key: ColumnNames) -> DataFrame:
    """Update rows that match on `key` with the column values from `changes`, including nulls."""
    return _apply_changes(target, changes, as_column_names(key), "left").select(
        target.columns
    )


def upsert_by_key(
    target: DataFrame,
    changes: DataFrame,
    key: ColumnNames,
    on_insert: Mapping[str, Column],
) -> DataFrame:
    """Like `update_by_key`, but insert unmatched keys as new rows with the additional values in `on_insert`."""
    merged = _apply_changes(
        target.withColumn("_stored", F.lit(True)), changes, as_column_names(key), "full"
    )
    defaults = {
        name: F.when(F.col("_stored"), F.col(name)).otherwise(value)
        for name, value in on_insert.items()
    }
    return merged.withColumns(defaults).select(target.columns)


def _apply_changes(
    target: DataFrame, changes: DataFrame, keys: list[str], how: str
) -> DataFrame:
    update_cols = [name for name in changes.columns if name not in keys]
    joined = target.join(
        changes.select(*keys, F.struct(*update_cols).alias("_new")), keys, how
    )
    new_values = F.col("_new")
    return joined.withColumns(
        {
            name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
            for name in update_cols
        }
    )


def replace_children(
    children: DataFrame, new_children: DataFrame, parents: DataFrame, key: ColumnNames
) -> DataFrame:
    """Replace all child rows of `parents`, which must be unique by `key`. A parent may end up with no children."""
    retained = drop_matching(children, parents, key, unique=True)
    return retained.unionByName(new_children, allowMissingColumns=True)


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: ColumnNames,
    output_col: str,
    entry: Column,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Collect each parent's child entries into the sorted array `output_col`, which is empty if there are none."""
    collect = F.collect_set if distinct else F.collect_list
    child_arrays = children.groupBy(as_column_names(key)).agg(
        F.sort_array(collect(entry)).alias(output_col)
    )
    return parents.join(child_arrays, as_column_names(key), "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def count_changed_entries(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Count the entries of `new` that differ from `old` at the same index. Null arrays are treated as empty."""
    changed = F.filter(new, lambda entry, index: ~entry.eqNullSafe(F.get(old, index)))
    return F.coalesce(F.array_size(changed), F.lit(0)).cast("bigint")


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, storing each one's mapping key in `tag_col`."""
    tagged = (df.withColumn(tag_col, F.lit(name)) for name, df in dfs.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
