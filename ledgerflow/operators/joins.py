"""Skew-resistant many-to-one joins.

Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a shuffle
and no downstream operator relies on the join's partitioning. The common pattern of joining to an aggregate on
the same key meets neither condition, so a single task processes the hot key. These joins therefore hide from
the planner that the join key is the grouping key, at the cost of one extra shuffle of the aggregated side.

AQE detects skew from compressed sizes and the session's thresholds. `salted_lookup` relies on neither:
it detects hot keys in a separate pass and salts them.

Prefer a plain `DataFrame.join` when both sides have one row per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import ColumnNames, as_column_names, unique_column_name
from ledgerflow.operators.sizing import BROADCAST_BYTES, estimate_source_bytes

HOT_KEYS = 500

Join = Callable[[DataFrame, DataFrame, ColumnNames, str], DataFrame]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join the non-key columns of `table` to `rows`.

    Null join keys never match unless `null_safe` is set.
    """
    keys = as_column_names(on)
    table = table.selectExpr(
        "*", *(f"{_opaque_key_sql(key)} AS `_key_{key}`" for key in keys)
    ).drop(*keys)
    equality_op = "<=>" if null_safe else "="
    joined = rows.join(
        table,
        F.expr(" AND ".join(f"`{key}` {equality_op} `_key_{key}`" for key in keys)),
        how,
    )
    return joined.withColumns({key: F.expr(_opaque_key_sql(key)) for key in keys}).drop(
        *(f"_key_{key}" for key in keys)
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    how: str = "left",
    *,
    null_safe: bool = False,
    shuffle: bool = False,
) -> DataFrame:
    """Like `lookup`, but salt each hot key (including null) in proportion to its row count.

    The join keys of `rows` are evaluated twice, so they should be cheap to compute. Salting is skipped if `table`
    is within the session's broadcast threshold. Set `shuffle` to force a salted shuffle hash join regardless of
    file size. `how` must be an inner or left (outer, semi, anti) join type.
    """
    keys = as_column_names(on)
    if shuffle:
        table = table.hint("shuffle_hash")
    elif (
        estimate_source_bytes(table)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    ):
        return lookup(rows, table, keys, how, null_safe=null_safe)
    num_salts = _salts_per_key(rows, keys)
    salt_col = unique_column_name("salt", rows, table)
    # The partition id is a deterministic salt: a retried task gets the same rows, even if their order changes.
    salted = rows.withColumn(salt_col, F.spark_partition_id() % num_salts)
    table = table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted, replicated, [*keys, salt_col], how, null_safe=null_safe).drop(
        salt_col
    )


def with_match_flag(
    rows: DataFrame,
    others: DataFrame,
    on: ColumnNames,
    output_col: str,
    *,
    unique: bool = False,
    join: Join = lookup,
) -> DataFrame:
    """Add a boolean `output_col` indicating whether the row's key exists in `others`. Preserves the row count."""
    flagged = join(
        rows,
        _distinct_keys(others, on, unique).withColumn(output_col, F.lit(True)),
        on,
        "left",
    )
    return flagged.withColumn(output_col, F.isnotnull(output_col))


def semi_join(
    rows: DataFrame, others: DataFrame, on: ColumnNames, *, unique: bool = False
) -> DataFrame:
    """Return rows whose key exists in `others`. Set `unique` to save a shuffle if `others` has no duplicate keys."""
    return lookup(rows, _distinct_keys(others, on, unique), on, "left_semi")


def drop_matching(
    rows: DataFrame,
    others: DataFrame,
    on: ColumnNames,
    *,
    unique: bool = False,
    join: Join = lookup,
) -> DataFrame:
    """Return rows whose key is null or absent from `others` (left anti join)."""
    return join(rows, _distinct_keys(others, on, unique), on, "left_anti")


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, on: ColumnNames
) -> DataFrame:
    """Filter `table` to the keys in `keys_df` if these are small enough to broadcast; otherwise return it unchanged."""
    return (
        semi_join(table, F.broadcast(keys_df), on)
        if estimate_source_bytes(keys_df) <= BROADCAST_BYTES
        else table
    )


def is_unique_key(rows: DataFrame, on: ColumnNames) -> bool:
    """Return whether the key is unique and non-null. Triggers a scan and shuffle of the key columns."""
    keys = as_column_names(on)
    # Fix the partition count: keys compress so well that AQE would coalesce millions of them into one task.
    repartitioned = rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    return repartitioned.select(F.count("*") == F.count_distinct(*keys)).first()[0]


def _salts_per_key(rows: DataFrame, keys: list[str]) -> Column:
    """Return the number of salt buckets per key, sized so that none exceeds half the rows of an average partition."""
    key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    total_rows, top_keys = rows.selectExpr(
        "count(*)", f"approx_top_k({key_hash_sql}, {HOT_KEYS}, {2 * HOT_KEYS})"
    ).first()
    bucket_size = max(
        total_rows
        / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / 2,
        1,
    )
    salt_counts = {
        f"{key}L": math.ceil(count / bucket_size)
        for key, count in top_keys
        if count > bucket_size
    }
    if not salt_counts:
        return F.lit(1)
    map_entries = ", ".join(
        f"{key}, {num_salts}" for key, num_salts in salt_counts.items()
    )
    return F.expr(
        f"if({key_hash_sql} IN ({', '.join(salt_counts)}), map({map_entries})[{key_hash_sql}], 1)"
    )


def _distinct_keys(table: DataFrame, on: ColumnNames, unique: bool) -> DataFrame:
    """Deduplicate the right side's join keys, since these joins can only split skewed partitions on the left."""
    keys = table.select(as_column_names(on))
    return keys if unique else keys.distinct()


def _opaque_key_sql(key: str) -> str:
    """Return a SQL expression that equals the key but that the planner cannot trace back to the key column."""
    return f"greatest(`{key}`, `{key}`)"
