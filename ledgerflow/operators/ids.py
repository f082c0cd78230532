"""Distributed id generation without a central counter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import ColumnNames, as_column_names

ID_BUCKETS = 16_384
COPIES_PER_SLICE = 4_096
# The host system keeps allocating its own ids. Generated ids start far above them but stay exact as JSON numbers.
GENERATED_ID_OFFSET = 10**15


def get_max_ids(rows: DataFrame, *id_cols: str) -> tuple[int, ...]:
    """Return the maximum of each id column, with `GENERATED_ID_OFFSET` as a lower bound."""
    return tuple(
        max(max_id or 0, GENERATED_ID_OFFSET)
        for max_id in rows.agg(*map(F.max, id_cols)).first()
    )


def with_new_ids(rows: DataFrame, name: str, above: int, key: ColumnNames) -> DataFrame:
    """Assign each row a unique id greater than `above`. Rows must be unique by `key`.

    Ids are interleaved across hash buckets. Each id is derived from the key's bucket and its rank within that
    bucket, so ids are deterministic regardless of partitioning. Ids are not consecutive.
    """
    rank = F.row_number().over(
        Window.partitionBy("_lane").orderBy(as_column_names(key))
    )
    ranked = _with_id_bucket(rows, as_column_names(key)).withColumn(
        "_rank", rank.cast("bigint") - 1
    )
    return _with_id(ranked, rows.columns, name, above)


def with_new_ids_for_copies(rows: DataFrame, name: str, above: int) -> DataFrame:
    """Like `with_new_ids`, but allows duplicate rows.

    Duplicates share a hash, so they are counted first and spread across buckets in slices to avoid skew.
    """
    columns = rows.columns
    slice_starts = F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_PER_SLICE))
    slices = (
        rows.groupBy(columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_start", F.explode(slice_starts))
        .withColumn(
            "_copies",
            F.least(F.col("_copies") - F.col("_start"), F.lit(COPIES_PER_SLICE)),
        )
    )
    cumulative_window = (
        Window.partitionBy("_lane")
        .orderBy(*columns, "_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = (
        _with_id_bucket(slices, slices.columns)
        .withColumn("_end", F.sum("_copies").over(cumulative_window))
        .withColumn(
            "_rank",
            F.explode(F.sequence(F.col("_end") - F.col("_copies"), F.col("_end") - 1)),
        )
    )
    return _with_id(ranked, columns, name, above)


def _with_id_bucket(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.withColumn("_lane", F.pmod(F.xxhash64(*key), F.lit(ID_BUCKETS)))


def _with_id(ranked: DataFrame, columns: list[str], name: str, above: int) -> DataFrame:
    return ranked.select(
        *columns,
        (F.col("_rank") * ID_BUCKETS + F.col("_lane") + (above + 1)).alias(name),
    )
