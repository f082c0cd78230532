"""Join hints and partitioning based on source file size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 10 * 1024 * 1024
SMALL_SIDE_BYTES = 1024 * 1024
COSTLY_BYTES_PER_TASK = 4 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the source size is at most `max_bytes`; larger tables use a shuffle join."""
    return F.broadcast(df) if estimate_source_bytes(df) <= max_bytes else df


def hint_shuffle_if_large(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to `df` for its join with `other_df`, unless either side is small.

    The planner estimates each side from its share of the compressed files. Ids compress so well that it would
    otherwise collect a large table's keys on the driver and broadcast them again for every join.
    """
    return (
        df.hint("merge")
        if min(estimate_source_bytes(df), estimate_source_bytes(other_df))
        > SMALL_SIDE_BYTES
        else df
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables have enough splits already."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_source_bytes(df) < cores * COSTLY_BYTES_PER_TASK
        else df
    )


def partition_for_costly_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into small partitions, which AQE would otherwise coalesce based on byte size alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(max(cores, estimate_source_bytes(df) // COSTLY_BYTES_PER_TASK), cores * 16),
        *keys,
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of all sources of `df`. A source of unknown size is treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
