"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998).

Each key goes to the shard with the highest score. A score depends only on the key, the shard's index and its
weight, so adding or removing a shard only moves records to or from that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.ordering import with_ranks
from ledgerflow.sources.files import write_parquet


def shard_of(key: Column | str, weights: Sequence[float]) -> Column:
    """Return a key's zero-based shard. Keys are distributed in proportion to `weights`; 0 disables a shard."""
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError("weights must be finite, not negative and not all 0")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + 0.5) / 2**52
        return F.struct((weight / -F.log(uniform)).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard` and `slot`, a consecutive zero-based index within the shard in pseudorandom key order.

    Null is a valid key. Rows with the same key share a shard and get distinct slots, ordered by a hash of the
    `tie_break` columns. Large shards and hot keys are ranked across multiple tasks. Texts, whether null, empty or
    very long, are passed through unchanged, so drop them first if only the assignments are needed.
    """
    sharded_df = df.withColumn("shard", shard_of(key, weights))
    return with_ranks(
        sharded_df,
        "slot",
        [F.xxhash64(key), F.xxhash64(key, *tie_break)],
        within=["shard"],
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` partitioned by shard, with each file sorted by slot, without a shuffle."""
    write_parquet(
        sharded_df.sortWithinPartitions("shard", "slot"),
        output_dir,
        partition_by=["shard"],
    )
