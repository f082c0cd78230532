"""A blocked Bloom filter implemented with DataFrame operations (Putze, Sanders and Singler, WEA 2007).

Each key hashes to one block of eight 64-bit words and sets one bit per word. The filter is a table with one row per
block. It is built with map-side partial aggregation and probed with a single broadcast join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import unique_column_name
from ledgerflow.sources.files import materialize

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 12
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter with no false negatives and a false positive rate of about 0.5%."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS) -> BloomFilter:
        """Build the filter from a single-column DataFrame, which is scanned twice.

        `max_blocks` caps the broadcast size: the default is 64 MiB, enough for 45 million keys. Beyond that,
        the false positive rate rises, but there are still no false negatives.
        """
        required_blocks = max(
            math.ceil(keys_df.count() * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)), 1
        )
        n_blocks = 1 << min(
            (required_blocks - 1).bit_length(), max_blocks.bit_length() - 1
        )
        key = F.col(keys_df.columns[0])
        words = [
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
            for bit in _bit_positions(key)
        ]
        blocks_df = keys_df.groupBy(_block_index(key, n_blocks).alias("block")).agg(
            F.array(*words).alias("words")
        )
        return cls(materialize(blocks_df), n_blocks)

    def mark(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean `output_col` that is false only if the key is definitely absent. Requires no shuffle.

        The key must have the same type as the keys used to build the filter.
        """
        probe_col, block_col, words_col = (
            unique_column_name(f"{output_col}_{suffix}", df)
            for suffix in ("probe", "block", "words")
        )
        blocks_df = F.broadcast(self.blocks.toDF(block_col, words_col))
        joined_df = df.withColumn(probe_col, key).join(
            blocks_df,
            _block_index(F.col(probe_col), self.n_blocks) == F.col(block_col),
            "left",
        )
        all_bits_set = reduce(
            and_,
            (
                F.getbit(F.col(words_col)[i], bit) == 1
                for i, bit in enumerate(_bit_positions(F.col(probe_col)))
            ),
        )
        return joined_df.withColumn(
            output_col, F.coalesce(all_bits_set, F.lit(False))
        ).drop(probe_col, block_col, words_col)

    def possible_hits(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        hit_col = unique_column_name("hit", df)
        return self.mark(df, key, hit_col).filter(F.col(hit_col)).drop(hit_col)


def _block_index(key: Column, n_blocks: int) -> Column:
    return F.xxhash64(key, F.lit("block")).bitwiseAND(n_blocks - 1)


def _bit_positions(key: Column) -> list[Column]:
    return [
        F.shiftright(F.xxhash64(key), 6 * word_idx).bitwiseAND(63).cast("int")
        for word_idx in range(WORDS_PER_BLOCK)
    ]
