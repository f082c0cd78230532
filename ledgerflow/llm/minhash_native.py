"""Native DataFrame implementations of the `minhash_dedup` steps that otherwise run as Python UDFs.

They use more CPU time and are meant for jobs that cannot run Python on the executors. They use Spark's built-in hash
functions, so their shingles and keys are not comparable with those of the Python implementation.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import WORD_PATTERN

_LOW_32_MASK = 2**32 - 1


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Replace `text`, which must contain a word, with its distinct `shingles` (one if it has under `width` words)."""
    is_ascii = F.octet_length("text") == F.length("text")
    translated = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(is_ascii, F.lower("text")).otherwise(translated)
    tokenized = docs.withColumn(
        "words", F.array_remove(F.split(lowercased, r"[\x20\x09-\x0D]+"), "")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get("words", start + offset) for offset in range(width))
        ),
    )
    return tokenized.withColumn("shingles", F.array_distinct(hashes)).drop(
        "text", "words"
    )


def sketch_distinct_texts(
    docs: DataFrame, width: int, halves: int, rows: int, seed: int
) -> DataFrame:
    """Return `n_rows`, `first_id`, `n_shingles` and `halves` (left, then right) per `text_key` that has words."""
    shingle_sets = with_shingles(docs.filter(F.col("text").rlike(WORD_PATTERN)), width)
    # With a non-outer explode, the optimizer would add a non-empty filter that computes the shingle sets again.
    shingles = shingle_sets.selectExpr(
        "text_key", "doc_id", "posexplode_outer(shingles) AS (place, shingle)"
    )
    rng = random.Random(seed)
    shingle_hash = F.col("shingle").bitwiseAND(_LOW_32_MASK)

    def build_minhash() -> Column:
        """Build a minhash aggregate with a new random multiplier, limited to 31 bits to avoid overflow."""
        return F.min(
            (shingle_hash * (rng.getrandbits(31) | 1)).bitwiseAND(_LOW_32_MASK)
        )

    half_keys = (
        F.xxhash64(F.lit(position), *(build_minhash() for _ in range(rows)))
        for position in range(2 * halves)
    )
    return shingles.groupBy("text_key").agg(
        (F.max("place") + 1).cast("bigint").alias("n_shingles"),
        F.array(*half_keys).alias("halves"),
        F.count_if(F.col("place") == 0).alias("n_rows"),
        F.min("doc_id").alias("first_id"),
    )


def find_tile_edges(
    tiles: DataFrame, meets_threshold: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the component pairs that have similar texts in the same `tile`, stopping at each pair's first match.

    `meets_threshold` takes the intersection size of two shingle sets and the sum of their sizes.
    """

    def is_similar(a: Column, b: Column) -> Column:
        total_size = F.size(a) + F.size(b)
        return meets_threshold(
            F.least(F.size(a), F.size(b)), total_size
        ) & meets_threshold(F.size(F.array_intersect(a, b)), total_size)

    def find_edges(left: Column) -> Column:
        def is_neighbor(right: Column) -> Column:
            has_match = F.exists(
                left["sets"],
                lambda a: F.exists(right["sets"], lambda b: is_similar(a, b)),
            )
            return (left["component"] < right["component"]) & has_match

        neighbors = F.filter("parts", is_neighbor)
        return F.transform(
            neighbors,
            lambda right: F.struct(
                left["component"].alias("a"), right["component"].alias("b")
            ),
        )

    # Set the partition count explicitly: AQE coalesces by byte size only and would leave a few long-running tasks.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    component_sets = (
        tiles.repartition(n_partitions, "tile")
        .groupBy("tile", "component")
        .agg(F.collect_list("shingles").alias("sets"))
    )
    tile_components = component_sets.groupBy("tile").agg(
        F.collect_list(F.struct("component", "sets")).alias("parts")
    )
    return tile_components.select(
        F.inline(F.flatten(F.transform("parts", find_edges)))
    ).distinct()
