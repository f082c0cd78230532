"""Fuzzy-match each query string to the nearest reference string within edit distance 2, without a cross join.

If a string is split into three segments, two edits leave at least one intact at nearly the same offset (Li, Deng,
Wang and Feng, "Pass-Join", VLDB 2011). Segments therefore serve as blocking keys: only strings that share one are
compared. A very common segment such as "Trading Co., Ltd." produces an oversized block, which is split
recursively by applying the same rule to the remaining characters.

Short names are within two edits of many others. However, once at most two characters remain, the reference strings
in a block differ only in those, and among the ones matching a query on the same characters only the lowest rank can
be the best match. They are deduplicated to one per character combination before comparison. The result is exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.changes import union_tagged
from ledgerflow.operators.joins import semi_join, lookup
from ledgerflow.operators.sizing import repartition_if_small
from ledgerflow.sources.files import materialize

MAX_EDITS = 2
PARTS = MAX_EDITS + 1
# A block is split again if it would need more than this many comparisons per string.
COMPARISONS_PER_TEXT = 100

# Possible positions of an intact reference segment in a query: (query length - reference length, segment, shift).
_ALIGNMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for segment in range(PARTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]
_OWN_PARTS = [(0, segment, 0) for segment in range(PARTS)]


def nearest_texts(
    queries: DataFrame,
    references: DataFrame,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return the minimum `distance`, and its lowest `rank`, for each query (`sought`) with a match within two edits.

    `queries` has a single column of distinct strings, and `references` has distinct strings and their ranks.
    """
    pairs = candidate_pairs(queries, references, comparisons_per_text)
    matches = pairs.withColumn(
        "distance", F.levenshtein("sought", "known", MAX_EDITS)
    ).filter("distance >= 0")
    return (
        matches.groupBy("sought")
        .agg(F.min(F.struct("distance", "rank")).alias("best"))
        .select("sought", "best.*")
    )


def candidate_pairs(
    queries: DataFrame,
    references: DataFrame,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Generate the (`sought`, `known`, `rank`) candidates for `nearest_texts`. Their count scales with the input size."""
    queries, references = queries.toDF("text").withColumn(
        "rank", F.lit(None)
    ), references.toDF("text", "rank")
    queries, references = (
        df.selectExpr("*", "text AS rest", "0L AS block")
        for df in (queries, references)
    )
    finalized_dfs = []
    while True:
        sides = {
            "sought": _refine_blocks(queries, _ALIGNMENTS),
            "known": _refine_blocks(references, _OWN_PARTS),
        }
        blocked = materialize(union_tagged("side", sides))
        blocks = materialize(_shared_blocks(blocked, comparisons_per_text))
        finalized_dfs.append(
            lookup(blocked, blocks.filter("NOT crowded"), "block", "inner")
        )
        if blocks.filter("crowded").isEmpty():
            break
        queries, references = _split_by_side(
            semi_join(
                blocked, blocks.filter("crowded"), "block", unique=True
            ).distinct()
        )
    queries, references = _split_by_side(reduce(DataFrame.union, finalized_dfs))
    chars = F.split("rest", "")
    probes = _refine_blocks_by_characters(queries, chars, chars).selectExpr(
        "block", "text AS sought"
    )
    best_references = (
        _refine_blocks_by_characters(
            references, F.slice(chars, 1, 1), F.slice(chars, 2, 1)
        )
        .groupBy("block", F.when(F.col("divisible"), F.col("text")))
        .agg(F.min_by("text", "rank").alias("known"), F.min("rank").alias("rank"))
    )
    return lookup(
        probes, best_references.select("block", "known", "rank"), "block", "inner"
    ).drop("block")


def _refine_blocks_by_characters(df: DataFrame, *char_arrays: Column) -> DataFrame:
    """Extend each indivisible block's key with a candidate character or a wildcard for both remaining positions."""
    for chars in char_arrays:
        options = F.when(F.col("divisible"), F.lit([""])).otherwise(
            F.array_union(chars, F.lit([""]))
        )
        df = df.withColumn("chosen", F.explode(options)).withColumn(
            "block", F.xxhash64("block", "chosen")
        )
    return df


def _split_by_side(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter("side = 'sought'"), df.filter("side = 'known'")


def _refine_blocks(df: DataFrame, alignments: list[tuple[int, int, int]]) -> DataFrame:
    """For each alignment, remove one segment from `rest` and hash it into the blocking key, `block`."""
    aligned = repartition_if_small(df).selectExpr(
        "*",
        f"inline(array({', '.join(map(str, alignments))})) AS (longer, part, shift)",
    )
    segments = aligned.selectExpr(
        "*",
        "length(rest) - longer AS known_length",
        f"known_length * part DIV {PARTS} + shift AS start",
        f"known_length * (part + 1) DIV {PARTS} + shift AS stop",
    ).filter("known_length >= 0 AND start >= 0 AND stop <= length(rest)")
    return segments.selectExpr(
        "text",
        "rank",
        "concat(substring(rest, 1, int(start)), substring(rest, int(stop) + 1)) AS rest",
        "xxhash64(block, known_length, part, substring(rest, int(start) + 1, int(stop - start))) AS block",
    )


def _shared_blocks(blocked: DataFrame, comparisons_per_text: int) -> DataFrame:
    """Return blocks present on both sides, flagged `crowded` if over the comparison limit and still divisible."""
    return (
        blocked.groupBy("block")
        .agg(
            F.expr("count_if(side = 'sought') AS sought"),
            F.expr("count_if(side = 'known') AS known"),
            F.expr(f"bool_or(side = 'known' AND length(rest) >= {PARTS}) AS divisible"),
        )
        .filter("sought > 0 AND known > 0")
        .withColumn(
            "crowded",
            F.expr(
                f"divisible AND sought / (sought + known) * known > {comparisons_per_text}"
            ),
        )
        .select("block", "divisible", "crowded")
    )
