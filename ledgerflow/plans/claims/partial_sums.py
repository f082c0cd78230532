"""Find subsets of amounts that sum to a deposit, using a meet-in-the-middle join on partial sums.

Each subset is split into a lower and an upper part. The possible parts of a subproblem (`hand`) are enumerated as
rows, and an equi-join pairs each lower part with the upper parts that have the complementary sum. Searching n ** 5
subsets therefore takes about n ** 3 rows, which Spark partitions by sum.

For small subproblems, the parts are all subsets of each half, so the search is exhaustive. For larger ones, they are
a subset's smaller and larger members, up to three each. The largest subproblems have millions of lower parts but only
a few thousand upper parts, so lower parts with no complementary sum are filtered out before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.rules import first_match
from ledgerflow.operators.ranking import top_per_group
from ledgerflow.plans.claims.effort import SearchBudget

PART_MEMBERS = 3
PARTS_PER_TASK = 1 << 20
# Each amount sets at most two bits in the bitmap, giving lower parts a false positive rate of about 1 in 64.
MARKS_PER_AMOUNT = 128
_PART = ["hand", "target", "sum", "members"]


def is_fully_enumerable(budget: SearchBudget) -> Column:
    """Check whether a subproblem is small enough for `covering_sets` to search exhaustively."""

    def count_subsets(half: Column) -> Column:
        return F.aggregate(
            half["copies"], F.lit(1.0), lambda product, copies: product * (copies + 1)
        )

    return F.greatest(
        count_subsets(_half_amounts(0)), count_subsets(_half_amounts(1))
    ) <= math.sqrt(budget.partial_sums)


def covering_sets(
    subproblems: DataFrame, slack: int, budget: SearchBudget
) -> DataFrame:
    """For each subproblem (`hand`), return the `members` of subsets that sum to within `slack` of one of its `targets`.

    Each subproblem has ascending `amounts`, each with its `cents` and the maximum `copies` per subset, and a `complete`
    flag for exhaustive enumeration. When `complete` is false, a subset may exceed an amount's `copies`.
    """
    subproblems = subproblems.select(
        "hand", "amounts", "complete", F.explode("targets").alias("target")
    )
    small = subproblems.filter("complete")
    large = _explode_shards(subproblems.filter("NOT complete"), slack, budget)
    remaining = F.col("target") + slack - F.col("sum")
    last_amount = F.col("cents")
    might_match = F.isnull("marks") | F.get("marks", _bitmap_index(F.col("sum"), slack))
    # The upper part has at most one member fewer than the lower, and none below the lower part's maximum.
    with_bitmap = _with_bucket_bitmap(large, slack)
    half_size = F.col("most") / 2
    lower = _enumerate_bounded_subsets(
        with_bitmap,
        F.ceil(half_size),
        lambda size: (last_amount < 0) | ((size - 1) * last_amount <= remaining),
        might_match,
    )
    upper = _enumerate_bounded_subsets(
        large,
        F.floor(half_size),
        lambda _: (F.col("amounts")[0] < 0) | (remaining >= 0),
        F.lit(True),
    )
    if budget.ways < math.inf:
        group_keys = ["hand", "target", "sum", "size"]
        size = F.size("members")
        upper = top_per_group(
            upper.withColumn("size", size), group_keys, [F.desc("members")], budget.ways
        ).select(_PART)
    is_ordered = (F.size("upper") == 0) | (F.array_max("lower") <= F.array_min("upper"))
    is_balanced_split = (F.size("lower") - F.size("upper")).isin(0, 1)

    lower, upper = (
        parts.withColumn("complete", F.lit(False)).union(
            _enumerate_all_subsets(small, _half_amounts(side))
        )
        for side, parts in enumerate((lower, upper))
    )
    matches = _meet(lower, upper, slack).filter(
        F.col("complete") | (is_ordered & is_balanced_split)
    )
    return matches.select(
        "hand", F.sort_array(F.concat("lower", "upper")).alias("members")
    )


def _meet(lower: DataFrame, upper: DataFrame, slack: int) -> DataFrame:
    """Join parts on complementary sums, in buckets as wide as the tolerance range. Each upper part probes one or two."""
    complement = F.col("lacking")
    upper = upper.selectExpr(
        "hand", "target", "target - sum AS lacking", "members AS upper"
    )
    probe_buckets = F.array_distinct(
        F.array(_bucket(complement - slack, slack), _bucket(complement + slack, slack))
    )
    upper = upper.withColumn("bucket", F.explode(probe_buckets))
    lower = lower.withColumnRenamed("members", "lower").withColumn(
        "bucket", _bucket(F.col("sum"), slack)
    )
    # Force a sort-merge join: the planner would estimate the parts' size from the few input rows and broadcast them.
    return lower.join(upper.hint("merge"), ["hand", "target", "bucket"]).filter(
        F.abs(F.col("sum") - complement) <= slack
    )


def _bucket(value: Column, slack: int) -> Column:
    return value - F.pmod(value, F.lit(2 * slack + 1))


def _bitmap_index(value: Column, slack: int) -> Column:
    """Hash a sum's bucket to an index in the subproblem's `marks` bitmap."""
    return F.pmod(
        F.xxhash64(_bucket(value, slack)), F.size("amounts") * MARKS_PER_AMOUNT
    ).cast("int")


def _with_bucket_bitmap(subproblems: DataFrame, slack: int) -> DataFrame:
    """Add `marks`, a bitmap of the buckets that upper parts probe, where those parts are single amounts."""

    def get_probe_positions(cents: Column) -> Column:
        return F.array(
            *(
                _bitmap_index(F.col("target") - cents + offset, slack)
                for offset in (-slack, slack)
            )
        )

    def build_bitmap_segment(position: Column, index: Column) -> Column:
        gap = position - F.coalesce(F.get("places", index - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))

    positions = F.sort_array(
        F.array_distinct(F.flatten(F.transform("amounts", get_probe_positions)))
    )
    with_positions = subproblems.withColumn(
        "places", F.when(F.col("most") == 3, positions)
    )
    return with_positions.withColumn(
        "marks", F.flatten(F.transform("places", build_bitmap_segment))
    ).drop("places")


def _half_amounts(side: int) -> Column:
    return F.filter("amounts", lambda _, index: index % 2 == side)


def _enumerate_all_subsets(subproblems: DataFrame, amounts: Column) -> DataFrame:
    def extend_subsets(subsets: Column, amount: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), amount["copies"]),
            lambda count: F.array_repeat(amount["cents"], count),
        )
        return F.flatten(
            F.transform(
                runs,
                lambda run: F.transform(
                    subsets, lambda members: F.concat(members, run)
                ),
            )
        )

    subsets = subproblems.withColumn(
        "members",
        F.explode_outer(F.aggregate(amounts, F.array(_empty_array()), extend_subsets)),
    )
    with_sums = subsets.withColumn(
        "sum", F.aggregate("members", F.lit(0).cast("bigint"), F.try_add)
    )
    return with_sums.filter(F.abs("sum") < 2**62).select(*_PART, "complete")


def _explode_shards(
    subproblems: DataFrame, slack: int, budget: SearchBudget
) -> DataFrame:
    """Add the maximum subset size (`most`) and explode each subproblem into one row per enumeration shard (`lane`).

    Use the largest size for which both the part count and the expected number of coincidental matches fit the budget.
    """
    subproblems = subproblems.withColumn("amounts", F.col("amounts.cents"))
    num_amounts = F.size("amounts")
    match_probability = (2 * slack + 1) / (F.abs("target") + 2 * slack + 1)

    def fits_budget(size: int) -> Column:
        within_candidate_limit = (
            match_probability * F.pow(num_amounts, size) / math.factorial(size)
            <= budget.candidates
        )
        return (num_amounts <= budget.amounts_per_hand(math.ceil(size / 2))) & (
            within_candidate_limit | F.lit(size == 3)
        )

    max_size = first_match(
        *((fits_budget(size), size) for size in range(2 * PART_MEMBERS, 2, -1)),
        default=2,
    )
    lower_size = F.ceil(F.col("most") / 2).cast("int")
    num_shards = F.least(
        F.ceil(
            F.pow(num_amounts, lower_size) / F.factorial(lower_size) / PARTS_PER_TASK
        ),
        num_amounts,
    ).cast("int")
    with_shard_counts = subproblems.withColumn("most", max_size).withColumn(
        "lanes", num_shards
    )
    num_partitions = int(
        subproblems.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return with_shard_counts.withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    ).repartition(num_partitions, "hand", "lane")


def _enumerate_bounded_subsets(
    subproblems: DataFrame,
    max_size: Column,
    is_feasible: Callable[[int], Column],
    output_filter: Column,
) -> DataFrame:
    """Enumerate subsets of up to `max_size` members, pruning those that fail `is_feasible` at each size.

    Subsets with multiple members are emitted only if they pass `output_filter`. First members are assigned to
    shards (`lane`) round-robin.
    """
    subsets = subproblems.withColumns(
        {"sum": F.lit(0).cast("bigint"), "members": _empty_array()}
    )
    levels = [subsets.filter("lane = 0")]
    indexes = F.expr("sequence(lane, size(amounts) - 1, lanes)")
    for size in range(1, PART_MEMBERS + 1):
        subsets = subsets.filter(max_size >= size).withColumn(
            "index", F.explode(indexes)
        )
        subsets = subsets.withColumn("cents", F.expr("amounts[index]"))
        updated_columns = {
            "sum": F.col("sum") + F.col("cents"),
            "members": F.concat("members", F.array("cents")),
        }
        subsets = subsets.withColumns(updated_columns).filter(is_feasible(size))
        levels.append(subsets.filter(output_filter) if size > 1 else subsets)
        indexes = F.expr("sequence(index, size(amounts) - 1)")
    return reduce(DataFrame.union, (level.select(_PART) for level in levels))


def _empty_array() -> Column:
    return F.array().cast("array<bigint>")
