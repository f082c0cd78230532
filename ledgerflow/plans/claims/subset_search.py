"""Search pools of amounts for as many disjoint groups as possible that each cover the pool's deposit.

Each row of the search state holds a `pool` and `deposit`, the `members` of a group or a single ungrouped amount, a
`grouped` flag and a count of `copies`. All amounts are in cents, and duplicates are collapsed into one row.

Each pass partitions every pool into subproblems of bounded size (keyed by `hand`), finds the covering sets of all
subproblems in one join, and solves each subproblem independently. Subproblems share no claims, so their solutions never
conflict. Passes alternate between large subproblems, which find small groups, and small ones, which find large groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.functions.money import zero_if_null
from ledgerflow.operators.joins import drop_matching, lookup, salted_lookup
from ledgerflow.plans.claims.effort import SearchBudget
from ledgerflow.plans.claims.packing import PackingProblem
from ledgerflow.plans.claims.partial_sums import covering_sets, is_fully_enumerable
from ledgerflow.sources.files import materialize

# Partitioning strategies: (include existing groups, partial subset size used to size subproblems or None for any).
DEALS = ((False, 2), (True, 2), (False, None))
# Hash partitioning produces uneven subproblems, so the target fill factor leaves headroom.
HAND_FILL = 0.75
_WHOLE_NUMBER = "decimal(38,0)"
_STOCK = pa.schema(
    {
        "pool": pa.string(),
        "deposit": pa.int64(),
        "members": pa.list_(pa.int64()),
        "grouped": pa.bool_(),
        "copies": pa.int64(),
        "proven": pa.bool_(),
        "gained_in": pa.int32(),
    }
)


def improve(state: DataFrame, slack: int, effort: SearchBudget) -> DataFrame:
    """Search for more groups and return the new state. `proven` marks exhaustively searched, optimal pools."""
    state = materialize(state.selectExpr("*", "false AS proven", "0 AS gained_in"))
    finished = []
    number = 0
    while number < effort.passes:
        number += 1
        can_improve = f"groups < most_groups AND gained_in >= {number - len(DEALS)}"
        pools = materialize(summarize_pools(state, slack).filter(can_improve))
        if pools.isEmpty():
            break
        finished.append(drop_matching(state, pools, "pool", unique=True))
        skipped, partitioned = _partition_pools(state, pools, number, slack, effort)
        subproblems = materialize(
            _build_subproblems(partitioned, slack).withColumn(
                "complete", is_fully_enumerable(effort)
            )
        )
        subsets = covering_sets(subproblems, slack, effort)
        num_partitions = int(
            state.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows = (
            subproblems.drop("amounts", "targets")
            .unionByName(subsets, allowMissingColumns=True)
            .repartition(num_partitions, "hand")
        )
        rows = rows.sortWithinPartitions(
            "hand", F.array_size("members"), F.xxhash64("members")
        )
        solutions = rows.mapInArrow(
            partial(_solve_subproblems, slack, effort, number),
            from_arrow_schema(_STOCK),
        )
        state = materialize(solutions.union(skipped.select(_STOCK.names)))
    return reduce(DataFrame.unionByName, finished, state)


def summarize_pools(state: DataFrame, slack: int) -> DataFrame:
    """Return each pool's group count, its upper bound (`most_groups`), and counts of listed and ungrouped amounts."""
    size = F.size("members")
    groups = zero_if_null(F.sum(F.when(F.col("grouped"), F.col("copies"))))
    zero = F.lit(0).cast(_WHOLE_NUMBER)
    positive_sum = F.aggregate(
        "members", zero, lambda acc, cents: acc + F.greatest(cents, F.lit(0))
    )
    min_total = F.col("deposit") - slack
    amount_bound = F.when(
        min_total > 0,
        F.call_function("div", F.sum(positive_sum * F.col("copies")), min_total),
    )
    upper_bound = F.least(F.shiftright(F.sum(size * F.col("copies")), 1), amount_bound)
    return state.groupBy("pool", "deposit").agg(
        groups.alias("groups"),
        F.when(F.bool_or("proven"), groups).otherwise(upper_bound).alias("most_groups"),
        F.sum(size).alias("n_amounts"),
        F.count_if(~F.col("grouped")).alias("n_free"),
        F.max("gained_in").alias("gained_in"),
    )


def _partition_pools(
    state: DataFrame, pools: DataFrame, number: int, slack: int, effort: SearchBudget
) -> tuple[DataFrame, DataFrame]:
    """Split the pools' state into rows skipped in this pass and rows assigned to a hash bucket (`share`)."""
    include_groups, subset_size = DEALS[(number - 1) % len(DEALS)]
    include_all = F.lit(include_groups) | (
        F.col("n_amounts") <= F.greatest("n_free", F.lit(effort.amounts_per_hand(None)))
    )
    load = F.when(include_all, F.col("n_amounts")).otherwise(
        F.col("n_free")
    ) / effort.amounts_per_hand(subset_size)
    num_buckets = F.when(load > 1, F.ceil(load / HAND_FILL)).otherwise(1)
    state = salted_lookup(
        state,
        pools.select("pool", include_all.alias("all_in"), num_buckets.alias("shares")),
        "pool",
        "inner",
    )
    bucket = F.pmod(F.xxhash64("members", F.lit(number)), "shares")
    partitioned = state.filter("all_in OR NOT grouped").withColumn("share", bucket)
    return state.filter("grouped AND NOT all_in"), _colocate_complements(
        partitioned, number, slack
    )


def _colocate_complements(partitioned: DataFrame, number: int, slack: int) -> DataFrame:
    """Move each ungrouped amount to the bucket of a complement, if it has one.

    A complement is a group member or smaller ungrouped amount with which it sums to the deposit, within `slack`.
    """
    exploded = partitioned.filter("shares > 1").withColumn(
        "held", F.explode(F.array_distinct("members"))
    )
    complements = exploded.withColumn(
        "free",
        F.expr(
            f"explode(sequence(deposit - held - {slack}, deposit - held + {slack}))"
        ),
    )
    target_bucket = F.min_by(
        "share", F.struct("grouped", F.xxhash64("members", "free", F.lit(number)))
    ).alias("partner")
    bucket_lookup = (
        complements.filter("grouped OR held < free")
        .groupBy("pool", "free")
        .agg(target_bucket)
    )
    keyed_state = partitioned.withColumn(
        "free", F.when(~F.col("grouped"), F.col("members")[0])
    )
    return lookup(keyed_state, bucket_lookup, ["pool", "free"]).withColumn(
        "share", F.coalesce("partner", "share")
    )


def _build_subproblems(partitioned: DataFrame, slack: int) -> DataFrame:
    """Build one row per subproblem with its state (`stock`), a `whole` pool flag and the `covering_sets` inputs."""
    group_keys = ["pool", "deposit", "share", "whole"]
    exploded = partitioned.selectExpr(
        "*", "all_in AND shares = 1 AS whole", "posexplode(members) AS (place, cents)"
    )
    amounts = exploded.groupBy(*group_keys, "cents").agg(
        F.sum("copies").alias("supply"),
        F.expr(
            "collect_list(struct(members, grouped, copies, gained_in)) FILTER (WHERE place = 0)"
        ).alias("stock"),
    )
    subtotal = F.col("cents").cast(_WHOLE_NUMBER) * F.col("supply")
    subproblems = amounts.groupBy(group_keys).agg(
        F.flatten(F.collect_list("stock")).alias("stock"),
        F.sort_array(F.collect_list(F.struct("cents", "supply"))).alias("amounts"),
        (F.sum(subtotal) - F.col("deposit")).alias("surplus"),
        (F.col("deposit") + slack - F.sum(F.least(subtotal, F.lit(0)))).alias(
            "ceiling"
        ),
    )
    copies = "int(least(a.supply, if(a.cents > 0, least(ceiling, 9000000000000000000) div a.cents, NULL), 2000000000))"
    usable_amounts = (
        "filter(amounts, a -> a.cents <> 0 AND a.cents <= greatest(ceiling, 0))"
    )
    # If the total covers only one group, also target the surplus: the few amounts to exclude can be found even when
    # the group itself is too large to enumerate.
    surplus_target = F.when(
        F.col("surplus").between(-slack, F.col("deposit") - 1),
        F.col("surplus").cast("bigint"),
    )
    return subproblems.select(
        F.monotonically_increasing_id().alias("hand"),
        "pool",
        "deposit",
        "whole",
        "stock",
        F.expr(
            f"transform({usable_amounts}, a -> named_struct('cents', a.cents, 'copies', {copies}))"
        ).alias("amounts"),
        F.array_compact(F.array("deposit", surplus_target)).alias("targets"),
    )


def _solve_subproblems(
    slack: int, effort: SearchBudget, number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Solve each subproblem. Expects its header row first, followed by its covering sets in ascending size order."""
    subproblems = groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("hand")
    )
    state_rows = (
        row
        for _, rows in subproblems
        for row in _solve_subproblem(next(rows), rows, slack, effort, number)
    )
    return (
        pa.RecordBatch.from_pylist(rows, _STOCK) for rows in batched(state_rows, 10_000)
    )


def _solve_subproblem(
    subproblem: dict,
    subsets: Iterator[dict],
    slack: int,
    effort: SearchBudget,
    number: int,
) -> Iterator[dict]:
    target_range = range(
        subproblem["deposit"] - slack, subproblem["deposit"] + slack + 1
    )
    initial_groups = Counter()
    ungrouped = Counter()
    for row in subproblem["stock"]:
        (initial_groups if row["grouped"] else ungrouped)[tuple(row["members"])] += row[
            "copies"
        ]
    supply = _count_members(initial_groups + ungrouped)
    candidates = set(initial_groups)
    is_exhaustive = subproblem["whole"] and subproblem["complete"]
    total_cents = sum(cents * copies for cents, copies in supply.items())
    for members in map(itemgetter("members"), subsets):
        if len(candidates) - len(initial_groups) >= effort.candidates:
            is_exhaustive = False
            break
        if members and sum(members) in target_range:
            candidates.add(tuple(members))
        elif (
            target_range[0] > 0
            and total_cents - sum(members) in target_range
            and Counter(members) <= supply
        ):
            remaining = supply - Counter(members) - Counter({0: supply[0]})
            candidates.add(tuple(sorted(remaining.elements())))

    groups, is_optimal = (
        PackingProblem(candidates, supply, target_range, effort).improve(initial_groups)
        if candidates
        else (initial_groups, True)
    )
    last_improved_pass = (
        number
        if groups.total() > initial_groups.total()
        else max(row["gained_in"] for row in subproblem["stock"])
    )
    common_fields = {
        "pool": subproblem["pool"],
        "deposit": subproblem["deposit"],
        "proven": is_exhaustive and is_optimal,
        "gained_in": last_improved_pass,
    }
    for members, copies in groups.items():
        yield common_fields | {"members": members, "grouped": True, "copies": copies}
    for cents, copies in (supply - _count_members(groups)).items():
        yield common_fields | {"members": [cents], "grouped": False, "copies": copies}


def _count_members(groups: Counter[tuple[int, ...]]) -> Counter[int]:
    member_counts: Counter[int] = Counter()
    for group, copies in groups.items():
        for cents in group:
            member_counts[cents] += copies
    return member_counts
