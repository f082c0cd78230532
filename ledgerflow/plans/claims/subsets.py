"""Split over-claimed and colliding batches into disjoint groups of claims that each cover the deposit.

Maximising the number of groups is NP-hard, so every batch is reported with an upper bound and whether that bound
was reached. A claim that covers the deposit alone forms its own group. The rest are searched first within each bank
serial, where groups naturally occur, and then within their batch, where a group is broken up only to form more groups.
The search works on counts per amount; individual claims are assigned to the resulting groups afterwards.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.money import zero_if_null, total
from ledgerflow.operators.joins import semi_join, lookup, salted_lookup
from ledgerflow.operators.ranking import number_within_group
from ledgerflow.operators.sizing import partition_for_costly_work
from ledgerflow.plans.claims.batches import BATCH_KEY, batch_token, get_eligible_claims
from ledgerflow.plans.claims.effort import SearchBudget
from ledgerflow.plans.claims.subset_search import improve, summarize_pools
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import Tables

SLOTS_PER_ROW = 4_096


def find_covering_groups(
    tables: Tables, settings: Settings, budget: SearchBudget = SearchBudget()
) -> DataFrame:
    """Return every claim in an over-claimed or colliding batch, with its assigned group, if any.

    `group_id` is the group's lowest claim id, and `group_total` its sum. `batch_groups` is the number of groups found
    and `most_groups` the upper bound. If they are equal, `is_optimal` is true; otherwise the search may have missed some.
    """
    claims = get_eligible_claims(tables, settings)
    claims = materialize(
        claims.select("claim_id", *BATCH_KEY, "bank_seq_no", "claimed_amount")
    )
    contested_batches = (
        claims.groupBy(BATCH_KEY)
        .agg(
            (
                total("claimed_amount") > F.col("received_amount") + settings.tolerance
            ).alias("over"),
            F.bool_or(F.isnull("claimed_amount")).alias("spoilt"),
            (F.min("bank_seq_no") != F.max("bank_seq_no")).alias("collides"),
        )
        .filter("over OR spoilt OR collides")
    )
    contested_claims = materialize(
        semi_join(claims, contested_batches, BATCH_KEY, unique=True)
    )
    return split_batches(contested_claims, settings.tolerance, budget)


def split_batches(
    claims: DataFrame, tolerance: Decimal, budget: SearchBudget = SearchBudget()
) -> DataFrame:
    """Group the claims in each batch and add the columns described in `find_covering_groups`."""
    tolerance_cents = int(tolerance * 100)
    input_columns = claims.columns
    amount_columns = {"deposit": "received_amount", "cents": "claimed_amount"}
    claims = claims.withColumns(
        {
            name: (F.col(source) * 100).cast("bigint")
            for name, source in amount_columns.items()
        }
    )
    claims = claims.withColumn(
        "alone", F.abs(F.col("cents") - F.col("deposit")) <= tolerance_cents
    )
    claims = claims.withColumn("group_id", F.when(F.col("alone"), F.col("claim_id")))
    by_serial = claims.withColumn(
        "pool", F.concat_ws("|", batch_token(), "bank_seq_no")
    )
    claims, _ = _search_pools(by_serial, tolerance_cents, replace(budget, passes=1))
    claims, search_state = _search_pools(
        claims.withColumn("pool", batch_token()), tolerance_cents, budget
    )

    group_counts = claims.groupBy("pool").agg(
        F.count_if(F.col("claim_id") == F.col("group_id")).alias("batch_groups")
    )
    optimality_gap = zero_if_null(F.col("most_groups") - F.col("groups"))
    batches = group_counts.join(
        summarize_pools(search_state, tolerance_cents), "pool", "left"
    ).select(
        "pool",
        "batch_groups",
        (F.col("batch_groups") + optimality_gap).alias("most_groups"),
        (optimality_gap == 0).alias("is_optimal"),
    )
    group_totals = claims.groupBy("group_id").agg(
        total("claimed_amount").alias("group_total")
    )
    result = salted_lookup(
        salted_lookup(claims, group_totals, "group_id"), batches, "pool"
    )
    return result.select(
        *input_columns,
        "group_id",
        "group_total",
        "batch_groups",
        "most_groups",
        "is_optimal",
    )


def _search_pools(
    claims: DataFrame, tolerance_cents: int, budget: SearchBudget
) -> tuple[DataFrame, DataFrame]:
    """Search each `pool` and return the claims with their updated `group_id`, along with the final search state."""
    candidates = claims.filter("NOT alone")
    groups = candidates.filter("group_id IS NOT NULL").groupBy(
        "pool", "deposit", "group_id"
    )
    groups = materialize(
        groups.agg(F.sort_array(F.collect_list("cents")).alias("members"))
    )
    unassigned = candidates.filter("group_id IS NULL").select(
        "pool", "deposit", "group_id", F.array("cents")
    )
    search_state = groups.union(unassigned).groupBy(
        "pool", "deposit", "members", F.isnotnull("group_id").alias("grouped")
    )
    search_state = materialize(
        improve(search_state.agg(F.count("*").alias("copies")), tolerance_cents, budget)
    )

    before = groups.selectExpr("pool", "members", "-1")
    after = search_state.filter("grouped").select("pool", "members", "copies")
    deltas = (
        after.union(before)
        .groupBy("pool", "members")
        .agg(F.sum("copies").alias("more"))
        .filter("more <> 0")
    )
    deltas = materialize(deltas.withColumn("kind", F.monotonically_increasing_id()))
    if not (removals := deltas.filter("more < 0")).isEmpty():
        claims = _ungroup_claims(claims, groups, removals)
    return (
        claims
        if deltas.isEmpty()
        else _assign_claims_to_groups(claims, deltas.filter("more > 0"))
    ), search_state


def _ungroup_claims(
    claims: DataFrame, groups: DataFrame, removals: DataFrame
) -> DataFrame:
    """Clear `group_id` for as many groups of each combination of amounts as the search removed."""
    candidates = salted_lookup(groups, removals, ["pool", "members"], "inner")
    candidates = materialize(candidates.select("kind", "group_id", "more"))
    removed_groups = number_within_group(
        candidates, "kind", "group_id", "number"
    ).filter("number < -more")
    flagged = lookup(
        claims,
        removed_groups.selectExpr("group_id", "group_id AS dissolved"),
        "group_id",
    )
    return materialize(
        flagged.withColumn("group_id", F.nullif("group_id", "dissolved")).drop(
            "dissolved"
        )
    )


def _assign_claims_to_groups(claims: DataFrame, additions: DataFrame) -> DataFrame:
    """Number the new groups' slots per pool and amount, and fill each with the unassigned claim of the same number."""
    slot_ranges = (
        additions.withColumn(
            "first", F.expr(f"explode(sequence(0, more - 1, {SLOTS_PER_ROW}))")
        )
        .withColumn(
            "copies", F.least(F.col("more") - F.col("first"), F.lit(SLOTS_PER_ROW))
        )
        .selectExpr(
            "pool",
            "kind",
            "first",
            "copies",
            "xxhash64(members) AS rank",
            "explode(members) AS cents",
        )
    )
    running_window = (
        Window.partitionBy("pool", "cents")
        .orderBy("rank", "first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slot_ranges = slot_ranges.withColumn(
        "number", F.sum("copies").over(running_window) - F.col("copies")
    )
    slots = (
        partition_for_costly_work(slot_ranges, "kind", "first")
        .selectExpr("*", "explode(sequence(0, copies - 1)) AS copy")
        .selectExpr(
            "pool", "cents", "number + copy AS number", "kind", "first + copy AS copy"
        )
        .hint("merge")
    )
    unassigned = claims.filter("group_id IS NULL").select("claim_id", "pool", "cents")
    assignments = number_within_group(
        unassigned, ["pool", "cents"], "claim_id", "number"
    ).join(slots, ["pool", "cents", "number"])
    assignments = assignments.select(
        "claim_id",
        F.min("claim_id").over(Window.partitionBy("kind", "copy")).alias("new_id"),
    )
    regrouped = claims.join(assignments, "claim_id", "left").withColumn(
        "group_id", F.coalesce("new_id", "group_id")
    )
    return materialize(regrouped.drop("new_id"))
