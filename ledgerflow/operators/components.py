"""Connected components by randomised contraction.

Each iteration merges every node into its neighbour with the lowest hash. This shrinks the graph by a constant
factor regardless of topology, so even a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Before each iteration, every task rewrites its partition
of the edges as star graphs, so partition-local components collapse in a single step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup, salted_lookup
from ledgerflow.sources.files import materialize

EDGES_PER_TASK = 500_000


def group_by_shared_tokens(
    member_tokens: DataFrame, member_col: str, token_col: str
) -> DataFrame:
    """Group members that are connected by shared tokens, directly or transitively.

    `member_tokens` holds (member id, token) pairs; use a null token to include a member that may have none. Returns
    each member with its `group_id` (the group's minimum member id) and the group's `members` and `tokens` counts.
    """
    member_tokens = materialize(with_hubs(member_tokens, member_col, token_col))
    token_counts = member_tokens.groupBy(member_col).agg(
        F.count_if(F.col(member_col) == F.col("hub")).alias("tokens")
    )
    labels = connected_components(
        member_tokens.select(member_col, "hub")
    ).withColumnRenamed("node", member_col)
    members = token_counts.join(labels, member_col, "left").withColumn(
        "component", F.coalesce("component", member_col)
    )
    groups = members.groupBy("component").agg(
        F.min(member_col).alias("group_id"),
        F.count("*").alias("members"),
        F.sum("tokens").alias("tokens"),
    )
    return lookup(members.drop("tokens"), groups, "component").drop("component")


def with_hubs(member_tokens: DataFrame, member_col: str, token_col: str) -> DataFrame:
    """For each distinct (member, token) pair, return the member and its `hub`: the token's minimum member id.

    Linking members to the hub yields the same components as linking them pairwise, with at most one edge per
    input row.
    """
    hubs = (
        member_tokens.filter(F.isnotnull(token_col))
        .groupBy(token_col)
        .agg(F.min(member_col).alias("hub"))
    )
    return lookup(
        member_tokens.select(member_col, token_col).distinct(), hubs, token_col
    ).select(member_col, "hub")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, identified by a representative node.

    `edges` must have two bigint columns. Isolated nodes are omitted.
    """
    edges = edges.toDF("a", "b").filter("a <> b")
    merges = []
    while num_edges := edges.count():
        num_partitions = math.ceil(num_edges / edges_per_task)
        seed = F.lit(len(merges))
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.repartition(1)
        )
        ranked = partitioned.select(
            "a",
            "b",
            F.xxhash64("a", seed).alias("a_rank"),
            F.xxhash64("b", seed).alias("b_rank"),
        )
        star_edges = materialize(
            ranked.mapInArrow(_build_star_edges, "node bigint, component bigint")
        )
        if num_partitions == 1:
            merges.append(star_edges)
            break
        representative = F.min_by("component", F.xxhash64("component", seed))
        merges.append(
            materialize(
                star_edges.groupBy("node").agg(representative.alias("component"))
            )
        )
        edges = materialize(_contract_edges(star_edges.toDF("a", "b"), merges[-1]))
    return _resolve_labels(merges, edges)


def components_by_joins(edges: DataFrame) -> DataFrame:
    """Like `connected_components`, but runs no Python on the executors, at the cost of more iterations.

    The first iteration merges each edge's second endpoint into its first, so star graphs given as (hub, leaf)
    edges collapse in a single step.
    """
    edges = edges.toDF("a", "b").filter("a <> b")
    merges = []
    while not edges.isEmpty():
        endpoints = edges.selectExpr("*", "explode(array(a, b)) AS node")
        if merges:
            endpoints = endpoints.withColumn("end", F.explode(F.array("a", "b")))
            component = F.min_by("end", F.xxhash64("end", F.lit(len(merges))))
        else:
            component = F.coalesce(F.min(F.nullif("a", "node")), "node")
        merges.append(
            materialize(endpoints.groupBy("node").agg(component.alias("component")))
        )
        edges = materialize(_contract_edges(edges, merges[-1]))
    return _resolve_labels(merges, edges)


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find forest in which every index points to the lowest index in its tree."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _resolve_labels(merges: list[DataFrame], edges: DataFrame) -> DataFrame:
    """Compose the merges of all iterations into final labels. With no merges, `edges` and the result are empty."""
    labels = merges[-1] if merges else edges.toDF("node", "component")
    for mapping in reversed(merges[:-1]):
        joined = salted_lookup(mapping, labels.toDF("component", "final"), "component")
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = salted_lookup(
            edges, mapping.toDF(endpoint, f"merged_{endpoint}"), endpoint, "inner"
        )
    endpoints = ("merged_a", "merged_b")
    return (
        edges.select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .filter("a <> b")
        .distinct()
    )


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node in an edge partition to the lowest-ranked node of its partition-local component."""
    batches = list(batches)
    if not batches:
        return
    a, b, a_rank, b_rank = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, inverse = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(
        np.concatenate([a_rank, b_rank])[first_indices], kind="stable"
    )
    nodes, (left, right) = nodes[rank_order], np.split(
        np.argsort(rank_order)[inverse], 2
    )
    roots = merge_roots(np.arange(len(nodes)), left, right)
    yield pa.record_batch([nodes, nodes[roots]], names=["node", "component"])
