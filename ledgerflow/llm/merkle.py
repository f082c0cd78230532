"""Build a Merkle manifest of a corpus: one root hash covering all documents, and an inclusion proof for each.

Each document is a leaf. The leaves of a source, ordered by id, form a tree with fan-out 16 whose root is the
source's subroot. The subroots, null source first and the rest in byte order, form a top-level tree whose root is the
manifest root. A parent digest is the SHA-256 of its children's concatenated hex digests.

A hex digest fills exactly one SHA-256 block, so each parent caches the hash state before each child. Replacing a
child resumes from that state and hashes only the replacement and its right siblings. Hash states cannot be
serialized, so the manifest stores the child digests, and each task rebuilds a parent's states once and reuses them
for all of its leaves under that parent.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.ordering import with_ranks
from ledgerflow.operators.joins import salted_lookup
from ledgerflow.operators.sizing import repartition_if_small
from ledgerflow.sources.files import materialize, write_parquet

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SLOT_BITS = 4
FAN_OUT = 1 << SLOT_BITS
DIGEST_CHARS = 64
# Sentinel id for the top-level tree. Per-source trees use the source's index as their id.
TOP_TREE = -1
# A tile is a batch of consecutive leaves audited in one UDF call. It may span sources.
TILE_LEAVES = FAN_OUT**3
_NODE_COLUMNS = ["tree", "level", "index"]
_DIGEST_COLUMNS = ["subroot", "root", "proof_sha256", "folded_root"]


class ParentNode:
    """An internal node that caches the hash state before each child. `children` is their concatenated digests."""

    def __init__(self, children: bytes) -> None:
        self._children = children
        self._states = []
        state = sha256()
        for start in range(0, len(children), DIGEST_CHARS):
            self._states.append(state.copy())
            state.update(children[start : start + DIGEST_CHARS])
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, child: bytes) -> bytes:
        """Return the node's digest recomputed with `child` substituted at `slot`."""
        state = self._states[slot].copy()
        state.update(child + self._children[(slot + 1) * DIGEST_CHARS :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        """Return the concatenated digests of all children except the one at `slot`."""
        return (
            self._children[: slot * DIGEST_CHARS]
            + self._children[(slot + 1) * DIGEST_CHARS :]
        )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. Document text is not stored."""

    leaves: DataFrame
    """Per document: `doc_id`, `source`, `leaf`, its global `rank`, and its `index` in a `tree` of `size` leaves."""
    parents: DataFrame
    """Per internal node: `tree`, 1-based `level`, `index` within the level, and the digests of its `children`."""
    root: str | None
    """Root digest, or None for an empty corpus."""
    n_sources: int
    height: int
    """Number of parent levels in the tallest tree."""

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest saved by `write`."""
        summary, leaves, parents = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("summary", "leaves", "parents")
        )
        return cls(leaves, parents, **summary.first().asDict())

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The summary is written last, so a partial write cannot be read."""
        write_parquet(self.leaves, f"{path}/leaves")
        write_parquet(self.parents, f"{path}/parents")
        summary = self.leaves.sparkSession.range(1).select(
            F.lit(self.root).cast("string").alias("root"),
            F.lit(self.n_sources).alias("n_sources"),
            F.lit(self.height).alias("height"),
        )
        write_parquet(summary, f"{path}/summary")

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `source` and `leaf` for rows only in the manifest (`listed` is true) or only in `docs`."""
        expected = self.leaves.selectExpr("doc_id", "source", "leaf", "true AS listed")
        grouped = expected.union(
            _hash_leaves(docs).withColumn("listed", F.lit(False))
        ).groupBy("doc_id", "source", "leaf")
        flagged = grouped.agg(
            F.bool_or("listed").alias("listed"),
            F.bool_or(~F.col("listed")).alias("present"),
        )
        return flagged.filter("listed <> present").drop("present")

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify each document in `docs` by recomputing the root from its digest and the manifest's sibling digests.

        Returns one row per leaf: `doc_id`, `leaf`, `subroot`, `root` and `proof_sha256` (the hash of its siblings,
        level by level) from the manifest, then `folded_root`, `verified` (whether it matches `root`) and `source`.

        A leaf that still matches a row in `docs` is used as is. Otherwise the digest of the changed row with the same
        source and id (null-safe) is used, or the lowest digest if there are several. If there is no such row,
        `folded_root` is null. Added rows have no leaf and are not reported; use `differences` to list them.
        """
        diff = materialize(self.differences(docs))
        join_keys = ["source", "doc_id"]
        replacements = (
            diff.filter("NOT listed")
            .groupBy(join_keys)
            .agg(F.min("leaf").alias("replacement"))
        )
        stale_leaves = salted_lookup(
            diff.filter("listed"), replacements, join_keys, null_safe=True
        ).drop(*join_keys)
        current_digest = F.when(F.isnull("listed"), F.col("leaf")).otherwise(
            F.col("replacement")
        )
        leaves = self.leaves.withColumn("tile", F.expr(f"rank div {TILE_LEAVES}"))
        resolved = (
            salted_lookup(leaves, stale_leaves, "leaf")
            .withColumn("present", current_digest)
            .drop("listed", "replacement")
        )

        n_sources = self.n_sources
        passthrough_ddl = self.leaves.select("doc_id", "source", "leaf").schema.toDDL()
        tiles = resolved.groupBy("tile").cogroup(
            self._ancestors(leaves).groupBy("tile")
        )
        audited = tiles.applyInArrow(
            lambda tile_leaves, ancestors: _audit_tile(
                tile_leaves, ancestors, n_sources
            ),
            ", ".join(
                [passthrough_ddl, *(f"{name} string" for name in _DIGEST_COLUMNS)]
            ),
        )
        verified = F.col("folded_root").eqNullSafe(F.col("root")).alias("verified")
        return audited.select("doc_id", "leaf", *_DIGEST_COLUMNS, verified, "source")

    def _ancestors(self, leaves: DataFrame) -> DataFrame:
        """Look up each tile's ancestors via one leaf per sibling group. The join drops levels above a tree's height."""
        first_leaves = leaves.filter(
            (F.col("index") % FAN_OUT == 0) | (F.col("rank") % TILE_LEAVES == 0)
        )
        nodes = [
            F.expr(
                f"struct({tree} AS tree, {level} AS level, shiftright({index}, {level * SLOT_BITS}) AS index)"
            )
            for tree, index in (("tree", "index"), (f"{TOP_TREE}L", "tree"))
            for level in range(1, max(self.height, 1) + 1)
        ]
        ancestor_keys = materialize(
            first_leaves.select("tile", F.inline(F.array(*nodes))).distinct()
        )
        return salted_lookup(ancestor_keys, self.parents, _NODE_COLUMNS, "inner")


def leaf_digest() -> Column:
    """Return the SHA-256 of a document's columns, each encoded as "<UTF-8 byte length>:<value>", or "-" if null."""
    parts = []
    for value in (F.col(name).cast("string") for name in LEAF_COLUMNS):
        prefix = F.concat(F.octet_length(value).cast("string"), F.lit(":"))
        parts += [F.coalesce(prefix, F.lit("-")), F.coalesce(value, F.lit(""))]
    # Use a single concat so that the text is copied only once.
    return F.sha2(F.concat(*parts), 256)


def build_manifest(docs: DataFrame) -> Manifest:
    """Hash the `LEAF_COLUMNS` of every row, without truncating long texts, and build the trees bottom-up.

    Null and empty text hash differently, and other columns are ignored. Every row is a leaf, including duplicates.
    Null ids sort first within a source, and ties on id are broken by leaf digest. Large sources are ranked and hashed
    across many tasks, and there is no limit on the number of sources.
    """
    ranked = with_ranks(
        materialize(_hash_leaves(docs)), "rank", ["source", "doc_id", "leaf"]
    )
    source_sizes = materialize(
        ranked.groupBy("source").agg(
            F.min("rank").alias("first"), F.count("*").alias("size")
        )
    )
    n_sources, max_size = source_sizes.agg(F.count("*"), F.max("size")).first()
    joined = salted_lookup(
        ranked, with_ranks(source_sizes, "tree", ["first"]), "source", null_safe=True
    )
    leaves = materialize(
        joined.withColumn("index", F.col("rank") - F.col("first")).drop("first")
    )

    source_levels, subroots = _build_levels(
        leaves.selectExpr("tree", "index", "size", "leaf AS digest"),
        _tree_height(max_size or 0),
    )
    top_leaves = subroots.selectExpr(
        f"{TOP_TREE}L AS tree", "tree AS index", f"{n_sources}L AS size", "digest"
    )
    top_levels, root = _build_levels(top_leaves, _tree_height(n_sources))
    empty_parents = leaves.selectExpr(
        "tree", "0 AS level", "index", "leaf AS children"
    ).limit(0)
    parents = reduce(
        DataFrame.union,
        (
            level.select(*_NODE_COLUMNS, "children")
            for level in source_levels + top_levels
        ),
        empty_parents,
    )
    return Manifest(
        leaves,
        parents,
        root.first().digest if n_sources else None,
        n_sources,
        max(len(source_levels), len(top_levels)),
    )


def _hash_leaves(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(*LEAF_COLUMNS)).select(
        "doc_id", "source", leaf_digest().alias("leaf")
    )


def _tree_height(size: int) -> int:
    return -(-max(size - 1, 0).bit_length() // SLOT_BITS)


def _build_levels(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Return the parent levels above `nodes` and the root `digest` of each `tree`."""
    levels = [nodes]
    for level in range(1, height + 1):
        parent_keys = (
            F.shiftright("index", SLOT_BITS),
            F.shiftright(F.col("size") + FAN_OUT - 1, SLOT_BITS),
        )
        children = F.array_join(
            F.sort_array(F.collect_list(F.struct("index", "digest")))["digest"], ""
        )
        parents = (
            levels[-1].filter("size > 1").groupBy("tree", *parent_keys).agg(children)
        )
        parents = parents.toDF("tree", "index", "size", "children").withColumn(
            "level", F.lit(level)
        )
        levels.append(
            materialize(parents.withColumn("digest", F.sha2("children", 256)))
        )
    return levels[1:], reduce(
        DataFrame.union,
        (level.filter("size = 1").select("tree", "digest") for level in levels),
    )


def _audit_tile(leaves: pa.Table, ancestors: pa.Table, n_sources: int) -> pa.Table:
    parents = {
        tuple(node): ParentNode(children.encode())
        for *node, children in _rows(ancestors, *_NODE_COLUMNS, "children")
    }
    results = []
    for tree, index, size, leaf, current_digest in _rows(
        leaves, "tree", "index", "size", "leaf", "present"
    ):
        source_path = _path(parents, tree, index, size)
        full_path = source_path + _path(parents, TOP_TREE, tree, n_sources)
        proof = sha256()
        recomputed = current_digest and current_digest.encode()
        for parent, slot in full_path:
            proof.update(parent.siblings(slot))
            recomputed = recomputed and parent.fold(slot, recomputed)
        subroot, root = (
            path[-1][0].digest if path else leaf for path in (source_path, full_path)
        )
        results.append((subroot, root, proof.hexdigest(), recomputed))
    passthrough = leaves.select(["doc_id", "source", "leaf"])
    digests = [pa.array(column, pa.string()) for column in zip(*results)]
    return pa.table(
        [*passthrough.columns, *digests], [*passthrough.column_names, *_DIGEST_COLUMNS]
    )


def _path(
    parents: Mapping[tuple, ParentNode], tree: int, index: int, size: int
) -> list[tuple[ParentNode, int]]:
    """Return the (parent, child slot) pairs on the path from a leaf to the root of its tree."""
    return [
        (
            parents[tree, level + 1, index >> (level + 1) * SLOT_BITS],
            (index >> level * SLOT_BITS) % FAN_OUT,
        )
        for level in range(_tree_height(size))
    ]


def _rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))
