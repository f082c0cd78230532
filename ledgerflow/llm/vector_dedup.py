"""Group embeddings using an exact range join on cosine similarity.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance, the *radius*. Each
vector is assigned to the Voronoi cell of its nearest pivot (its *home* cell) and replicated to the other cells
that the triangle inequality cannot prune. Cells are then joined independently (as in Wang, Metwally and
Parthasarathy, KDD 2013). Replication between two cells goes in one direction only, so each pair is compared
once, and skewed cells are split into tiles of bounded size.

Each tile emits a count and one edge per linked vector instead of all matching pairs. Pruning effectiveness
depends on the data: uniformly distributed high-dimensional vectors are replicated to almost every cell, which
makes the join quadratic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import sizes_to_bounds, make_list_array, make_struct_array
from ledgerflow.llm.frames import (
    with_lookup_columns,
    with_kept_flag,
    with_component_ids,
)
from ledgerflow.operators.components import connected_components, merge_roots
from ledgerflow.sources.files import materialize

MIN_PIVOTS = 4
MAX_PIVOTS = 4_096
# Vectors with more dimensions count as multiple rows, which bounds a tile's size in bytes as well as in pairs.
ROW_COMPONENTS = 128
BLOCK_ROWS = 512
BLOCK_PAIRS = 1 << 20
# Tolerance so that rounding error may replicate a vector to an extra cell but never skip a required one.
EPSILON = 1e-6


def group_similar_vectors(
    vectors: DataFrame, threshold: float = 0.9, tile_rows: int = 16_384
) -> DataFrame:
    """Add `n_links`, `component_id` (the connected component's minimum `vec_id`) and `kept` (the row has that id).

    Two rows are linked if their `embedding`s have the same length and a cosine similarity of at least `threshold`
    in double precision. `n_links` counts the other rows linked to a row, including duplicates. Embeddings that are
    null, empty or all zero, or contain a null or non-finite value, are never linked. Null ids are ignored when
    choosing `component_id`; if a group has only null ids, all its rows are kept. Embeddings are never truncated.

    Each task compares about `tile_rows` build-side vectors (at most 16 MiB of doubles by default) with four times
    as many probe-side vectors. Larger tiles mean fewer cells and less replication. Tile size does not affect the
    result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    distinct = vectors.filter(_is_valid_vector()).groupBy(
        _vector_key().alias("key"), "embedding"
    )
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    route = _route_to_cells(
        _sample_pivots(nodes, tile_rows), math.sqrt(2 - 2 * threshold), nodes
    )
    routed = nodes.select("node", "copies", "embedding", route.alias("route"))
    routed = materialize(routed.select("node", "copies", "embedding", "route.*"))
    tiles = _assign_tiles(routed, tile_rows).groupBy("cell", "slice", "lane", "length")
    matches = tiles.applyInArrow(
        lambda tile: _join_tile(tile, threshold),
        "node bigint, root bigint, links bigint",
    )
    matches = materialize(matches)

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    groups = with_component_ids(
        nodes.drop("embedding"), connected_components(matches.select("node", "root"))
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    groups = groups.join(link_counts, "node", "left").select(
        "key", n_links.alias("n_links"), "component_id"
    )
    grouped = with_lookup_columns(vectors, _vector_key(), groups).withColumn(
        "n_links", F.coalesce("n_links", F.lit(0))
    )
    return with_kept_flag(grouped, "vec_id")


def _is_valid_vector() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists("embedding", lambda value: value != 0)


def _vector_key() -> Column:
    return F.unhex(F.md5(F.to_json("embedding")))


def _row_weight() -> Column:
    """Return the number of rows a vector counts as when sizing tiles."""
    return F.greatest(F.size("embedding") / ROW_COMPONENTS, F.lit(1.0))


def _sample_pivots(nodes: DataFrame, tile_rows: int) -> np.ndarray:
    """Sample pivots from the distinct vectors, so that dense regions get more cells."""
    total_weight = nodes.agg(F.sum(_row_weight())).first()[0] or 0
    num_pivots = min(max(math.ceil(total_weight / tile_rows), MIN_PIVOTS), MAX_PIVOTS)
    sample = (
        nodes.orderBy("key")
        .limit(num_pivots)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    return _l2_normalize(_to_scaled_matrix(sample)) if len(sample) else np.zeros((1, 1))


def _route_to_cells(pivots: np.ndarray, radius: float, nodes: DataFrame) -> Column:
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                home_cells, replica_mask = assign_cells(
                    _l2_normalize(_to_scaled_matrix(batch.slice(start, BLOCK_ROWS))),
                    broadcast_pivots.value,
                    radius,
                )
                yield make_struct_array(
                    home=home_cells,
                    visits=make_list_array(
                        np.nonzero(replica_mask)[1],
                        sizes_to_bounds(replica_mask.sum(axis=1)),
                    ),
                )

    return F.arrow_udf(route, "home bigint, visits array<bigint>")("embedding")


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a point-by-cell mask of the cells it must be replicated to.

    Let p be a point's nearest pivot. A neighbour in the cell of pivot q is no closer to p than to q. By the
    triangle inequality, the point is then at most two radii farther from q than from p, and at most one radius
    from their bisecting hyperplane. Points and pivots of different lengths are zero-padded, which preserves
    distances.
    """
    common_dims = min(points.shape[1], pivots.shape[1])
    sq_dists = np.maximum(
        2 - 2 * points[:, :common_dims] @ pivots[:, :common_dims].T, 0
    )
    home_cells = sq_dists.argmin(axis=1)
    home_sq_dists = sq_dists.min(axis=1, keepdims=True)
    pivot_dists = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
    near_pivot = np.sqrt(sq_dists) - np.sqrt(home_sq_dists) <= 2 * radius + EPSILON
    near_boundary = sq_dists - home_sq_dists <= 2 * radius * pivot_dists + EPSILON
    # Alternate the replication direction between pairs of cells to balance the number of replicas per cell.
    cell_offset = np.arange(len(pivots)) - home_cells[:, None]
    return home_cells, near_pivot & near_boundary & (cell_offset != 0) & (
        (cell_offset > 0) == (cell_offset % 2 == 0)
    )


def _assign_tiles(routed: DataFrame, tile_rows: int) -> DataFrame:
    """Explode each vector into one row per assigned tile, on either the build side (`host`) or the probe side.

    A cell's build side is hash-partitioned by `slice` and its probe side by `lane`; a tile is one (slice, lane)
    pair. A slice's build-side vectors also probe all earlier slices.
    """
    assignments = routed.withColumn(
        "cell", F.explode(F.array_append("visits", F.col("home")))
    ).drop("visits")
    is_home_cell = F.col("cell") == F.col("home")
    cells = assignments.groupBy("cell").agg(
        F.ceil(F.sum(F.when(is_home_cell, _row_weight())) / tile_rows).alias("slices"),
        F.ceil(F.sum(_row_weight()) / (4 * tile_rows)).alias("lanes"),
    )
    cells = materialize(cells.filter("slices > 0"))
    slice_id, lane_id = (
        F.pmod(F.xxhash64("node", F.lit(count_col)), count_col)
        for count_col in ("slices", "lanes")
    )
    last_slice = F.when(is_home_cell, slice_id).otherwise(F.col("slices") - 1)
    lanes = F.when(F.col("host"), F.sequence(F.lit(0), F.col("lanes") - 1)).otherwise(
        F.array(lane_id)
    )
    tiles = (
        assignments.join(F.broadcast(cells), "cell")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), last_slice)))
        .withColumn("host", is_home_cell & (F.col("slice") == slice_id))
        .withColumn("lane", F.explode(lanes))
        .withColumn("length", F.size("embedding"))
    )
    return tiles.select(
        "cell", "slice", "lane", "length", "host", "node", "copies", "embedding"
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked `node` with its count of linked rows (`links`) and its component `root` within the tile.

    A float32 matrix product prunes vectors that miss the threshold by more than the rounding error bound. The few
    remaining candidates are verified in float64.
    """
    nodes, copies, is_build = (
        tile[name].to_numpy() for name in ("node", "copies", "host")
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    build_indices = np.flatnonzero(is_build)
    unit_f32 = (vectors / norms[:, None]).astype(np.float32)
    build_f32 = unit_f32[build_indices].T
    tolerance = (vectors.shape[1] + 4) * np.finfo(np.float32).eps
    # The build side is replicated to every lane of its slice, so self-join it only in lane 0.
    probe_indices = (
        np.arange(len(nodes))
        if tile["lane"][0].as_py() == 0
        else np.flatnonzero(~is_build)
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    block_size = math.ceil(BLOCK_PAIRS / max(len(build_indices), 1))
    for start in range(0, len(probe_indices), block_size):
        block = probe_indices[start : start + block_size]
        is_candidate = unit_f32[block] @ build_f32 >= threshold - tolerance
        left = block[is_candidate.any(axis=1)]
        right = build_indices[is_candidate.any(axis=0)]
        row, column = np.nonzero(
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        a, b = left[row], right[column]
        is_unique_pair = ~is_build[a] | (a < b)
        a, b = a[is_unique_pair], b[is_unique_pair]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = merge_roots(roots, a, b)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        pa.array(link_counts > 0)
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row exactly by a power of two so squares cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        vectors.flatten().cast(pa.float64()).to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
