"""Test the exact range join against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.vector_dedup import assign_cells, group_similar_vectors
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.llm.test_minhash_dedup import min_component_ids
from tests.support import as_dicts, assert_same_rows, read_table_rows

SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_vector_dedup(rows):
    vectors = {
        n: np.array(vector, float) for n, (_, vector) in enumerate(rows) if vector
    }
    valid_vectors = [
        (n, v, math.sqrt(v @ v))
        for n, v in vectors.items()
        if np.isfinite(v).all() and v.any()
    ]
    edges = [
        (a, b)
        for a, u, u_norm in valid_vectors
        for b, v, v_norm in valid_vectors
        if a < b and len(u) == len(v) and u @ v / (u_norm * v_norm) >= 0.9
    ]
    ids = [vec_id for vec_id, _ in rows]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows))
    return [
        dict(zip(RESULT_COLUMNS, (vec_id, n, min_id, vec_id == min_id)))
        for vec_id, n, min_id in zip(ids, degrees, min_component_ids(ids, edges))
    ]


def near_duplicate_vectors():
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((300, 6))
    dense_cluster = base_vectors[0] + 1e-3 * rng.standard_normal((150, 6))
    at_threshold = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [9.0, -3.0, -3.0, -1.001],
    ]
    invalid = [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(
        enumerate(
            [
                *base_vectors.tolist(),
                *dense_cluster.tolist(),
                *[base_vectors[1].tolist()] * 40,
                *at_threshold,
                *invalid,
            ]
        )
    )
    return [
        *rows,
        rows[5],
        (None, rows[6][1]),
        (None, None),
        (7, [-0.0, 2.0]),
        (900, [0.0, 2.0]),
    ]


@pytest.mark.parametrize("tile_rows", [12, 2_048])
def test_near_duplicates_and_edge_case_rows_match_brute_force(spark, tile_rows):
    rows = near_duplicate_vectors()
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(3),
        "n_links",
        "key",
        "node",
        "cell",
    )
    actual = as_dicts(group_similar_vectors(vectors_df, tile_rows=tile_rows))
    assert_same_rows(
        ({name: row[name] for name in RESULT_COLUMNS} for row in actual),
        brute_force_vector_dedup(rows),
    )
    assert_columns_preserved(actual, "key", "node", "cell")


def test_high_dimensional_vectors_that_each_fill_a_tile_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centroids = [rng.standard_normal(dim) for dim in (8, 300, 2_000)]
    rows = list(
        enumerate(
            (centroid + rng.standard_normal(len(centroid)) / 3).tolist()
            for centroid in centroids * 12
        )
    )
    grouped_df = group_similar_vectors(
        spark.createDataFrame(rows, SCHEMA).coalesce(2), tile_rows=12
    )
    assert_same_rows(grouped_df.select(*RESULT_COLUMNS), brute_force_vector_dedup(rows))


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    assert_same_rows(
        queries.embedding_groups(spark, sample_dir), brute_force_vector_dedup(rows)
    )


def test_cosines_within_float32_error_of_threshold_are_classified_exactly(spark):
    rng, rows = np.random.default_rng(5), []
    for cosine in [0.9 + 1e-12, 0.9 - 1e-12] * 30:
        base, orthogonal = np.linalg.qr(rng.standard_normal((256, 2)))[0].T
        rows += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    grouped_df = group_similar_vectors(
        spark.createDataFrame(list(enumerate(rows)), SCHEMA).coalesce(2)
    )
    assert [row.n_links for row in grouped_df.orderBy("vec_id").collect()] == [
        1,
        1,
        0,
        0,
    ] * 30


def test_clustered_vectors_do_not_probe_distant_cells():
    pivots = np.eye(20)
    points = np.repeat(pivots, 10, axis=0) + 0.03 * np.random.default_rng(
        0
    ).standard_normal((200, 20))
    primary_cells, probe_mask = assign_cells(
        points / np.linalg.norm(points, axis=1, keepdims=True), pivots, math.sqrt(0.2)
    )
    assert (
        primary_cells.tolist() == [i // 10 for i in range(200)] and not probe_mask.any()
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
