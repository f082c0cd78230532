"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.batches import mix64
from ledgerflow.llm.minhash_dedup import (
    Banding,
    drop_near_duplicates,
    group_near_duplicates,
    group_texts,
    compute_half_keys,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_document,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    as_dicts,
    assert_same_rows,
    index_by_key,
    session_conf,
    read_table_rows,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def min_component_ids(ids, edges):
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def brute_force_text_dedup(rows, shingle_size):
    tokenized = (
        words_of((row["text"] or "").translate(ASCII_LOWERCASE_MAP)) for row in rows
    )
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, n_shared in overlaps
        if n_shared
        and 100 * n_shared
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
    ]
    ids = [row["doc_id"] for row in rows]
    return [
        dict(zip(RESULT_COLUMNS, (doc_id, len(s), min_id, doc_id == min_id)))
        for doc_id, s, min_id in zip(ids, shingle_sets, min_component_ids(ids, edges))
    ]


def mutate_text(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def near_duplicate_texts():
    base, passage, chain, boundary = (
        random_text(name, 300).split()
        for name in ("base", "passage", "chain", "border")
    )
    return [
        *(mutate_text(" ".join(base), i % 9, i) for i in range(60)),
        *(" ".join(passage[:80]) + " " + random_text(i, 6 + i) for i in range(50)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join(boundary[:n_words]) for n_words in (84, 104, 130)),
        *["Same words, other CASE", "same  words,\nother case", "ÉTÉ", "été"],
    ]


@pytest.mark.parametrize(
    "banding",
    [Banding(), Banding(halves=1, rows=0)],
    ids=["default", "one_bucket_for_all"],
)
def test_synthetic_duplicates_and_edge_cases_match_brute_force(
    spark, monkeypatch, banding
):
    monkeypatch.setattr("ledgerflow.llm.minhash_dedup.BLOCK_SHINGLES", 8_000)
    rows = [
        make_document(doc_id, text)
        for doc_id, text in enumerate(near_duplicate_texts())
    ] + edge_case_documents()
    rows += [
        make_document(None, rows[0]["text"]),
        make_document(5_000, None),
        make_document(5_001, ""),
    ]
    conflicting_columns = ("text_key", "node", "fields", "fields_key")
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", *conflicting_columns
    )
    actual = as_dicts(group_near_duplicates(docs, banding=banding))
    assert_same_rows(
        ({name: row[name] for name in RESULT_COLUMNS} for row in actual),
        brute_force_text_dedup(rows, 5),
    )
    assert_columns_preserved(actual, *conflicting_columns)


def test_many_texts_near_threshold_match_brute_force_with_salted_joins(spark):
    rows = [
        make_document(
            doc_id, mutate_text(random_text("crowd", 150), 2 + doc_id % 3, doc_id)
        )
        for doc_id in range(600)
    ]
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            group_near_duplicates(documents(spark, rows), 4).select(*RESULT_COLUMNS),
            brute_force_text_dedup(rows, 4),
        )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_text_dedup(read_table_rows(data_dir, "documents"), 4),
    )


@pytest.mark.parametrize("common", [30, 50, 80])
def test_key_collision_rate_matches_banding_recall(common):
    n_exclusive = (100 - common) // 2
    n_pairs = 2_000
    banding = Banding()
    elements = mix64(np.arange(n_pairs * 100, dtype=np.uint64) + 1).reshape(
        n_pairs, 100
    )
    offsets = np.arange(n_pairs + 1) * (100 - n_exclusive)
    left_keys, right_keys = (
        compute_half_keys(sets.ravel(), offsets, banding)
        for sets in (elements[:, n_exclusive:], elements[:, :-n_exclusive])
    )
    collisions = (
        (left_keys == right_keys).reshape(n_pairs, 2, -1).any(axis=2).all(axis=1)
    )
    assert collisions.mean() == pytest.approx(banding.recall(common / 100), abs=0.03)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text("kept", 100)
    rows = [make_document(2, text, "en")] * 2 + [
        make_document(3, mutate_text(text, 1, 0)),
        make_document(4, None),
        make_document(5, ""),
        make_document(None, "x"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept", "others")
    )
    assert_same_rows(
        deduplicated,
        [
            row | dict.fromkeys(["kept", "others", "a.b"], "mine")
            for row in [rows[0], *rows[3:]]
        ],
    )


def test_dedup_matches_brute_force_on_duplicate_rows_blank_texts_and_null_ids(spark):
    text = random_text("copied", 100)
    null_id_text = random_text("unnamed", 100)
    rows = [
        make_document(doc_id, random_text(doc_id, 30)) for doc_id in range(100, 400)
    ] + [make_document(100, random_text("same id", 30))]
    rows += [
        make_document(7, text),
        make_document(9, text),
        make_document(8, mutate_text(text, 1, 0)),
        make_document(7, mutate_text(text, 1, 1)),
        make_document(None, text),
    ]
    rows += [
        make_document(None, null_id_text),
        make_document(None, mutate_text(null_id_text, 1, 0)),
        make_document(1, None),
        make_document(2, " \n"),
        make_document(3, " \n"),
    ] * 2
    expected = {
        (row["doc_id"], row["text"])
        for row, reference in zip(rows, brute_force_text_dedup(rows, 5))
        if reference["kept"]
    }
    conflicting_columns = (
        "hit",
        "found",
        "found_key",
        "row_key",
        "n_rows",
        "component_id",
    )
    actual = as_dicts(
        drop_near_duplicates(
            with_conflicting_columns(documents(spark, rows), *conflicting_columns)
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert_columns_preserved(actual, *conflicting_columns)


def test_empty_input_returns_no_groups(spark):
    assert (
        group_near_duplicates(documents(spark, [])).select(*RESULT_COLUMNS).collect()
        == []
    )


@pytest.mark.parametrize(
    "banding",
    [Banding(), Banding(halves=1, rows=0)],
    ids=["default", "one_bucket_for_all"],
)
def test_native_grouping_matches_brute_force(spark, monkeypatch, banding):
    monkeypatch.setattr("ledgerflow.llm.minhash_dedup.BLOCK_SHINGLES", 8_000)
    texts = [
        *near_duplicate_texts(),
        *(row["text"] for row in edge_case_documents()),
        "É Mixed CASE",
        "É mixed case",
    ]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    first_id_by_text = {
        row["text"]: row["doc_id"] for row in reversed(rows) if words_of(row["text"])
    }
    text_counts = Counter(texts)
    actual = group_texts(documents(spark, rows), banding=banding, native=True)
    assert index_by_key(actual, "first_id", "n_rows", "n_shingles", "component_id") == {
        row["doc_id"]: (text_counts[text], row["n_shingles"], row["component_id"])
        for text, row in zip(texts, brute_force_text_dedup(rows, 5))
        if first_id_by_text.get(text) == row["doc_id"]
    }
