"""Tests for the Merkle manifest against a non-incremental hashing reference. The modified texts are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest

from ledgerflow.llm.merkle import TILE_LEAVES, Manifest, ParentNode, build_manifest
from tests.llm.corpus import (
    make_document,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import as_dicts, assert_same_rows, session_conf


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    )


def build_merkle_tree(nodes):
    """Return the root hash and each node's proof path: its left and right siblings at every level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        for path, position in zip(paths, positions):
            path.append(
                (
                    groups[position // 16][: position % 16],
                    groups[position // 16][position % 16 + 1 :],
                )
            )
        nodes, positions = [digest(group) for group in groups], [
            position // 16 for position in positions
        ]
    return nodes[0], paths


def brute_force_audit(rows, mutate_row=lambda row: row):
    """Yield the expected audit rows after applying `mutate_row`, which returns None for a deleted row."""

    def sort_key(row):
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf_of(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(
            sorted(rows, key=sort_key), lambda row: row["source"]
        )
    ]
    trees = [
        build_merkle_tree([leaf_of(row) for row in source_rows])
        for source_rows in source_groups
    ]
    root, upper_paths = (
        build_merkle_tree([subroot for subroot, _ in trees]) if trees else (None, [])
    )
    for source_rows, (subroot, paths), upper_path in zip(
        source_groups, trees, upper_paths
    ):
        for row, path in zip(source_rows, paths):
            computed_hash = mutate_row(row) and leaf_of(mutate_row(row))
            for left, right in path + upper_path:
                computed_hash = computed_hash and digest([*left, computed_hash, *right])
            proof_hash = digest(
                sibling for left, right in path + upper_path for sibling in left + right
            )
            digests = {
                "leaf": leaf_of(row),
                "subroot": subroot,
                "root": root,
                "proof_sha256": proof_hash,
            }
            verification = {
                "folded_root": computed_hash,
                "verified": computed_hash == root,
            }
            yield {
                "doc_id": row["doc_id"],
                "source": row["source"],
                **digests,
                **verification,
            }


@pytest.mark.parametrize("count", [1, 2, 16])
def test_incremental_hash_matches_full_rehash(count):
    children = [digest(str(i)) for i in range(count)]
    replacement = digest("other")
    parent = ParentNode("".join(children).encode())
    for slot in [*range(count)] * 2:
        assert parent.fold(slot, replacement.encode()).decode() == digest(
            [*children[:slot], replacement, *children[slot + 1 :]]
        )
        assert parent.fold(slot, children[slot].encode()) == parent.digest


def test_persisted_manifest_detects_every_change_with_skewed_sources_and_edge_cases(
    spark, tmp_path
):
    sizes = {
        "hot": TILE_LEAVES + 1,
        "": 16,
        "￿": 17,
        "😀": 256,
        **{f"s{i}": 1 for i in range(260)},
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        *edge_case_documents(),
        *(
            make_document(7 * n % 5_003 - 9, f"Text {n}", "en", source)
            for n, source in enumerate(sources)
        ),
    ]

    def mutate_row(row):
        changes = {
            0: {"text": None},
            1: {"text": ""},
            2: {"lang": "de"},
            3: {"n_chars": 0},
        }
        bucket = (row["doc_id"] or 0) % 53
        return None if bucket == 4 else row | changes.get(bucket, {})

    docs = with_conflicting_columns(
        documents(spark, rows), "leaf", "rank", "index", "tree", "listed"
    )
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        build_manifest(docs).write(str(tmp_path / "manifest"))
    manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    inserted_row = make_document(-99, "new")
    modified_docs = documents(
        spark, [*filter(None, map(mutate_row, rows[::-1])), inserted_row]
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        audit_rows = as_dicts(manifest.audit(modified_docs))
    assert_same_rows(audit_rows, brute_force_audit(rows, mutate_row))
    assert {row["root"] for row in audit_rows} == {manifest.root}
    assert {row["verified"] for row in audit_rows} == {True, False}
    assert manifest.differences(modified_docs).filter("doc_id = -99").collect() == [
        (-99, None, leaf_of(inserted_row), False)
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [make_document(None, None)], [make_document(1, "a")] * 2],
    ids=["none", "lone", "repeated"],
)
def test_manifest_handles_empty_single_row_and_duplicate_inputs(spark, rows):
    docs = documents(spark, rows)
    manifest = build_manifest(docs)
    expected = list(brute_force_audit(rows))
    assert_same_rows(manifest.audit(docs), expected)
    assert manifest.root == (expected[0]["root"] if rows else None)
