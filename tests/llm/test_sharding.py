"""Tests for rendezvous sharding and the underlying global row numbering."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import queries
from ledgerflow.llm.sharding import assign_shards, shard_of, write_shards
from tests.llm.corpus import (
    assert_columns_preserved,
    make_document,
    documents,
    edge_case_documents,
    spark_hash,
    with_conflicting_columns,
)
from tests.support import (
    as_dicts,
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    session_conf,
    read_table_rows,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_keys_are_distributed_by_weight_with_minimal_movement_on_resharding(spark):
    weight_configs = ([1, 2, 5], [1, 2, 5, 2], [1, 0, 5])
    assignments = (
        spark.range(20_000)
        .select(*(shard_of("id", weights) for weights in weight_configs))
        .collect()
    )
    assert Counter(before for before, _, _ in assignments) == pytest.approx(
        {0: 2_500, 1: 5_000, 2: 12_500}, rel=0.06
    )
    assert Counter(
        after_add for before, after_add, _ in assignments if after_add != before
    ) == pytest.approx({3: 4_000}, rel=0.06)
    assert all(
        (before == 1) == (after_remove != before)
        for before, _, after_remove in assignments
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        shard_of("id", weights)


def test_shard_manifest_covers_every_document_without_python_udfs(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(manifest))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    rows = as_dicts(manifest)
    digests = {doc_id: (len(raw) + 8, zlib.crc32(raw)) for doc_id, raw in texts.items()}
    assert index_by_key(rows, "doc_id", "size", "text_crc32") == digests
    assert {row["shard"] for row in rows} == set(range(24))
    assert all(row["grown_shard"] in (row["shard"], 24) for row in rows)
    assert_contiguous_slots(rows)


def test_edge_cases_round_trip_and_hot_key_is_numbered_across_partitions(
    spark, tmp_path
):
    rows = [
        row
        for edge_case in edge_case_documents()
        for row in [edge_case, *[make_document(None, "copy")] * 50]
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, partitions=8),
        "shard",
        "SLOT",
        "position",
        "part",
        "shift",
    )
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sharded = assign_shards(docs, [1, 1, 1], tie_break=["text"])
    assert (
        sharded.filter("text = 'copy'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select(*rows[0]), rows)
    assert_contiguous_slots(as_dicts(written))
    assert_columns_preserved(as_dicts(written), "position", "part", "shift")


def test_shards_and_slots_match_reference_rendezvous_hashing(spark):
    rows = [make_document(i % 150, f"text {i}") for i in range(400)]
    weights = [1, 0.5, 3, 2]

    def compute_sort_key(row):
        key = np.int64(row["doc_id"])
        uniform_hashes = [
            ((spark_hash(key, np.int32(shard)) % 2**64 >> 12) + 0.5) / 2**52
            for shard in range(len(weights))
        ]
        scores = [
            weight / -math.log(uniform_hash)
            for weight, uniform_hash in zip(weights, uniform_hashes)
        ]
        return (
            scores.index(max(scores)),
            spark_hash(key),
            spark_hash(key, row["text"].encode()),
        )

    expected, shard_counts = {}, Counter()
    for row in sorted(rows, key=compute_sort_key):
        shard, *_ = compute_sort_key(row)
        expected[row["text"]] = (shard, shard_counts[shard])
        shard_counts[shard] += 1
    sharded = assign_shards(documents(spark, rows), weights, tie_break=["text"])
    assert index_by_key(sharded, "text", "shard", "slot") == expected


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), [1, 1]).collect() == []
