"""Tests for source mixing: target allocation, permutations, and the block, document and usage outputs."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import queries, sql
from ledgerflow.llm.mixing import (
    MixSettings,
    allocate_capped_targets,
    mix_sources,
    permute,
)
from tests.llm import corpus
from tests.llm.corpus import (
    make_document,
    documents,
    edge_case_documents,
    spark_hash,
    words_of,
)
from tests.support import as_dicts, assert_same_rows, get_physical_plan, session_conf


def numbered_words(doc_id, count):
    return "".join(f"{doc_id}-{i}" + " \n\t"[i % 3] for i in range(count))


def assert_near_targets(usage):
    sampled_counts = Counter()
    for row in usage:
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_counts[row["source"], row["target"]] += row["taken"]
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_counts.items()
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = allocate_capped_targets(
        100, np.array([1.0, 2, 3, 4, 0]), np.array([500.0, 500, 35, 5, 500])
    )
    assert targets.tolist() == pytest.approx([20, 40, 35, 5, 0])
    assert allocate_capped_targets(100, np.ones(2), np.array([3.0, 0])).tolist() == [
        3,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_each_key_produces_a_distinct_permutation(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (5, 900)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0] != permutations[1]


def test_query_meets_source_targets(spark, sample_dir):
    report = queries.mix_usage(spark, sample_dir)
    assert "SortMergeJoin Inner" in get_physical_plan(
        report
    ), "the slots grow with the corpus and must not be broadcast"
    usage = as_dicts(report)
    sizes = (
        {name: row[name] for name in ("doc_id", "size", "source_size")} for row in usage
    )
    assert_same_rows(sizes, corpus.query_documents(sample_dir, sql.SOURCE_SIZES_SQL))
    targets = [
        target
        for _, target in sorted({(row["source"], row["target"]) for row in usage})
    ]
    assert [target / targets[0] for target in targets] == pytest.approx(
        [1 + n % 3 for n in range(len(targets))]
    )
    assert sum(targets) == pytest.approx(sum(row["size"] for row in usage))
    assert_near_targets(usage)


def test_blocks_documents_and_usage_are_consistent_regardless_of_partitioning(spark):
    sources = ["hot"] * 12 + [
        "small",
        "unwanted",
        None,
        None,
        "other",
        "other",
        "other",
    ]
    rows = [
        make_document(
            doc_id, numbered_words(doc_id, doc_id % 37), source=sources[doc_id % 19]
        )
        for doc_id in range(380)
    ]
    weights = {"hot": 1, "small": 9, None: 1, "other": 1}
    settings = MixSettings(block_words=10, shard_blocks=20)
    mix = mix_sources(documents(spark, rows), weights, settings)
    usage = as_dicts(mix.usage())
    blocks = as_dicts(mix.blocks())
    assert_near_targets(usage)
    assert all(
        row["taken"] == 3 * row["size"] for row in usage if row["source"] == "small"
    )
    assert not any(row["taken"] for row in usage if row["source"] == "unwanted")

    word_counts = Counter(word for block in blocks for word in words_of(block["text"]))
    assert word_counts == Counter(
        word for row in as_dicts(mix.documents()) for word in words_of(row["text"])
    )
    sampled_counts = Counter({row["doc_id"]: row["taken"] for row in usage})
    assert (
        Counter(int(word.split("-")[0]) for word in word_counts.elements())
        == sampled_counts
    )
    assert max(word_counts.values()) == 3 and sum(
        block["n_words"] != 10 for block in blocks
    ) <= 3 * len(weights)
    shards = defaultdict(dict)
    for block in blocks:
        shards[block["shard"]][block["slot"]] = block["source"]
    assert all(
        sorted(slots) == list(range(len(slots))) and len(slots) <= 20
        for slots in shards.values()
    )
    assert len({list(slots.values()).count("hot") for slots in shards.values()}) > 3

    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_same_rows(
            mix_sources(
                documents(spark, rows[::-1], partitions=1), weights, settings
            ).usage(),
            usage,
        )


def test_sources_smaller_than_a_block_are_sampled_by_weight(spark):
    rows = [
        make_document(doc_id, numbered_words(doc_id, 200), source=f"s{doc_id}")
        for doc_id in range(6)
    ]
    usage = mix_sources(documents(spark, rows), queries.cyclic_weights).usage()
    assert [row.taken for row in usage.orderBy("doc_id").collect()] == [
        100,
        200,
        300,
    ] * 2


def test_blocks_match_reference_layout_and_documents_are_contiguous_spans(spark):
    rows = [
        make_document(
            doc_id, numbered_words(doc_id, 5 + 7 * doc_id), source="ab"[doc_id % 2]
        )
        for doc_id in range(20)
    ]
    mix = mix_sources(
        documents(spark, rows), {"a": 1, "b": 3}, MixSettings(block_words=10)
    )
    sampled_blocks = as_dicts(mix.blocks())
    for source, fraction in (("a", 1 / 4), ("b", 3 / 4)):
        source_rows = [row for row in rows if row["source"] == source]
        source_rows.sort(
            key=lambda row: spark_hash(
                np.int64(row["doc_id"]), row["text"].encode(), np.int32(0)
            )
        )
        words = [word for row in source_rows for word in words_of(row["text"])]
        layout = {
            words[start]: words[start : start + 10]
            for start in range(0, len(words), 10)
        }
        blocks = [
            words_of(block["text"])
            for block in sampled_blocks
            if block["source"] == source
        ]
        assert all(block == layout[block[0]][: len(block)] for block in blocks)
        assert sum(block != layout[block[0]] for block in blocks) == 1
        target_words, block_counts = round(
            fraction * sum(5 + 7 * doc_id for doc_id in range(20))
        ), Counter(block[0] for block in blocks)
        assert sum(map(len, blocks)) == target_words
        assert {block_counts[first_word] for first_word in layout} == {
            target_words // len(words),
            target_words // len(words) + 1,
        }

    spans = [
        (row["doc_id"], words_of(row["text"])) for row in as_dicts(mix.documents())
    ]
    assert all(
        f" {' '.join(words)} " in f" {' '.join(words_of(rows[doc_id]['text']))} "
        for doc_id, words in spans
    )
    downsampled_spans = [
        (doc_id, [int(word.split("-")[1]) for word in words])
        for doc_id, words in spans
        if doc_id % 2 == 0
    ]
    assert {
        (doc_id, positions[0]) for doc_id, positions in downsampled_spans
    }.isdisjoint((doc_id, positions[-1] + 1) for doc_id, positions in downsampled_spans)


def test_full_epoch_returns_every_non_blank_edge_case_row(spark):
    docs = corpus.with_conflicting_columns(
        documents(spark, edge_case_documents()),
        "size",
        "rank",
        "row_no",
        "others",
        "parts",
    )
    expected = [row for row in as_dicts(docs) if words_of(row["text"])]
    assert_same_rows(mix_sources(docs, queries.cyclic_weights).documents(), expected)


@pytest.mark.parametrize(
    "rows",
    [[], [make_document(1, None), make_document(2, " ", source="a")]],
    ids=["no_rows", "no_words"],
)
def test_empty_or_blank_input_has_zero_usage(spark, rows):
    usage = (
        mix_sources(documents(spark, rows), queries.cyclic_weights).usage().collect()
    )
    assert [(row.size, row.target, row.taken) for row in usage] == [(0, 0, 0)] * len(
        rows
    )
