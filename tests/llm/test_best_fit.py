"""Test best-fit packing against the sequential algorithm and with a pack/unpack round trip."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.best_fit import assign_sequences, pack_best_fit
from ledgerflow.llm.packing import assemble_sequences
from ledgerflow.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    assert_columns_preserved,
    make_document,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import reference_encoder
from tests.support import (
    as_dicts,
    assert_same_rows,
    index_by_key,
    session_conf,
    read_table_rows,
)

VOCABULARY = queries.PACKING_VOCABULARY


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(pieces, capacity):
    """Return the sequence count, asserting that IDs and offsets are contiguous and no sequence exceeds `capacity`."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=itemgetter("offset")):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def expected_pieces(rows, eos_id, capacity):
    encode = reference_encoder(VOCABULARY)
    for row in rows:
        ids = np.array([*encode(row["text"] or ""), eos_id], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield row["doc_id"], piece, start, len(piece_tokens), zlib.crc32(
                piece_tokens
            )


def summarize_pieces(pieces):
    return Counter(
        map(itemgetter("doc_id", "piece", "start", "length", "ids_crc32"), pieces)
    )


def make_lengths_df(spark, lengths):
    return spark.createDataFrame(
        pa.table({"id": range(len(lengths)), "length": pa.array(lengths, pa.int64())})
    )


def test_assigns_pieces_by_best_fit_decreasing(spark):
    pieces = with_conflicting_columns(
        make_lengths_df(spark, [90, 80, 70, 60, 25, 25, 25, 9]),
        "rank",
        "size",
        "offset",
    )
    assigned = as_dicts(assign_sequences(pieces, 100, tie_break=["id"]))
    assert index_by_key(assigned, "id", "sequence_id") == dict(
        enumerate([0, 1, 2, 3, 2, 3, 4, 0])
    )
    assert_columns_preserved(assigned, "rank", "size")


def test_sequence_count_is_close_to_sequential_best_fit_with_skewed_lengths(spark):
    rng = random.Random(3)
    lengths = [int(rng.lognormvariate(4, 1.2)) % 512 + 1 for _ in range(4_000)] + [
        37
    ] * 2_000
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assigned = as_dicts(
            assign_sequences(make_lengths_df(spark, lengths), 512, tie_break=["id"])
        )
    assert index_by_key(assigned, "id", "length") == dict(enumerate(lengths))
    assert count_sequences(assigned, 512) <= 1.005 * sequential_best_fit(lengths, 512)


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces = make_lengths_df(spark, [6] * 20 + [4] * 30)
    assigned = as_dicts(assign_sequences(pieces, 12, tie_break=["id"]))
    assert count_sequences(assigned, 12) == 20
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_same_rows(
            assign_sequences(pieces.repartition(5), 12, tie_break=["id"]), assigned
        )


def test_query_splits_only_documents_exceeding_context_length(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    pieces = as_dicts(queries.best_fit_pieces(spark, data_dir))
    assert summarize_pieces(pieces) == Counter(
        expected_pieces(read_table_rows(data_dir, "documents"), 1, 4096)
    )
    assert (
        count_sequences(pieces, 4096)
        <= sequential_best_fit([piece["length"] for piece in pieces], 4096) + 1
    )


def test_edge_cases_and_duplicates_round_trip(spark):
    rows = [
        *edge_case_documents(),
        make_document(8, "a " * 999),
        make_document(9, "a " * 1_000),
        *[make_document(7, "a copy")] * 300,
    ]
    eos_id = 70_000
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "piece", "row_no", "length"
    )
    packed = pack_best_fit(
        docs, tokenizer_path(VOCABULARY), eos_id, sequence_length=1_000
    )
    pieces = as_dicts(packed)
    sequences = index_by_key(assemble_sequences(packed, 0, 1_000), "sequence_id", "ids")
    assert summarize_pieces(pieces) == Counter(expected_pieces(rows, eos_id, 1_000))
    assert count_sequences(pieces, 1_000) == len(sequences)
    for piece in pieces:
        ids = sequences[piece["sequence_id"]][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        assert zlib.crc32(ids) == piece["ids_crc32"]


def test_empty_input_returns_no_pieces_and_oversized_length_raises(spark):
    assert (
        pack_best_fit(documents(spark, []), tokenizer_path(VOCABULARY), 1).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        assign_sequences(make_lengths_df(spark, [3, 11]), 10)
