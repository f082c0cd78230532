"""Round-trip tests for sequence packing."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product
from operator import itemgetter

import numpy as np
import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from ledgerflow.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    make_document,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import reference_encoder
from tests.support import as_dicts, assert_same_rows, session_conf, read_table_rows

VOCABULARY = queries.PACKING_VOCABULARY


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_query_packs_every_token_exactly_once_and_fills_sequences(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    encode = reference_encoder(VOCABULARY)
    tokens_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 1]
        for row in read_table_rows(data_dir, "documents")
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(
        as_dicts(queries.packed_pieces(spark, data_dir)),
        key=itemgetter("sequence_id", "offset"),
    ):
        token_ids, start, length = (
            tokens_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert (start, piece["offset"]) == (
            packed_counts[piece["doc_id"]],
            sequence_lengths[piece["sequence_id"]],
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start : start + length], "<u4").tobytes()
        )
        assert piece["doc_tokens"] == len(token_ids)
        packed_counts[piece["doc_id"]] += length
        sequence_lengths[piece["sequence_id"]] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert [sequence_lengths[i] for i in range(len(sequence_lengths) - 1)] == [2048] * (
        len(sequence_lengths) - 1
    )


def test_edge_cases_and_duplicates_round_trip_through_sequences(spark):
    rows = edge_case_documents() + [make_document(7, "a copy")] * 300
    encode = reference_encoder(VOCABULARY)
    eos_id = 60_000
    pad_id = 60_001
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "first", "row_no", "offset"
    )
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        pieces = pack_documents(
            docs, tokenizer_path(VOCABULARY), eos_id, sequence_length=1000
        )
    sequences = sorted(
        as_dicts(assemble_sequences(pieces, pad_id, 1000)),
        key=itemgetter("sequence_id"),
    )
    assert {len(row["ids"]) for row in sequences} == {4000}
    stream = np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4")
    *unpacked, padding = np.split(stream, np.flatnonzero(stream == eos_id) + 1)
    assert sorted(ids.tolist() for ids in unpacked) == sorted(
        [*encode(row["text"] or ""), eos_id] for row in rows
    )
    assert set(padding) == {pad_id} and len(padding) < 1000


def test_curve_keys_match_reference_projection_of_hashed_token_counts(spark):
    encode = reference_encoder(VOCABULARY)
    directions = np.random.default_rng(7).standard_normal((1024, 6)).T.tolist()

    def project_to_cell(text):
        ids = [*encode(text or ""), 1]
        counts = Counter(token * 0xBF58476D1CE4E5B9 % 2**64 >> 54 for token in ids)
        point = [
            sum(math.sqrt(n / len(ids)) * axis[bucket] for bucket, n in counts.items())
            for axis in directions
        ]
        return [int(1023 / (1 + math.exp(-1.7 * value))) for value in point]

    texts = [None, "", *(random_text(i, 1 + 40 * i) for i in range(30))]
    docs = documents(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    pieces = (
        pack_documents(docs, tokenizer_path(VOCABULARY), 1, seed=7)
        .filter("start = 0")
        .orderBy("doc_id")
    )
    expected = hilbert_keys(np.array([project_to_cell(text) for text in texts]), 10)
    assert [piece.curve_key for piece in pieces.collect()] == expected.tolist()


def test_documents_are_clustered_by_topic(spark):
    topics = [
        "ship sail harbour wind",
        "loan bank credit rate",
        "goal match team coach",
        "cell gene virus blood",
    ]
    rows = [
        make_document(doc_id, f"{topics[doc_id % 4]} " * 200 + random_text(doc_id, 1))
        for doc_id in range(200)
    ]
    pieces = pack_documents(
        documents(spark, rows), tokenizer_path(VOCABULARY), 1
    ).filter("start = 0")
    sorted_pieces = sorted(as_dicts(pieces), key=itemgetter("sequence_id", "offset"))
    assert [piece["curve_key"] for piece in sorted_pieces] == sorted(
        piece["curve_key"] for piece in sorted_pieces
    )
    assert (
        sum(a["doc_id"] % 4 != b["doc_id"] % 4 for a, b in pairwise(sorted_pieces)) < 20
    )


def test_curve_key_ties_break_deterministically_regardless_of_partitioning(spark):
    rows = [make_document(i % 5, "a " * i + "b " + "a " * (20 - i)) for i in range(20)]
    input_dfs = (documents(spark, rows), documents(spark, rows[::-1], partitions=1))
    first, second = (
        as_dicts(pack_documents(docs, tokenizer_path(VOCABULARY), 1, 50))
        for docs in input_dfs
    )
    assert len({piece["curve_key"] for piece in first}) == 1
    assert_same_rows(first, second)


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces = pack_documents(
        documents(spark, [make_document(1, "one two three")]),
        tokenizer_path(VOCABULARY),
        1,
    )
    assert [
        (row.n_tokens, len(row.ids)) for row in assemble_sequences(pieces, 0).collect()
    ] == [(4, 16)]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(VOCABULARY), 1).collect()
        == []
    )
