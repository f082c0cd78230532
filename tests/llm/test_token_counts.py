"""Test token counts against the reference tokenizer libraries."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from ledgerflow.llm import queries
from ledgerflow.llm.token_counts import (
    build_hash_table,
    probe_hash_table,
    with_token_counts,
)
from ledgerflow.llm.vocabulary import MODELS, Encoder, JsonModel, tokenizer_path
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import as_dicts, assert_same_rows, get_physical_plan, read_table_rows

FRAGMENTS = [
    *"aAéÉΣ中1 \n\r\t.,!<|);'▁\u00a0\u0301\x00😀",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "<|startoftext|>",
    "<s>",
]


def reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_pretokenized_ids_match_full_text_encoding_when_cache_overflows(name):
    with open(tokenizer_path(name), "rb") as file:
        encoder = Encoder(
            MODELS[name[name.index(".") :]](file.read()), cache_entries=20
        )
    reference_encode = reference_encoder(name)
    assert len(encoder.split(pa.array(["one two three"], pa.large_string())).codes) == 3

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == list(map(reference_encode, texts))

    assert_matches_reference()


def test_falls_back_to_full_text_encoding_when_splitting_is_unsupported():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("#")
    texts = ["one two. three", ""]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encode_texts(Encoder(JsonModel(tokenizer.to_str().encode())), texts) == expected
    )


@pytest.mark.parametrize("entries", [0, 1, 300])
def test_hash_table_handles_collisions_and_missing_keys(entries):
    keys = np.arange(2 * entries + 2, dtype=np.uint64) << 8
    table = build_hash_table(keys[:entries], np.arange(entries) % 100)
    assert probe_hash_table(*table, keys).tolist() == [
        index % 100 if index < entries else -1 for index in range(len(keys))
    ]


def test_query_counts_tokens_for_every_document(spark, sample_dir):
    encode = reference_encoder(queries.COUNTING_VOCABULARY)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 4096,
        }
        for row in read_table_rows(sample_dir, "documents")
        for count in [len(encode(row["text"]))]
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents()), "n_tokens", "key"
    )
    counts_df = with_token_counts(
        docs_df, tokenizer_path(queries.COUNTING_VOCABULARY), table_entries=50
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    rows = as_dicts(counts_df)
    encode = reference_encoder(queries.COUNTING_VOCABULARY)
    assert [row["n_tokens"] for row in rows] == [
        len(encode(row["text"] or "")) for row in edge_case_documents()
    ]
    assert_columns_preserved(rows, "key")


def test_empty_input_returns_no_counts(spark):
    assert (
        with_token_counts(
            documents(spark, []), tokenizer_path("word_bpe_49k.json")
        ).collect()
        == []
    )
