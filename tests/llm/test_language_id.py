"""Test forward-backward against brute-force path enumeration, and language ID on held-out and code-switched texts."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
import xxhash

from ledgerflow.llm import queries
from ledgerflow.llm.chains import forward_backward
from ledgerflow.llm.frames import read_table
from ledgerflow.llm.language_id import (
    FEATURE_BITS,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_document,
    documents,
    edge_case_documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import as_dicts, index_by_key, read_table_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_language_model(
        read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0"), max_rows=80
    )


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    scores = 3 * rng.standard_normal((11, 3))
    transitions = rng.standard_normal((3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0.0
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        weights = np.exp(
            scores[np.arange(start, end), paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, transitions, bounds),
        (marginals, transition_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    true_labels = index_by_key(read_table_rows(data_dir, "documents"), "doc_id", "lang")
    rows = as_dicts(queries.predicted_languages(spark, data_dir))
    assert index_by_key(rows, "doc_id", "held_out") == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in true_labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.95
    )


def test_identifies_language_per_word_in_code_switched_texts(spark, sample_dir, model):
    held_out = [
        row for row in read_table_rows(sample_dir, "documents") if row["doc_id"] % 2
    ]
    segments = [
        (words_of(max(row["text"].split("\n"), key=len))[:12], row["lang"])
        for row in held_out[:300]
    ]
    texts = [
        " ".join(word for words, _ in segments[start : start + 5] for word in words)
        for start in range(0, 300, 5)
    ]
    rows = as_dicts(
        identify_languages(
            documents(spark, [make_document(0, text) for text in texts]), model
        )
    )
    labels = [
        span["lang"]
        for row in rows
        for span in row["spans"]
        for _ in range(span["length"])
    ]
    assert (
        np.mean(np.array(labels) == [lang for words, lang in segments for _ in words])
        >= 0.93
    )


def test_predictions_use_letter_weighted_marginals_and_break_ties_by_language_order(
    spark,
):
    scores = {
        "der": (2.0, 0.0),
        "the": (0.0, 2.0),
        "in": (0.3, 0.4),
        "文" * 40: (3.0, 0.0),
    }
    keys = np.array(
        [xxhash.xxh3_64_intdigest(word.encode()) for word in scores], np.uint64
    )
    weights = np.hstack(
        [np.zeros((2, 1 << FEATURE_BITS)), np.array(list(scores.values())).T]
    )
    lexical_model = LanguageModel(
        ["aa", "bb"],
        np.sort(keys),
        (1 << FEATURE_BITS) + np.argsort(keys),
        weights,
        np.eye(2),
    )
    texts = [
        "der in the in der",
        "the 12 the in der",
        "the the the the " + "文" * 40,
        "unknown",
    ]
    predictions = identify_languages(
        documents(spark, [make_document(1, text) for text in texts]), lexical_model
    )
    actual = index_by_key(predictions, "text", "lang_pred", "score")
    for text, language in zip(texts, ["aa", "bb", "aa", "aa"]):
        words, votes = text.split(), np.zeros(2)
        for path in product(range(2), repeat=len(words)):
            emission_score = sum(
                scores.get(word, (0, 0))[label] for word, label in zip(words, path)
            )
            path_weight = np.exp(
                emission_score
                + sum(
                    prev_label == next_label
                    for prev_label, next_label in pairwise(path)
                )
            )
            np.add.at(
                votes,
                list(path),
                [path_weight * len(word) * word.isalpha() for word in words],
            )
        assert actual[text] == (language, pytest.approx(votes.max() / votes.sum()))


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, model):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents(), partitions=8), "score", "fields"
    )
    rows = as_dicts(identify_languages(docs, model))
    assert_columns_preserved(rows, "fields")
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in model.languages and 0 < row["score"] <= 1
            assert sum(span["length"] for span in row["spans"]) == len(
                words_of(row["text"])
            )
        else:
            assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])


@pytest.mark.parametrize(
    ("rows", "language"),
    [
        ([], "und"),
        (
            [
                make_document(1, "1", "de"),
                make_document(2, "b"),
                make_document(3, "c", "fr"),
            ],
            "fr",
        ),
    ],
)
def test_training_ignores_rows_without_letters_or_label(spark, rows, language):
    trained_model = train_language_model(documents(spark, rows))
    assert (
        identify_languages(documents(spark, [make_document(1, "word")]), trained_model)
        .first()
        .lang_pred
        == language
    )
    assert identify_languages(documents(spark, []), trained_model).collect() == []
