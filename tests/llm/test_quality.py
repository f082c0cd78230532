"""Tests for base quality metrics against SQL and hand-computed values, and for the classifier on held-out documents."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from ledgerflow.llm import quality, queries, sql
from ledgerflow.llm.batches import hash_to_buckets, hash_windows
from ledgerflow.llm.frames import bounded_sample, read_table
from ledgerflow.llm.quality import (
    FEATURE_BITS,
    QualityModel,
    score_quality,
    train_quality_model,
)
from tests.llm import corpus
from tests.llm.corpus import (
    make_document,
    documents,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support import as_dicts, assert_same_rows, index_by_key

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def constant_model(probability):
    return QualityModel(
        np.zeros(1 << FEATURE_BITS), np.log(probability / (1 - probability))
    )


def test_query_metrics_match_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    metrics = queries.quality_verdicts(spark, data_dir).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        metrics, corpus.query_documents(data_dir, sql.BASE_QUALITY_METRICS_SQL)
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 3 <> 0"))
    rows = as_dicts(
        score_quality(
            docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model
        ).filter("n_words >= 20")
    )
    assert np.mean([row["kept"] == row["quality"] for row in rows]) >= 0.97
    assert np.mean([(row["p_good"] - row["quality"]) ** 2 for row in rows]) < 0.03
    assert any(not row["kept"] and not row["base_failed"] for row in rows)


def test_score_matches_brute_force_ngram_counting(spark):
    model = QualityModel(
        np.random.default_rng(0).standard_normal(1 << FEATURE_BITS), 0.3
    )

    def compute_probability(text):
        word_hashes = [
            xxhash.xxh3_64_intdigest(word.encode()) for word in words_of(text)
        ]
        counts = Counter()
        for units, widths in (
            (word_hashes, quality.WORD_GRAMS),
            (list(text.encode()), quality.CHARACTER_GRAMS),
        ):
            for ngram in (
                units[start : start + width]
                for width in widths
                for start in range(len(units) - width + 1)
            ):
                hashes, _ = hash_windows(
                    np.array(ngram, np.uint64), np.array([0, len(ngram)]), len(ngram)
                )
                counts[hash_to_buckets(hashes, FEATURE_BITS).item()] += 1
        logit = model.bias + sum(
            model.weights[bucket] * (n / counts.total()) ** 0.5
            for bucket, n in counts.items()
        )
        return 1 / (1 + np.exp(-logit))

    texts = [*corpus.EDGE_CASE_TEXTS, random_text("scored", 200), "again " * 30]
    scores = index_by_key(
        score_quality(
            documents(spark, [make_document(1, text) for text in texts]), model
        ),
        "text",
        "p_good",
    )
    assert scores == pytest.approx(
        {text: compute_probability(text or "") for text in texts}, abs=1e-6
    )


def test_empty_input_returns_no_scores(spark):
    assert score_quality(documents(spark, []), constant_model(0.7)).collect() == []


def test_metrics_at_thresholds_and_on_edge_cases(spark):
    repeated_span = random_text("run", 15)
    expected = {
        "a " * 8: (8, 8, 0, 0, 0, True),
        "a " * 9: (9, 9, 0, 0, 9, True),
        "é<b>\n \n \né<b>\né<b> \n#*$%&|\né<b>": (5, 22, 14, 2, 0, True),
    }
    threshold_cases = {random_text(1, 19): True, random_text(1, 20): False}
    threshold_cases |= {
        f"{repeated_span} {random_text(2, 70)} {repeated_span}": False,
        f"{repeated_span} {random_text(2, 69)} {repeated_span}": True,
    }
    rows = [
        make_document(doc_id, text)
        for doc_id, text in enumerate([*expected, *threshold_cases])
    ] + edge_case_documents()
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "kept", "N_WORDS", "fields"
    )
    actual = as_dicts(score_quality(docs, constant_model(0.7)))
    corpus.assert_columns_preserved(actual, "fields")
    assert [row["n_words"] for row in actual] == [
        len(words_of(row["text"])) for row in rows
    ]
    assert [row["word_chars"] for row in actual] == [
        len("".join(words_of(row["text"]))) for row in rows
    ]
    assert index_by_key(actual[:3], "text", *METRIC_COLUMNS) == expected
    assert index_by_key(actual[3:7], "text", "base_failed") == threshold_cases
    assert {(row["base_failed"], row["kept"], row["tier"]) for row in actual} == {
        (1, 0, "rejected"),
        (0, 1, "medium"),
    }


@pytest.mark.parametrize(
    ("labels", "probability"),
    [
        ([], 1 / 2),
        ([(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, None), (9, 0), (None, 0)], 2 / 3),
    ],
    ids=["none", "one_usable"],
)
def test_model_falls_back_to_class_prior_with_fewer_than_two_classes(
    spark, labels, probability
):
    docs = documents(
        spark,
        [
            make_document(1, "good"),
            make_document(2, "disputed"),
            make_document(3, None),
            make_document(4, "unlabelled"),
            make_document(None, "x"),
        ],
    )
    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    assert not model.weights.any() and model.bias == pytest.approx(
        constant_model(probability).bias
    )


def test_bounded_sample_respects_limits_and_includes_minority_class(spark):
    rows = [
        make_document(doc_id, f"{doc_id:010d}", "rare" if doc_id == 77 else "common")
        for doc_id in range(500)
    ]
    docs = documents(spark, rows * 2).select("text", "lang")
    assert len(as_dicts(bounded_sample(docs, max_rows=100, max_bytes=95))) == 9
    balanced = bounded_sample(docs, max_rows=3, max_bytes=1_000, balanced_by="lang")
    assert sorted(row.lang for row in balanced.collect()) == [
        "common",
        "common",
        "rare",
    ]
