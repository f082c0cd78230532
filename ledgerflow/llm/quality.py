"""Score document quality with two base rules and a calibrated classifier over hashed n-grams.

The classifier is a logistic regression on word 1- and 2-grams and on character 2- and 4-grams, counted in UTF-8
bytes. It is trained on a bounded sample of labelled rows. Platt scaling on out-of-fold margins converts its
margin to a probability, so that fixed thresholds are comparable across corpora. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import batches
from ledgerflow.llm.batches import (
    TokenizedTexts,
    hash_to_buckets,
    segment_ids,
    to_byte_buffer,
    mix64,
    segment_sums,
    hash_windows,
)
from ledgerflow.llm.frames import (
    WORD_PATTERN,
    bounded_sample,
    text_or_empty,
    with_struct_fields,
)
from ledgerflow.llm.lbfgs import minimise
from ledgerflow.operators.sizing import repartition_if_small

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 4)
FEATURE_BITS = 17
FOLDS = 3
L2_PENALTY = 0.05
MAX_ITERATIONS = 20
SCORES_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint, p_good double"


@dataclass(frozen=True)
class Thresholds:
    """Fixed thresholds for quality filtering."""

    min_words: int = 20
    max_repeat_percent: int = 30
    keep: float = 0.5
    """Minimum probability required to keep a document."""
    high: float = 0.9
    """Minimum probability required for the `high` tier."""


class QualityModel(NamedTuple):
    """Linear model where `features @ weights + bias` is the calibrated log-odds that a text is good."""

    weights: np.ndarray
    bias: float


class Features(NamedTuple):
    """CSR matrix with one unit-norm row per text, holding the square roots of hashed n-gram relative frequencies."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.buckets] * self.values, self.bounds)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.buckets,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            1 << FEATURE_BITS,
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, max_bytes: int = 6 << 20
) -> QualityModel:
    """Train the classifier on at most `max_rows` labelled documents with at most `max_bytes` of text.

    `labels` maps `doc_id` to a `quality` of 1 (good) or 0. Labels that are null, conflict or have no matching
    document with text are dropped. With fewer than two classes, the model predicts the smoothed positive rate
    for every text, which is 0.5 when there are no labels.
    """
    mean_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("good"))
    )
    valid_labels_df = mean_labels_df.filter(F.col("good").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    sampled_labels_df = docs.sparkSession.createDataFrame(
        sampled_labels_df.toArrow(), sampled_labels_df.schema
    )
    examples_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("text", "good")
    )
    sample_df = bounded_sample(examples_df, max_rows, max_bytes)
    params = (
        sample_df.repartition(1)
        .mapInArrow(_fit_sample, "weight double")
        .toArrow()["weight"]
        .to_numpy()
    )
    return (
        QualityModel(params[:-1], float(params[-1]))
        if len(params)
        else QualityModel(np.zeros(1 << FEATURE_BITS), 0.0)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics for each `text`, the probability `p_good`, a `tier` and the `kept` flag.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
    that duplicate an earlier line) and `n_repeat_words` (words covered by an 8-gram that repeats within the text).
    `base_failed` flags too few words or too many repeated ones. A document is kept if it passes the base rules and
    `p_good` meets the threshold. Kept documents have the tier `high` or `medium`; the rest are `rejected`.
    Null text is treated as empty and fails the minimum word count. Long texts are scored without truncation.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def score_batch(texts: pa.Array) -> pa.StructArray:
        words, (data, bounds) = batches.split_words(texts), to_byte_buffer(texts)
        return batches.make_struct_array(
            n_words=np.diff(words.bounds),
            word_chars=segment_sums(
                pc.utf8_length(words.distinct).to_numpy()[words.codes], words.bounds
            ),
            n_symbols=segment_sums(
                np.isin(np.arange(256), list(SYMBOLS))[data], bounds
            ),
            n_repeat_words=_count_repeated_words(words),
            p_good=_sigmoid(
                _extract_features(texts, words).times(weights.value) + bias
            ),
        )

    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    base_failed = (F.col("n_words") < thresholds.min_words) | too_repetitive
    is_kept = ~base_failed & (F.col("p_good") >= thresholds.keep)
    return with_struct_fields(
        repartition_if_small(docs), batches.apply_text_udf(score_batch, SCORES_SCHEMA)
    ).withColumns(
        {
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "bigint"
            ),
            "base_failed": base_failed,
            "tier": F.when(~is_kept, "rejected")
            .when(F.col("p_good") >= thresholds.high, "high")
            .otherwise("medium"),
            "kept": is_kept,
        }
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    hashes, bounds = hash_windows(
        mix64(words.codes.astype(np.uint64) + 1), words.bounds, REPEAT_WINDOW
    )
    text_idx = segment_ids(bounds)
    _, inverse, counts = np.unique(
        hashes + text_idx.astype(np.uint64), return_inverse=True, return_counts=True
    )
    starts = (words.bounds[text_idx] + batches.places(bounds))[counts[inverse] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def _extract_features(texts: pa.Array, words: TokenizedTexts) -> Features:
    data, byte_bounds = to_byte_buffer(texts)
    ngram_specs = (
        (words.hashes(), words.bounds, WORD_GRAMS),
        (data, byte_bounds, CHARACTER_GRAMS),
    )
    ngrams = (
        hash_windows(values, bounds, width)
        for values, bounds, widths in ngram_specs
        for width in widths
    )
    flat_indices = [
        (segment_ids(bounds) << FEATURE_BITS) | hash_to_buckets(hashes, FEATURE_BITS)
        for hashes, bounds in ngrams
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    bounds = np.searchsorted(
        flat_indices, np.arange(len(texts) + 1, dtype=np.int32) << FEATURE_BITS
    )
    frequencies = counts / np.repeat(segment_sums(counts, bounds), np.diff(bounds))
    return Features(
        flat_indices & ((1 << FEATURE_BITS) - 1),
        np.sqrt(frequencies, dtype=np.float32),
        bounds,
    )


def _fit_sample(sample: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the fitted weights followed by the bias. The sample is bounded, so its features fit in one task."""
    rows = sorted(
        row
        for batch in sample
        for row in zip(batch["good"].to_pylist(), batch["text"].to_pylist())
    )
    labels = np.array([label for label, _ in rows])
    texts = pa.array([text for _, text in rows], pa.large_string())
    if len(set(labels)) == 2:
        params = _fit_calibrated(
            [
                _extract_features(chunk, batches.split_words(chunk))
                for chunk in batches.iter_chunks(texts)
            ],
            labels,
        )
    else:
        params = np.append(
            np.zeros(1 << FEATURE_BITS),
            np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)),
        )
    yield pa.record_batch({"weight": params})


def _fit_calibrated(
    feature_chunks: Sequence[Features], labels: np.ndarray
) -> np.ndarray:
    """Average the per-fold models and calibrate the result with Platt scaling on out-of-fold margins."""
    fold_ids = np.arange(len(labels)) % FOLDS
    fold_params = [
        _fit_logistic(feature_chunks, labels, fold_ids != held_out)
        for held_out in range(FOLDS)
    ]
    margins = np.choose(
        fold_ids, [_margins(feature_chunks, params) for params in fold_params]
    )
    slope, intercept = _fit_platt(margins, labels)
    mean_params = np.mean(fold_params, axis=0)
    return np.append(slope * mean_params[:-1], slope * mean_params[-1] + intercept)


def _fit_logistic(
    feature_chunks: Sequence[Features], labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on the rows in `train_mask` and return the weights followed by the bias."""
    chunk_ends = np.cumsum([len(chunk.bounds) - 1 for chunk in feature_chunks])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _margins(feature_chunks, params)
        errors = (_sigmoid(margins) - labels) * train_mask
        gradient = sum(
            chunk.transposed_times(chunk_errors)
            for chunk, chunk_errors in zip(feature_chunks, np.split(errors, chunk_ends))
        )
        loss = (
            np.logaddexp(0, margins) - labels * margins
        ) @ train_mask + L2_PENALTY / 2 * (params @ params)
        return loss, np.append(gradient, errors.sum()) + L2_PENALTY * params

    return minimise(objective, np.zeros((1 << FEATURE_BITS) + 1), MAX_ITERATIONS)


def _fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the slope finite; it is 0 if the margins are no better than chance."""
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ params
        return (np.logaddexp(0, logits) - targets * logits).sum(), (
            _sigmoid(logits) - targets
        ) @ design_matrix

    slope, intercept = minimise(objective, np.array([1.0, 0.0]), 50)
    return (
        (slope, intercept)
        if slope > 0
        else (0.0, np.log(targets.sum() / (1 - targets).sum()))
    )


def _margins(feature_chunks: Sequence[Features], params: np.ndarray) -> np.ndarray:
    return (
        np.concatenate([chunk.times(params) for chunk in feature_chunks]) + params[-1]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
