"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its hashed prefixes, suffixes and inner n-grams over UTF-8 bytes, plus a lexicon feature.
Learned transitions use neighbouring words to disambiguate words shared by several languages. Only document-level
labels are available, so the CRF is trained on chains spliced from runs of words from different documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import batches
from ledgerflow.llm.batches import (
    TokenizedTexts,
    sizes_to_bounds,
    hash_to_buckets,
    compute_fingerprints,
    segment_ids,
    to_byte_buffer,
    segment_sums,
    hash_windows,
)
from ledgerflow.llm.chains import forward_backward
from ledgerflow.llm.frames import bounded_sample, with_struct_fields
from ledgerflow.llm.lbfgs import minimise
from ledgerflow.operators.sizing import repartition_if_small

UNDETERMINED = "und"
FEATURE_BITS = 16
INNER_GRAMS = (2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)
# Minimum occurrences for a word to enter the lexicon, and the share in one language that makes it exclusive to it.
MIN_LEXICON_COUNT = 3
EXCLUSIVE_SHARE = 0.9
MEAN_RUN_WORDS = 16
CHAIN_WORDS = 64
L2_PENALTY = 1.0
MAX_ITERATIONS = 30
# Inference chunk size per task, measured as text bytes times the number of languages.
CHUNK_CELLS = 10 << 20
PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, length: bigint, lang: string>>"
MODEL_SCHEMA = (
    "languages array<string>, lexicon_words array<bigint>, lexicon_features array<bigint>, "
    "weights array<double>, transitions array<double>"
)


class LanguageModel(NamedTuple):
    languages: list[str]
    lexicon_words: np.ndarray
    """Sorted word fingerprints."""
    lexicon_features: np.ndarray
    """The feature index of each lexicon word, encoding its dominant language and whether it is exclusive to it."""
    weights: np.ndarray
    """One row per language and one column per feature."""
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame, max_rows: int = 1_000, max_bytes: int = 2 << 20, seed: int = 0
) -> LanguageModel:
    """Train the CRF on the `text` and `lang` of at most `max_rows` documents with at most `max_bytes` of text.

    The sample is stratified by language so that rare languages are represented. Rows with a null language or no
    letters are excluded. If no rows remain, the model always predicts `und`. Training runs in a single task.
    """
    valid_df = docs.select("text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    sample_df = bounded_sample(valid_df, max_rows, max_bytes, balanced_by="lang")
    model_table = (
        sample_df.repartition(1)
        .mapInArrow(partial(_train_model_batch, seed), MODEL_SCHEMA)
        .toArrow()
    )
    if not len(model_table):
        return _train(pa.table({"text": [UNDETERMINED], "lang": [UNDETERMINED]}), seed)
    languages, words, features, *matrices = (
        column[0].values for column in model_table.columns
    )
    matrices = (matrix.to_numpy().reshape(len(languages), -1) for matrix in matrices)
    return LanguageModel(
        languages.to_pylist(),
        words.to_numpy().view(np.uint64),
        features.to_numpy(),
        *matrices,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `spans`, computed from the full `text`. No other column is used.

    The prediction is the language with the highest expected share of letters, so scripts without spaces are not
    underweighted, and the score is that share. Ties go to the first language in code point order. A span is a run of
    words with the same most probable `lang`, with `start` and `length` measured in words. Null texts and texts with
    no letters get `und`, a score of 0 and no spans. Each text is processed as a single chain regardless of length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    chunk_bytes = CHUNK_CELLS // max(len(model.languages), 4)
    predictions = batches.apply_text_udf(
        lambda texts: _predict(LanguageModel(*broadcast_model.value), texts),
        PREDICTION_SCHEMA,
        chunk_bytes,
    )
    return with_struct_fields(repartition_if_small(docs), predictions)


def _train_model_batch(
    seed: int, sample: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a model and yield it as one row of flat lists. Yield nothing if the sample is empty."""
    if non_empty_batches := list(filter(len, sample)):
        languages, words, features, weights, transitions = _train(
            pa.Table.from_batches(non_empty_batches), seed
        )
        flat_fields = (
            languages,
            words.view(np.int64),
            features,
            weights.ravel(),
            transitions.ravel(),
        )
        yield pa.record_batch(
            [pa.array([values]) for values in flat_fields], names=LanguageModel._fields
        )


def _train(sample: pa.Table, seed: int) -> LanguageModel:
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = sample["lang"].combine_chunks().dictionary_encode()
    words = _normalize_words(sample["text"].combine_chunks())
    labels = languages.indices.to_numpy()[segment_ids(words.bounds)]
    lexicon = _build_lexicon(words, labels, len(languages.dictionary))
    order = _shuffle_word_runs(words.bounds, np.random.default_rng(seed))
    chains = TokenizedTexts(
        words.distinct,
        words.codes[order],
        np.append(np.arange(0, len(order), CHAIN_WORDS), len(order)),
    )
    crf_params = _fit_crf(
        _extract_features(words.distinct, *lexicon),
        chains,
        labels[order],
        len(languages.dictionary),
    )
    return LanguageModel(languages.dictionary.to_pylist(), *lexicon, *crf_params)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words = _normalize_words(texts)
    scores = _compute_scores(
        _extract_features(words.distinct, model.lexicon_words, model.lexicon_features),
        model.weights,
    )
    marginals = forward_backward(
        scores[words.codes], model.transitions, words.bounds
    ).marginals
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    letter_counts = segment_sums(word_lengths, words.bounds)
    language_shares = (
        segment_sums(marginals * word_lengths[:, None], words.bounds)
        / np.maximum(letter_counts, 1)[:, None]
    )
    languages = pa.array([*model.languages, UNDETERMINED])

    text_idx = segment_ids(words.bounds)
    labels = marginals.argmax(axis=1)
    starts = np.flatnonzero(
        (np.diff(labels, prepend=-1) != 0) | (np.diff(text_idx, prepend=-1) != 0)
    )
    lengths = np.diff(starts, append=len(labels))
    has_letters = letter_counts[text_idx[starts]] > 0
    starts = starts[has_letters]
    lengths = lengths[has_letters]
    spans = batches.make_struct_array(
        start=starts - words.bounds[text_idx[starts]],
        length=lengths,
        lang=languages.take(labels[starts]),
    )
    return batches.make_struct_array(
        lang_pred=languages.take(
            np.where(
                letter_counts > 0, language_shares.argmax(axis=1), len(model.languages)
            )
        ),
        score=language_shares.max(axis=1).round(9),
        spans=batches.make_list_array(spans, np.searchsorted(starts, words.bounds)),
    )


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and strip non-letters. Words with no letters are kept as empty strings."""
    words = batches.split_words(texts)
    normalized = TokenizedTexts.of(
        pc.utf8_lower(pc.replace_substring_regex(words.distinct, r"\PL+", "")),
        words.bounds,
    )
    return TokenizedTexts(
        normalized.distinct, normalized.codes[words.codes], words.bounds
    )


def _extract_features(
    words: pa.Array, lexicon_words: np.ndarray, lexicon_features: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the feature indices and their per-word bounds for each feature group."""
    data, bounds = to_byte_buffer(words)
    feature_groups = []
    for width in sorted({*INNER_GRAMS, *AFFIX_LENGTHS}):
        ngrams, ngram_bounds = hash_windows(data, bounds, width)
        if width in INNER_GRAMS:
            feature_groups.append((hash_to_buckets(ngrams, FEATURE_BITS), ngram_bounds))
        if width in AFFIX_LENGTHS:
            has_ngrams = np.diff(ngram_bounds) > 0
            affixes = np.column_stack(
                [
                    ~ngrams[ngram_bounds[:-1][has_ngrams]],
                    ngrams[ngram_bounds[1:][has_ngrams] - 1] * 3,
                ]
            )
            feature_groups.append(
                (
                    hash_to_buckets(affixes.ravel(), FEATURE_BITS),
                    2 * sizes_to_bounds(has_ngrams),
                )
            )
    fingerprints = compute_fingerprints(words)
    in_lexicon = np.isin(fingerprints, lexicon_words)
    return [
        *feature_groups,
        (
            lexicon_features[np.searchsorted(lexicon_words, fingerprints[in_lexicon])],
            sizes_to_bounds(in_lexicon),
        ),
    ]


def _compute_scores(
    feature_groups: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            sum(
                segment_sums(row[features], bounds)
                for features, bounds in feature_groups
            )
            for row in weights
        ]
    )


def _build_lexicon(
    words: TokenizedTexts, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    flat_idx = words.codes.astype(np.int64) * n_languages + labels
    counts = np.bincount(flat_idx, minlength=len(words.distinct) * n_languages).reshape(
        -1, n_languages
    )
    is_exclusive = counts.max(axis=1) >= EXCLUSIVE_SHARE * counts.sum(axis=1)
    features = (1 << FEATURE_BITS) + 2 * counts.argmax(axis=1) + is_exclusive
    in_lexicon = (counts.sum(axis=1) >= MIN_LEXICON_COUNT) & (
        pc.binary_length(words.distinct).to_numpy() > 0
    )
    fingerprints = compute_fingerprints(words.distinct)[in_lexicon]
    return np.sort(fingerprints), features[in_lexicon][np.argsort(fingerprints)]


def _shuffle_word_runs(bounds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Split each document into random runs of words and return all word indices with the runs shuffled."""
    run_bounds = np.union1d(
        bounds, np.flatnonzero(rng.random(bounds[-1]) < 1 / MEAN_RUN_WORDS)
    )
    return np.concatenate(
        [np.arange(*run) for run in rng.permutation(list(pairwise(run_bounds)))]
    )


def _fit_crf(
    feature_groups: list[tuple[np.ndarray, np.ndarray]],
    chains: TokenizedTexts,
    labels: np.ndarray,
    n_languages: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and transitions by maximising the L2-regularised conditional log-likelihood."""
    n_features = (1 << FEATURE_BITS) + 2 * n_languages
    positions = np.arange(len(labels))
    non_initial_idx = np.flatnonzero(batches.places(chains.bounds))
    observed_transitions = np.zeros((n_languages, n_languages))
    np.add.at(
        observed_transitions, (labels[non_initial_idx - 1], labels[non_initial_idx]), 1
    )
    features = np.concatenate([features for features, _ in feature_groups])
    feature_word_idx = np.concatenate(
        [segment_ids(bounds) for _, bounds in feature_groups]
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[: -(n_languages**2)].reshape(n_languages, -1), params[
            -(n_languages**2) :
        ].reshape(n_languages, -1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        scores = _compute_scores(feature_groups, weights)[chains.codes]
        errors, expected_transitions, log_partition = forward_backward(
            scores, transitions, chains.bounds
        )
        errors[positions, labels] -= 1
        word_errors = (
            np.bincount(chains.codes, column, len(chains.distinct))
            for column in errors.T
        )
        gradient = [
            np.bincount(features, error[feature_word_idx], n_features)
            for error in word_errors
        ]
        loss = (
            log_partition
            - scores[positions, labels].sum()
            - (observed_transitions * transitions).sum()
        )
        return (
            loss + L2_PENALTY / 2 * (params @ params),
            np.concatenate([*gradient, *(expected_transitions - observed_transitions)])
            + L2_PENALTY * params,
        )

    initial_params = np.zeros(n_languages * (n_features + n_languages))
    unpack_params(initial_params)[1][:] = np.log(
        (observed_transitions + 1)
        / (observed_transitions + 1).sum(axis=1, keepdims=True)
    )
    return unpack_params(minimise(objective, initial_params, MAX_ITERATIONS))
