"""Compute exact token counts with a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back to the
worker-local cache, and then to the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import (
    iter_chunks,
    compute_fingerprints,
    apply_text_udf,
    segment_sums,
)
from ledgerflow.llm.vocabulary import SharedEncoder
from ledgerflow.operators.sizing import repartition_if_small

SAMPLE_TASKS = 4
MAX_LISTED_BYTES = 64
CHUNK_BYTES = 2 << 20


def with_token_counts(
    docs: DataFrame,
    tokenizer: str,
    table_entries: int = 100_000,
    sample_docs: int = 2_000,
) -> DataFrame:
    """Add `n_tokens`, the token count of `text` when encoded with the vocabulary file `tokenizer`.

    BOS and EOS tokens are excluded, and null or empty texts count as 0. The broadcast table holds at most
    `table_entries` pre-tokens, sampled from about `sample_docs` documents; both settings only affect performance.
    Very long texts are processed in their own chunk, without truncation.
    """
    docs = repartition_if_small(docs)
    encoder = SharedEncoder(docs.sparkSession, tokenizer)
    frequent_entries = _frequent_pre_tokens(docs, encoder, table_entries, sample_docs)
    lookup_table = docs.sparkSession.sparkContext.broadcast(
        build_hash_table(*frequent_entries)
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens = encoder.get().split(texts)
        lengths = probe_hash_table(
            *lookup_table.value, compute_fingerprints(pre_tokens.distinct)
        )
        is_miss = lengths < 0
        lengths[is_miss] = encoder.get().lengths(
            pre_tokens.distinct.filter(pa.array(is_miss))
        )
        return pa.array(segment_sums(lengths[pre_tokens.codes], pre_tokens.bounds))

    return docs.withColumn(
        "n_tokens", apply_text_udf(count_tokens, "bigint", CHUNK_BYTES)
    )


def build_hash_table(
    keys: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear-probing hash table with load factor <= 0.5 and nine bytes per slot. Empty slots have length -1."""
    capacity = 1 << (2 * len(keys)).bit_length()
    slot_keys = np.zeros(capacity, np.uint64)
    slot_lengths = np.full(capacity, -1, np.int8)
    slots = keys % capacity
    while len(keys):
        is_empty = slot_lengths[slots] < 0
        slot_keys[slots[is_empty]] = keys[is_empty]
        is_inserted = slot_keys[slots] == keys
        slot_lengths[slots[is_inserted]] = lengths[is_inserted]
        keys = keys[~is_inserted]
        lengths = lengths[~is_inserted]
        slots = (slots[~is_inserted] + 1) % capacity
    return slot_keys, slot_lengths


def probe_hash_table(
    slot_keys: np.ndarray, slot_lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the stored length for each key, or -1 if the key is missing."""
    slots = keys % len(slot_keys)
    pending_idx = np.arange(len(keys))
    while len(pending_idx):
        probe_slots = slots[pending_idx]
        pending_idx = pending_idx[
            (slot_lengths[probe_slots] >= 0)
            & (slot_keys[probe_slots] != keys[pending_idx])
        ]
        slots[pending_idx] = (slots[pending_idx] + 1) % len(slot_keys)
    return slot_lengths[slots].astype(np.int64)


def _frequent_pre_tokens(
    docs: DataFrame, encoder: SharedEncoder, entries: int, sample_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints and token counts of the most frequent pre-tokens in a sample.

    A few tasks each emit only their top `entries`, which bounds the data collected to the driver.
    """
    fraction = min(sample_docs / max(docs.count(), 1), 1.0)
    sample_df = (
        docs.select(F.col("text").cast("string"))
        .sample(fraction, seed=0)
        .repartition(SAMPLE_TASKS)
    )
    partial_counts_df = sample_df.mapInArrow(
        partial(_most_frequent, encoder, entries),
        "key bigint, length bigint, uses bigint",
    )
    total_counts = (
        partial_counts_df.toArrow()
        .group_by(["key", "length"])
        .aggregate([("uses", "sum")])
    )
    top_entries = total_counts.sort_by([("uses_sum", "descending")]).slice(0, entries)
    return (
        top_entries["key"].to_numpy().view(np.uint64),
        top_entries["length"].to_numpy(),
    )


def _most_frequent(
    encoder: SharedEncoder, entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for pre_tokens in map(
            encoder.get().split, iter_chunks(batch["text"], CHUNK_BYTES)
        ):
            chunk_counts = zip(
                pre_tokens.distinct.to_pylist(), np.bincount(pre_tokens.codes).tolist()
            )
            counts.update(
                {
                    pre_token: count
                    for pre_token, count in chunk_counts
                    if count > 1 and len(pre_token) <= MAX_LISTED_BYTES
                }
            )
            counts = Counter(dict(counts.most_common(entries)))
    top_pre_tokens = pa.array(list(counts), pa.large_binary())
    lengths = encoder.get().lengths(top_pre_tokens)
    columns = {
        "key": compute_fingerprints(top_pre_tokens).view(np.int64),
        "length": lengths,
        "uses": np.fromiter(counts.values(), np.int64),
    }
    yield pa.record_batch(columns).filter(pa.array(lengths <= np.iinfo(np.int8).max))
