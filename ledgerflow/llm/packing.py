"""Pack documents into training sequences along a space-filling curve, so that related texts share a sequence.

Each document's hashed token counts are projected to a few dimensions and mapped to a Hilbert curve key. Documents
are range-sorted by that key, concatenated and split into sequences. Only keys and lengths are sorted; token IDs
are computed once and shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import (
    sizes_to_bounds,
    hash_to_buckets,
    from_byte_buffer,
    apply_text_udf,
    segment_ids,
    places,
    to_byte_buffer,
    make_struct_array,
)
from ledgerflow.llm.ordering import with_offsets
from ledgerflow.llm.vocabulary import SharedEncoder
from ledgerflow.operators.sizing import repartition_if_small
from ledgerflow.sources.files import materialize

HASH_BITS = 10
CURVE_DIMENSIONS = 6
CURVE_BITS = 10
CHUNK_BYTES = 2 << 20
PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences. Only the last sequence can be short.

    Each `text` is encoded with the vocabulary file `tokenizer` and terminated with `end_id`; a null or empty text
    yields only `end_id`. Every row is a document, including duplicates and rows with a null `doc_id`.
    Other columns are ignored. Ties on the curve key are broken by `doc_id`, then by text hash, so the output is
    deterministic. Long texts are encoded without truncation and span as many sequences as needed.

    Returns one row per piece: `doc_id`, `curve_key`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (in the sequence) and `ids`, as little-endian unsigned 32-bit integers.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    projection = np.random.default_rng(seed).standard_normal(
        (1 << HASH_BITS, CURVE_DIMENSIONS)
    )
    encode = partial(
        _encode, SharedEncoder(docs.sparkSession, tokenizer), end_id, projection
    )
    encoded_df = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        apply_text_udf(
            encode, "curve_key bigint, doc_tokens bigint, ids binary", CHUNK_BYTES
        ).alias("encoded"),
    )
    materialized_df = materialize(
        encoded_df.selectExpr(
            "doc_id", "text_hash", "encoded.*", "monotonically_increasing_id() row_no"
        )
    )
    offsets_df = with_offsets(
        materialized_df.drop("ids"),
        "first",
        "doc_tokens",
        ["curve_key", "doc_id", "text_hash"],
    )
    joined_df = materialized_df.drop("text_hash").join(
        offsets_df.select("row_no", "first").hint("shuffle_hash"), "row_no"
    )
    id_type = materialized_df.schema["doc_id"].dataType.simpleString()
    return joined_df.mapInArrow(
        partial(_split_into_pieces, sequence_length),
        f"doc_id {id_type}, curve_key bigint, {PIECE_SCHEMA}",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    Short sequences are padded with `pad_id`, unless their length is a power of two and thus a valid batch shape.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias("pieces"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = F.rpad("ids", 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, F.col("ids"))
        .otherwise(padded_ids)
        .alias("ids"),
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of `points`, given integer coordinates below `2 ** bits`.

    Vectorized implementation of Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = points.T.astype(np.int64)
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for mask in bit_masks:
        for axis in axes:
            is_set = (axis & mask) != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(points), np.int64)
    for mask in bit_masks:
        for axis in axes:
            # The interleaved bits are the key's Gray code, so decode each by XOR with the previous key bit.
            keys = (keys << 1) | ((keys & 1) ^ ((axis & mask) != 0))
    return keys


def _encode(
    encoder: SharedEncoder, end_id: int, projection: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    token_ids, bounds = encoder.get().encode(texts)
    token_ids = np.insert(token_ids, bounds[1:], end_id)
    bounds = bounds + np.arange(len(bounds))
    return make_struct_array(
        curve_key=_curve_keys(token_ids, bounds, projection),
        doc_tokens=np.diff(bounds),
        ids=from_byte_buffer(token_ids, bounds).cast(pa.binary()),
    )


def _curve_keys(
    token_ids: np.ndarray, bounds: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    flat_indices = (segment_ids(bounds) << HASH_BITS) | hash_to_buckets(
        token_ids.astype(np.uint64), HASH_BITS
    )
    counts = np.bincount(
        flat_indices, minlength=(len(bounds) - 1) << HASH_BITS
    ).reshape(-1, 1 << HASH_BITS)
    # Square roots of relative frequencies form a unit vector, so its projections are standard normal and the
    # sigmoid makes them roughly uniform.
    points = np.sqrt(counts / np.diff(bounds)[:, None]) @ projection
    return hilbert_keys(
        ((1 << CURVE_BITS) - 1) / (1 + np.exp(-1.7 * points)), CURVE_BITS
    )


def _split_into_pieces(
    sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        doc_starts = batch["first"].to_numpy()
        doc_sizes = batch["doc_tokens"].to_numpy()
        piece_bounds = sizes_to_bounds(
            (doc_starts + doc_sizes - 1) // sequence_length
            - doc_starts // sequence_length
            + 1
        )
        doc_idx = segment_ids(piece_bounds)
        sequence_ids = doc_starts[doc_idx] // sequence_length + places(piece_bounds)
        piece_starts = np.maximum(sequence_ids * sequence_length, doc_starts[doc_idx])
        piece_lengths = (
            np.minimum(
                (sequence_ids + 1) * sequence_length, (doc_starts + doc_sizes)[doc_idx]
            )
            - piece_starts
        )
        data = to_byte_buffer(batch["ids"])[0]
        token_ids = data.view(f"<u{len(data) // doc_sizes.sum()}").astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "curve_key": batch["curve_key"].take(doc_idx),
                "start": piece_starts - doc_starts[doc_idx],
                "length": piece_lengths,
                "doc_tokens": doc_sizes[doc_idx],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "ids": from_byte_buffer(token_ids, sizes_to_bounds(piece_lengths)).cast(
                    pa.binary()
                ),
            }
        )
