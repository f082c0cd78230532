"""Vectorised text operations on Arrow batches, for steps that run in Python workers.

Values for multiple texts are stored in one flat array, with their offsets in `bounds`: the values for text `i` are at
`bounds[i]:bounds[i + 1]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048
# The odd integer nearest to 2 ** 64 divided by the golden ratio. Its multiples are well distributed modulo 2 ** 64.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, where `codes` indexes into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def hashes(self) -> np.ndarray:
        return compute_fingerprints(self.distinct)[self.codes]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to the `text` column in size-limited chunks. Nulls are passed as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_chunks(texts, chunk_bytes))

    # Mark the UDF nondeterministic so that predicate pushdown does not evaluate it twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()("text")


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of at most `max_bytes` without splitting texts; an oversized text gets its own chunk."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds, start = to_byte_buffer(texts)[1], 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1 - start
        )
        num_rows = int(np.clip(rows_within_limit, 1, CHUNK_ROWS))
        yield texts.slice(start, num_rows)
        start += num_rows


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def make_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in a string or binary array, along with the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer of any element width and its offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    split = pc.ascii_split_whitespace(texts)
    tokens = split.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return TokenizedTexts.of(
        tokens.filter(pa.array(non_empty)),
        sizes_to_bounds(non_empty)[split.offsets.to_numpy()],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, with per-text offsets. Unlike `split_words`, this allocates no strings."""
    data, bounds = to_byte_buffer(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[bounds] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    return _hash_spans(data, starts, ends - starts), np.searchsorted(starts, bounds)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each span's 8-byte blocks. Each block is hashed with its distance from the span's end."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_bounds = sizes_to_bounds((lengths[long_spans] - 1) // 8)
    span = long_spans[segment_ids(tail_bounds)]
    offset = 8 * (places(tail_bounds) + 1)
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(starts[span] + offset, lengths[span] - offset), tail_bounds[:-1]
    )
    return hashes


def compute_fingerprints(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers in which each input bit affects all outputs."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_windows(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of `width` 64-bit values within a text, returning the hashes and per-text offsets."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    is_valid = np.ones(num_windows, bool)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 29
        hashes += values[shift : shift + num_windows]
        if shift:
            cross_boundary_starts = bounds - shift
            is_valid[
                cross_boundary_starts[
                    (cross_boundary_starts >= 0) & (cross_boundary_starts < num_windows)
                ]
            ] = False
    return hashes[is_valid], sizes_to_bounds(np.maximum(np.diff(bounds) - width + 1, 0))


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit values uniformly to `0 .. 2 ** bits - 1` using multiplicative hashing."""
    return ((hashes * 0xBF58476D1CE4E5B9) >> (64 - bits)).astype(np.int32)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def places(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each value within its text."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each text's values, which may be rows of a matrix. A text with no values sums to 0."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(
        (len(non_empty), *values.shape[1:]),
        values.dtype if values.dtype.kind == "f" else np.int64,
    )
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals
