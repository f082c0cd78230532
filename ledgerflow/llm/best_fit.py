"""Bin-pack documents into training sequences, splitting only those longer than a sequence (Ding et al., ICML 2024).

Best-fit decreasing assigns each piece, longest first, to the sequence with the least free space that can hold it.
This implementation assigns pieces in parallel, in rounds:

1. Open new sequences according to a lower bound on what the pending pieces need. Each sequence provides one slot per
   multiple of the longest pending piece that fits in its free space, so no combination of pieces can overflow it.
   A sequence with less free space provides a single slot.
2. Range-sort slots and pieces together by descending size. In that order the free slots form a stack whose top is
   the current piece's best fit: the smallest slot that can hold it. The sweep needs only the stack depth, a running
   total that is computed per range partition.
3. Pieces competing for the same slot get different depths by rank. Each is matched to the last slot at its depth.
4. Subtract the assigned pieces from the free space. Pieces that hit an empty stack are retried in the next round.

The rounds operate on lengths only. Token ids are computed once and joined to the assignments at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import (
    sizes_to_bounds,
    from_byte_buffer,
    make_list_array,
    apply_text_udf,
    segment_ids,
    places,
    to_byte_buffer,
    make_struct_array,
)
from ledgerflow.llm.ordering import with_offsets, with_ranks
from ledgerflow.llm.vocabulary import SharedEncoder
from ledgerflow.operators import unique_column_name
from ledgerflow.operators.sizing import repartition_if_small
from ledgerflow.sources.files import materialize

CHUNK_BYTES = 2 << 20
_PIECES_SCHEMA = "array<struct<length: bigint, ids_crc32: bigint, ids: binary>>"


def pack_best_fit(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 4096,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents into sequences, splitting only oversized documents into full sequences plus a remainder.

    Each `text` is tokenized in full with the vocabulary file `tokenizer` and terminated with `end_id`; a null or
    empty text yields only `end_id`. Every row is a document, including duplicates and rows with a null `doc_id`.
    Other columns are ignored. Length ties are broken by `doc_id`, `piece` and checksum, so output is deterministic.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids_crc32`, `sequence_id`, `offset` (in the sequence) and `ids`, as little-endian unsigned 32-bit integers.
    `packing.assemble_sequences` concatenates the pieces. If `with_ids` is false, `ids` is neither stored nor returned.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encode_fn = partial(
        _encode_pieces,
        SharedEncoder(docs.sparkSession, tokenizer),
        end_id,
        sequence_length,
        with_ids,
    )
    pieces_df = materialize(
        repartition_if_small(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            apply_text_udf(encode_fn, _PIECES_SCHEMA, CHUNK_BYTES).alias("pieces"),
        )
        .select("doc_id", F.posexplode("pieces").alias("piece", "cut"))
        .select(
            "doc_id", "piece", "cut.*", F.monotonically_increasing_id().alias("row_no")
        )
    )
    assigned_df = assign_sequences(
        pieces_df.drop("ids"),
        sequence_length,
        tie_break=["doc_id", "piece", "ids_crc32"],
    )
    start = (F.col("piece").cast("bigint") * sequence_length).alias("start")
    columns = ["doc_id", "piece", start, "length", "ids_crc32", "sequence_id", "offset"]
    if not with_ids:
        return assigned_df.select(columns)
    joined_df = pieces_df.select("row_no", "ids").join(
        assigned_df.hint("shuffle_hash"), "row_no"
    )
    return joined_df.select(
        *columns, F.arrow_udf(_widen_ids, "binary")("ids", "length").alias("ids")
    )


def assign_sequences(
    pieces_df: DataFrame, capacity: int, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add contiguous, zero-based `sequence_id` and `offset` columns. Each `length` must be from 1 to `capacity`."""
    rank_col = unique_column_name("rank", pieces_df)
    ranked_df = materialize(
        with_ranks(
            pieces_df.drop("sequence_id"), rank_col, [F.desc("length"), *tie_break]
        )
    )
    # Each state row is either a pending piece (`waiting`) or a sequence's free space and its newly `placed` pieces.
    # Two pieces longer than half the capacity cannot share a sequence, so each one opens its own.
    is_long = 2 * F.col("length") > capacity
    state_df = ranked_df.select(
        (~is_long).alias("waiting"),
        F.col(rank_col).alias("id"),
        F.when(is_long, capacity - F.col("length"))
        .otherwise(F.col("length"))
        .alias("size"),
        F.when(is_long, F.array(rank_col)).alias("placed"),
    )
    pending_counts, gap_counts = _collect_size_histograms(state_df, capacity)
    states = [state_df]
    n_sequences = int(gap_counts.sum())
    while pending_counts.any():
        n_new = _min_sequences_needed(pending_counts, gap_counts)
        new_df = pieces_df.sparkSession.range(
            n_sequences, n_sequences + n_new
        ).selectExpr("false", "id", f"{capacity}L")
        gap_counts[capacity] += n_new
        n_sequences += n_new
        states.append(
            _match_pieces_to_slots(
                _build_pieces_and_slots(
                    states[-1].drop("placed").union(new_df), pending_counts, gap_counts
                )
            )
        )
        pending_counts, gap_counts = _collect_size_histograms(states[-1], capacity)

    assignments_df = reduce(DataFrame.union, states).select(
        F.col("id").alias("sequence_id"), F.explode("placed").alias(rank_col)
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(rank_col)
    )
    return (
        ranked_df.join(assignments_df.hint("shuffle_hash"), rank_col)
        .withColumn("offset", end_offset - F.col("length"))
        .drop(rank_col)
    )


def _collect_size_histograms(
    state_df: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count pending pieces and gaps (free space) by size. Only these counts are collected to the driver."""
    counts = np.zeros((2, capacity + 1), np.int64)
    valid_size = F.when(F.col("size") >= F.col("waiting").cast("int"), F.col("size"))
    for is_pending, size, count in (
        state_df.groupBy("waiting", valid_size).count().collect()
    ):
        if size is None:
            raise ValueError(f"every length must be from 1 to {capacity}")
        counts[0 if is_pending else 1, size] = count
    return counts[0], counts[1]


def _min_sequences_needed(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    Pieces of at least a given size fit only in gaps of at least that size, which bounds both token and piece counts.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    excess_tokens, cum_pieces, cum_gaps = (
        np.cumsum(values[::-1])[::-1]
        for values in (
            (pending_counts - gap_counts) * sizes,
            pending_counts,
            gap_counts,
        )
    )
    needed_by_count = (
        -((cum_gaps[size::size].sum() - cum_pieces[size]) // (capacity // size))
        for size in sizes[pending_counts > 0]
    )
    return int(max(0, -(-excess_tokens.max() // capacity), *needed_by_count))


def _build_pieces_and_slots(
    state_df: DataFrame, pending_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Keep pending pieces and explode each usable gap into slots, capped at an even share of the pieces."""
    min_length, max_length = np.flatnonzero(pending_counts)[[0, -1]].tolist()
    max_slots = int(-(-pending_counts.sum() // gap_counts[max_length:].sum()))
    n_copies = F.expr(
        f"if(waiting, 1, greatest(least(size div {max_length}, {max_slots}), 1))"
    ).cast("int")
    return state_df.filter(F.col("size") >= min_length).withColumn(
        "size", F.explode(F.array_repeat("size", n_copies))
    )


def _match_pieces_to_slots(df: DataFrame) -> DataFrame:
    """Run one matching round and return the new state.

    At each stack depth, slots and pieces alternate, with at most one of each per size.
    """
    sort_keys = [F.desc("size"), "waiting", "id"]
    depth_df = with_offsets(
        df.withColumn("step", F.expr("if(waiting, -1, 1)")), "depth", "step", sort_keys
    )
    depth_window = Window.partitionBy(
        F.col("depth") + F.least("step", F.lit(0))
    ).orderBy(*sort_keys)
    matched_df = depth_df.withColumn(
        "taken", F.when(F.col("waiting"), F.lag("id").over(depth_window))
    )
    is_assigned = F.isnotnull("taken")
    grouped = matched_df.groupBy(
        F.col("waiting") & ~is_assigned, F.coalesce("taken", "id")
    )
    remaining_size = F.max("size") - F.sum(
        F.when(is_assigned, F.col("size")).otherwise(0)
    )
    state_df = grouped.agg(
        remaining_size, F.collect_list(F.when(is_assigned, F.col("id")))
    )
    return materialize(state_df.toDF("waiting", "id", "size", "placed"))


def _encode_pieces(
    encoder: SharedEncoder,
    end_id: int,
    sequence_length: int,
    with_ids: bool,
    texts: pa.Array,
) -> pa.ListArray:
    """Tokenize texts and split them into pieces. Until assignment, ids use the narrowest dtype for the vocabulary."""
    ids, bounds = encoder.get().encode(texts)
    ids = np.insert(
        ids.astype(np.promote_types(ids.dtype, np.min_scalar_type(end_id))),
        bounds[1:],
        end_id,
    )
    bounds = bounds + np.arange(len(bounds))
    piece_bounds = sizes_to_bounds(-(-np.diff(bounds) // sequence_length))
    split_offsets = np.append(
        bounds[segment_ids(piece_bounds)] + places(piece_bounds) * sequence_length,
        len(ids),
    )
    ids_uint32 = ids.astype("<u4")
    checksums = np.array(
        [
            zlib.crc32(ids_uint32[start:end])
            for start, end in pairwise(split_offsets.tolist())
        ],
        np.int64,
    )
    serialized_ids = (
        from_byte_buffer(ids, split_offsets).cast(pa.binary())
        if with_ids
        else pa.nulls(len(checksums), pa.binary())
    )
    return make_list_array(
        make_struct_array(
            length=np.diff(split_offsets), ids_crc32=checksums, ids=serialized_ids
        ),
        piece_bounds,
    )


def _widen_ids(ids: pa.Array, lengths: pa.Array) -> pa.Array:
    data = to_byte_buffer(ids)[0]
    bounds = sizes_to_bounds(lengths.to_numpy())
    return from_byte_buffer(
        data.view(f"<u{len(data) // bounds[-1]}").astype("<u4"), bounds
    ).cast(pa.binary())
