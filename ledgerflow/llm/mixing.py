"""Mix sources to target weights by sampling fixed-size blocks of words.

1. Each source's documents are concatenated in pseudorandom order and split into numbered blocks.
2. Each output shard samples its slot count per source from a multinomial distribution. Probabilities are
   proportional to each source's remaining quota, so shards vary while the totals match the targets.
3. A source's n-th slot gets the n-th block of a keyed permutation of its blocks, with a new key for every epoch. No
   block repeats until all have been used, and any task can compute any slot without storing the permutation.
4. Slots are joined to blocks on source and block index, which avoids skew even when one source dominates. A source's
   last slot is truncated to the source's remaining word quota.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import sizes_to_bounds, segment_ids, places, mix64
from ledgerflow.llm.frames import WORD_PATTERN, text_or_empty
from ledgerflow.llm.ordering import with_offsets
from ledgerflow.operators.sizing import repartition_if_small
from ledgerflow.sources.files import materialize

MAX_SOURCES = 100_000
# Each round splits a fixed fraction of every quota across its shards, so rounds can be sampled independently.
SHARDS_PER_ROUND = 16
FEISTEL_ROUNDS = 6
SLOT_COLUMNS = ["shard", "slot", "source_no", "epoch", "block", "words"]

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    share: float = 1.0
    """Word budget of the mix, as a multiple of the corpus word count."""
    max_epochs: int = 3
    """Maximum number of passes over a source, and therefore over any of its words."""
    block_words: int = 256
    shard_blocks: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled mix, which can be read as a usage report, as documents or as blocks."""

    rows: DataFrame
    """Materialized input: `row_no`, `source`, `size`, `text`, and an `others` struct of all columns except `text`."""
    sources: DataFrame
    """Per source: `source_no`, `source`, `source_size` and `target`."""
    pieces: DataFrame
    """Per sampled span: `shard`, `slot`, `offset` in the slot, `epoch`, `row_no`, `start` in the row, and `length`."""
    columns: list[str]

    def usage(self) -> DataFrame:
        """Return per input row: `doc_id`, `size`, `source_size`, `target`, words `taken` (with repeats), `source`."""
        sampled_words = self.pieces.groupBy("row_no").agg(
            F.sum("length").alias("taken")
        )
        report = (
            _join_sources(self.rows, self.sources)
            .join(sampled_words, "row_no", "left")
            .fillna({"taken": 0})
        )
        return report.select(
            "others.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input columns, with one row per contiguous span of `text` sampled from a document in an epoch."""
        starts = F.col("uses.start")
        ends = F.col("uses.end")
        span_texts = _slice_words(
            "text", F.array_except(starts, ends), F.array_except(ends, starts)
        )
        sampled = (
            self._with_uses("row_no", "epoch")
            .withColumn("runs", span_texts)
            .withColumn("text", F.explode("runs"))
        )
        return sampled.select(
            *(
                name if name == "text" else F.col("others")[name].alias(name)
                for name in self.columns
            )
        )

    def blocks(self) -> DataFrame:
        """Return per filled slot: `shard`, `slot`, `source`, `n_words`, `doc_ids` and their newline-joined `text`."""
        span_texts = _slice_words("text", F.col("uses.start"), F.col("uses.end"))
        spans = self._with_uses("row_no").withColumn("parts", span_texts)
        spans = spans.select(
            "others.doc_id", "source", F.inline(F.arrays_zip("uses", "parts"))
        )
        blocks = spans.groupBy("uses.shard", "uses.slot", "source").agg(
            F.sum("uses.length").alias("n_words"),
            F.sort_array(
                F.collect_list(F.struct("uses.offset", "doc_id", "parts"))
            ).alias("pieces"),
        )
        output_columns = {
            "doc_ids": F.col("pieces.doc_id"),
            "text": F.array_join("pieces.parts", "\n"),
        }
        return blocks.withColumns(output_columns).drop("pieces")

    def _with_uses(self, *keys: str) -> DataFrame:
        """Group spans by `keys` before joining them to their rows, so a long text is not duplicated per block."""
        span = F.struct(
            "start",
            F.expr("start + length").alias("end"),
            "length",
            "shard",
            "slot",
            "offset",
        )
        spans = self.pieces.groupBy(*keys).agg(
            F.sort_array(F.collect_list(span)).alias("uses")
        )
        return self.rows.join(spans.hint("shuffle_hash"), "row_no")


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample a mix in which each `source` gets its weighted share of the word budget, rounded to the nearest word.

    `weights` is a mapping from source to weight (default 0), or a function that returns the weights for the list of
    all sources, sorted by code point. Null is a separate source and sorts last. More than `MAX_SOURCES` sources
    raises ValueError. Null texts and texts with no words have size 0 and are never sampled. Every row is a document,
    including duplicates and rows with a null id. A long document spans many blocks, which are sampled individually.
    The result is deterministic for the same rows and settings.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    rows = repartition_if_small(docs).select(
        F.monotonically_increasing_id().alias("row_no"),
        F.xxhash64("doc_id", "text", F.lit(settings.seed)).alias("rank"),
        F.struct("*").dropFields("text").alias("others"),
        word_count.alias("size"),
        "source",
        "text",
    )
    rows = materialize(rows)
    plan = _plan_sources(rows, weights, settings)
    sources = docs.sparkSession.createDataFrame(plan)
    slots = _sample_slots(
        rows, plan["source_size"].to_numpy(), plan["target"].to_numpy(), settings
    )
    # Force a sort-merge join: Spark would estimate the size of `slots` from the small range of rounds and broadcast it.
    spans = slots.hint("merge").join(
        _pack_blocks(rows, sources, settings.block_words), ["source_no", "block"]
    )
    spans = spans.withColumn(
        "length", F.least("length", F.col("words") - F.col("offset"))
    ).filter("length > 0")
    return Mix(
        rows.drop("rank"),
        sources,
        spans.drop("source_no", "block", "words"),
        docs.columns,
    )


def allocate_capped_targets(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, redistributing any excess until no target exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        scale = (budget - caps[is_capped].sum()) / (weights[~is_capped].sum() or 1)
        targets = np.where(is_capped, caps, scale * weights)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `0 .. size - 1` determined by its key.

    Uses a Feistel network over the next power of four, reapplied until the result is in range (cycle walking).
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (mix64(mix64(key + round_no) ^ right) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _plan_sources(rows: DataFrame, weights: Weights, settings: MixSettings) -> pa.Table:
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
    names = totals["source"].to_pylist()
    sizes = totals["source_size"].to_numpy()
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    targets = allocate_capped_targets(
        settings.share * sizes.sum(),
        source_weights,
        settings.max_epochs * sizes.astype(float),
    )
    return totals.append_column("target", pa.array(targets)).append_column(
        "source_no", pa.array(np.arange(len(names)))
    )


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    return rows.join(source_lookup, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _pack_blocks(rows: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """Return the document spans that make up each `block` of each source. Only a source's last block can be partial."""
    non_empty = _join_sources(rows.filter("size > 0"), sources).select(
        "row_no", "source_no", "rank", "size"
    )
    row_offsets = with_offsets(
        non_empty, "first", "size", ["rank"], within=["source_no"]
    )
    blocks = F.expr(
        f"sequence(first div {block_words}, (first + size - 1) div {block_words})"
    )
    start = F.greatest("first", F.col("block") * block_words)
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block_words)
    span_columns = {
        "offset": start % block_words,
        "start": start - F.col("first"),
        "length": end - start,
    }
    spans = row_offsets.withColumn("block", F.explode(blocks)).withColumns(span_columns)
    return spans.select("source_no", "block", "row_no", *span_columns)


def _sample_slots(
    rows: DataFrame, sizes: np.ndarray, targets: np.ndarray, settings: MixSettings
) -> DataFrame:
    target_words = np.rint(targets).astype(np.int64)
    full_epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
    # A partial block always comes last in its epoch, so all earlier slots in that epoch are full.
    n_full_blocks = sizes // settings.block_words
    n_blocks = -(-sizes // settings.block_words)
    quotas = full_epochs * n_blocks - (-remainder // settings.block_words)
    n_rounds = math.ceil(quotas.sum() / (SHARDS_PER_ROUND * settings.shard_blocks))
    n_shards = math.ceil(quotas.sum() / max(n_rounds, 1) / settings.shard_blocks)

    def sample_rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for round_no in (
            round_no for batch in batches for round_no in batch["id"].to_pylist()
        ):
            rng = np.random.default_rng([settings.seed, round_no])
            start = quotas * round_no // n_rounds
            end = quotas * (round_no + 1) // n_rounds
            for shard in range(n_shards):
                counts = _sample_counts(
                    rng, end - start, (end - start).sum() // (n_shards - shard)
                )
                source = segment_ids(sizes_to_bounds(counts)).astype(np.int64)
                epoch, block = np.divmod(
                    start[source] + places(sizes_to_bounds(counts)), n_blocks[source]
                )
                n_words = (
                    target_words[source]
                    - epoch * sizes[source]
                    - block * settings.block_words
                )
                n_words = np.minimum(n_words, settings.block_words)
                keys = mix64(
                    mix64(((source << 32) + epoch + 1).astype(np.uint64))
                    + settings.seed
                )
                is_full = block < n_full_blocks[source]
                block[is_full] = permute(
                    block[is_full], n_full_blocks[source][is_full], keys[is_full]
                )
                columns = [
                    np.full(len(source), round_no * n_shards + shard),
                    rng.permutation(len(source)),
                ]
                yield pa.record_batch(
                    [*columns, source, epoch, block, n_words], SLOT_COLUMNS
                )
                start = start + counts

    return rows.sparkSession.range(n_rounds).mapInArrow(
        sample_rounds, ", ".join(f"{name} bigint" for name in SLOT_COLUMNS)
    )


def _sample_counts(
    rng: np.random.Generator, quotas: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sample multinomial counts in proportion to `quotas`, resampling any draws that exceed a source's quota."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _slice_words(text_col: str, starts: Column, ends: Column) -> Column:
    """Extract the given word spans, keeping trailing whitespace so adjacent spans concatenate to the original text."""
    is_space = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

    def slice_text(data: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
        space_mask = is_space[np.frombuffer(b" " + data, np.uint8)]
        word_bounds = np.append(
            np.flatnonzero(space_mask[:-1] & ~space_mask[1:]), len(data)
        )
        word_bounds[0] = 0
        return [
            data[word_bounds[start] : word_bounds[end]]
            for start, end in zip(starts, ends)
        ]

    def slice_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        encoded = (text.as_py() for text in texts.cast(pa.large_binary()))
        slices = map(slice_text, encoded, starts.to_pylist(), ends.to_pylist())
        return pa.array(slices, pa.list_(pa.string()), size=len(texts))

    # Mark the UDF nondeterministic, or the filter Spark adds before an explode would evaluate it a second time.
    return F.arrow_udf(slice_batch, "array<string>").asNondeterministic()(
        text_col, starts, ends
    )
