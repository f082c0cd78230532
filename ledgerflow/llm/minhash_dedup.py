"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each text has two small collections of half
keys, and each (left, right) pair is the key for one table (Christiani, "Fast locality-sensitive hashing
frameworks", SISAP 2019). With the defaults, 144 tables need 72 minhashes instead of 864.

Texts that share a key are candidate pairs. Enumerating all pairs is quadratic in the bucket size, so they are
verified in two passes, which give the same connected components as verifying every pair:

1. Compare each text with one leader per bucket. This connects a group of duplicates in linear time.
2. Texts in different groups can only share shingles that occur in more than one group. Counting those gives an
   upper bound on similarity, which prunes texts that only share a passage. The remaining texts are partitioned into
   blocks of bounded size. Blocks that share a bucket are compared by matrix multiplication, which emits one edge
   per merged group instead of a list of all matching pairs.

`minhash_native` provides DataFrame implementations of the steps that run in Python here.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import batches, minhash_native
from ledgerflow.llm.batches import (
    sizes_to_bounds,
    make_list_array,
    apply_text_udf,
    mix64,
    make_struct_array,
    hash_windows,
    hash_words,
)
from ledgerflow.llm.bloom import BloomFilter
from ledgerflow.llm.frames import (
    WORD_PATTERN,
    with_lookup_columns,
    text_key,
    text_or_empty,
    with_kept_flag,
    with_component_ids,
    with_lookup_struct,
)
from ledgerflow.operators import unique_column_name
from ledgerflow.operators.components import (
    components_by_joins,
    connected_components,
    merge_roots,
)
from ledgerflow.operators.joins import lookup, salted_lookup
from ledgerflow.operators.sizing import repartition_if_small
from ledgerflow.sources.files import materialize

KEYS_PER_TASK = 1_500_000
BLOCK_SHINGLES = 1 << 19
# Minimum weight of a text, in shingles. This also caps the number of texts per block.
MIN_WEIGHT = 512
MATRIX_COLUMNS = 2_048


@dataclass(frozen=True)
class Banding:
    """LSH parameters: `halves` half keys per side, each of `rows` minhashes, give `halves ** 2` hash tables."""

    halves: int = 12
    rows: int = 3
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity share a key (0.9996 at 0.8 by default)."""
        return (1 - (1 - similarity**self.rows) ** self.halves) ** 2


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Add `n_shingles`, `component_id` (lowest `doc_id` in the connected component) and `kept` (the row has that id).

    Shingles are 64-bit hashes of `shingle_words` consecutive words, with ASCII letters lowercased; a shorter text is
    a single shingle. Candidates match if the Jaccard similarity of their full shingle sets is at least `threshold`.
    Null texts and texts with no words never match. Matching uses only the text and ignores ids. A null id is never
    the `component_id` of a group that has a non-null id; if all ids in a group are null, every row is marked kept.
    Long texts are hashed and compared without truncation, at eight bytes per shingle.
    """
    groups = group_texts(docs, shingle_words, threshold, banding).drop(
        "first_id", "n_rows"
    )
    grouped = with_lookup_columns(docs, text_key(), groups).withColumn(
        "n_shingles", F.coalesce("n_shingles", F.lit(0))
    )
    return with_kept_flag(grouped, "doc_id")


def group_texts(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
    native: bool = False,
) -> DataFrame:
    """Compute the same groups as `group_near_duplicates` without joining them back to the documents.

    Returns one row per distinct text with at least one word: `text_key`, `n_rows`, `first_id` (their lowest id),
    `n_shingles` and `component_id`. With `native`, every step is a DataFrame operation and no task runs Python.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    keyed_docs = repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "text_key", text_key()
    )
    texts = _sketch_distinct_texts(keyed_docs, shingle_words, banding, native)
    followers = _bucket_followers(texts, banding)
    candidate_pairs = materialize(followers.select("leader", "node").distinct())
    shingle_sets = _compute_candidate_shingles(
        keyed_docs, texts, candidate_pairs, shingle_words, native
    )

    find_components = components_by_joins if native else connected_components
    components = find_components(
        _verify_pairs(candidate_pairs, shingle_sets, min_similarity)
    )
    extra_edges = materialize(
        _find_tile_edges(
            _assign_tiles(
                *_find_unresolved_candidates(
                    followers, components, shingle_sets, min_similarity
                )
            ),
            min_similarity,
            native,
        )
    )
    if not extra_edges.isEmpty():
        components = find_components(
            components.select("component", "node").union(extra_edges)
        )

    groups = with_component_ids(texts.drop("halves"), components)
    return groups.select("text_key", "n_rows", "first_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each `group_near_duplicates` group, with its columns unchanged.

    Rows with the same id and text are deduplicated. A Bloom filter selects the texts that may have rows to drop.
    Only those and the texts with no words, which belong to no group, are shuffled.
    """
    groups = group_texts(docs, shingle_words, threshold, banding)
    duplicates = groups.filter("n_rows > 1 OR NOT first_id <=> component_id")
    duplicates = materialize(duplicates.select("text_key", "component_id"))
    hit_col, match_col, key_col = (
        unique_column_name(name, docs) for name in ("hit", "found", "row_key")
    )
    probed = BloomFilter.of(duplicates.select("text_key")).mark(
        docs, text_key(), hit_col
    )
    is_candidate = F.col(hit_col) | ~text_or_empty().rlike(WORD_PATTERN)
    candidates = with_lookup_struct(
        probed.filter(is_candidate), text_key(), duplicates, match_col
    )
    retained = candidates.filter(
        F.isnull(match_col)
        | F.col(match_col)["component_id"].eqNullSafe(F.col("doc_id"))
    ).drop(match_col)
    deduplicated = (
        retained.withColumn(key_col, text_key())
        .dropDuplicates([key_col, "doc_id"])
        .drop(key_col)
    )
    return deduplicated.union(probed.filter(~is_candidate)).drop(hit_col)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the per-text bounds into it."""
    words, word_bounds = hash_words(pc.ascii_lower(texts))
    shingles, bounds = hash_windows(words, word_bounds, width)
    word_counts = np.diff(word_bounds)
    is_short = (word_counts > 0) & (word_counts < width)
    short_text_hashes = [
        xxhash.xxh3_64_intdigest(words[word_bounds[i] : word_bounds[i + 1]])
        for i in np.flatnonzero(is_short)
    ]
    shingles = mix64(
        np.insert(
            shingles, bounds[:-1][is_short], np.array(short_text_hashes, np.uint64)
        )
    )
    bounds = bounds + sizes_to_bounds(is_short)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], sizes_to_bounds(is_first)[bounds]


def compute_half_keys(
    shingles: np.ndarray, bounds: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row per shingle set: left half keys, then right half keys. Each key is seeded with its position.

    Minhashes are 32-bit for speed. A hash collision only adds a candidate pair.
    """
    non_empty = np.diff(bounds) > 0
    starts = bounds[:-1][non_empty]
    values = shingles.astype(np.uint32)
    multipliers = (
        np.random.default_rng(banding.seed).integers(
            0, 2**32, (banding.rows, 2 * banding.halves), np.uint32
        )
        | 1
    )
    keys = np.tile(
        np.arange(2 * banding.halves, dtype=np.uint64) << 32, (len(non_empty), 1)
    )
    permuted = np.empty_like(values)
    for row in multipliers:
        minhashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in row
        ]
        keys[non_empty] = mix64(keys[non_empty] ^ np.column_stack(minhashes))
    return keys


def _compute_signatures(
    width: int, banding: Banding, texts: pa.Array
) -> pa.StructArray:
    shingles, bounds = compute_shingle_sets(texts, width)
    keys = compute_half_keys(shingles, bounds, banding).view(np.int64)
    return make_struct_array(
        n_shingles=np.diff(bounds),
        halves=make_list_array(keys.ravel(), np.arange(len(bounds)) * keys.shape[1]),
    )


def _sketch_distinct_texts(
    docs: DataFrame, width: int, banding: Banding, native: bool
) -> DataFrame:
    """Compute a MinHash sketch and a unique `node` id for each distinct text with at least one word."""
    if native:
        distinct_texts = minhash_native.sketch_distinct_texts(
            docs, width, banding.halves, banding.rows, banding.seed
        )
    else:
        sketch = apply_text_udf(
            partial(_compute_signatures, width, banding),
            "n_shingles bigint, halves array<bigint>",
        )
        sketches = docs.select("doc_id", "text_key", sketch.alias("sketch")).select(
            "doc_id", "text_key", "sketch.*"
        )
        grouped = sketches.groupBy("text_key", "n_shingles", "halves")
        distinct_texts = grouped.agg(
            F.count("*").alias("n_rows"), F.min("doc_id").alias("first_id")
        )
    return materialize(
        distinct_texts.filter("n_shingles > 0").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _bucket_followers(texts: DataFrame, banding: Banding) -> DataFrame:
    """Pair the `leader` (lowest node id) of each `bucket` with every other `node` in that bucket."""
    bucket_keys = _build_bucket_keys(
        _repartition_by_key_count(
            _find_shared_half_keys(texts, banding), banding.halves**2
        )
    )
    buckets = bucket_keys.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = materialize(buckets.filter("members > 1").drop("members"))
    return materialize(
        salted_lookup(bucket_keys, shared_buckets, "bucket", "inner").filter(
            "node <> leader"
        )
    )


def _find_shared_half_keys(texts: DataFrame, banding: Banding) -> DataFrame:
    """Return the half keys (`lefts` and `rights`) that each `node` may share with another node.

    Two texts share a table key only if they share both halves, so unique halves can be skipped and most texts
    produce no table keys. The few Bloom filter false positives only create single-text buckets.
    """
    partitioned = _repartition_by_key_count(
        texts.select("node", "halves"), 2 * banding.halves
    )
    key_counts = (
        partitioned.select(F.explode("halves").alias("half")).groupBy("half").count()
    )
    bloom_filter = BloomFilter.of(
        materialize(key_counts.filter("count > 1").select("half"))
    )
    halves = bloom_filter.possible_hits(
        texts.select("node", F.posexplode("halves").alias("place", "half")),
        F.col("half"),
    )
    is_left = F.col("place") < banding.halves
    half_keys = halves.groupBy("node").agg(
        F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
        F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
    )
    return materialize(half_keys.filter("size(lefts) > 0 AND size(rights) > 0"))


def _build_bucket_keys(half_keys: DataFrame) -> DataFrame:
    """Hash every (left, right) pair of half keys into a `bucket` key for each `node`."""
    keys = half_keys.select("node", "rights", F.explode("lefts").alias("left"))
    keys = keys.select("node", "left", F.explode("rights").alias("right"))
    return keys.select(F.xxhash64("left", "right").alias("bucket"), "node")


def _repartition_by_key_count(nodes: DataFrame, keys_per_node: int) -> DataFrame:
    """Repartition to limit keys per task, since partial aggregation of high-cardinality keys would otherwise spill."""
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    return nodes.repartition(
        max(nodes.count() * keys_per_node // KEYS_PER_TASK + 1, parallelism), "node"
    )


def _compute_candidate_shingles(
    docs: DataFrame,
    texts: DataFrame,
    candidate_pairs: DataFrame,
    width: int,
    native: bool,
) -> DataFrame:
    """Recompute `shingles` for each `node` that shares a bucket. Most texts never need them, so sketches omit them."""

    def shingle_batch(batch: pa.Array) -> pa.ListArray:
        shingles, bounds = compute_shingle_sets(batch, width)
        return make_list_array(shingles.view(np.int64), bounds)

    nodes = candidate_pairs.select(
        F.explode(F.array("leader", "node")).alias("node")
    ).distinct()
    candidate_keys = materialize(texts.select("node", "text_key").join(nodes, "node"))
    candidates = BloomFilter.of(candidate_keys.select("text_key")).possible_hits(
        docs.drop("doc_id"), F.col("text_key")
    )
    candidates = candidates.distinct().join(candidate_keys, "text_key")
    if native:
        return materialize(
            minhash_native.with_shingles(candidates.select("node", "text"), width)
        )
    return materialize(
        candidates.select(
            "node", apply_text_udf(shingle_batch, "array<bigint>").alias("shingles")
        )
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, least: Fraction
) -> DataFrame:
    """Filter the materialized (leader, follower) pairs to those with an exact Jaccard similarity of `least` or more."""
    pairs = pairs.toDF("a", "b")
    if pairs.isEmpty():
        return pairs
    # Force a shuffle join: near-duplicate sets compress so well that file size underestimates broadcast size.
    pairs = salted_lookup(
        pairs, shingle_sets.toDF("a", "set_a"), "a", "inner", shuffle=True
    )
    # A follower has at most one leader per table, so it is never a hot key.
    pairs = pairs.join(shingle_sets.toDF("b", "set_b").hint("shuffle_hash"), "b")
    n_common = F.size(F.array_intersect("set_a", "set_b"))
    return materialize(
        pairs.filter(
            _meets_jaccard_threshold(n_common, F.size("set_a") + F.size("set_b"), least)
        ).select("a", "b")
    )


def _find_unresolved_candidates(
    followers: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    least: Fraction,
) -> tuple[DataFrame, DataFrame]:
    """Return the followers in multi-component buckets, and the texts among them that could match another component."""
    members = followers.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = materialize(_filter_multi_component_keys(materialize(members), "bucket"))
    texts = materialize(
        shingle_sets.join(
            members.groupBy("node", "component").agg(F.min("leader").alias("leader")),
            "node",
        )
    )
    shingles = texts.select("node", "component", F.explode("shingles").alias("shingle"))
    max_overlap = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("reach"))
    )
    could_match = _meets_jaccard_threshold(
        F.col("reach"), F.size("shingles") + F.col("reach"), least
    )
    return members, materialize(texts.join(max_overlap, "node").filter(could_match))


def _assign_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each text to every `tile` (pair of blocks) it belongs to.

    Texts with the same lowest leader share most of their buckets and form a cell, which is hash-partitioned into
    blocks. A component larger than a block gets its own cell, with a negative id, and is never compared with itself.
    """
    weight = F.sum(F.greatest(F.size("shingles"), F.lit(MIN_WEIGHT)))
    large_components = (
        texts.groupBy("component")
        .agg((weight > BLOCK_SHINGLES).alias("large"))
        .filter("large")
    )
    cell = (
        F.when(F.col("large"), F.bitwise_not("component"))
        .otherwise(F.col("leader"))
        .alias("cell")
    )
    texts = materialize(
        salted_lookup(texts, large_components, "component").select(
            "node", "component", "shingles", cell
        )
    )
    block_counts = texts.groupBy("cell").agg(
        F.ceil(weight / BLOCK_SHINGLES).alias("blocks")
    )

    bucket_cells = (
        members.join(texts.select("node", "cell"), "node")
        .select("bucket", "cell")
        .distinct()
    )
    cell_pairs = lookup(
        bucket_cells, bucket_cells.toDF("bucket", "partner"), "bucket", "inner"
    ).drop("bucket")
    cell_pairs = lookup(
        cell_pairs.filter("cell <> partner OR cell >= 0").distinct(),
        block_counts,
        "cell",
    )
    cell_pairs = materialize(
        lookup(cell_pairs, block_counts.toDF("partner", "partner_blocks"), "partner")
    )
    tiles = salted_lookup(texts, cell_pairs, "cell").selectExpr(
        "*", "explode(sequence(0, partner_blocks - 1)) AS other"
    )
    block_pair = F.array(
        F.array("cell", F.pmod(F.xxhash64("node"), "blocks")),
        F.array("partner", "other"),
    )
    return tiles.select(
        F.flatten(F.sort_array(block_pair)).alias("tile"), "component", "shingles"
    )


def _find_tile_edges(tiles: DataFrame, least: Fraction, native: bool) -> DataFrame:
    if native:
        return minhash_native.find_tile_edges(
            tiles, partial(_meets_jaccard_threshold, least=least)
        )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _merge_tile(tile, least), "a bigint, b bigint"
    )


def _merge_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    """Return edges that merge a tile's components wherever two of their texts meet the Jaccard threshold `least`."""
    component_ids, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    # Every cross-component pair has at least one text outside the tile's largest component.
    query_rows = np.flatnonzero(labels != np.bincount(labels).argmax())
    n_common = _count_common_shingles(
        shingle_sets.flatten().to_numpy(),
        batches.segment_ids(sizes_to_bounds(sizes)),
        labels,
        query_rows,
    )
    a, b = np.nonzero(
        n_common * (least.numerator + least.denominator)
        >= (sizes[query_rows, None] + sizes) * least.numerator
    )
    root_ids = component_ids[
        merge_roots(np.arange(len(component_ids)), labels[query_rows[a]], labels[b])
    ]
    return pa.table({"a": component_ids, "b": root_ids}).filter(
        pa.array(root_ids != component_ids)
    )


def _count_common_shingles(
    shingles: np.ndarray,
    text_ids: np.ndarray,
    labels: np.ndarray,
    query_rows: np.ndarray,
) -> np.ndarray:
    """Count the shingles that each text in `query_rows` shares with each text that has a different component label."""
    order = np.argsort(shingles)
    _, starts, counts = np.unique(
        shingles[order], return_index=True, return_counts=True
    )
    shingle_labels = labels[text_ids[order]]
    is_multi_component = np.minimum.reduceat(
        shingle_labels, starts
    ) < np.maximum.reduceat(shingle_labels, starts)
    text_ids = text_ids[order][np.repeat(is_multi_component, counts)]
    bounds = sizes_to_bounds(counts[is_multi_component])
    n_common = np.zeros((len(query_rows), len(labels)))
    for chunk_start in range(0, len(bounds) - 1, MATRIX_COLUMNS):
        chunk_bounds = bounds[chunk_start : chunk_start + MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(labels), len(chunk_bounds) - 1), np.float32)
        incidence[
            text_ids[chunk_bounds[0] : chunk_bounds[-1]],
            batches.segment_ids(chunk_bounds),
        ] = 1
        n_common += incidence[query_rows] @ incidence.T
    return n_common


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    key_flags = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return salted_lookup(df, key_flags.filter("mixed").drop("mixed"), key, "left_semi")


def _meets_jaccard_threshold(common: Column, sizes: Column, least: Fraction) -> Column:
    """Check `common / (sizes - common) >= least` using integer arithmetic."""
    return (
        common.cast("bigint") * (least.numerator + least.denominator)
        >= sizes.cast("bigint") * least.numerator
    )
