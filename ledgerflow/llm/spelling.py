"""Group spelling variants by linking each word to a much more frequent word at edit distance 1.

One edit removes at most one letter and adds at most one, so it changes a word's letter counts by an L1 distance of
at most two. Words of each length are indexed in a k-d tree over these counts, which is range-queried by words of the
same length or one letter longer. Only the resulting candidates are compared letter by letter.

The upper levels of each tree are built from a sample and partition its words into cells. Each word is indexed in one
cell and routed as a query to the cells whose bounding box is in range. A task builds the lower levels of a cell and
returns only the neighbor count and best neighbor per word, never the individual pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import sizes_to_bounds, segment_ids, places
from ledgerflow.llm.kd_tree import KdTree
from ledgerflow.operators.joins import salted_lookup
from ledgerflow.operators.sizing import broadcast_if_small, repartition_if_small
from ledgerflow.sources.files import materialize

LETTER_RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"
SAMPLED_PER_CELL = 64
# A tile is the part of a cell that one task processes. These are its approximate limits on indexed and query words,
# as multiples of `cell_words`.
INDEXED_PER_TILE = 2
QUERIES_PER_TILE = 8
SEARCH_BATCH_SIZE = 256
LETTERS_PER_BATCH = 1 << 19
# A word's role in a cell: indexed word, query from the same cell, query from another cell, or query by a longer word.
STORED, AT_HOME, VISITING, LONGER = range(4)


@dataclass(frozen=True)
class SearchPartitioning:
    """Partitioning settings for the neighbor search. They do not affect the result."""

    cell_words: int = 16_384
    sample_letters: int = 1 << 23
    """Approximate limit on letters sampled to build the upper tree levels. Beyond it, cells split into more tiles."""


def extract_words(docs: DataFrame) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each run of Latin-1 letters in the full `text`, lowercasing only A to Z.

    Null or empty texts yield no rows. Duplicate rows and rows with a null ID are included. Other columns are ignored.
    """
    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase),
        F.lit(LETTER_RUN_PATTERN),
        0,
    )
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", F.explode(words).alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_uses: int = 3,
    ratio: int = 2,
    cells: SearchPartitioning = SearchPartitioning(),
) -> DataFrame:
    """Return one row per distinct `word` with at least `min_length` code points and `min_uses` occurrences.

    Each row has the `word`, its count `n`, and `n_near`: how many of these words differ from it by one inserted,
    deleted or replaced code point. The most frequent such neighbor, with ties broken by code point order, is its
    preferred spelling `form` if its count `form_n` is at least `ratio` * `n`; otherwise both are null. `root` is the
    canonical spelling reached by following `form` links transitively.

    Null and empty words and all other columns are ignored. Long words are compared without truncation.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    eligible_df = occurrences.select("word").filter(
        F.length("word") >= max(min_length, 1)
    )
    words_df = materialize(
        eligible_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_uses)
    )
    best_neighbor = F.min(F.struct((-F.col("best_n")).alias("rarity"), "best")).alias(
        "best"
    )
    neighbors_df = (
        _find_neighbors(words_df, cells)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_neighbor)
    )
    form_n = F.when(-F.col("best.rarity") >= ratio * F.col("n"), -F.col("best.rarity"))
    columns = {"form_n": form_n, "form": F.when(form_n.isNotNull(), F.col("best.best"))}
    forms_df = materialize(
        words_df.join(neighbors_df, "word", "left")
        .withColumns(columns)
        .fillna({"n_near": 0})
        .drop("best")
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_neighbors(words_df: DataFrame, cells: SearchPartitioning) -> DataFrame:
    """Return the neighbor count, `best` neighbor and its frequency for each word and tile with a match."""
    sc = words_df.sparkSession.sparkContext
    trees = sc.broadcast(_build_partition_trees(words_df, cells))
    routed_schema = "word string, n bigint, length bigint, cell bigint, role bigint"
    routed_df = materialize(
        repartition_if_small(words_df).mapInArrow(
            lambda batches: _route_to_cells(trees.value, batches), routed_schema
        )
    )
    tile_keys = ["length", "cell", "stored_part", "searching_part"]
    # AQE sizes partitions by bytes and would assign far too many of these small rows to one task.
    num_partitions = max(
        routed_df.count() // (QUERIES_PER_TILE * cells.cell_words),
        sc.defaultParallelism,
    )
    tiles = (
        _assign_tiles(routed_df, cells.cell_words)
        .repartition(num_partitions, *tile_keys)
        .groupBy(tile_keys)
    )
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile),
        "word string, n_near bigint, best string, best_n bigint",
    )


def _build_partition_trees(
    words_df: DataFrame, cells: SearchPartitioning
) -> dict[int, KdTree]:
    """Build a k-d tree whose leaves are cells for each word length estimated to exceed one cell's capacity."""
    (total_letters,) = words_df.agg(F.sum(F.length("word"))).first()
    fraction = min(
        SAMPLED_PER_CELL / cells.cell_words,
        cells.sample_letters / (total_letters or 1),
        1,
    )
    could_overflow = F.length("word") <= (total_letters or 0) // cells.cell_words
    sample = words_df.filter(
        could_overflow
        & (F.pmod(F.xxhash64("word"), F.lit(1 << 40)) < fraction * (1 << 40))
    ).toArrow()
    leaf_size = max(
        fraction * cells.cell_words, min(SAMPLED_PER_CELL, cells.cell_words)
    )
    by_length = _group_by_length(sample["word"].combine_chunks())
    return {
        letters.shape[1]: KdTree.of(letters, leaf_size, tight=False)
        for _, letters in by_length
        if len(letters) > leaf_size
    }


def _route_to_cells(
    trees: Mapping[int, KdTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, letters in _group_by_length(batch["word"]):
            for length in range(max(letters.shape[1] - 1, 1), letters.shape[1] + 1):
                word_idx, cell_ids, roles = _cells_to_search(
                    trees.get(length), letters, length
                )
                columns = [
                    *batch.take(row_idx[word_idx]).columns,
                    np.full(len(word_idx), length),
                    cell_ids,
                    roles,
                ]
                yield pa.record_batch(columns, ["word", "n", "length", "cell", "role"])


def _cells_to_search(
    tree: KdTree | None, letters: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the word index, cell ID and role of each query against the cells for `length`.

    Matching is symmetric for equal-length words, so only the word in the lower-numbered cell is routed to the other.
    """
    is_longer = letters.shape[1] > length
    if tree is None:
        word_idx = np.arange(len(letters))
        cell_ids = np.zeros(len(letters), np.int64)
        home_cell_ids = 0
    else:
        word_idx, cell_ids = tree.leaves_near(
            letters, removed=1, added=0 if is_longer else 1
        )
        home_cell_ids = tree.leaf_of(letters)[word_idx]
    if is_longer:
        return word_idx, cell_ids, np.full(len(word_idx), LONGER)
    should_search = cell_ids >= home_cell_ids
    return (
        word_idx[should_search],
        cell_ids[should_search],
        np.where(cell_ids == home_cell_ids, AT_HOME, VISITING)[should_search],
    )


def _assign_tiles(routed_df: DataFrame, cell_words: int) -> DataFrame:
    """Split skewed cells, such as those with many anagrams, by hash-partitioning both indexed and query words."""
    is_home_cell = F.col("role") == AT_HOME
    part_counts_df = routed_df.groupBy("length", "cell").agg(
        F.ceil(F.count_if(is_home_cell) / (INDEXED_PER_TILE * cell_words)).alias(
            "stored_parts"
        ),
        F.ceil(F.count("*") / (QUERIES_PER_TILE * cell_words)).alias("searching_parts"),
    )
    df = routed_df.union(
        routed_df.filter(is_home_cell).withColumn("role", F.lit(STORED))
    )
    df = df.join(
        broadcast_if_small(materialize(part_counts_df.filter("stored_parts > 0"))),
        ["length", "cell"],
    )
    for side, is_on_side in (
        ("stored", F.col("role") == STORED),
        ("searching", F.col("role") != STORED),
    ):
        num_parts = F.col(f"{side}_parts")
        part_ids = F.when(
            is_on_side, F.array(F.pmod(F.hash("word"), num_parts))
        ).otherwise(F.sequence(F.lit(0), num_parts - 1))
        df = df.withColumn(f"{side}_part", F.explode(part_ids))
    return df.drop("stored_parts", "searching_parts")


def _search_tile(tile: pa.Table) -> pa.Table:
    """Find neighbors in a tile. Words are ranked by descending count, then code point, so the lowest rank is best."""
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    encoded = tile["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    ranks = encoded.indices.to_numpy().astype(np.intp)
    roles = tile["role"].to_numpy()
    neighbor_counts = np.zeros(len(words), np.int64)
    best_ranks = np.full(len(words), len(words))
    if len(indexed_ranks := ranks[roles == STORED]):
        index = _WordIndex(_letters(words.take(indexed_ranks)))
        for role in np.unique(roles[roles != STORED]):
            query_ranks = ranks[roles == role]
            for query_idx, neighbor_idx in index.near(
                _letters(words.take(query_ranks))
            ):
                pairs = np.stack([query_ranks[query_idx], indexed_ranks[neighbor_idx]])
                pairs = pairs[:, pairs[0] < pairs[1]] if role == AT_HOME else pairs
                np.add.at(neighbor_counts, pairs.ravel(), 1)
                np.minimum.at(best_ranks, pairs.ravel(), pairs[::-1].ravel())
    matched_idx = np.flatnonzero(neighbor_counts)
    best_n = tile["n"].take(np.searchsorted(ranks, best_ranks[matched_idx]))
    columns = [
        words.take(matched_idx),
        neighbor_counts[matched_idx],
        words.take(best_ranks[matched_idx]),
        best_n,
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


class _WordIndex:
    """A k-d tree index of equal-length words, where each leaf holds the words with the same letter-count vector."""

    def __init__(self, letters: np.ndarray) -> None:
        self._tree = KdTree.of(letters)
        leaf_ids = self._tree.leaf_of(letters)
        self._order = np.argsort(leaf_ids)
        self._letters = letters[self._order]
        self._bounds = sizes_to_bounds(
            np.bincount(leaf_ids, minlength=len(self._tree.split))
        )

    def near(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, neighbor) indices at edit distance 1. Queries must be the indexed length or one longer."""
        added = 1 if letters.shape[1] == self._letters.shape[1] else 0
        for start in range(0, len(letters), SEARCH_BATCH_SIZE):
            word_idx, leaf_ids = self._tree.leaves_near(
                letters[start : start + SEARCH_BATCH_SIZE], removed=1, added=added
            )
            leaf_starts = self._bounds[leaf_ids]
            leaf_sizes = self._bounds[leaf_ids + 1] - self._bounds[leaf_ids]
            batch_ids = np.cumsum(leaf_sizes) * letters.shape[1] // LETTERS_PER_BATCH
            for batch_hits in np.split(
                np.arange(len(leaf_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                bounds = sizes_to_bounds(leaf_sizes[batch_hits])
                hit_idx = batch_hits[segment_ids(bounds)]
                query_idx = start + word_idx[hit_idx]
                candidate_idx = leaf_starts[hit_idx] + places(bounds)
                is_match = _is_one_edit_apart(
                    letters.take(query_idx, axis=0),
                    self._letters.take(candidate_idx, axis=0),
                )
                yield query_idx[is_match], self._order[candidate_idx[is_match]]


def _is_one_edit_apart(words: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Check pairs for edit distance 1. A longer word must match, shifted by one, from the first mismatch onward."""
    if words.shape == candidates.shape:
        return (words != candidates).sum(axis=1) == 1
    mismatch_seen = np.logical_or.accumulate(words[:, :-1] != candidates, axis=1)
    return ~(mismatch_seen & (words[:, 1:] != candidates)).any(axis=1)


def _group_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and code point matrix for each word length."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths):
        row_idx = np.flatnonzero(lengths == length)
        yield row_idx, _letters(words.take(row_idx))


def _letters(words: pa.Array) -> np.ndarray:
    joined = "".join(words.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the `root` of each word that has a `form` by pointer jumping.

    Each iteration doubles the hops followed. Chains are short because word counts grow geometrically along them.
    """
    links_df = forms_df.filter(F.isnotnull("form")).selectExpr("word", "form AS root")
    while True:
        next_hop_df = materialize(
            salted_lookup(links_df, links_df.toDF("root", "further"), "root")
        )
        if next_hop_df.filter(F.isnotnull("further")).isEmpty():
            return links_df
        links_df = next_hop_df.select(
            "word", F.coalesce("further", "root").alias("root")
        )
