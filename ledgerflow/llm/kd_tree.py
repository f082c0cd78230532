"""K-d trees over the letter counts of words, with batched queries.

Counts are unary-encoded: a word's point has one bit for "has an e", one for "has a second e" and so on. L1 distance
then equals Hamming distance, splitting on a bit is splitting at a count threshold, and the corners of a bounding box
are two bitmasks. Points keep only the 64 most discriminative bits. Dropping the others can only reduce distances,
so a search never misses a neighbour.

Words of equal length are passed as a matrix of code points, one row per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerflow.llm.batches import sizes_to_bounds, segment_ids

POINT_BITS = 64


class KdTree(NamedTuple):
    """A k-d tree stored as arrays indexed by node, with the root at index 0."""

    counts: np.ndarray
    """The letter and count encoded by each bit of a point."""
    split: np.ndarray
    """The mask of the bit each node splits on, or 0 for a leaf."""
    child: np.ndarray
    """The index of the left child (split bit unset). The right child (split bit set) is at the next index."""
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(
        cls, letters: np.ndarray, leaf_size: float = 1, tight: bool = True
    ) -> KdTree:
        """Build a tree, splitting as evenly as possible until each leaf has at most `leaf_size` words or one point.

        With `tight`, each node has a minimal bounding box. Otherwise the boxes tile the space and cover unseen words.
        """
        counts, frequencies = np.unique(_unary_counts(letters), return_counts=True)
        counts = np.sort(
            counts[
                np.argsort(
                    -np.minimum(frequencies, len(letters) - frequencies), kind="stable"
                )[:POINT_BITS]
            ]
        )
        points = _encode_points(letters, counts)
        sizes = np.array([len(letters)])
        levels = []
        n_nodes = 1
        low = np.zeros(1, np.uint64)
        high = ~np.zeros(1, np.uint64)
        while len(sizes):
            bounds = sizes_to_bounds(sizes)
            if tight:
                low = np.bitwise_and.reduceat(points, bounds[:-1])
                high = np.bitwise_or.reduceat(points, bounds[:-1])
            split = _choose_split_bits(points, bounds) * (sizes > leaf_size)
            child_idx = 2 * (np.cumsum(split > 0) - 1)
            node_idx = segment_ids(bounds)
            levels.append((split, n_nodes + child_idx, low, high))

            in_internal_node = split[node_idx] > 0
            target_idx = (child_idx[node_idx] + ((points & split[node_idx]) > 0))[
                in_internal_node
            ]
            points = points[in_internal_node][np.argsort(target_idx, kind="stable")]
            sizes = np.bincount(target_idx)
            low = np.column_stack([low, low | split])[split > 0].ravel()
            high = np.column_stack([high & ~split, high])[split > 0].ravel()
            n_nodes += len(sizes)
        return cls(counts, *map(np.concatenate, zip(*levels)))

    def leaf_of(self, letters: np.ndarray) -> np.ndarray:
        """Return the leaf index for each word."""
        points = _encode_points(letters, self.counts)
        node_idx = np.zeros(len(letters), np.intp)
        while (split := self.split[node_idx]).any():
            node_idx = np.where(
                split > 0, self.child[node_idx] + ((points & split) > 0), node_idx
            )
        return node_idx

    def leaves_near(
        self, letters: np.ndarray, removed: int, added: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find (word, leaf) index pairs where the leaf's box is within `removed` deletions and `added` insertions."""
        points = _encode_points(letters, self.counts)
        matches = []
        word_idx = np.arange(len(points))
        node_idx = np.zeros(len(points), np.intp)
        while len(word_idx):
            queries = points[word_idx]
            deletions = np.bitwise_count(queries & ~self.high[node_idx])
            insertions = np.bitwise_count(self.low[node_idx] & ~queries)
            in_range = (deletions <= removed) & (insertions <= added)
            is_leaf = self.split[node_idx] == 0
            leaf_hits = np.flatnonzero(in_range & is_leaf)
            internal_hits = np.flatnonzero(in_range & ~is_leaf)
            matches.append((word_idx[leaf_hits], node_idx[leaf_hits]))
            child_idx = self.child[node_idx[internal_hits]]
            word_idx = np.tile(word_idx[internal_hits], 2)
            node_idx = np.concatenate([child_idx, child_idx + 1])
        words, leaves = map(np.concatenate, zip(*matches))
        return words, leaves


def _unary_counts(letters: np.ndarray) -> np.ndarray:
    """Pack each letter into the high 32 bits of an integer and its zero-based occurrence index into the low 32."""
    sorted_letters = np.sort(letters, axis=1).astype(np.int64)
    positions = np.arange(letters.shape[1])
    run_starts = np.maximum.accumulate(
        positions * (np.diff(sorted_letters, axis=1, prepend=-1) != 0), axis=1
    )
    return (sorted_letters << 32) | (positions - run_starts)


def _encode_points(letters: np.ndarray, counts: np.ndarray) -> np.ndarray:
    letter_counts = _unary_counts(letters)
    bit_idx = np.minimum(np.searchsorted(counts, letter_counts), len(counts) - 1)
    return np.bitwise_or.reduce(
        (counts[bit_idx] == letter_counts).astype(np.uint64)
        << bit_idx.astype(np.uint64),
        axis=1,
    )


def _choose_split_bits(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the bit that splits each segment of points most evenly, or 0 if its points are all equal."""
    best_bits = np.zeros(len(bounds) - 1, np.uint64)
    best_balance = 0
    for bit in np.uint64(1) << np.arange(POINT_BITS, dtype=np.uint64):
        n_set = np.add.reduceat((points & bit) > 0, bounds[:-1], dtype=np.int64)
        balance = np.minimum(n_set, np.diff(bounds) - n_set)
        best_bits[balance > best_balance] = bit
        best_balance = np.maximum(best_balance, balance)
    return best_bits
