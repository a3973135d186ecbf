"""Word shingle hashing, prefix filtering, and Jaccard similarity joins between two blocks of shingle sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels import ragged
from riskloom.llm.kernels.words import mix64, word_hashes

SKETCH_BITS = 22

_BASE = np.uint64(0x9E3779B97F4A7C15)
# For each multiple of this in a set's minimum overlap, its prefix length and required prefix overlap grow by one.
_OVERLAP_PER_EXTRA_TOKEN = 32
# Log-scale width of a size class, in steps of the maximum size ratio between two matching sets.
_CLASS_STEPS = 4
_MATRIX_CELLS = 4_000_000


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, with per-text offsets.

    A text with fewer than ``n_words`` words produces one shingle, or none if it is empty.
    """
    words, offsets = word_hashes(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    padded = np.where(lengths > 0, np.maximum(lengths, n_words), 0)
    words = np.append(
        np.insert(words, np.repeat(offsets[1:], padded - lengths), 0),
        np.zeros(n_words, np.uint64),
    )
    hashes = words[:-n_words]
    for step in range(1, n_words):
        hashes = hashes * _BASE + words[step : step - n_words]
    n_shingles = np.maximum(padded - n_words + 1, 0)
    return hashes[
        ragged.ranges(ragged.lengths_to_offsets(padded)[:-1], n_shingles)
    ], ragged.lengths_to_offsets(n_shingles)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, offsets = shingle_hashes(texts, n_words)
    return [
        _deduplicate_tokens(text_hashes)
        for text_hashes in np.split(hashes, offsets[1:-1])
    ]


def _deduplicate_tokens(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    is_first = np.ones(len(tokens), bool)
    np.not_equal(tokens[1:], tokens[:-1], out=is_first[1:])
    return tokens[is_first]


def sketch_slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SKETCH_BITS)).view(np.int64)


@dataclass(frozen=True)
class PrefixFilters:
    """Prefix filters over multiple global token orders.

    Order 0 sorts tokens by ascending frequency in ``sketch``; every other order uses its own hash function.
    Under any order, the prefix overlap of two matching sets is at least the smaller of their :meth:`quota` values
    (Wang, Li and Feng, 2012), so all filters can be applied without false negatives.
    """

    threshold: Fraction
    sketch: np.ndarray
    n_orders: int

    def least_overlap(self, size):
        """Return the minimum overlap needed to match a set of ``size``, which is also the minimum size of a match."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def quota(self, size):
        return 1 + self.least_overlap(size) // _OVERLAP_PER_EXTRA_TOKEN

    def prefix(self, tokens: np.ndarray, order: int) -> np.ndarray:
        length = len(tokens) - self.least_overlap(len(tokens)) + self.quota(len(tokens))
        if order:
            return np.partition(mix64(tokens + np.uint64(order)), length - 1)[:length]
        keys = self.sketch[sketch_slots(tokens)].astype(np.int64) << 31 | np.arange(
            len(tokens)
        )
        return tokens[np.partition(keys, length - 1)[:length] & (2**31 - 1)]

    def index_keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return the order-0 prefix, tagged with the size classes of the set and of its smallest possible match."""
        if not len(tokens):
            return tokens
        class_width = _CLASS_STEPS * max(-math.log(self.threshold), 1e-3)
        size_classes = {
            int(math.log(size) / class_width)
            for size in (len(tokens), self.least_overlap(len(tokens)))
        }
        prefix = self.prefix(tokens, 0)
        return np.concatenate(
            [prefix + np.uint64(size_class) for size_class in size_classes]
        )

    def links(
        self, left: list[np.ndarray], right: list[np.ndarray], pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs in ``pair_mask`` that pass every filter and the exact Jaccard check."""
        left_sizes = np.int32(list(map(len, left)))[:, None]
        right_sizes = np.int32(list(map(len, right)))
        smaller = np.minimum(left_sizes, right_sizes)
        larger = np.maximum(left_sizes, right_sizes, dtype=np.int64)
        candidates = pair_mask & (smaller >= self.least_overlap(larger))
        min_overlaps = self.quota(smaller.astype(np.int64))
        for order in range(self.n_orders):
            candidates &= (
                _intersection_sizes(
                    left, right, candidates, lambda x: self.prefix(x, order)
                )
                >= min_overlaps
            )
        overlaps = _intersection_sizes(left, right, candidates, lambda x: x)
        return candidates & (
            overlaps >= self.least_overlap(larger + smaller - overlaps)
        )


def _intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray], mask: np.ndarray, transform
) -> np.ndarray:
    """Return pairwise intersection sizes after applying ``transform`` to each set.

    Rows and columns with no pair selected in ``mask`` are left as 0.
    """
    overlaps = np.zeros(mask.shape, np.int32)
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    if len(rows):
        sides = [transform(left[row]) for row in rows], [
            transform(right[column]) for column in columns
        ]
        common = np.intersect1d(
            *(_deduplicate_tokens(np.concatenate(side)) for side in sides),
            assume_unique=True,
        )
        chunk_size = _MATRIX_CELLS // max(len(rows), len(columns)) + 1
        for left_matrix, right_matrix in zip(
            *(_iter_incidence_matrices(side, common, chunk_size) for side in sides)
        ):
            overlaps[rows[:, None], columns] += (left_matrix @ right_matrix.T).astype(
                np.int32
            )
    return overlaps


def _iter_incidence_matrices(
    sets: list[np.ndarray], vocabulary: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield set-by-token incidence matrices over the sorted ``vocabulary``, ``chunk_size`` tokens at a time."""
    tokens = np.concatenate(sets)
    rows = ragged.lengths_to_row_indices(list(map(len, sets)))
    positions = np.searchsorted(vocabulary, tokens)
    for start in range(0, len(vocabulary), chunk_size):
        matrix = np.zeros(
            (len(sets), min(chunk_size, len(vocabulary) - start)), np.float32
        )
        in_chunk = np.flatnonzero(
            (positions >= start) & (positions < start + matrix.shape[1])
        )
        matched = in_chunk[vocabulary[positions[in_chunk]] == tokens[in_chunk]]
        matrix[rows[matched], positions[matched] - start] = 1
        yield matrix


def connected_groups(adjacency: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column masks of each connected component of a bipartite graph, skipping isolated nodes."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows = np.zeros(adjacency.shape[0], bool)
        columns = np.zeros(adjacency.shape[1], bool)
        frontier = np.arange(len(rows)) == unvisited.argmax()
        while frontier.any():
            rows |= frontier
            new_columns = adjacency[frontier].any(axis=0) & ~columns
            columns |= new_columns
            frontier = adjacency[:, new_columns].any(axis=1) & ~rows
        unvisited &= ~rows
        yield rows, columns
