"""Hashed blocking keys for matching lines within a small word-level edit distance.

Word sequences use a polynomial hash. With prefix sums of its terms, hashing a segment or a deletion
variant takes constant time regardless of line length.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels import ragged
from riskloom.llm.kernels.words import mix64, word_hashes

_BASE = 0x9E3779B97F4A7C15
_BATCH_VARIANTS = 500_000


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


class HashedLines:
    """Prefix hashes for a batch of lines. Each line must have more than ``2 * max_edits`` words."""

    def __init__(self, lines: pa.Array, max_edits: int):
        words, offsets = word_hashes(lines)
        self._max_edits = max_edits
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        max_length = self._lengths.max(initial=0)
        terms = (
            words
            * _powers(_BASE, max_length)[ragged.ranges(0 * self._starts, self._lengths)]
        )
        self._sums = np.cumsum(np.append(np.uint64(0), terms))
        self._shifts = _powers(pow(_BASE, -1, 2**64), max_length)

    def _run(
        self,
        rows: np.ndarray | slice,
        start: np.ndarray,
        end: np.ndarray,
        shift: np.ndarray | int,
    ) -> np.ndarray:
        """Hash the words from ``start`` to ``end`` as if shifted left by ``shift`` positions."""
        return (
            self._sums[self._starts[rows] + end]
            - self._sums[self._starts[rows] + start]
        ) * self._shifts[shift]

    def segment_keys(self) -> np.ndarray:
        """Return each line's segment keys. Lines within ``max_edits`` edits share at least one (Li et al., 2011).

        If the shorter line is split into ``max_edits + 1`` segments, at least one segment is unchanged.
        """
        edits, keys = self._max_edits, []
        for length_diff in range(edits + 1):
            length = self._lengths - length_diff
            for segment in range(edits + 1):
                start = segment * length // (edits + 1)
                end = (segment + 1) * length // (edits + 1)
                tag = mix64((length * (edits + 1) + segment).astype(np.uint64))
                remaining = edits - segment
                for shift in range(
                    max(-segment, length_diff - remaining),
                    min(segment, length_diff + remaining) + 1,
                ):
                    keys.append(
                        tag
                        + self._run(
                            slice(None), start + shift, end + shift, start + shift
                        )
                    )
        return np.column_stack(keys).view(np.int64)

    def variants(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Generate all variants with up to ``max_edits`` words deleted, as batches of line indices, hashes and gaps.

        A gap encodes a deletion's position in the variant and its index among the deletions at that position.
        If two lines share a variant, their edit distance is at most the size of the union of their gaps.
        """
        rows = np.arange(len(self._lengths))
        empty_gaps = np.empty((len(rows), 0), np.int64)
        return self._deleting_from(
            rows, 0 * rows, np.zeros(len(rows), np.uint64), empty_gaps
        )

    def _deleting_from(
        self, rows: np.ndarray, start: np.ndarray, prefix: np.ndarray, gaps: np.ndarray
    ) -> Iterator:
        """Recursively yield deletion variants. ``prefix`` is the hash of the words retained before ``start``."""
        n_deleted = gaps.shape[1]
        n_remaining = self._lengths[rows] - start
        yield rows, (
            prefix + self._run(rows, start, start + n_remaining, n_deleted)
        ).view(np.int64), gaps
        if n_deleted == self._max_edits:
            return
        for batch_start, batch_end in pairwise(
            ragged.run_offsets(np.cumsum(n_remaining) // _BATCH_VARIANTS)
        ):
            parent = batch_start + ragged.lengths_to_row_indices(
                n_remaining[batch_start:batch_end]
            )
            deleted = ragged.ranges(
                start[batch_start:batch_end], n_remaining[batch_start:batch_end]
            )
            gap = (deleted - n_deleted) * self._max_edits
            if n_deleted:
                gap = np.maximum(gap, gaps[parent, -1] + 1)
            next_prefix = prefix[parent] + self._run(
                rows[parent], start[parent], deleted, n_deleted
            )
            yield from self._deleting_from(
                rows[parent],
                deleted + 1,
                next_prefix,
                np.column_stack([gaps[parent], gap]),
            )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if left == right:
        return True
    prefix_len = len(commonprefix([left, right]))
    steps = ((1, 1), (1, 0), (0, 1)) if max_edits else ()
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in steps
    )
