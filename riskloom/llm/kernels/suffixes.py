"""Minimizer anchors for finding candidate duplicate text windows, and suffix sorting of a size-bounded block."""

from itertools import pairwise

import numpy as np

from riskloom.llm.kernels import ragged

# Ranks are limited to 21 bits so that three fit in an int64, and two thirds of a block's positions are ranked.
MAX_BLOCK_BYTES = 3_000_000

_NAME_BITS = 21
_SLICE_WINDOWS = 32_768
_POSITION_MASK = np.uint64(2**20 - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sliding_window_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an overlapping view with one ``dtype`` item starting at every byte offset."""
    return np.ndarray(len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=1)


def _doubling_steps(start: int, target: int) -> list[int]:
    steps = []
    while start < target:
        steps.append(min(start, target - start))
        start += steps[-1]
    return steps


def _minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer (leftmost minimum-hash seed) changes, and its hash at each."""
    seed_length = max(8, 2 * window // 5)
    change_positions, anchors = [], []
    for slice_start in range(0, len(data) - window + 1, _SLICE_WINDOWS):
        overlap_start = max(slice_start - 1, 0)
        hashes = (
            _sliding_window_view(
                data[overlap_start : slice_start + _SLICE_WINDOWS + window - 1], "<u8"
            )
            * _MULTIPLIER
        )
        for step in _doubling_steps(8, seed_length):
            hashes = (
                (hashes[:-step] >> np.uint64(29) ^ hashes[:-step]) + hashes[step:]
            ) * _MULTIPLIER
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, window - seed_length + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        run_starts = ragged.run_offsets(minima)[slice_start - overlap_start : -1]
        change_positions.append(overlap_start + run_starts)
        anchors.append(hashes[minima[run_starts] & _POSITION_MASK])
    return np.concatenate(change_positions), np.concatenate(anchors)


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Group each text's consecutive windows into runs that share an anchor (minimizer hash).

    Every text must contain at least one window. Equal windows have equal anchors. A run covers the windows of
    text ``row`` that start in ``[start, end)``, and ``n_seeds`` is the number of minimizer positions in the run.
    """
    change_positions, anchors = _minimizers(data, window)
    window_ends = offsets[1:] - window + 1
    boundaries = np.sort(np.concatenate([change_positions, offsets[:-1], window_ends]))
    boundaries = boundaries[ragged.run_offsets(boundaries)[:-1]]
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[row]
    row = row[in_bounds]
    start = boundaries[:-1][in_bounds]
    end = boundaries[1:][in_bounds]
    anchor = anchors[np.searchsorted(change_positions, start, "right") - 1]

    run_starts = np.flatnonzero(
        np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    )
    run_ends = np.append(run_starts[1:], len(row))
    return {
        "row": row[run_starts],
        "anchor": anchor[run_starts].view(np.int64),
        "start": np.int32(start[run_starts] - offsets[row[run_starts]]),
        "end": np.int32(end[run_ends - 1] - offsets[row[run_starts]]),
        "n_seeds": np.int32(run_ends - run_starts),
    }


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of positive ``symbols``, sorted by the first ``depth`` symbols of each suffix.

    Uses the difference-cover (DC3) algorithm of Kärkkäinen, Sanders and Burkhardt (2006).
    """
    n = len(symbols)
    padded = np.append(symbols, np.zeros(3, np.int64))
    # The first half of the sample may end with an empty sentinel suffix, so comparisons never cross into the second.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    sorted_sample = sample[_sort_sample(padded, sample, depth)]
    rank = np.zeros(n + 3, np.int32)
    rank[sorted_sample] = np.arange(1, len(sample) + 1)

    is_mod1 = sorted_sample % 3 == 1
    mod0 = sorted_sample[is_mod1] - 1
    mod0 = mod0[np.sort(padded[mod0] << 32 | np.arange(len(mod0))) & (2**32 - 1)]
    mod1 = sorted_sample[is_mod1 & (sorted_sample < n)]
    mod2 = sorted_sample[~is_mod1]

    def pair_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] << _NAME_BITS | rank[starts + 1]

    def triple_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] << 2 * _NAME_BITS | pair_key(starts + 1)

    n_smaller = np.searchsorted(pair_key(mod1), pair_key(mod0)) + np.searchsorted(
        triple_key(mod2), triple_key(mod0)
    )
    return np.insert(
        sorted_sample[sorted_sample < n], np.maximum.accumulate(n_smaller), mod0
    )


def _sort_sample(padded: np.ndarray, sample: np.ndarray, depth: int) -> np.ndarray:
    """Sort the sampled triples, recursing on their ranks if ties remain and ``depth`` exceeds 3."""
    triples = (
        padded[sample] << _NAME_BITS | padded[sample + 1]
    ) << _NAME_BITS | padded[sample + 2]
    order = np.argsort(triples)
    is_new = np.diff(triples[order], prepend=-1) != 0
    if depth <= 3 or is_new.all():
        return order
    ranks = np.empty(len(sample), np.int32)
    ranks[order] = np.cumsum(is_new)
    del triples, order
    return sort_suffixes(ranks, -(-depth // 3))


def repeated_windows(
    data: np.ndarray, offsets: np.ndarray, corpus_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that duplicate an earlier window.

    ``data`` holds the concatenated pieces, and ``corpus_offsets`` gives each piece's start in corpus order.
    Returns each run's piece index and its first and last window start, relative to that piece.
    """
    piece = ragged.lengths_to_row_indices(np.diff(offsets)).astype(np.int32)
    order = sort_suffixes(data.astype(np.int32) + 1, window)
    order = order[order + window <= offsets[1:][piece[order]]]

    prefixes = _sliding_window_view(data, f"S{window}")
    is_group_start = np.ones(len(order), bool)
    for slice_start, slice_end in pairwise(
        [*range(1, len(order), _SLICE_WINDOWS), len(order)]
    ):
        adjacent = prefixes[order[slice_start - 1 : slice_end]]
        is_group_start[slice_start:slice_end] = adjacent[1:] != adjacent[:-1]

    position = order + (corpus_offsets - offsets[:-1])[piece[order]]
    group_starts = np.flatnonzero(is_group_start)
    first_position = np.repeat(
        np.minimum.reduceat(position, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    is_duplicate = np.zeros(len(data) + 1, bool)
    is_duplicate[order[position > first_position]] = True
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    return (
        piece[starts],
        starts - offsets[piece[starts]],
        ends - 1 - offsets[piece[starts]],
    )
