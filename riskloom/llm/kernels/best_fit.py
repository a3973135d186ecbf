"""Best-fit-decreasing bin packing for a single bounded group of items."""

from bisect import bisect_left, insort

import numpy as np


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign items in input order to the fullest bin that fits them, and return each item's bin and offset in it."""
    bin_ids = []
    offsets = []
    open_bins = []
    n_bins = 0
    for length in lengths.tolist():
        best_idx = bisect_left(open_bins, (length, 0))
        if best_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def underfull_mask(fill_levels: np.ndarray, min_fill: int, max_bins: int) -> np.ndarray:
    """Return a mask of the bins filled below ``min_fill``, limited to the ``max_bins`` emptiest."""
    mask = np.zeros(len(fill_levels), bool)
    mask[np.argsort(fill_levels, kind="stable")[:max_bins]] = True
    return mask & (fill_levels < min_fill)
