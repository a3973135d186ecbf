"""K-d tree partitioning for points with binary indicators and a few numeric features (Friedman et al. 1977).

Points that differ in an indicator are far apart, so most points only need to search the cells of their own
categories. A cell's bounding box has one row per dimension, holding the minimum and maximum of its points.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# With more non-indicator dimensions than this, nearly all bounding boxes touch each other.
_MAX_OTHER_COORDINATES = 12


class SplitTree(NamedTuple):
    """A k-d tree stored as per-node arrays. Vectors descend to ``child``, or to ``child + 1`` if above ``value``.

    A node whose ``child`` is 0 is a leaf with a ``cell`` id. Cells are numbered depth-first, so consecutive
    cells are spatially close.
    """

    coordinate: np.ndarray
    value: np.ndarray
    child: np.ndarray
    cell: np.ndarray


def _indicator_mask(sample: np.ndarray) -> np.ndarray:
    return ((sample == 0) | (sample == 1)).all(axis=0)


def is_suitable_for_boxes(sample: np.ndarray) -> bool:
    """Check whether bounding boxes can effectively separate points like those in ``sample``."""
    is_indicator = _indicator_mask(sample)
    return (
        bool(sample[:, is_indicator].any())
        and np.count_nonzero(~is_indicator) <= _MAX_OTHER_COORDINATES
    )


def _find_best_split(
    sample: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Choose the most balanced indicator, or else the highest-variance dimension, to split at its mean.

    Returns None if no split leaves at least ``min_leaf_size`` points on both sides.
    """
    means = sample.mean(axis=0)
    n_above = np.count_nonzero(sample > means, axis=0)
    is_splittable = np.minimum(n_above, len(sample) - n_above) >= min_leaf_size
    if not is_splittable.any():
        return None
    coordinate = np.lexsort(
        (sample.var(axis=0), _indicator_mask(sample), is_splittable)
    )[-1]
    return coordinate, means[coordinate]


def fit_split_tree(sample: np.ndarray, leaf_size: int) -> SplitTree:
    """Fit a tree whose cells each hold about ``leaf_size`` sample points, and at least a quarter of that."""
    nodes, stack, n_cells = [None], [(0, sample)], 0
    while stack:
        node_id, node_points = stack.pop()
        if 2 * len(node_points) > 3 * leaf_size and (
            split := _find_best_split(node_points, max(leaf_size // 4, 1))
        ):
            is_above = node_points[:, split[0]] > split[1]
            nodes[node_id] = (*split, len(nodes), -1)
            stack += [
                (len(nodes) + 1, node_points[is_above]),
                (len(nodes), node_points[~is_above]),
            ]
            nodes += [None, None]
        else:
            nodes[node_id] = (0, 0.0, 0, n_cells)
            n_cells += 1
    return SplitTree(*map(np.array, zip(*nodes)))


def cells_of(vectors: np.ndarray, cuts: SplitTree) -> np.ndarray:
    nodes = np.zeros(len(vectors), np.intp)
    rows = np.arange(len(vectors))
    while len(rows := rows[cuts.child[nodes[rows]] > 0]):
        parents = nodes[rows]
        nodes[rows] = cuts.child[parents] + (
            vectors[rows, cuts.coordinate[parents]] > cuts.value[parents]
        )
    return cuts.cell[nodes]


def _iter_cells_within_radius(
    points: np.ndarray, boxes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the cell id, point indices and depths for each cell within the search radius of any point.

    Depth is the distance to the cell's bounding box as a fraction of the point's radius. A range of cells is
    pruned for a point if their combined bounding box is outside its radius.
    """
    radius = np.clip(points["radius"], 1e-100, 1e100)
    stack = [(0, len(boxes), np.arange(len(points)))]
    while stack:
        start, end, rows = stack.pop()
        offsets = points["vector"][rows]
        offsets -= np.clip(
            offsets,
            boxes[start:end, :, 0].min(axis=0),
            boxes[start:end, :, 1].max(axis=0),
        )
        depths = (
            (1 - 1e-9) * np.sqrt(np.einsum("ij,ij->i", offsets, offsets)) / radius[rows]
        )
        if not len(rows := rows[depths <= 1]):
            continue
        if end - start == 1:
            yield start, rows, depths[depths <= 1]
        else:
            stack += [
                (start, (start + end) // 2, rows),
                ((start + end) // 2, end, rows),
            ]


def box_depths(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Return a cell-by-point matrix of distances as fractions of each point's radius, or infinity if outside it."""
    depth_matrix = np.full((len(boxes), len(points)), np.inf)
    for cell, rows, depths in _iter_cells_within_radius(points, boxes):
        depth_matrix[cell, rows] = depths
    return depth_matrix


def min_box_depths(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    min_depths = np.full(len(boxes), np.inf)
    for cell, _, depths in _iter_cells_within_radius(points, boxes):
        min_depths[cell] = depths.min()
    return min_depths
