"""NumPy kernels for approximate nearest neighbour search: tree codes, per-group search and neighbour list merging."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskloom.kernels.batches import to_matrix
from riskloom.kernels.distances import squared_distances

CODE_BITS = 60
LIST_COLUMNS = ("neighbour_id", "neighbour_label", "distance")


def fit_random_projections(
    sample: np.ndarray, n_trees: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return projection directions between random pairs of sample points, and the median projection on each."""
    pair_indices = np.random.default_rng(seed).integers(
        len(sample), size=(2, n_trees * CODE_BITS)
    )
    directions = (sample[pair_indices[0]] - sample[pair_indices[1]]).T
    return directions, np.median(sample @ directions, axis=0)


def tree_codes(
    vectors: np.ndarray, directions: np.ndarray, medians: np.ndarray
) -> np.ndarray:
    """Encode each vector's path through each tree in Gray code order, so adjacent codes differ in one split."""
    path_bits = (vectors @ directions > medians).reshape(len(vectors), -1, CODE_BITS)
    return np.logical_xor.accumulate(path_bits, axis=2) @ (
        1 << np.arange(CODE_BITS)[::-1]
    )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def _build_neighbour_table(
    point_columns: dict[str, np.ndarray],
    parent_indices: np.ndarray,
    *list_values: np.ndarray
) -> pa.Table:
    offsets = np.searchsorted(
        parent_indices, np.arange(len(point_columns["id"]) + 1)
    ).astype(np.int32)
    return pa.table(
        point_columns
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in zip(LIST_COLUMNS, list_values)
        }
    )


def find_nearest_in_groups(
    points: pa.Table, n_dims: int, n_neighbours: int
) -> pa.Table:
    """For each row, find up to ``n_neighbours`` nearest other points in its ``group`` and within its ``radius``."""
    points = points.sort_by([("group", "ascending"), ("id", "ascending")])
    ids, labels, radii = (points[name].to_numpy() for name in ("id", "label", "radius"))
    vectors = to_matrix(points["vector"].combine_chunks(), n_dims)
    group_offsets = _run_offsets(points["group"].to_numpy())
    matches = []
    for start, end in pairwise(group_offsets):
        group_vectors = vectors[start:end]
        k = min(n_neighbours, end - start - 1)
        approx_sq_distances = squared_distances(group_vectors, group_vectors)
        np.fill_diagonal(approx_sq_distances, np.inf)
        nearest = np.argpartition(approx_sq_distances, k, axis=1)[:, :k]
        distances = np.sqrt(
            np.square(group_vectors[:, None] - group_vectors[nearest]).sum(axis=2)
        )
        rows, slots = np.nonzero(distances <= radii[start:end, None])
        matches.append(
            (start + rows, start + nearest[rows, slots], distances[rows, slots])
        )
    rows, columns, distances = map(np.concatenate, zip(*matches))
    point_columns = {
        "id": ids,
        "label": labels,
        "n_compared": np.repeat(np.diff(group_offsets) - 1, np.diff(group_offsets)),
    }
    return _build_neighbour_table(
        point_columns, rows, ids[columns], labels[columns], distances
    )


def merge_neighbour_lists(neighbour_lists: pa.Table, n_neighbours: int) -> pa.Table:
    """Return one row per point with its top ``n_neighbours`` distinct neighbours, ordered by distance and then id."""
    ids, first_rows, point_indices = np.unique(
        neighbour_lists["id"].to_numpy(), return_index=True, return_inverse=True
    )
    n_compared = np.bincount(
        point_indices, neighbour_lists["n_compared"].to_numpy()
    ).astype(np.int64)
    parent_indices = point_indices[
        neighbour_lists["distance"].combine_chunks().value_parent_indices().to_numpy()
    ]
    neighbours, labels, distances = (
        neighbour_lists[name].combine_chunks().flatten().to_numpy()
        for name in LIST_COLUMNS
    )

    order = np.lexsort((neighbours, distances, parent_indices))
    order = order[
        (np.diff(parent_indices[order], prepend=-1) != 0)
        | (np.diff(neighbours[order], prepend=0) != 0)
    ]
    top_k = order[
        np.arange(len(order))
        - np.searchsorted(parent_indices[order], parent_indices[order])
        < n_neighbours
    ]
    point_columns = {
        "id": ids,
        "label": neighbour_lists["label"].to_numpy()[first_rows],
        "n_compared": n_compared,
    }
    return _build_neighbour_table(
        point_columns,
        parent_indices[top_k],
        neighbours[top_k],
        labels[top_k],
        distances[top_k],
    )
