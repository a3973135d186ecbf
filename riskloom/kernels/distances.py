"""Euclidean distances between two bounded sets of points."""

import numpy as np
import pyarrow as pa

from riskloom.kernels.batches import to_matrix

# Point pairs compared per chunk, sized to fit in the CPU cache.
_CHUNK_PAIRS = 250_000
# Column segments per requested neighbour, enough that the nearest points rarely share a segment.
_RUNS_PER_ENTRY = 4


def point_dtype(n_dims: int) -> np.dtype:
    """Return the structured dtype for a point, including the search ``radius`` that contains its neighbours."""
    return np.dtype(
        [("id", "i8"), ("label", "i4"), ("radius", "f8"), ("vector", "f8", (n_dims,))],
        align=True,
    )


def to_points(table: pa.Table, n_dims: int) -> np.ndarray:
    points = np.zeros(table.num_rows, point_dtype(n_dims))
    points["id"], points["label"] = table["id"].to_numpy(), table["label"].to_numpy()
    points["vector"], points["radius"] = (
        to_matrix(table["vector"].combine_chunks(), n_dims),
        np.inf,
    )
    return points


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    origin = centres.mean(axis=0)
    vectors = vectors - origin
    centres = centres - origin
    sq_norm_sums = np.square(vectors).sum(axis=1)[:, None] + np.square(centres).sum(
        axis=1
    )
    return np.maximum(sq_norm_sums - 2 * vectors @ centres.T, 0)


def _split_into_chunks(rows: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, 1 + len(rows) * len(centres) // _CHUNK_PAIRS)


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, using exact distances for ties within rounding error."""

    def find_nearest(chunk: np.ndarray) -> np.ndarray:
        sq_dists = squared_distances(chunk, centres)
        rows, columns = np.nonzero(
            sq_dists <= (sq_dists.min(axis=1) + 1e-12 * sq_dists.max(axis=1))[:, None]
        )
        order = np.lexsort(
            (np.square(chunk[rows] - centres[columns]).sum(axis=1), rows)
        )
        return columns[order[np.searchsorted(rows, np.arange(len(chunk)))]]

    return np.concatenate(
        [find_nearest(chunk) for chunk in _split_into_chunks(vectors, centres)]
    )


def cell_depths(
    points: np.ndarray, centres: np.ndarray, own_centre: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each point to each cell, as a fraction of the point's radius.

    A cell's points all lie beyond the hyperplane halfway between its centre and ``own_centre``, the centre of
    the cell containing ``points``.
    """
    vectors = points["vector"] - own_centre
    centres = centres - own_centre
    sq_norms = np.square(centres).sum(axis=1)
    tolerance = 1e-9 * (np.square(vectors).sum(axis=1)[:, None] + sq_norms)
    margins = np.maximum(sq_norms - 2 * vectors @ centres.T - tolerance, 0)
    return margins / np.maximum(
        2 * np.sqrt(sq_norms) * np.minimum(points["radius"], 1e100)[:, None], 1e-100
    )


def min_cell_depths(
    points: np.ndarray, centres: np.ndarray, own_centre: np.ndarray
) -> np.ndarray:
    return np.min(
        [
            cell_depths(chunk, centres, own_centre).min(axis=0)
            for chunk in _split_into_chunks(points, centres)
        ],
        axis=0,
    )


def _approx_smallest_indices(matrix: np.ndarray, n: int) -> np.ndarray:
    """Return ``n`` distinct column indices per row, approximating the smallest values with per-segment minima."""
    n_segments = _RUNS_PER_ENTRY * n
    if (size := matrix.shape[1] // n_segments) < 2:
        return np.argpartition(matrix, n - 1, axis=1)[:, :n]
    argmins = matrix[:, : n_segments * size].reshape(-1, n_segments, size).argmin(
        axis=2
    ) + size * np.arange(n_segments)
    best_segments = np.argpartition(
        np.take_along_axis(matrix, argmins, axis=1), n - 1, axis=1
    )[:, :n]
    return np.take_along_axis(argmins, best_segments, axis=1)


class SearchBlock:
    """A block of points preprocessed for nearest-neighbour queries.

    A single-precision matrix product conservatively prefilters candidate pairs, and exact distances are
    computed for those that remain.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self._origin = points["vector"].mean(axis=0)
        self._slack = 4 * (self._origin.size + 4) * float(np.finfo(np.float32).eps)
        centred = points["vector"] - self._origin
        sq_norms = (1 - self._slack) * np.square(centred).sum(axis=1)
        self._extent = np.sqrt(sq_norms.max())
        self._screen = np.vstack([-2 * centred.T, sq_norms]).astype(
            np.float32, order="C"
        )
        self._rough = np.empty(
            (max(_CHUNK_PAIRS // len(points), 32), len(points)), np.float32
        )

    def may_reach(self, queries: np.ndarray) -> np.ndarray:
        """Check whether each query's radius overlaps the block along the axis between the query and block centroids."""
        direction = self._origin - queries["vector"].mean(axis=0)
        norm = np.linalg.norm(direction)
        min_projection = (
            -float((direction.astype(np.float32) @ self._screen[:-1]).max()) / 2
        )
        gaps = (
            min_projection
            - self._slack * self._extent * norm
            - (queries["vector"] - self._origin) @ direction
        )
        return ~(gaps > (1 + self._slack) * np.minimum(queries["radius"], 1e100) * norm)

    def closest(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest neighbours within its radius, excluding itself and breaking ties by id.

        Returns indices into ``queries``, indices into the block, and distances, sorted by query and distance.
        """
        centred = queries["vector"] - self._origin
        augmented = np.column_stack([centred, np.ones(len(queries))]).astype(np.float32)
        sq_norms = (1 - self._slack) * np.square(centred).sum(axis=1)

        def compute_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.square(queries["vector"][rows] - self.points["vector"][columns]).sum(
                    axis=-1
                )
            )

        def is_within_radius(
            scores: np.ndarray, rows: np.ndarray, radius: np.ndarray
        ) -> np.ndarray:
            return (
                scores
                <= ((1 + self._slack) * np.square(radius) - sq_norms[rows]).astype(
                    np.float32
                )[:, None]
            )

        candidates = []
        for rows in np.array_split(
            np.arange(len(queries)), 1 + len(queries) // len(self._rough)
        ):
            scores = np.matmul(
                augmented[rows], self._screen, out=self._rough[: len(rows)]
            )
            has_candidates = is_within_radius(
                scores.min(axis=1, keepdims=True), rows, queries["radius"][rows]
            )[:, 0]
            if not has_candidates.all():
                rows, scores = rows[has_candidates], scores[has_candidates]
            candidate_mask = is_within_radius(scores, rows, queries["radius"][rows])
            if np.count_nonzero(candidate_mask) > 16 * k * len(rows):
                # The radii are too large to prune effectively. Any k + 1 points include k besides the query,
                # so the farthest of them gives an upper bound on the distance to the k-th neighbour.
                upper_bounds = compute_distances(
                    rows[:, None], _approx_smallest_indices(scores, k + 1)
                ).max(axis=1)
                candidate_mask &= is_within_radius(scores, rows, upper_bounds)
            hits, columns = np.divmod(np.flatnonzero(candidate_mask), len(self.points))
            candidates.append(
                (rows[hits], columns, compute_distances(rows[hits], columns))
            )

        rows, columns, distances = map(np.concatenate, zip(*candidates))
        order = np.lexsort((self.points["id"][columns], distances, rows))
        order = order[queries["id"][rows[order]] != self.points["id"][columns[order]]]
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[rank < k]
        return rows[top_k], columns[top_k], distances[top_k]
