"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one bounded shard of integer vectors.

The inner product is not a metric, so each vector is augmented with a coordinate that places it on a common sphere
(Bachrach et al., 2014). A higher inner product with a query then corresponds to a smaller Euclidean distance.
"""

import heapq
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels import ragged

LEAF = -1
# Scores are exact but bounds have rounding error, so prune an entry only if it misses by this relative tolerance.
_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max


class Page(NamedTuple):
    """A node's entries. Routing entries have a child page and covering radius; a leaf entry's child is ``LEAF``."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_dists = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(centres).sum(axis=1)
        - 2 * points @ centres.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, page_size: int
) -> tuple[list[Page], float]:
    """Build the tree by assigning points to the nearest sampled pivot.

    Return the pages, root first, and the sphere's squared radius.
    """
    squared_norms = np.square(vectors).sum(axis=1)
    augmented = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)
    pages = []
    queue = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while queue:
        rows, parent_dists = queue.popleft()
        if len(rows) <= page_size:
            pages.append(
                Page(
                    ids[rows],
                    vectors[rows],
                    parent_dists,
                    0 * parent_dists,
                    np.full(len(rows), LEAF),
                )
            )
            continue
        n_pivots = min(page_size, -(-2 * len(rows) // page_size))
        pivots = rng.choice(len(rows), n_pivots, replace=False)
        pivot_dists = _distances(augmented[rows], augmented[rows[pivots]])
        # Break ties randomly to spread duplicate vectors evenly across subtrees.
        is_nearest = pivot_dists == pivot_dists.min(axis=1, keepdims=True)
        nearest = (is_nearest + rng.random(pivot_dists.shape)).argmax(axis=1)
        nearest[pivots] = np.arange(n_pivots)
        subtrees = [
            (rows[nearest == pivot], pivot_dists[nearest == pivot, pivot])
            for pivot in range(n_pivots)
        ]
        radii = np.array([dists.max() for _, dists in subtrees])
        children = len(pages) + len(queue) + 1 + np.arange(n_pivots)
        pages.append(
            Page(
                ids[rows[pivots]],
                vectors[rows[pivots]],
                parent_dists[pivots],
                radii,
                children,
            )
        )
        queue.extend(subtrees)
    return pages, float(squared_norms.max())


def to_columns(pages: list[Page]) -> dict[str, pa.ListArray]:
    """Serialize pages to Arrow list columns, with one row per page and its vectors flattened."""
    return {
        name: ragged.to_lists(
            np.concatenate(parts, axis=None),
            ragged.lengths_to_offsets([part.size for part in parts]),
        )
        for name, parts in zip(Page._fields, zip(*pages))
    }


def from_rows(table: pa.Table, n_dims: int) -> list[Page]:
    columns = [
        [cell.values.to_numpy() for cell in table[name]] for name in Page._fields
    ]
    return [
        Page(ids, vectors.reshape(len(ids), n_dims), *rest)
        for ids, vectors, *rest in zip(*columns)
    ]


class BestFirstSearch:
    """Top-``k`` inner product search for a batch of queries that share one priority queue of pages.

    Each page is queued with the queries whose results it may still improve, keyed by their minimum lower bound.
    ``n_computed`` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        pages: list[Page],
        sphere: float,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ):
        squared_norms = np.square(queries).sum(axis=1).astype(float)
        # Doubles multiply faster than integers and are exact as long as every sum stays below 2**53.
        self._queries = (
            queries.astype(float)
            if sphere * squared_norms.max() < 2.0**104
            else queries
        )
        self._pages = pages
        self._query_ids = query_ids
        self._lift = squared_norms + sphere
        self._reach = np.full(len(queries), np.inf)
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.full((len(queries), k), _NO_ID)
        self.n_computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, vector ids and scores of the matches."""
        all_queries = np.arange(len(self._queries))
        zeros = np.zeros(len(self._queries))
        queue = [(0.0, 0, all_queries, zeros)]
        while queue:
            _, page_idx, active, parent_dists = heapq.heappop(queue)
            page = self._pages[page_idx]
            # By the triangle inequality, stored distances alone prune most entries of a well-clustered page.
            lower_bounds = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = lower_bounds <= self._reach[active, None]
            active = active[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(active):
                continue
            scores = (
                self._queries[active]
                @ page.vectors[entries].T.astype(self._queries.dtype)
            ).astype(np.int64)
            self.n_computed += scores.size
            if page.children[0] == LEAF:
                self._offer(active, page.ids[entries], scores)
                continue
            for entry, dists in zip(entries, self._distance(active, scores.T)):
                child_bounds = dists - page.radii[entry]
                if (mask := child_bounds <= self._reach[active]).any():
                    heapq.heappush(
                        queue,
                        (
                            child_bounds[mask].min(),
                            page.children[entry],
                            active[mask],
                            dists[mask],
                        ),
                    )
        found = self._scores != _NO_SCORE
        return (
            self._query_ids[np.nonzero(found)[0]],
            self._ids[found],
            self._scores[found],
        )

    def _distance(self, active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._lift[active] - 2.0 * scores, 0))

    def _offer(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self._query_ids[active, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self._scores[active, -1]
        active = active[can_improve]
        k = self._scores.shape[1]
        scores = np.hstack([self._scores[active], scores[can_improve]])
        ids = np.hstack(
            [self._ids[active], np.broadcast_to(ids, (len(active), len(ids)))]
        )
        topk = np.lexsort((ids, -scores))[:, :k]
        self._scores[active], self._ids[active] = np.take_along_axis(
            scores, topk, 1
        ), np.take_along_axis(ids, topk, 1)
        kth_score = self._scores[active, -1]
        search_radius = self._distance(active, kth_score) + _TOLERANCE * np.sqrt(
            self._lift[active]
        )
        self._reach[active] = np.where(kth_score == _NO_SCORE, np.inf, search_radius)
