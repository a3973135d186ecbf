"""Search other lanes' blocks for one lane's query points, tracking the nearest neighbours found so far."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from riskloom.kernels.batches import compress_array
from riskloom.kernels.boxes import box_depths, min_box_depths
from riskloom.kernels.distances import SearchBlock, cell_depths, min_cell_depths

_NEIGHBOUR_DTYPE = np.dtype(
    [
        ("neighbour_id", "i8"),
        ("neighbour_label", "i4"),
        ("distance", "f8"),
        ("depth", "f8"),
    ]
)
_EMPTY_NEIGHBOUR = np.array((2**63 - 1, 0, np.inf, -1.0), _NEIGHBOUR_DTYPE)
# Below this many queries, comparing them directly is faster than first checking whether a block is in range.
_MIN_SCREENED = 32


def are_boxes(regions: np.ndarray) -> bool:
    """Return whether the cell regions are represented by bounding boxes rather than centroids."""
    return regions.ndim == 3


def _min_region_depths(
    cells: np.ndarray, blocks: Sequence[np.ndarray], regions: np.ndarray
) -> np.ndarray:
    if are_boxes(regions):
        return min_box_depths(np.concatenate(blocks, dtype=blocks[0].dtype), regions)
    return np.min(
        [
            min_cell_depths(block, regions, regions[cell])
            for cell, block in zip(cells, blocks)
        ],
        axis=0,
    )


def pack_blocks_into_row(
    lane: int,
    cells: np.ndarray,
    blocks: Sequence[np.ndarray],
    regions: np.ndarray | None,
) -> pa.RecordBatch:
    """Pack blocks, each with a single cell and label, into one row with their minimum depth for each of ``regions``."""
    fields = {
        "depths": (
            np.zeros(0)
            if regions is None
            else _min_region_depths(cells, blocks, regions)
        ),
        "cells": cells,
        "labels": np.array([block["label"][0] for block in blocks]),
        "blocks": [compress_array(block) for block in blocks],
    }
    return pa.record_batch(
        {"lane": np.array([lane], np.int32)}
        | {name: [value] for name, value in fields.items()}
    )


class NeighbourQueries:
    """Search state for query groups from ``source_regions``. A query's radius shrinks once it has ``k`` neighbours."""

    def __init__(
        self, query_groups: Sequence[np.ndarray], source_regions: np.ndarray, k: int
    ):
        self.points = np.concatenate(query_groups, dtype=query_groups[0].dtype)
        self._homes, self._k = source_regions, k
        # Box depths do not depend on a query's source region, so all queries can be processed as one group.
        self._starts = np.cumsum(
            [len(self.points)]
            if are_boxes(source_regions)
            else [len(group) for group in query_groups]
        )[:-1]
        self._radius = self.points["radius"].copy()
        self._first_radius = np.minimum(self._radius, 1e100)
        self._best = np.full((len(self.points), k), _EMPTY_NEIGHBOUR)

    def depths(self, regions: np.ndarray) -> np.ndarray:
        """Return depths indexed by (cell, query), as a fraction of the query's initial radius."""
        if are_boxes(regions):
            return box_depths(self.points, regions)
        query_groups = zip(np.split(self.points, self._starts), self._homes)
        return np.vstack(
            [
                cell_depths(group, regions, source_region)
                for group, source_region in query_groups
            ]
        ).T.copy()

    def reaching(self, depths: np.ndarray, max_depth: float) -> np.ndarray:
        """Return the indices of the queries for which a cell is within both ``max_depth`` and their current radius."""
        rows = np.flatnonzero(depths <= max_depth)
        return rows[depths[rows] * self._first_radius[rows] <= self._radius[rows]]

    def visit(self, block: SearchBlock, rows: np.ndarray, depths: np.ndarray) -> None:
        """Search ``block`` and update the nearest neighbours of the queries at the ascending indices ``rows``."""
        k, queries = self._k, self.points.take(rows)
        queries["radius"] = self._radius[rows]
        query_groups = np.split(queries, np.unique(np.searchsorted(rows, self._starts)))
        in_range_masks = [
            (
                block.may_reach(group)
                if len(group) >= _MIN_SCREENED
                else np.ones(len(group), bool)
            )
            for group in query_groups
        ]
        in_range_indices = np.flatnonzero(np.concatenate(in_range_masks))
        hits, columns, distances = block.closest(queries.take(in_range_indices), k)
        rows = rows[in_range_indices[hits]]

        updated_rows, first_hits, list_indices = np.unique(
            rows, return_index=True, return_inverse=True
        )
        neighbour_lists = np.hstack(
            [
                self._best.take(updated_rows, axis=0),
                np.full((len(updated_rows), k), _EMPTY_NEIGHBOUR),
            ]
        )
        slots = list_indices, k + np.arange(len(rows)) - first_hits[list_indices]
        entries = (
            block.points["id"][columns],
            block.points["label"][columns],
            distances,
            depths[rows],
        )
        for name, values in zip(_NEIGHBOUR_DTYPE.names, entries):
            neighbour_lists[name][slots] = values
        order = np.lexsort(
            (neighbour_lists["neighbour_id"], neighbour_lists["distance"])
        )
        self._best[updated_rows] = np.take_along_axis(
            neighbour_lists, order[:, :k], axis=1
        )
        self._radius[updated_rows] = np.minimum(
            self._radius[updated_rows], self._best["distance"][updated_rows, -1]
        )

    def candidates(self, lane: int) -> pa.RecordBatch:
        rows, slots = np.nonzero(self._best["depth"] >= 0)
        query_columns = {name: self.points[name][rows] for name in ("id", "label")}
        neighbour_columns = {
            name: self._best[name][rows, slots] for name in _NEIGHBOUR_DTYPE.names
        }
        return pa.record_batch(
            {"lane": np.full(len(rows), lane, np.int32)}
            | query_columns
            | neighbour_columns
        )
