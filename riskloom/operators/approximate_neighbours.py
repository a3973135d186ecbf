"""Approximate nearest neighbour search with a bounded number of comparisons per point and pass.

The first pass compares points within the leaves of a few random-projection trees. Later passes compare
each point's neighbours with one another (NN-Descent; Dong, Charikar and Li, 2011). An exact search on a
fixed-size sample measures recall, and iteration stops at the target recall. Every pass shuffles dozens of
copies of each vector, so :mod:`riskloom.operators.neighbours` uses a cell-based search for large tables.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    xxhash64,
)

from riskloom.kernels import distances, neighbour_lists
from riskloom.kernels.batches import from_matrix, to_matrix
from riskloom.operators.sampling import shuffle_key
from riskloom.plans.concurrency import run_concurrently
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import choose_partition_count
from riskloom.plans.skew import running_totals, skew_join
from riskloom.settings import BLOCK_POINTS, SEED

log = logging.getLogger(__name__)

N_TREES = 8
LEAF_POINTS = 512
NEIGHBOUR_LIST_SIZE = 16
RECALL_SAMPLE_SIZE = 400
MAX_PASSES = 25

# If a pass improves recall by less than this, the next one builds new trees (at most every other pass).
_MIN_IMPROVEMENT = 0.01
_BATCH_POINTS = 256
_NEIGHBOUR_LIST_SCHEMA = (
    "id bigint, label int, n_compared bigint, "
    "neighbour_id array<bigint>, neighbour_label array<int>, distance array<double>"
)


@dataclass(frozen=True)
class ApproximateSearch:
    """The materialized neighbour list of each point, and the recall measured on a sample."""

    lists: DataFrame
    k: int
    recall: float

    def neighbours(self) -> DataFrame:
        entries = posexplode(
            F.slice(arrays_zip(*neighbour_lists.LIST_COLUMNS), 1, self.k)
        ).alias("index", "entry")
        return self.lists.select("id", "label", entries).selectExpr(
            "id", "label", "index + 1 AS place", "entry.*"
        )

    def comparisons_per_point(self) -> float:
        return self.lists.agg(avg("n_compared")).first()[0]


def is_sampled(salt: str, sample_size: int, n_points: int) -> Column:
    """Return whether a point is in a deterministic sample of roughly ``sample_size`` points."""
    return pmod(shuffle_key(salt, SEED, "id"), lit(n_points)) < sample_size


def find_approximate_neighbours(
    points: DataFrame, n_points: int, k: int, recall: float
) -> ApproximateSearch:
    """Search ``n_points`` materialized points (at least two) with a unique ``id``, a ``label`` and a ``vector``."""
    in_sample = is_sampled("audit", RECALL_SAMPLE_SIZE, n_points)
    sample_table = points.filter(in_sample).toArrow().sort_by("id")
    sample = distances.to_points(sample_table, len(sample_table["vector"][0]))
    passes = _SearchPasses(
        points.select("id", "label", "vector"),
        n_points,
        sample["vector"],
        max(NEIGHBOUR_LIST_SIZE, 2 * k),
    )
    radii, lists = run_concurrently(
        points.sparkSession,
        lambda: _compute_exact_radii(points, sample, k),
        lambda: passes.merged(passes.within_leaves(SEED)),
    )

    def estimate_recall(current_lists: DataFrame) -> float:
        rows = current_lists.filter(in_sample).select("id", "distance").collect()
        return float(
            np.mean(
                [
                    distance <= radii[point_id] * (1 + 1e-12)
                    for point_id, knn_distances in rows
                    for distance in knn_distances[:k]
                ]
            )
        )

    recall_history = [-math.inf, estimate_recall(lists)]
    while recall_history[-1] < recall and len(recall_history) <= MAX_PASSES:
        is_stalled = (
            recall_history[-1] - recall_history[-2] < _MIN_IMPROVEMENT
            and len(recall_history) % 2
        )
        candidates = (
            passes.within_leaves(SEED + len(recall_history))
            if is_stalled
            else passes.among_neighbours(lists)
        )
        lists = passes.merged(candidates.union(lists))
        recall_history.append(estimate_recall(lists))
    if recall_history[-1] < recall:
        log.warning(
            "The neighbour search ended at a recall of %.2f, short of %.2f.",
            recall_history[-1],
            recall,
        )
    return ApproximateSearch(lists, k, recall_history[-1])


def _compute_exact_radii(
    points: DataFrame, sample: np.ndarray, k: int
) -> dict[int, float]:
    """Compute each sampled point's exact distance to its ``k``-th nearest neighbour in one scan of all points."""

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = distances.SearchBlock(
                distances.to_points(pa.table(batch), sample["vector"].shape[1])
            )
            query_indices, _, knn_distances = block.closest(sample, k)
            yield pa.record_batch(
                {"id": sample["id"][query_indices], "distance": knn_distances}
            )

    distance_rank = row_number().over(Window.partitionBy("id").orderBy("distance"))
    ranked = points.mapInArrow(
        compute_distances, "id bigint, distance double"
    ).withColumn("place", distance_rank)
    return dict(
        ranked.filter(col("place") <= k).groupBy("id").agg(F.max("distance")).collect()
    )


@dataclass(frozen=True)
class _SearchPasses:
    """Search passes that assign points to small groups and find the nearest neighbours within each group."""

    points: DataFrame
    n_points: int
    sample: np.ndarray
    list_length: int

    def within_leaves(self, seed: int) -> DataFrame:
        """Sort the points by their path in each tree, split them into evenly sized leaves, and search each leaf."""
        projections = neighbour_lists.fit_random_projections(self.sample, N_TREES, seed)
        n_dims = self.sample.shape[1]

        @arrow_udf("array<bigint>")
        def tree_codes(vectors: pa.Array) -> pa.Array:
            return from_matrix(
                neighbour_lists.tree_codes(to_matrix(vectors, n_dims), *projections)
            )

        encoded = self.points.select(
            "*", posexplode_outer(tree_codes("vector")).alias("tree", "code")
        )
        ranked = running_totals(
            encoded,
            ["tree"],
            ["code", "id"],
            {"place": lit(1)},
            n_rows=N_TREES * self.n_points,
        )
        n_leaves = math.ceil(
            self.n_points / min(LEAF_POINTS, BLOCK_POINTS.of(self.points.sparkSession))
        )
        leaf_id = expr(
            f"(place - 1) DIV {math.ceil(self.n_points / n_leaves)} * {N_TREES} + tree"
        )
        return self._compared(
            ranked.withColumns(
                {"group": leaf_id, "bundle": leaf_id, "radius": lit(math.inf)}
            )
        )

    def among_neighbours(self, lists: DataFrame) -> DataFrame:
        """Search groups made of a point, its neighbours, and up to ``list_length`` nearest reverse neighbours."""
        edges = lists.select("id", inline(arrays_zip("neighbour_id", "distance")))
        distance_rank = row_number().over(
            Window.partitionBy("neighbour_id").orderBy("distance", "id")
        )
        reverse_neighbours = edges.withColumn("place", distance_rank).filter(
            col("place") <= self.list_length
        )
        forward_memberships = lists.selectExpr(
            "id AS group", "explode(array_append(neighbour_id, id)) AS id"
        )
        memberships = forward_memberships.union(
            reverse_neighbours.select("neighbour_id", "id")
        ).distinct()

        radius = coalesce(get("distance", self.list_length - 1), lit(math.inf))
        points_with_radius = self.points.join(
            lists.select("id", radius.alias("radius")), "id"
        )
        group_members = skew_join(
            memberships,
            points_with_radius,
            ["id"],
            "group",
            n_rows=self.n_points * (2 * self.list_length + 1),
        )
        return self._compared(group_members.withColumn("bundle", self._bundle("group")))

    def merged(self, lists: DataFrame) -> DataFrame:
        n_neighbours = self.list_length
        buckets = self._in_bundles(lists.withColumn("bundle", self._bundle("id")))
        return materialize(
            buckets.applyInArrow(
                lambda table: neighbour_lists.merge_neighbour_lists(
                    table, n_neighbours
                ),
                _NEIGHBOUR_LIST_SCHEMA,
            ),
            "lists",
        )

    def _compared(self, group_members: DataFrame) -> DataFrame:
        n_dims = self.sample.shape[1]
        n_neighbours = self.list_length
        buckets = self._in_bundles(
            group_members.select("bundle", "group", "id", "label", "radius", "vector")
        )
        return buckets.applyInArrow(
            lambda table: neighbour_lists.find_nearest_in_groups(
                table, n_dims, n_neighbours
            ),
            _NEIGHBOUR_LIST_SCHEMA,
        )

    def _bundle(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(math.ceil(self.n_points / _BATCH_POINTS)))

    def _in_bundles(self, df: DataFrame):
        return df.repartition(
            choose_partition_count(df, 2 * self.list_length * self.n_points), "bundle"
        ).groupBy("bundle")
