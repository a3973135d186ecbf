"""K-nearest-neighbour search for every point, implemented as a partitioned join.

The exact search follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012):

1. K-means centres partition the space into cells, and each cell is split by class into blocks of bounded size.
   Large one-hot encoded datasets with few numeric features use boxes instead, which separate the categories.
   Either partitioning is fitted on a bounded sample and covers every point.
2. A point's neighbours within its own block give a search radius that must contain its true neighbours.
3. Each query point searches only the blocks of cells that intersect that radius.
4. Each task keeps the top ``k`` candidates per query point, and a window merges the results across tasks.

Blocks are stored once, a few per shard (the ``lane`` column), and a task reads two shards at a time. Points are
therefore never shuffled to the blocks they search, and pairs are never emitted as rows. The pruning in step 3
depends on the data: it saves little with many independent noisy features. Approximate search scans only the
cells within a fraction of the radius (the search depth), calibrated by an exact search on a sample of the points.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_union,
    arrays_overlap,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    expr,
    get,
    inline,
    lit,
    percentile,
    pmod,
    row_number,
    size,
    xxhash64,
)

from riskloom.kernels import boxes, distances, visits
from riskloom.kernels.batches import (
    compress_array,
    decompress_array,
    iter_scalar_rows,
    to_matrix,
)
from riskloom.operators.approximate_neighbours import (
    RECALL_SAMPLE_SIZE,
    is_sampled,
    find_approximate_neighbours,
)
from riskloom.plans.combine import union_all
from riskloom.plans.concurrency import run_concurrently
from riskloom.plans.scratch import Store, materialize, short_lived_tables
from riskloom.plans.sizing import (
    SUMMARY_ROWS,
    collect_bounded,
    fits_broadcast,
    create_local_df,
)
from riskloom.plans.skew import skew_join
from riskloom.settings import BLOCK_POINTS, SEED

# With fewer cells than this, pruning would not offset the cost of clustering.
_MIN_CELLS = 6
# Every task holds all centres. Beyond this limit, cells grow but their blocks do not.
_MAX_CENTRES = 4_096
_MIN_CELL_POINTS = 2_048
_SAMPLES_PER_CELL = 128
# With fewer full blocks than this, box partitioning is not worth the overhead.
_MIN_BOXED_BLOCKS = 16
_SAMPLES_PER_BOX = 32
# Approximate cap on the sampled values used to fit box splits. Beyond it, boxes grow as other cells do.
_MAX_SAMPLED_NUMBERS = 5_000_000
# Per-shard limits: the number of blocks, and the number of points measured in full blocks.
_BLOCKS_PER_LANE = 16
_FULL_BLOCKS_PER_LANE = 3
# Must be positive so that a point whose own block gives it no radius still searches every cell.
_MIN_DEPTH = 1e-9
_TASKS_PER_CORE = 3
# A task flushes its candidates once it has buffered more query points than this.
_MAX_VISITORS = 500_000
_BROADCAST_HASH_BYTES = 48

_BLOCKS = "lane int, cell int, block binary"
_LANES = "lane int, depths array<double>, cells array<int>, labels array<int>, blocks array<binary>"
_CANDIDATES = "lane int, id bigint, label int, neighbour_id bigint, neighbour_label int, distance double, depth double"


@dataclass(frozen=True)
class _Index:
    """Search index holding the stored shards, the cell centres or boxes, and the ``id`` to ``lane`` mapping."""

    lanes: DataFrame
    regions: np.ndarray
    members: DataFrame


def nearest_neighbours(
    points: DataFrame, k: int, recall: float | None = None
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, excluding itself, ranked by distance and then by smallest id.

    ``points`` has a unique bigint ``id``, an int ``label`` and a ``vector`` of doubles without nulls; it
    is read more than once. The search is exact unless ``recall`` sets a target fraction of true neighbours
    to find. Returns ``id, label, place, neighbour_id, neighbour_label, distance``.
    """

    def search(search_points: DataFrame, n_points: int) -> DataFrame:
        # NN-descent shuffles dozens of copies of every vector per iteration, so it only suits small inputs.
        if recall is not None and n_points <= BLOCK_POINTS.of(points.sparkSession):
            return find_approximate_neighbours(
                materialize(search_points, "points"), n_points, k, recall
            ).neighbours()
        with short_lived_tables(points.sparkSession) as store:
            index = _build_index(
                search_points, n_points, k, store, may_box=recall is None
            )
            max_depth = (
                1.0
                if recall is None
                else _calibrate_search_depth(index, n_points, k, recall)
            )
            query_sets = (
                _split_by_category_reach(index, store)
                if visits.are_boxes(index.regions)
                else [index.lanes]
            )
            candidates = union_all(
                _find_candidates(index, shards, k, max_depth=max_depth)
                for shards in query_sets
            )
            return materialize(_best(candidates, k), "neighbours")

    return _search_with_capped_duplicates(points, k, search)


def boundary_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find exact :func:`nearest_neighbours`, skipping points whose neighbours are guaranteed to share their label.

    Each point searches the other classes first. Its own class is searched only if a point from another
    class lies within its radius.
    """

    def search(search_points: DataFrame, n_points: int) -> DataFrame:
        with short_lived_tables(points.sparkSession) as store:
            index = _build_index(search_points, n_points, k, store)
            other_class = store(
                _best(
                    _find_candidates(index, index.lanes, k, same_label=False), k, "lane"
                ).drop("place")
            )
            same_class = _find_candidates(
                index,
                _reshard_query_points(index, other_class, store),
                k,
                same_label=True,
            )
            return materialize(
                _best(same_class.select(*other_class.columns).union(other_class), k),
                "neighbours",
            )

    return _search_with_capped_duplicates(points, k, search)


def _search_with_capped_duplicates(
    points: DataFrame, k: int, search: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Search only the ``k`` + 1 smallest ids per distinct vector, since further duplicates are never neighbours."""

    def run_search(search_points: DataFrame) -> DataFrame:
        if (n_points := search_points.count()) < 2:
            return _best(create_local_df(points.sparkSession, [], _CANDIDATES), k)
        return search(search_points, n_points)

    # Count by hash to find vectors that may exceed the duplicate cap, so the rest need not be shuffled.
    points, vector_hash = points.select("id", "label", "vector"), xxhash64("vector")
    hot_keys = materialize(
        points.groupBy(vector_hash.alias("position"))
        .count()
        .filter(col("count") > k + 1),
        "crowds",
    )
    if not (n_hot_keys := hot_keys.count()):
        return run_search(points)
    hot_points, other_points = points, points.limit(0)
    if fits_broadcast(hot_keys, n_hot_keys * _BROADCAST_HASH_BYTES):
        is_hot = vector_hash == col("position")
        hot_points, other_points = (
            points.join(broadcast(hot_keys), is_hot, how)
            for how in ("left_semi", "left_anti")
        )
    copy_no = row_number().over(Window.partitionBy("vector").orderBy("id"))
    capped = materialize(
        hot_points.withColumn("copy_no", copy_no).filter(col("copy_no") <= k + 1),
        "points",
    )
    return run_search(other_points.union(capped.drop("copy_no"))).unionByName(
        _neighbours_of_excess_duplicates(hot_points, capped, k)
    )


def _neighbours_of_excess_duplicates(
    points: DataFrame, capped: DataFrame, k: int
) -> DataFrame:
    """Use the first ``k`` points with the same vector as each excess duplicate's neighbours, without a search."""
    neighbour = expr(
        "struct(copy_no AS place, id AS neighbour_id, label AS neighbour_label, 0D AS distance)"
    )
    lookup = (
        capped.groupBy("vector")
        .agg(collect_list(neighbour).alias("first"))
        .filter(size("first") > k)
    )
    excess = skew_join(
        materialize(points.join(capped, "id", "left_anti"), "copies"),
        lookup,
        ["vector"],
        "id",
    )
    return excess.select("id", "label", inline("first")).filter(col("place") <= k)


def _build_index(
    points: DataFrame, n_points: int, k: int, store: Store, may_box: bool = False
) -> _Index:
    """Assign points to cells, hash-partition each cell and class into blocks, and store the blocks in shards."""
    spark = points.sparkSession
    block_size = BLOCK_POINTS.of(points.sparkSession)
    cell_size = min(block_size, max(_MIN_CELL_POINTS, 3 * math.isqrt(n_points)))
    n_dims = len(points.first()["vector"])
    may_box = may_box and n_points > _MIN_BOXED_BLOCKS * block_size
    if n_points <= _MIN_CELLS * cell_size:
        regions = np.zeros((1, n_dims))
        block_size = cell_size
        points = points.withColumn("cell", lit(0))
    elif may_box and (
        splits := _fit_splits(
            points, n_points, n_dims, n_points // min(block_size, _MIN_CELL_POINTS)
        )
    ):
        points = _with_cell(points, n_dims, partial(boxes.cells_of, cuts=splits))
        regions = _compute_bounding_boxes(points, n_dims)
    else:
        regions = _fit_centres(
            points, n_points, min(_MAX_CENTRES, n_points // cell_size)
        )
        points = _with_cell(
            points, n_dims, partial(distances.nearest_centres, centres=regions)
        )

    group_counts = points.groupBy("cell", "label").count()
    sizes = collect_bounded(
        group_counts, "classes within cells", max(SUMMARY_ROWS, 4 * len(regions))
    )
    assignments = _assign_blocks_to_shards(
        sizes, block_size, spark.sparkContext.defaultParallelism
    )
    layout = create_local_df(
        spark, assignments, "cell int, label int, first_block int, lanes array<int>"
    )
    offset = pmod(xxhash64("id"), size("lanes")).cast("int")
    assigned_points = points.join(broadcast(layout), ["cell", "label"]).select(
        get("lanes", offset).alias("lane"),
        (col("first_block") + offset).alias("block"),
        "cell",
        "label",
        "id",
        "vector",
    )
    n_shards = 1 + max(shard_ids[-1] for *_, shard_ids in assignments)
    shards = assigned_points.repartitionById(n_shards, "lane").mapInArrow(
        _make_shard_packer(regions, k), _LANES
    )
    return _Index(store(shards), regions, assigned_points.select("lane", "id"))


def _assign_blocks_to_shards(
    sizes: list[dict], block_size: int, n_cores: int
) -> list[tuple[int, int, int, list[int]]]:
    """Return the first block id and the shard id of every block for each cell and label."""
    groups = sorted((row["label"], row["cell"], row["count"]) for row in sizes)
    n_blocks = sum(math.ceil(count / block_size) for *_, count in groups)
    max_blocks = math.ceil(n_blocks / choose_shard_count(n_blocks, n_cores))
    assignments = []
    first_block = 0
    shard_id = 0
    shard_block_sizes = []
    for label, cell, count in groups:
        n_group_blocks = math.ceil(count / block_size)
        shard_ids = []
        for _ in range(n_group_blocks):
            if (
                len(shard_block_sizes) == max_blocks
                or sum(shard_block_sizes) + count / n_group_blocks
                > _FULL_BLOCKS_PER_LANE * block_size
            ):
                shard_id, shard_block_sizes = shard_id + 1, []
            shard_block_sizes.append(count / n_group_blocks)
            shard_ids.append(shard_id)
        assignments.append((cell, label, first_block, shard_ids))
        first_block += n_group_blocks
    return assignments


def _fit_centres(points: DataFrame, n_points: int, n_cells: int) -> np.ndarray:
    sample = points.filter(is_sampled("centres", _SAMPLES_PER_CELL * n_cells, n_points))
    kmeans = KMeans(k=n_cells, maxIter=4, initMode="random", seed=SEED)
    model = kmeans.fit(sample.select(array_to_vector("vector").alias("features")))
    return np.unique(model.clusterCenters(), axis=0)


def _fit_splits(
    points: DataFrame, n_points: int, n_dims: int, n_cells: int
) -> boxes.SplitTree | None:
    """Fit a split tree with about ``n_cells`` boxes, or return None if box partitioning does not suit the data."""
    n_samples = min(
        _SAMPLES_PER_BOX * min(n_cells, _MAX_CENTRES), _MAX_SAMPLED_NUMBERS // n_dims
    )
    vectors = (
        points.filter(is_sampled("cuts", n_samples, n_points))
        .select("vector")
        .toArrow()["vector"]
    )
    sample = to_matrix(vectors.combine_chunks(), n_dims)
    return (
        boxes.fit_split_tree(sample, _SAMPLES_PER_BOX)
        if boxes.is_suitable_for_boxes(sample)
        else None
    )


def _compute_bounding_boxes(points: DataFrame, n_dims: int) -> np.ndarray:
    """Compute the bounding box of each cell. No cell is empty, since each contains sampled points."""
    bounds = (
        expr(f"array(min(vector[{dim}]), max(vector[{dim}]))") for dim in range(n_dims)
    )
    cell_boxes = (
        points.groupBy("cell")
        .agg(concat(*bounds).alias("box"))
        .toArrow()
        .sort_by("cell")
    )
    return to_matrix(cell_boxes["box"].combine_chunks(), 2 * n_dims).reshape(
        -1, n_dims, 2
    )


def _with_cell(
    points: DataFrame, n_dims: int, assign_cells: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @arrow_udf("int")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(assign_cells(to_matrix(vectors, n_dims)), pa.int32())

    # A nullable join key would be evaluated twice, once for the null filter, so make it non-nullable.
    return points.withColumn("cell", coalesce(assign_cells_udf("vector"), lit(0)))


def choose_shard_count(n_blocks: int, n_cores: int) -> int:
    """Choose enough shards to bound the query points per task, and to use all cores when there are few blocks."""
    return max(math.ceil(n_blocks / _BLOCKS_PER_LANE), min(n_blocks, n_cores))


def _calibrate_search_depth(
    index: _Index, n_points: int, k: int, recall: float
) -> float:
    """Find the search depth that achieves ``recall`` plus one standard error on a sample of the points."""
    sample = index.members.filter(is_sampled("audit", RECALL_SAMPLE_SIZE, n_points))
    target_recall = min(
        recall + math.sqrt(max(recall * (1 - recall), 0) / RECALL_SAMPLE_SIZE), 1.0
    )
    with short_lived_tables(sample.sparkSession) as store:
        exact_neighbours = _best(
            _find_candidates(index, _reshard_query_points(index, sample, store), k),
            k,
            "depth",
        )
        return max(
            exact_neighbours.agg(percentile("depth", target_recall)).first()[0],
            _MIN_DEPTH,
        )


def _split_by_category_reach(index: _Index, store: Store) -> list[DataFrame]:
    """Reshard the points into two sets: those whose radius cannot reach another category, and the rest.

    The second set is small, but leaving it in the original shards would force every shard to join with all others.
    """
    radii = store(
        index.lanes.mapInArrow(
            _make_radius_extractor(index.regions), "lane int, id bigint, radius double"
        )
    )
    subsets = radii.filter("radius < 1"), radii.filter("radius >= 1")
    return run_concurrently(
        radii.sparkSession,
        *(partial(_reshard_query_points, index, subset, store) for subset in subsets),
    )


def _reshard_query_points(index: _Index, asking: DataFrame, store: Store) -> DataFrame:
    """Compact the points listed by ``lane`` and ``id`` in ``asking`` into new shards, so small sets use few shards."""
    spark = asking.sparkSession
    query_ids = store(asking.groupBy("lane").agg(collect_set("id").alias("asking")))
    sizes = dict(sorted(query_ids.select("lane", size("asking")).collect()))
    shard_size = _FULL_BLOCKS_PER_LANE * BLOCK_POINTS.of(spark)
    new_shard_ids = [
        (running_total - 1) // shard_size
        for running_total in accumulate(sizes.values())
    ]
    query_ids = query_ids.join(
        broadcast(
            create_local_df(spark, zip(sizes, new_shard_ids), "lane int, new_lane int")
        ),
        "lane",
    )
    strategy = (
        "broadcast"
        if fits_broadcast(query_ids, 8 * sum(sizes.values()))
        else "shuffle_hash"
    )
    blocks = index.lanes.join(query_ids.hint(strategy), "lane").mapInArrow(
        _make_query_selector(index.regions), _BLOCKS
    )
    repartitioned = blocks.repartitionById(1 + max(new_shard_ids, default=0), "lane")
    return store(repartitioned.mapInArrow(_make_shard_repacker(index.regions), _LANES))


def _find_candidates(
    index: _Index,
    query_shards: DataFrame,
    k: int,
    same_label: bool | None = None,
    max_depth: float = 1.0,
) -> DataFrame:
    """Return up to ``k`` candidates per task within each query point's radius, with their search ``depth``.

    Points in the stored ``query_shards`` search the cells that begin within ``max_depth`` times their radius.
    ``same_label`` restricts the search to their own class if True, or to the other classes if False.
    """
    index_shards = index.lanes.selectExpr(
        "cells AS host_cells", "labels AS host_labels", "blocks AS host_blocks"
    )
    join_condition = exists("host_cells", lambda cell: get("depths", cell) <= max_depth)
    if same_label is not None:
        has_mixed_labels = size(array_union("labels", "host_labels")) > 1
        join_condition &= (
            arrays_overlap("labels", "host_labels") if same_label else has_mixed_labels
        )
    shard_pairs = query_shards.join(
        index_shards.hint("shuffle_replicate_nl"), join_condition
    ).drop("depths")
    # A query shard's pairs are in adjacent partitions. Coalesce them so its candidates do not grow with the index.
    n_partitions = max(query_shards.rdd.getNumPartitions(), 1)
    n_tasks = n_partitions * math.ceil(
        _TASKS_PER_CORE
        * query_shards.sparkSession.sparkContext.defaultParallelism
        / n_partitions
    )
    return shard_pairs.coalesce(n_tasks).mapInArrow(
        _make_shard_searcher(index.regions, k, same_label, max_depth), _CANDIDATES
    )


def _best(candidates: DataFrame, k: int, *keep: str) -> DataFrame:
    rank = (
        row_number()
        .over(Window.partitionBy("id").orderBy("distance", "neighbour_id"))
        .alias("place")
    )
    ranked = candidates.select(
        "id", "label", rank, "neighbour_id", "neighbour_label", "distance", *keep
    )
    return ranked.filter(col("place") <= k)


def _make_shard_packer(regions: np.ndarray, k: int) -> Callable:
    """Build an Arrow mapper that packs a shard's points into blocks, with point radii and each cell's minimum depth.

    Box-partitioned shards are only used on the index side of the join, so they need no depths.
    """
    depth_regions = None if visits.are_boxes(regions) else regions

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        points = distances.to_points(table, regions.shape[1])
        block_ids = table["block"].to_numpy()
        first_indices = np.unique(block_ids, return_index=True)[1]
        blocks = [
            points[block_ids == block_id] for block_id in block_ids[first_indices]
        ]
        for block in blocks:
            if len(block) > k:
                block["radius"] = distances.SearchBlock(block).closest(block, k)[2][
                    k - 1 :: k
                ]
        yield visits.pack_blocks_into_row(
            table["lane"][0].as_py(),
            table["cell"].to_numpy()[first_indices],
            blocks,
            depth_regions,
        )

    return pack_shard


def _make_radius_extractor(regions: np.ndarray) -> Callable:
    """Build an Arrow mapper that extracts each point's ``id`` and ``radius`` from packed shards."""
    point_dtype = distances.point_dtype(regions.shape[1])

    def extract_radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_scalar_rows(batches):
            for compressed in shard["blocks"]:
                block = decompress_array(compressed.as_buffer(), point_dtype)
                columns = {name: block[name] for name in ("id", "radius")}
                yield pa.record_batch(
                    {"lane": pa.repeat(shard["lane"], len(block))} | columns
                )

    return extract_radii


def _make_query_selector(regions: np.ndarray) -> Callable:
    """Build an Arrow mapper that filters each block to the ids in ``asking`` and assigns it to its ``new_lane``."""
    point_dtype = distances.point_dtype(regions.shape[1])

    def select_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_scalar_rows(batches):
            for cell, compressed in zip(shard["cells"], shard["blocks"]):
                block = decompress_array(compressed.as_buffer(), point_dtype)
                if len(
                    block := block[
                        np.isin(block["id"], shard["asking"].values.to_numpy())
                    ]
                ):
                    yield pa.record_batch(
                        {
                            "lane": [shard["new_lane"]],
                            "cell": [cell],
                            "block": [compress_array(block)],
                        }
                    )

    return select_queries


def _make_shard_repacker(regions: np.ndarray) -> Callable:
    """Build an Arrow mapper that repacks one shard's blocks into a single row."""
    point_dtype = distances.point_dtype(regions.shape[1])

    def repack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            blocks = [
                decompress_array(compressed.as_buffer(), point_dtype)
                for compressed in table["block"]
            ]
            yield visits.pack_blocks_into_row(
                table["lane"][0].as_py(), table["cell"].to_numpy(), blocks, regions
            )

    return repack_shard


def _make_shard_searcher(
    regions: np.ndarray, k: int, same_label: bool | None, max_depth: float
) -> Callable:
    """Build an Arrow mapper that finds each query point's top candidates from query-index shard pairs in any order."""
    point_dtype = distances.point_dtype(regions.shape[1])

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_shard = {}
        for pair in iter_scalar_rows(batches):
            if (query_shard_id := pair["lane"].as_py()) not in queries_by_shard:
                if (
                    sum(len(queries.points) for queries in queries_by_shard.values())
                    > _MAX_VISITORS
                ):
                    yield from (
                        queries_by_shard.pop(shard_id).candidates(shard_id)
                        for shard_id in list(queries_by_shard)
                    )
                query_blocks = [
                    decompress_array(compressed.as_buffer(), point_dtype)
                    for compressed in pair["blocks"]
                ]
                queries_by_shard[query_shard_id] = visits.NeighbourQueries(
                    query_blocks, regions[pair["cells"].as_py()], k
                )
            queries = queries_by_shard[query_shard_id]
            block_depths = queries.depths(regions[pair["host_cells"].as_py()])
            for depths, label, compressed in zip(
                block_depths, pair["host_labels"].as_py(), pair["host_blocks"]
            ):
                query_indices = queries.reaching(depths, max_depth)
                if same_label is not None:
                    query_indices = query_indices[
                        (queries.points["label"][query_indices] == label) == same_label
                    ]
                if len(query_indices):
                    queries.visit(
                        distances.SearchBlock(
                            decompress_array(compressed.as_buffer(), point_dtype)
                        ),
                        query_indices,
                        depths,
                    )
        yield from (
            queries.candidates(shard_id)
            for shard_id, queries in queries_by_shard.items()
        )

    return search_shards
