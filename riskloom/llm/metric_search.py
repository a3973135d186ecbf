"""Exact top-k inner-product search over sharded M-trees.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew. Each shard
is stored as the pages of its own tree. Queries are sent to the shards in blocks of bounded size. Each shard
returns at most ``k`` rows per query, and a window function selects the global top ``k``.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from riskloom.llm.kernels import mtree
from riskloom.llm.plans import repartition_without_coalescing
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import collect_bounded

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
PAGE_ENTRIES = 128

_PAGES_SCHEMA = (
    "width int, shard bigint, page bigint, sphere double, ids array<bigint>, vectors array<bigint>, "
    "parent_distances array<double>, radii array<double>, children array<bigint>"
)
_SEARCH_KEYS = ("width", "shard", "block")


@dataclass(frozen=True)
class MTreeIndex:
    """The materialized pages of all trees, and the shard count for each vector dimension."""

    pages: DataFrame
    n_shards: Mapping[int, int]


def quantize_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    """Return ``id`` and an integer ``vector``, with each component quantized to floor(``scale`` * x).

    A row is dropped if its id or vector is null, a component is null or not finite, or the vector is so
    large that a score could overflow 64 bits. Duplicate ids keep the lexicographically smallest vector.
    """
    scaled = transform(vector_col, lambda component: component.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, component: acc + F.pow(F.abs(component) + 1, 2)
    )
    valid_rows = df.filter(col(id_col).isNotNull() & (squared_norm_bound < 9e18))
    quantized = transform(scaled, lambda component: floor(component))
    return valid_rows.groupBy(col(id_col).cast("bigint").alias("id")).agg(
        F.min(quantized).alias("vector")
    )


def _partition_counts_by_width(
    vectors: DataFrame, rows_per_partition: int
) -> dict[int, int]:
    counts = collect_bounded(
        vectors.groupBy(size("vector").alias("width")).count(), "lengths of vector"
    )
    return {
        row["width"]: math.ceil(row["count"] / rows_per_partition) for row in counts
    }


def _parts(partition_counts: Mapping[int, int]) -> Column:
    """Return the partition count for each row's vector ``width``, defaulting to 1."""
    by_width = map_from_arrays(
        *(
            lit(np.array(list(items), np.int64))
            for items in (partition_counts, partition_counts.values())
        )
    )
    return coalesce(by_width[col("width").cast("bigint")], lit(1))


def _assign_hash_partitions(
    vectors: DataFrame, partition_counts: Mapping[int, int], partition_col: str
) -> DataFrame:
    with_width = vectors.select("id", "vector", size("vector").alias("width"))
    return with_width.withColumn(
        partition_col, pmod(xxhash64("id"), _parts(partition_counts))
    )


def _replicate_across_partitions(
    df: DataFrame, partition_counts: Mapping[int, int], partition_col: str
) -> DataFrame:
    return df.withColumn(
        partition_col, explode(sequence(lit(0), _parts(partition_counts) - 1))
    )


def build_index(
    vectors: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    page_entries: int = PAGE_ENTRIES,
) -> MTreeIndex:
    """Build an index over all rows returned by :func:`quantize_vectors`. The input is scanned twice."""
    if page_entries < 2:
        raise ValueError("A page must hold at least two entries.")

    def build_tree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        matrix = (
            shard["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), key[0].as_py())
        )
        pages, sphere = mtree.bulk_load(shard["id"].to_numpy(), matrix, page_entries)
        key_columns = {
            name: pa.repeat(value, len(pages))
            for name, value in zip(("width", "shard"), key)
        }
        page_metadata = {
            "page": np.arange(len(pages)),
            "sphere": np.full(len(pages), sphere),
        }
        return pa.table(key_columns | page_metadata | mtree.to_columns(pages))

    n_shards = _partition_counts_by_width(vectors, shard_vectors)
    shards = repartition_without_coalescing(
        _assign_hash_partitions(vectors, n_shards, "shard"), "width", "shard"
    ).groupBy("width", "shard")
    return MTreeIndex(
        materialize(shards.applyInArrow(build_tree, _PAGES_SCHEMA), "pages"), n_shards
    )


def search(
    index: MTreeIndex, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` highest inner products of each query.

    ``queries`` is the output of :func:`quantize_vectors`. Ties are broken by the smaller id. Each query is
    compared with vectors of the same dimension, excluding the one with its own id, and returns fewer than
    ``k`` rows (possibly none) if there are not enough of them.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def search_shard(
        key: tuple[pa.Scalar, ...], pages: pa.Table, block: pa.Table
    ) -> pa.Table:
        results = [np.empty(0, np.int64)] * 3
        if len(pages) and len(block):
            width = key[0].as_py()
            matrix = (
                block["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(block), width)
            )
            tree = mtree.from_rows(pages.sort_by("page"), width)
            sphere = pages["sphere"][0].as_py()
            results = mtree.BestFirstSearch(
                tree, sphere, block["id"].to_numpy(), matrix, k
            ).run()
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    n_blocks = _partition_counts_by_width(queries, block_queries)
    blocks = repartition_without_coalescing(
        _replicate_across_partitions(
            _assign_hash_partitions(queries, n_blocks, "block"), index.n_shards, "shard"
        ),
        *_SEARCH_KEYS,
    )
    trees = repartition_without_coalescing(
        _replicate_across_partitions(index.pages, n_blocks, "block"), *_SEARCH_KEYS
    )
    cogrouped = trees.groupBy(*_SEARCH_KEYS).cogroup(blocks.groupBy(*_SEARCH_KEYS))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score bigint"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
