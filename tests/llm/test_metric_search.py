import math

import numpy as np
import pytest

from riskloom.llm.kernels import mtree
from riskloom.llm.metric_search import build_index, quantize_vectors, search
from riskloom.plans.sizing import create_local_df
from tests.support import collect_sorted_rows


def brute_force_knn(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        ranked = sorted(
            (-sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


def run_search(spark, rows, k):
    schema = "vec_id long, v array<double>, id string, width int"
    df = create_local_df(spark, [(*row, "extra", None) for row in rows], schema)
    vectors = quantize_vectors(df, "vec_id", "v", 256)
    index = build_index(vectors, shard_vectors=150, page_entries=4)
    return collect_sorted_rows(
        search(index, vectors.filter("id % 5 = 0"), k, block_queries=40)
    )


def test_search_is_exact_with_ties_duplicates_and_invalid_vectors(spark):
    rng = np.random.default_rng(0)
    valid_vectors = [
        *rng.integers(-2, 3, (250, 3)) / 256,
        *[[0.5, 0.5, -0.001]] * 130,
        *rng.normal(0, 3, (100, 3)),
    ]
    valid_vectors += [
        [0.0] * 3,
        [4e6, 1.0, 0.0],
        [4e6, 1.004, 0.0],
        [1.0],
        [2.0],
        [-3.0],
        [],
        [],
        [9.0] * 2,
        [],
        [],
    ]
    rows = [
        (i - 20, list(map(float, vector))) for i, vector in enumerate(valid_vectors)
    ]
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 1.0, 1.0],
        [1e30] * 3,
    ]
    edge_case_rows = [
        *rows[:9],
        (None, [9.0] * 3),
        *((1_000 + 5 * i, vector) for i, vector in enumerate(invalid_vectors)),
    ]

    vectors = {
        vec_id: [math.floor(256 * component) for component in vector]
        for vec_id, vector in rows
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 5 == 0]
    assert run_search(spark, rows + edge_case_rows, 5) == list(
        brute_force_knn(vectors, query_ids, 5)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_search(spark, rows, 5) == []


def test_precomputed_distances_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1_000, (60, 8))[rng.integers(60, size=6_000)] + rng.normal(
        0, 20, (6_000, 8)
    )
    vectors = (vectors * 3_000 / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    ids = np.arange(len(vectors))
    searcher = mtree.BestFirstSearch(
        *mtree.bulk_load(ids, vectors, 32), ids[:20], vectors[:20], 3
    )

    actual = list(zip(*(column.tolist() for column in searcher.run())))
    expected = brute_force_knn(dict(enumerate(vectors)), range(20), 3)
    assert actual == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    assert searcher.n_computed < 0.25 * 20 * len(vectors)
