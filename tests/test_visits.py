import numpy as np

from riskloom.kernels import distances, visits
from tests.support import distance_matrix


def test_neighbour_queries_return_k_nearest_across_all_blocks():
    points = np.zeros(400, distances.point_dtype(4))
    points["id"], points["radius"] = np.arange(400), np.inf
    points["vector"] = np.random.default_rng(0).integers(0, 5, size=(400, 4))
    queries = visits.NeighbourQueries(np.split(points, [5, 200]), np.zeros((3, 4)), k=3)
    for block_points in reversed(np.split(points, 20)):
        queries.visit(
            distances.SearchBlock(block_points), np.arange(400), np.zeros(400)
        )

    expected_ids = distance_matrix(points["vector"]).argsort(axis=1, kind="stable")[
        :, :3
    ]
    assert (
        queries.candidates(0)["neighbour_id"].to_pylist()
        == expected_ids.ravel().tolist()
    )
