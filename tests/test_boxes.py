import numpy as np
import pytest

from riskloom.kernels import boxes, distances
from riskloom.operators import neighbours
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import create_local_df
from tests.support import distance_matrix


def make_encoded_points(n_points, decimals=6):
    """Generate points with two numeric features (one long-tailed) and a one-hot encoded feature with rare levels."""
    rng = np.random.default_rng(0)
    levels = rng.choice(6, n_points, p=[0.5, 0.3, 0.15, 0.045, 0.003, 0.002])
    numeric_features = np.column_stack(
        [rng.normal(size=n_points), rng.lognormal(size=n_points)]
    )
    return np.hstack([numeric_features.round(decimals), np.eye(6)[levels]])


@pytest.mark.parametrize(
    "kind", ["rare levels", "ties and copies", "all near", "all far"]
)
def test_box_search_finds_exact_neighbours_for_encoded_points(
    spark, tight_limits, monkeypatch, kind
):
    vectors = make_encoded_points(900, decimals=1 if kind == "ties and copies" else 6)
    vectors[:, :2] *= {"all near": 1e-3, "all far": 1e3}.get(kind, 1)
    if kind == "all near":
        vectors = vectors[:, :4]
    if kind == "ties and copies":
        vectors[:20] = vectors[0]
    rows = [
        (point_id, point_id % 2, vector)
        for point_id, vector in enumerate(vectors.tolist())
    ]
    points_df = materialize(
        create_local_df(spark, rows, "id bigint, label int, vector array<double>")
    )
    monkeypatch.setattr(
        neighbours,
        "_fit_centres",
        lambda *_: pytest.fail("Centres do not keep categories apart."),
    )

    actual = (
        neighbours.nearest_neighbours(points_df, k=5).orderBy("id", "place").toArrow()
    )
    expected_ids = distance_matrix(vectors).argsort(axis=1, kind="stable")[:, :5]
    assert actual["neighbour_id"].to_pylist() == expected_ids.ravel().tolist()


def test_boxes_visited_per_point_stay_nearly_constant_as_data_grows():
    def measure_visits_per_point(n_points):
        points = np.zeros(n_points, distances.point_dtype(8))
        points["id"], points["vector"], points["radius"] = (
            np.arange(n_points),
            make_encoded_points(n_points),
            np.inf,
        )
        cells = boxes.cells_of(
            points["vector"], boxes.fit_split_tree(points["vector"][::8], 32)
        )
        blocks = [points[cells == cell] for cell in range(cells.max() + 1)]
        for block in blocks:
            block["radius"] = distances.SearchBlock(block).closest(block, 5)[2][4::5]
        bounding_boxes = np.array(
            [np.quantile(block["vector"], [0, 1], axis=0).T for block in blocks]
        )
        return (
            np.count_nonzero(
                boxes.box_depths(np.concatenate(blocks), bounding_boxes) <= 1
            )
            / n_points
        )

    assert (
        1
        <= measure_visits_per_point(40_000)
        < 1.1 * measure_visits_per_point(4_000)
        < 1.5
    )


def test_box_search_requires_indicators_and_few_numeric_features():
    noise = np.random.default_rng(0).normal(size=(100, 30))
    assert boxes.is_suitable_for_boxes(make_encoded_points(100))
    assert not boxes.is_suitable_for_boxes(
        noise[:, :3]
    ) and not boxes.is_suitable_for_boxes(np.hstack([noise, make_encoded_points(100)]))
