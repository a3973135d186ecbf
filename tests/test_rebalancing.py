import numpy as np
import pytest
from pyspark.sql.functions import expr

from riskloom.operators import rebalancing
from riskloom.operators.approximate_neighbours import find_approximate_neighbours
from riskloom.operators.neighbours import (
    boundary_neighbours,
    choose_shard_count,
    nearest_neighbours,
)
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import create_local_df
from riskloom.queries.features_sql import STANDARD_SCALE_CARDS
from tests.support import distance_matrix, collect_sorted_rows, measure_shuffle_bytes


def make_points_df(spark, vectors, labels=None):
    labels = np.arange(len(vectors)) % 2 if labels is None else labels
    rows = zip(range(len(vectors)), labels.tolist(), np.asarray(vectors).tolist())
    return create_local_df(spark, rows, "id bigint, label int, vector array<double>")


def search(spark, vectors, k, recall=None):
    return (
        nearest_neighbours(make_points_df(spark, vectors), k, recall)
        .orderBy("id", "place")
        .toPandas()
    )


def points(spark, n_legitimate, n_fraud):
    vectors = np.random.default_rng(5).normal(size=(n_legitimate + n_fraud, 3)).tolist()
    rows = [
        (row_id, vector, int(row_id < n_fraud)) for row_id, vector in enumerate(vectors)
    ]
    return create_local_df(
        spark, rows, "row_id bigint, inputs array<double>, is_fraud int"
    )


def test_exact_search_matches_brute_force_with_duplicates_ties_and_outliers(
    spark, any_limits
):
    rng = np.random.default_rng(2)
    clusters = [
        rng.normal(size=(150, 4)),
        np.full((120, 4), 0.25),
        rng.integers(0, 3, size=(80, 4)) + 9.0,
        1e6 + rng.normal(size=(8, 4)) * 1e-4,
        [[-1e7, 0, 0, 0]],
    ]
    vectors = rng.permutation(np.concatenate(clusters))
    neighbours = search(spark, vectors, k=5)
    distances = distance_matrix(vectors)
    expected_ids = distances.argsort(axis=1, kind="stable")[:, :5]
    assert neighbours["neighbour_id"].tolist() == expected_ids.ravel().tolist()
    assert neighbours["distance"].to_numpy() == pytest.approx(
        np.sort(distances, axis=1)[:, :5].ravel()
    )
    assert (neighbours["neighbour_label"] == neighbours["neighbour_id"] % 2).all()


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_small_input_returns_fewer_than_k_neighbours(spark, n_points):
    assert len(search(spark, np.eye(3)[:n_points], k=5)) == n_points * max(
        n_points - 1, 0
    )


def test_approximate_search_meets_target_recall_on_gaussian_noise(spark, tight_limits):
    vectors = np.random.default_rng(4).normal(size=(1_200, 30))
    neighbours = search(spark, vectors, k=3, recall=0.9)
    distances = distance_matrix(vectors)
    assert len(neighbours) == 3 * len(vectors)
    assert neighbours["distance"].to_numpy() == pytest.approx(
        distances[neighbours["id"], neighbours["neighbour_id"]]
    )
    kth_distances = np.sort(distances, axis=1)[:, 2]
    assert (
        0.85
        <= np.mean(neighbours["distance"] <= kth_distances[neighbours["id"]] + 1e-9)
        < 1
    )


def test_comparisons_per_point_stay_nearly_constant_when_input_quadruples(spark):
    def measure_comparisons(n_points):
        vectors = np.random.default_rng(6).normal(size=(n_points, 30))
        result = find_approximate_neighbours(
            materialize(make_points_df(spark, vectors)), n_points, k=3, recall=0.85
        )
        assert result.recall >= 0.85
        return result.comparisons_per_point()

    assert measure_comparisons(16_000) < 1.5 * measure_comparisons(4_000)


def test_large_approximate_search_meets_target_recall_with_bounded_shuffle(spark):
    vectors = np.random.default_rng(10).normal(size=(20_000, 30))
    results = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.append(search(spark, vectors, k=3, recall=0.9))
        )
        < 8 * vectors.nbytes
    )
    distances = results[0]["distance"].to_numpy().reshape(len(vectors), 3)
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 3)[3]
            for vector in vectors[:500]
        ]
    )
    assert np.mean(distances[:500] <= kth_distances[:, None] + 1e-9) >= 0.88


def test_exact_search_limits_blocks_per_shard():
    assert all(
        n_blocks / choose_shard_count(n_blocks, n_cores=8) <= 16
        for n_blocks in (1, 16, 17, 1_000, 1_000_000)
    )


def test_exact_search_does_not_shuffle_query_points_to_candidate_blocks(spark):
    vectors = np.random.default_rng(8).normal(size=(20_000, 30))
    points_df = materialize(make_points_df(spark, vectors))
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: boundary_neighbours(points_df, k=3).toArrow()
        )
        < 8 * vectors.nbytes
    )


def test_neighbour_agreement_shuffles_feature_vectors_only_once(spark):
    labels = np.arange(20_000) % 2
    vectors = (
        np.random.default_rng(11).normal(size=(20_000, 30)) + 1.2 * labels[:, None]
    )
    results = []
    points_df = materialize(
        make_points_df(spark, vectors, labels).toDF("row_id", "is_fraud", "inputs")
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(
            rebalancing.with_neighbour_agreement(points_df).toArrow()
        ),
    )
    assert 0 < shuffle_bytes < 1.5 * vectors.nbytes

    keep_mask = results[0].sort_by("row_id")["kept"].to_numpy()
    assert len(keep_mask) == len(vectors) and not keep_mask.all()
    for row_id in [*range(200), *np.flatnonzero(~keep_mask)]:
        nearest_ids = np.linalg.norm(vectors - vectors[row_id], axis=1).argpartition(3)[
            :4
        ]
        assert keep_mask[row_id] == (labels[nearest_ids] == labels[row_id]).all()


def test_well_separated_classes_have_no_boundary_points(spark):
    labels = np.arange(40) % 2
    vectors = np.random.default_rng(12).normal(size=(40, 2)) + 100 * labels[:, None]
    assert boundary_neighbours(make_points_df(spark, vectors, labels), k=3).count() == 0


def test_full_search_runs_only_for_points_near_class_boundary(spark, tight_limits):
    labels = np.arange(600) % 2
    vectors = np.random.default_rng(7).normal(size=(600, 2)) + 2.5 * labels[:, None]
    vectors[:10] = vectors[0]
    neighbours = (
        boundary_neighbours(make_points_df(spark, vectors, labels), k=3)
        .orderBy("id", "place")
        .toPandas()
    )

    expected_ids = distance_matrix(vectors).argsort(axis=1, kind="stable")[:, :3]
    searched_ids = neighbours["id"].unique()
    assert (
        neighbours["neighbour_id"].tolist()
        == expected_ids[searched_ids].ravel().tolist()
    )
    assert set(
        np.flatnonzero((labels[expected_ids] != labels[:, None]).any(axis=1))
    ) <= set(searched_ids)
    assert len(searched_ids) < len(vectors) / 3


def test_smote_is_deterministic_across_execution_plans(spark, request):
    df = points(spark, 200, 70).withColumn(
        "inputs", expr("IF(row_id < 40, array(1D, 1D, 1D), inputs)")
    )
    expected = collect_sorted_rows(rebalancing.smote(df))
    request.getfixturevalue("tight_limits")
    assert (
        len(expected) == 400
        and collect_sorted_rows(rebalancing.smote(df.repartition(3))) == expected
    )


def test_smote_requires_six_minority_rows_and_skips_balanced_classes(spark):
    with pytest.raises(ValueError, match="at least 6 rows"):
        rebalancing.smote(points(spark, 20, 5))
    assert rebalancing.smote(points(spark, 6, 6)).count() == 12


def test_resample_selects_method_by_name(spark):
    df = points(spark, 8, 32)
    report = rebalancing.class_report(
        before=df,
        after=rebalancing.resample(df, "UnderSample"),
        frauds=df.where("is_fraud = 1"),
    )
    assert collect_sorted_rows(report) == [
        (0, 8, 20.0, 8, 50.0, 0, 0.0),
        (1, 32, 80.0, 8, 50.0, 32, 100.0),
    ]
    assert 0 < rebalancing.resample(df, "smoteenn").count() < 64
    with pytest.raises(ValueError, match="magic"):
        rebalancing.resample(df, "magic")
