import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from riskloom.operators import sampling
from tests.support import physical_plan, collect_sorted_rows

CLASS_COUNTS = st.fixed_dictionaries(
    {0: st.integers(1, 10**13), 1: st.integers(1, 10**13)}
)


def labelled(spark, legitimate, frauds, unlabelled=0):
    label_expr = f"CASE WHEN id < {frauds} THEN 1 WHEN id < {frauds + legitimate} THEN 0 END AS is_fraud"
    return spark.range(legitimate + frauds + unlabelled).selectExpr(
        "id AS row_id", label_expr
    )


def sizes(df, *group_cols):
    return {row[:-1]: row[-1] for row in df.groupBy(*group_cols).count().collect()}


@settings(database=None)
@given(CLASS_COUNTS)
def test_split_quotas_sum_to_target_and_preserve_class_proportions(counts):
    quotas = sampling.split_quotas(counts, 0.2)
    total = sum(counts.values())
    assert sum(quotas.values()) == -(-total // 5)
    assert all(
        abs(quotas[label] * total - counts[label] * sum(quotas.values())) < total
        for label in counts
    )


def test_split_quotas_assign_tied_remainder_to_fraud_class():
    assert sampling.split_quotas({0: 7, 1: 7}, 0.2) == {0: 1, 1: 2}


@settings(database=None)
@given(CLASS_COUNTS, st.integers(2, 10))
def test_fold_sizes_differ_by_at_most_one(counts, n_folds):
    sizes_by_class = sampling.fold_sizes(counts, n_folds)
    assert {
        label: sum(fold_sizes) for label, fold_sizes in sizes_by_class.items()
    } == counts
    for fold_sizes in (
        *sizes_by_class.values(),
        list(map(sum, zip(*sizes_by_class.values()))),
    ):
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_large_stratified_split_is_exact_without_shuffle(spark):
    split_df = sampling.stratified_split(labelled(spark, 2_999_990, 11, unlabelled=5))
    expected = {
        (0, "test"): 599_999,
        (0, "train"): 2_399_991,
        (1, "test"): 2,
        (1, "train"): 9,
    }
    assert sizes(split_df, "is_fraud", "split") == expected
    assert "Exchange" not in physical_plan(split_df)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = labelled(spark, 180, 20)
    baseline = collect_sorted_rows(sampling.stratified_split(df))
    assert (
        collect_sorted_rows(
            sampling.stratified_split(df.orderBy(desc("row_id")).repartition(3))
        )
        == baseline
    )
    assert collect_sorted_rows(sampling.stratified_split(df, seed=7)) != baseline


def test_class_smaller_than_fold_count_has_at_most_one_row_per_fold(spark):
    actual = sizes(
        sampling.stratified_folds(labelled(spark, 12, 2)), "is_fraud", "fold"
    )
    assert actual == {
        (0, 0): 3,
        (0, 1): 3,
        (0, 2): 2,
        (0, 3): 2,
        (0, 4): 2,
        (1, 2): 1,
        (1, 3): 1,
    }


@pytest.mark.parametrize(
    "n_rows, wanted, expected",
    [
        (25, {"share": 0.1}, 2),
        (35, {"share": 0.1}, 4),
        (4, {"share": 0.1}, 0),
        (3, {"n": 9}, 3),
        (0, {"n": 9}, 0),
    ],
)
def test_sample_size_is_exact(spark, n_rows, wanted, expected):
    assert (
        sampling.sample_rows(labelled(spark, 0, 0, n_rows), **wanted).count()
        == expected
    )


def test_sampling_rejects_duplicate_row_ids(spark):
    with pytest.raises(ValueError, match="unique"):
        sampling.sample_rows(spark.range(9).selectExpr("1L AS row_id"), n=4)


def test_undersampling_requires_both_classes(spark):
    assert sizes(sampling.undersample(labelled(spark, 20, 180, 3)), "is_fraud") == {
        (0,): 20,
        (1,): 20,
    }
    with pytest.raises(ValueError, match="both classes"):
        sampling.undersample(labelled(spark, 20, 0))
