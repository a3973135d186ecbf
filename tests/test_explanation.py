import math
import random
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import collect_set

from riskloom.kernels.trees import Split, interaction_values, margins, shapley_values
from riskloom.models.trees import TreeModel
from riskloom.operators.encoding import CATEGORY, NUMERIC, Encoding, ModelInput
from riskloom.plans.sizing import create_local_df
from riskloom.queries import explanation as queries
from riskloom.queries.explanation_sql import WITH_SHOP_MODEL
from riskloom.sources.tables import MissingColumnsError
from tests.support import (
    assert_same_rows,
    column,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)

ENCODING = Encoding(
    (
        ModelInput("amount", "amount", NUMERIC, center=10.0, spread=2.0),
        ModelInput("kind_a", "kind", CATEGORY, "a"),
        ModelInput("kind_b", "kind", CATEGORY, "b"),
        ModelInput("unused", "amount", NUMERIC),
    )
)
STUMPS = (
    Split(0, 0.0, True, 0.75, -1.0, 3.0),
    Split(1, 0.5, False, 0.5, 0.5, -0.5),
    0.25,
)
MODEL = TreeModel("mine", "stumps", ENCODING, STUMPS, base_margin=-0.25, threshold=0.5)


def payments(spark, *rows):
    return create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "row_id bigint, amount double, kind string",
    )


def make_random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.15:
        return rng.uniform(-1, 1)
    children = make_random_tree(rng, depth - 1), make_random_tree(rng, depth - 1)
    return Split(
        rng.randrange(4),
        rng.randrange(-1, 2),
        rng.random() < 0.5,
        rng.uniform(0.01, 0.99),
        *children,
    )


def coalition_value(tree, row, coalition):
    if isinstance(tree, float):
        return tree
    left = coalition_value(tree.left, row, coalition)
    right = coalition_value(tree.right, row, coalition)
    value = row[tree.input_no]
    if tree.input_no not in coalition:
        return tree.left_share * left + (1 - tree.left_share) * right
    return (
        left
        if (tree.missing_left if math.isnan(value) else value <= tree.value)
        else right
    )


@pytest.mark.parametrize("n_rows", [1, 20])
def test_shapley_values_match_mean_marginal_contribution_over_permutations(n_rows):
    rng = random.Random(n_rows)
    trees = [make_random_tree(rng, depth) for depth in (0, 1, 3, 6, 6)]
    rows = [
        [rng.choice([-2.0, 0.0, 1.0, 2.0, math.nan]) for _ in range(5)]
        for _ in range(n_rows)
    ]

    expected = np.zeros((n_rows, 5))
    feature_orders = list(permutations(range(4)))
    for row_index, row in enumerate(rows):
        for order in feature_orders:
            coalition_values = [
                sum(coalition_value(tree, row, order[:size]) for tree in trees)
                for size in range(5)
            ]
            expected[row_index, order] += np.diff(coalition_values) / len(
                feature_orders
            )
    np.testing.assert_allclose(
        shapley_values(trees, np.array(rows).T).T, expected, atol=1e-12
    )
    expected_margins = [
        sum(coalition_value(tree, row, range(5)) for tree in trees) for row in rows
    ]
    np.testing.assert_allclose(margins(trees, 0.0, np.array(rows).T), expected_margins)


@pytest.mark.parametrize("n_rows", [1, 20])
def test_interaction_values_match_brute_force_over_all_coalitions(n_rows):
    rng = random.Random(n_rows)
    trees = [make_random_tree(rng, depth) for depth in (0, 1, 3, 6, 6)]
    batch = np.array(
        [
            [rng.choice([-2.0, 0.0, 1.0, 2.0, math.nan]) for _ in range(n_rows)]
            for _ in range(5)
        ]
    )

    def evaluate(*coalition):
        return np.array(
            [
                sum(coalition_value(tree, row, coalition) for tree in trees)
                for row in batch.T
            ]
        )

    actual = interaction_values(trees, batch)
    main_effects = shapley_values(trees, batch)
    for a, b in combinations(range(5), 2):
        coalitions = [
            coalition
            for size in range(4)
            for coalition in combinations(set(range(5)) - {a, b}, size)
        ]
        expected = sum(
            (
                evaluate(*coalition, a, b)
                - evaluate(*coalition, a)
                - evaluate(*coalition, b)
                + evaluate(*coalition)
            )
            / (8 * math.comb(3, len(coalition)))
            for coalition in coalitions
        )
        np.testing.assert_allclose(actual[a, b], expected, atol=1e-12)
        main_effects[[a, b]] -= expected
    np.testing.assert_allclose(
        [actual[a, a] for a in range(5)], main_effects, atol=1e-12
    )


def test_mean_interactions_sum_to_mean_attribution_per_feature(spark, data_dir):
    pairs = queries.attribution_interactions(spark, data_dir).collect()
    importance_rows = queries.attribution_importance(spark, data_dir).collect()
    for row in importance_rows:
        feature_pairs = [
            pair
            for pair in pairs
            if pair.dataset == row.dataset and row.feature in pair[1:3]
        ]
        assert len(feature_pairs) == sum(
            other.dataset == row.dataset for other in importance_rows
        )
        assert sum(pair.mean_interaction for pair in feature_pairs) == pytest.approx(
            row.mean_attribution, abs=1e-9
        )
    assert all(
        pair.mean_abs_interaction >= abs(pair.mean_interaction) - 1e-12
        for pair in pairs
    )


def test_flagged_rows_are_scored_once(spark):
    flagged_df = MODEL.flagged(payments(spark, (10.0, "a"), (10.1, "a")))
    assert physical_plan(flagged_df).count("tree_margin(") == 1 and column(
        flagged_df, "margin"
    ) == [2.5]


def test_staged_margins_add_one_tree_at_a_time(spark):
    staged_df = MODEL.margins_by_tree_count(payments(spark, (10.1, "a")))
    assert collect_sorted_rows(staged_df.select("n_trees", "margin")) == [
        (1, 2.75),
        (2, 2.25),
        (3, 2.5),
    ]


def test_routes_split_boundary_and_missing_values_to_expected_branch(spark):
    predictions_df = MODEL.decide(
        payments(spark, (10.0, "a"), (10.1, "a"), (None, "new"), (math.nan, None))
    )
    assert column(predictions_df, "margin") == [-1.5, 2.5, -0.5, -0.5]
    assert column(predictions_df, "predicted") == [0, 1, 0, 0]


def test_error_names_missing_input_column(spark):
    with pytest.raises(MissingColumnsError, match="kind"):
        MODEL.decide(payments(spark, (1.0, "a")).drop("kind"))


def test_dependence_sample_matches_reference_sql_for_top_features(spark, data_dir):
    sample_df = queries.dependence_sample(spark, data_dir)
    sampled_ids = sample_df.agg(collect_set("row_id")).first()[0]
    assert len(sampled_ids) == 5_000
    reference_sql = f"""
    {WITH_SHOP_MODEL} SELECT row_id, feature, feature_value, attribution FROM explained
    WHERE row_id IN (SELECT unnest({sampled_ids})) AND feature IN (SELECT feature FROM importance WHERE place <= 12)
    """
    assert_same_rows(sample_df, run_sql(reference_sql, data_dir))
