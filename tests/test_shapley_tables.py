import numpy as np
import pytest

from riskloom.kernels import trees

N_FEATURES = 6


def make_random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.1:
        return rng.normal()
    split_condition = (
        int(rng.integers(N_FEATURES)),
        round(rng.normal()),
        rng.random() < 0.5,
    )
    return trees.Split(
        *split_condition,
        rng.uniform(0.05, 0.95),
        make_random_tree(rng, depth - 1),
        make_random_tree(rng, depth - 1),
    )


@pytest.fixture
def batch():
    values = np.random.default_rng(1).normal(size=(N_FEATURES, 300)).round(1)
    return np.where(values == 0.3, np.nan, values)


@pytest.mark.parametrize("room", [0, 5_000, 2**30])
def test_shapley_lookup_tables_match_full_leaf_traversal(batch, monkeypatch, room):
    monkeypatch.setattr(trees, "_MAX_TABLE_BYTES", room)
    rng = np.random.default_rng(2)
    forest = [make_random_tree(rng, depth) for depth in range(10) for _ in range(2)]
    expected = trees.shapley_values(forest, batch)
    np.testing.assert_allclose(
        trees.ShapleyTables(forest).values(batch), expected, rtol=0, atol=1e-12
    )


def test_shapley_lookup_tables_avoid_recomputing_leaf_contributions(batch, monkeypatch):
    rng = np.random.default_rng(3)
    forest = [make_random_tree(rng, 5) for _ in range(10)]
    tables = trees.ShapleyTables(forest)
    monkeypatch.setattr(trees, "_LeafGame", None)
    margins = sum(map(trees.expected_output, forest)) + tables.values(batch).sum(axis=0)
    np.testing.assert_allclose(
        margins, trees.margins(forest, 0.0, batch), rtol=0, atol=1e-12
    )
