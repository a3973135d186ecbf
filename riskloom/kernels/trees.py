"""Decision tree predictions and exact Shapley values for one batch of rows.

A batch is a matrix with one row per feature and one column per payment. NaN is a missing value.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np

# The split outcomes of a subtree and its ancestors must fit in a byte, and every task gets a copy of all lookup tables.
_MAX_TABLED_DEPTH = 7
_MAX_TABLE_BYTES = 32 * 1024 * 1024


class Split(NamedTuple):
    """An internal node. Each child is a split or a leaf value; ``left_share`` is the left child's cover fraction."""

    input_no: int
    value: float
    missing_left: bool
    left_share: float
    left: "Split | float"
    right: "Split | float"


def _goes_left(split: Split, batch: np.ndarray) -> np.ndarray:
    values = batch[split.input_no]
    return ~(values > split.value) if split.missing_left else values <= split.value


def _leaf_indices(
    tree: Split | float, batch: np.ndarray, leaf_values: list[float]
) -> np.ndarray | np.int32:
    """Append the tree's leaves to ``leaf_values`` and return the index of the leaf that each payment reaches."""
    if isinstance(tree, float):
        leaf_values.append(tree)
        return np.int32(len(leaf_values) - 1)
    left = _leaf_indices(tree.left, batch, leaf_values)
    right = _leaf_indices(tree.right, batch, leaf_values)
    return right - np.multiply(_goes_left(tree, batch), right - left, dtype=np.int32)


def _predict_tree(tree: Split | float, batch: np.ndarray) -> np.ndarray | float:
    leaf_values = []
    indices = _leaf_indices(tree, batch, leaf_values)
    return np.array(leaf_values).take(indices)


def margins(
    trees: Sequence[Split | float], base_margin: float, batch: np.ndarray
) -> np.ndarray:
    """Return ``base_margin`` plus the sum of the tree outputs for each payment."""
    return sum(
        (_predict_tree(tree, batch) for tree in trees),
        np.full(batch.shape[1], base_margin),
    )


def staged_margins(
    trees: Sequence[Split | float], base_margin: float, batch: np.ndarray
) -> np.ndarray:
    """Return the cumulative margin after each tree, with one row per payment."""
    outputs = [
        np.broadcast_to(_predict_tree(tree, batch), batch.shape[1]) for tree in trees
    ]
    return base_margin + np.cumsum(np.column_stack(outputs), axis=1)


def expected_output(tree: Split | float) -> float:
    """Return the cover-weighted mean leaf value, which is the tree's output when no feature is known."""
    if isinstance(tree, float):
        return tree
    return tree.left_share * expected_output(tree.left) + (
        1 - tree.left_share
    ) * expected_output(tree.right)


def _depth(tree: Split | float) -> int:
    return (
        0 if isinstance(tree, float) else 1 + max(_depth(tree.left), _depth(tree.right))
    )


class _LeafGame:
    """The cooperative game that gives one leaf's contribution to the Shapley values.

    The leaf's weight is a product with one factor per feature on its path: whether the payment follows the
    path if that feature is known, and the path's cover fraction if it is not. The Shapley value of such a
    product is an integral of a polynomial (Owen 1972), which Gaussian quadrature gives exactly. Payments
    differ only in which features fail the path's conditions, so each mismatch bitmask is evaluated once.
    """

    def __init__(
        self,
        value: float,
        path: dict[int, float],
        mismatch_masks: np.ndarray,
        quad_nodes: np.ndarray,
        quad_weights: np.ndarray,
    ):
        patterns = np.arange(min(2 ** len(path), len(mismatch_masks)))
        if len(patterns) < 2 ** len(path):
            patterns, mismatch_masks = mismatch_masks, patterns
        cover_fractions = np.array(list(path.values()))[:, None]
        deltas = (
            1
            - (patterns >> np.arange(len(cover_fractions))[:, None] & 1)
            - cover_fractions
        )
        factors = cover_fractions + quad_nodes * deltas
        self.inputs = list(path)
        self.pattern_of = mismatch_masks
        self._worth = value * quad_weights * factors.prod(axis=1, keepdims=True)
        self._slopes = deltas / factors

    def values(self) -> np.ndarray:
        """Return Shapley values indexed by (path feature, pattern)."""
        return (self._worth * self._slopes).sum(axis=0)

    def interactions(self) -> np.ndarray:
        """Return interaction values indexed by (path feature, path feature, pattern), valid for distinct features."""
        return np.einsum("qap,qbp->abp", self._worth * self._slopes, self._slopes) / 2


def _iter_leaves(
    node: Split | float,
    evaluate_split: Callable[[Split], np.ndarray],
    path: dict[int, float],
    mismatch_masks: np.ndarray,
) -> Iterator[tuple[float, dict[int, float], np.ndarray]]:
    """Yield each leaf's value, its path's cover fraction by feature, and each payment's bitmask of off-path features.

    As a closure this would form a reference cycle and keep every batch alive until the next full garbage collection.
    """
    if isinstance(node, float):
        yield node, path, mismatch_masks
        return
    goes_left = evaluate_split(node)
    branches = (node.left, node.left_share, ~goes_left), (
        node.right,
        1 - node.left_share,
        goes_left,
    )
    for child, cover_fraction, is_mismatch in branches:
        child_path = {
            **path,
            node.input_no: path.get(node.input_no, 1.0) * cover_fraction,
        }
        yield from _iter_leaves(
            child,
            evaluate_split,
            child_path,
            mismatch_masks | is_mismatch * 2 ** list(child_path).index(node.input_no),
        )


def _quadrature(trees: Sequence[Split | float]) -> tuple[np.ndarray, np.ndarray]:
    nodes, weights = np.polynomial.legendre.leggauss(
        1 + max(map(_depth, trees), default=0) // 2
    )
    return (nodes[:, None, None] + 1) / 2, weights[:, None, None] / 2


def _iter_leaf_games(
    trees: Sequence[Split | float], batch: np.ndarray
) -> Iterator[_LeafGame]:
    quadrature = _quadrature(trees)
    evaluate_split = partial(_goes_left, batch=batch)
    for tree in trees:
        for value, path, mismatch_masks in _iter_leaves(
            tree, evaluate_split, {}, np.zeros(batch.shape[1], np.intp)
        ):
            yield _LeafGame(value, path, mismatch_masks, *quadrature)


def shapley_values(trees: Sequence[Split | float], batch: np.ndarray) -> np.ndarray:
    """Compute path-dependent Shapley values (Lundberg et al. 2020), with the same shape as ``batch``."""
    values = np.zeros_like(batch)
    for game in _iter_leaf_games(trees, batch):
        for feature_index, table in zip(game.inputs, game.values()):
            values[feature_index] += table.take(game.pattern_of)
    return values


def _decompose_into_subtrees(tree: Split | float) -> Iterator[Split | float]:
    """Yield trees that sum to ``tree``. Each keeps one subtree of at most two levels and outputs 0 elsewhere."""
    if _depth(tree) <= 2:
        yield tree
        return
    yield from (
        tree._replace(left=subtree, right=0.0)
        for subtree in _decompose_into_subtrees(tree.left)
    )
    yield from (
        tree._replace(left=0.0, right=subtree)
        for subtree in _decompose_into_subtrees(tree.right)
    )


def _split_condition(split: Split) -> Split:
    """Return only the split's condition, with its cover and children zeroed out."""
    return Split(split.input_no, split.value, split.missing_left, 0.0, 0.0, 0.0)


def _collect_split_conditions(tree: Split | float) -> list[Split]:
    return (
        []
        if isinstance(tree, float)
        else [
            _split_condition(tree),
            *_collect_split_conditions(tree.left),
            *_collect_split_conditions(tree.right),
        ]
    )


def _build_lookup_tables(
    tree: Split | float,
) -> tuple[list[Split], list[tuple[list[int], list[int], np.ndarray]]]:
    """Return the split conditions, and each subtree's condition indices, features and Shapley values by outcome pattern."""
    conditions = list(dict.fromkeys(_collect_split_conditions(tree)))
    subtree_tables = []
    quadrature = _quadrature([tree])
    for subtree in _decompose_into_subtrees(tree):
        subtree_conditions = list(dict.fromkeys(_collect_split_conditions(subtree)))
        features, patterns = sorted(
            {condition.input_no for condition in subtree_conditions}
        ), np.arange(2 ** len(subtree_conditions))
        outcomes = {
            condition: (patterns >> bit) % 2 == 1
            for bit, condition in enumerate(reversed(subtree_conditions))
        }
        table = np.zeros((len(features), len(patterns)))
        for value, path, mismatch_masks in _iter_leaves(
            subtree,
            partial(_lookup_split_outcome, outcomes),
            {},
            np.zeros_like(patterns),
        ):
            if value and path:
                game = _LeafGame(value, path, mismatch_masks, *quadrature)
                table[np.searchsorted(features, game.inputs)] += game.values()[
                    :, game.pattern_of
                ]
        subtree_tables.append(
            (
                [conditions.index(condition) for condition in subtree_conditions],
                features,
                table,
            )
        )
    return conditions, subtree_tables


def _lookup_split_outcome(answers: dict[Split, np.ndarray], split: Split) -> np.ndarray:
    return answers[_split_condition(split)]


class ShapleyTables:
    """Precomputed :func:`shapley_values` tables, reused across batches. Trees beyond the depth or size limit are traversed."""

    def __init__(self, trees: Sequence[Split | float]):
        self._tabled, self._others, n_bytes = [], [], 0
        for tree in trees:
            if _depth(tree) <= _MAX_TABLED_DEPTH and n_bytes < _MAX_TABLE_BYTES:
                self._tabled.append(_build_lookup_tables(tree))
                n_bytes += sum(table.nbytes for *_, table in self._tabled[-1][1])
            else:
                self._others.append(tree)

    def values(self, batch: np.ndarray) -> np.ndarray:
        values = shapley_values(self._others, batch)
        for conditions, subtree_tables in self._tabled:
            outcomes = [
                _goes_left(condition, batch).view(np.uint8) for condition in conditions
            ]
            for condition_indices, features, table in subtree_tables:
                patterns = np.zeros(batch.shape[1], np.uint8)
                for condition_index in condition_indices:
                    patterns += patterns
                    patterns += outcomes[condition_index]
                patterns = patterns.astype(np.intp)
                for feature_index, values_by_pattern in zip(features, table):
                    values[feature_index] += values_by_pattern.take(patterns)
        return values


def interaction_values(
    trees: Sequence[Split | float], batch: np.ndarray
) -> dict[tuple[int, int], np.ndarray]:
    """Compute Shapley interaction values per payment, keyed by the sorted pairs of features that share a path.

    A feature paired with itself holds its main effect: its Shapley value minus its interactions with all others.
    """
    pairs = defaultdict(lambda: np.zeros(batch.shape[1]))
    for game in _iter_leaf_games(trees, batch):
        main_effects = game.values()
        interactions = game.interactions()
        for a, b in combinations(range(len(game.inputs)), 2):
            pairs[tuple(sorted((game.inputs[a], game.inputs[b])))] += interactions[
                a, b
            ].take(game.pattern_of)
            main_effects[[a, b]] -= interactions[a, b]
        for feature_index, table in zip(game.inputs, main_effects):
            pairs[feature_index, feature_index] += table.take(game.pattern_of)
    return pairs
