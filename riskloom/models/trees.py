"""A boosted-tree model loaded from its three tables, regardless of which tool trained it.

Scoring and explanation map over Arrow batches. They need no shuffle and also work on streaming DataFrames.
Trees could be expressed as nested CASE expressions, but the generated code is too large for the JVM to
compile efficiently and scores at about a third of the speed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, posexplode_outer

from riskloom.functions.numbers import sigmoid
from riskloom.kernels import trees as kernel
from riskloom.kernels.batches import from_matrix, to_matrix
from riskloom.models.store import load_encoding, load_header
from riskloom.operators.encoding import Encoding
from riskloom.operators.outcomes import with_prediction
from riskloom.plans.concurrency import run_concurrently
from riskloom.plans.sizing import collect_bounded, create_local_df
from riskloom.sources.layouts import TREE_NODES
from riskloom.sources.tables import read_table_from_dir

# Every task gets a copy of the model; this many nodes take tens of megabytes.
MAX_NODES = 1_000_000

# Attributions below this magnitude are floating-point cancellation error and are set to 0.
NEGLIGIBLE = 1e-12
ADDITIVITY_TOLERANCE = 1e-6


class NoTreesError(TypeError):
    """Raised when loading trees from a saved model that is not a tree ensemble."""


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble over encoded features, with its base margin in log-odds and its decision threshold."""

    dataset: str
    model_key: str
    encoding: Encoding
    trees: tuple[kernel.Split | float, ...]
    base_margin: float
    threshold: float

    @cached_property
    def base_value(self) -> float:
        """The expected margin when no feature values are known."""
        return self.base_margin + sum(map(kernel.expected_output, self.trees))

    def decide(self, df: DataFrame) -> DataFrame:
        """Add the ``margin`` in log-odds, the ``score`` and the ``predicted`` fraud label."""
        return self._decide_by(df, self._margin()(self._inputs))

    def flagged(self, df: DataFrame) -> DataFrame:
        """Return the rows of :meth:`decide` that are predicted as fraud."""
        # The optimizer would inline a deterministic UDF into the filter and score these rows twice.
        return self._decide_by(
            df, self._margin().asNondeterministic()(self._inputs)
        ).filter(col("predicted") == 1)

    def _decide_by(self, df: DataFrame, margin: Column) -> DataFrame:
        self.encoding.check(df)
        scored = df.withColumn("margin", margin).withColumn(
            "score", sigmoid(col("margin"))
        )
        return with_prediction(scored, self.threshold)

    def margins_by_tree_count(self, df: DataFrame) -> DataFrame:
        """Explode each row by ``n_trees``, starting at 1, with the ``margin`` from the first ``n_trees`` trees."""
        trees = self.trees
        base_margin = self.base_margin
        n_features = len(self.encoding.inputs)

        @arrow_udf("array<double>")
        def staged_margins(inputs: pa.Array) -> pa.Array:
            return from_matrix(
                kernel.staged_margins(
                    trees, base_margin, to_matrix(inputs, n_features).T.copy()
                )
            )

        self.encoding.check(df)
        staged = df.select(
            "*",
            posexplode_outer(staged_margins(self._inputs)).alias("n_trees", "margin"),
        )
        return staged.withColumn("n_trees", col("n_trees") + 1)

    def mean_interactions(self, df: DataFrame) -> DataFrame:
        """Compute the mean signed and absolute Shapley interaction of each feature pair, including self-pairs.

        Each task pre-aggregates its batches, so per-row values are never shuffled. Empty input gives null means.
        """
        trees = self.trees
        n_features = len(self.encoding.inputs)
        pairs = list(combinations_with_replacement(range(n_features), 2))

        def sum_interactions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                interactions = kernel.interaction_values(
                    trees, to_matrix(batch[0], n_features).T.copy()
                )
                pair_values = (interactions.get(pair, 0.0) for pair in pairs)
                totals = np.array(
                    [(np.sum(values), np.abs(values).sum()) for values in pair_values]
                )
                columns = [
                    np.arange(len(pairs)),
                    np.full(len(pairs), len(batch)),
                    *totals.T,
                ]
                yield pa.record_batch(
                    columns, ["pair_no", "n_rows", "signed", "absolute"]
                )

        self.encoding.check(df)
        partial_sums = df.select(self._inputs.alias("inputs")).mapInArrow(
            sum_interactions,
            "pair_no bigint, n_rows bigint, signed double, absolute double",
        )
        means = partial_sums.groupBy("pair_no").agg(
            (F.sum("signed") / F.sum("n_rows")).alias("mean_interaction"),
            (F.sum("absolute") / F.sum("n_rows")).alias("mean_abs_interaction"),
        )
        pair_names = enumerate(combinations_with_replacement(self.encoding.features, 2))
        lookup_rows = [(pair_no, self.dataset, *pair) for pair_no, pair in pair_names]
        schema = "pair_no bigint, dataset string, feature_a string, feature_b string"
        return (
            create_local_df(df.sparkSession, lookup_rows, schema)
            .join(means, "pair_no", "left")
            .drop("pair_no")
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``attributions``: an array of each model input's exact Shapley value, in log-odds.

        The job fails if any row's attributions plus :attr:`base_value` do not sum to its margin.
        """
        self.encoding.check(df)
        return df.withColumn("attributions", self._attributions())

    @cached_property
    def _inputs(self) -> Column:
        return array(*self.encoding.model_values())

    def _margin(self) -> Callable[[Column], Column]:
        trees = self.trees
        base_margin = self.base_margin
        n_features = len(self.encoding.inputs)

        @arrow_udf("double")
        def tree_margin(inputs: pa.Array) -> pa.Array:
            return pa.array(
                kernel.margins(
                    trees, base_margin, to_matrix(inputs, n_features).T.copy()
                )
            )

        return tree_margin

    def _attributions(self) -> Column:
        trees = self.trees
        base_margin = self.base_margin
        n_features = len(self.encoding.inputs)
        base_value = self.base_value
        shapley_tables = kernel.ShapleyTables(self.trees)

        @arrow_udf("array<double>")
        def tree_attributions(inputs: pa.Array) -> pa.Array:
            batch = to_matrix(inputs, n_features).T.copy()
            values = shapley_tables.values(batch)
            residuals = (
                base_value
                + values.sum(axis=0)
                - kernel.margins(trees, base_margin, batch)
            )
            if not np.all(np.abs(residuals) <= ADDITIVITY_TOLERANCE):
                raise ArithmeticError(
                    f"Attributions miss a row's margin by {np.abs(residuals).max()}."
                )
            values[np.abs(values) < NEGLIGIBLE] = 0.0
            return from_matrix(values.T)

        return tree_attributions(self._inputs)


def load_tree_model(spark: SparkSession, model_dir: str, dataset: str) -> TreeModel:
    """Load the ``dataset`` model from ``saved_models``, ``model_inputs`` and ``tree_nodes`` in ``model_dir``."""

    def load_nodes() -> list[dict]:
        dataset_nodes = read_table_from_dir(spark, model_dir, TREE_NODES).filter(
            col("dataset") == dataset
        )
        return collect_bounded(dataset_nodes, "tree nodes in one model", MAX_NODES)

    header, encoding, nodes = run_concurrently(
        spark,
        lambda: load_header(spark, model_dir, dataset),
        lambda: load_encoding(spark, model_dir, dataset),
        load_nodes,
    )
    if not nodes:
        raise NoTreesError(
            f"The saved {dataset} model, {header['model_key']}, has no trees."
        )
    return TreeModel(encoding=encoding, trees=_build_trees(nodes, encoding), **header)


def _build_trees(
    nodes: list[dict], encoding: Encoding
) -> tuple[kernel.Split | float, ...]:
    feature_indices = {
        feature: index for index, feature in enumerate(encoding.features)
    }
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_no"]][node["node_no"]] = node

    def build_subtree(tree: dict[int, dict], node_no: int) -> kernel.Split | float:
        node = tree[node_no]
        if node["is_leaf"]:
            return node["leaf_value"]
        left_cover = tree[node["left_no"]]["cover"]
        right_cover = tree[node["right_no"]]["cover"]
        return kernel.Split(
            input_no=feature_indices[node["feature"]],
            value=node["split_value"],
            missing_left=node["missing_left"],
            left_share=left_cover / (left_cover + right_cover),
            left=build_subtree(tree, node["left_no"]),
            right=build_subtree(tree, node["right_no"]),
        )

    return tuple(build_subtree(trees[tree_no], 0) for tree_no in sorted(trees))
