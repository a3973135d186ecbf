"""Class rebalancing for binary training sets. Never apply it to test data.

The operators work on points: rows with ``row_id``, the label, and ``inputs``, an array of encoded features.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    when,
)

from riskloom.operators.encoding import Encoding
from riskloom.operators.neighbours import boundary_neighbours, nearest_neighbours
from riskloom.operators.profiling import class_distribution
from riskloom.operators.sampling import shuffle_key, undersample
from riskloom.plans.combine import union_tagged
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import (
    broadcast_within_limit,
    collect_bounded,
    fits_broadcast,
    choose_partition_count,
)
from riskloom.plans.skew import running_totals, skew_join
from riskloom.settings import LABEL, ROW_ID, SEED

INPUTS = "inputs"
PROVENANCE = ("base_row_id", "neighbour_row_id", "gap")

# Size of a broadcast row, excluding its feature values.
_ROW_BYTES = 48


def to_points(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Encode labelled rows as points, imputing missing numeric values with the column's center."""
    encoding.check(df)
    inputs = array(*encoding.model_values(missing=0.0))
    return df.filter(col(LABEL).isNotNull()).select(ROW_ID, inputs.alias(INPUTS), LABEL)


def with_named_inputs(points_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Replace the ``inputs`` array with one column per model input, preserving column order."""
    input_columns = [
        expr(f"{INPUTS}[{index}]").alias(name)
        for index, name in enumerate(encoding.column_names)
    ]
    position = points_df.columns.index(INPUTS)
    return points_df.select(
        *points_df.columns[:position],
        *input_columns,
        *points_df.columns[position + 1 :],
    )


def class_counts(df: DataFrame) -> dict[int, int]:
    counts = collect_bounded(
        df.filter(col(LABEL).isNotNull()).groupBy(LABEL).count(), "classes", max_rows=2
    )
    return {row[LABEL]: row["count"] for row in counts}


def fraud_weight(counts: Mapping[int, int]) -> float:
    """Return the fraud class weight that gives fraudulent and legitimate rows equal total weight."""
    if not counts.get(1):
        raise ValueError(
            "The training rows hold no fraud, so frauds cannot be weighted."
        )
    return counts.get(0, 0) / counts[1]


def neighbours_of(
    points_df: DataFrame, k: int, recall: float | None = None
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours: ``place``, ``neighbour_row_id``, ``distance`` and ``same_label``."""
    neighbours_df = nearest_neighbours(
        points_df.select(ROW_ID, LABEL, INPUTS).toDF("id", "label", "vector"), k, recall
    )
    return neighbours_df.select(
        col("id").alias(ROW_ID),
        "place",
        col("neighbour_id").alias("neighbour_row_id"),
        "distance",
        (col("label") == col("neighbour_label")).alias("same_label"),
    )


def smote(
    points_df: DataFrame, k: int = 5, seed: int = SEED, recall: float | None = None
) -> DataFrame:
    """Oversample the minority class with synthetic rows until the classes are balanced (Chawla et al. 2002).

    Each synthetic row is interpolated, at a random fraction ``gap``, between a random minority row and one of
    its ``k`` nearest minority neighbours. ``row_id`` is null for synthetic rows, and the provenance columns
    are null for original rows. Random values are hashes of the new row's index, so tasks generate rows
    independently and retries are deterministic.
    """
    counts = class_counts(points_df)
    minority_label = min((1, 0), key=lambda label: counts.get(label, 0))
    n_minority = counts.get(minority_label, 0)
    if n_minority <= k:
        raise ValueError(
            f"SMOTE needs at least {k + 1} rows in the smaller class, but it has {n_minority}."
        )

    original_df = points_df.select(ROW_ID, INPUTS, LABEL)
    minority_df = materialize(
        original_df.filter(col(LABEL) == minority_label), "minority"
    )
    pairs_df = _build_neighbour_pairs(minority_df, n_minority, k, recall)
    n_synthetic = counts[1 - minority_label] - n_minority
    n_partitions = choose_partition_count(points_df, n_synthetic)
    sample_ids_df = points_df.sparkSession.range(
        0, n_synthetic, numPartitions=n_partitions
    )
    pair_index = pmod(shuffle_key("smote link", seed, "id"), lit(n_minority * k))
    gap = _unit_interval(shuffle_key("smote gap", seed, "id"))

    n_features = len(minority_df.first()[INPUTS])
    # A separate expression per feature takes about twice as long on wide rows.
    interpolated = expr(
        "zip_with(base, neighbour, (near, far) -> near + gap * (far - near))"
    )
    endpoints_df = _join_pair_inputs(
        sample_ids_df, pair_index, pairs_df, minority_df, n_minority, k, n_features
    ).withColumn("gap", gap)
    synthetic_df = endpoints_df.coalesce(n_partitions).select(
        *PROVENANCE, interpolated.alias(INPUTS), lit(minority_label).alias(LABEL)
    )
    return original_df.unionByName(synthetic_df, allowMissingColumns=True).select(
        ROW_ID, *PROVENANCE, INPUTS, LABEL
    )


def _join_pair_inputs(
    sample_ids_df: DataFrame,
    pair_index: Column,
    pairs_df: DataFrame,
    minority_df: DataFrame,
    n_minority: int,
    k: int,
    n_features: int,
) -> DataFrame:
    """Join the ``base`` and ``neighbour`` feature vectors to each sampled pair. Neighbour keys may be skewed."""
    bases_df = minority_df.select(ROW_ID, INPUTS).toDF("base_row_id", "base")
    neighbours_df = bases_df.toDF("neighbour_row_id", "neighbour")
    if fits_broadcast(minority_df, n_minority * (_ROW_BYTES + 8 * n_features)):
        sampled_df = sample_ids_df.join(
            broadcast_within_limit(pairs_df, n_minority * k * _ROW_BYTES),
            pair_index == col("link_no"),
        )
        return sampled_df.join(broadcast(neighbours_df), "neighbour_row_id").join(
            broadcast(bases_df), "base_row_id"
        )

    # Join all three sides on the base index, so vectors are shuffled once per pair and samples shuffle only their id.
    base_index = expr(f"link_no DIV {k}").alias("base_no")
    base_inputs_df = (
        pairs_df.filter(col("link_no") % k == 0)
        .join(bases_df, "base_row_id")
        .select(base_index, "base_row_id", "base")
    )
    neighbour_inputs_df = skew_join(
        pairs_df.drop("base_row_id"),
        neighbours_df,
        ["neighbour_row_id"],
        "link_no",
        n_rows=n_minority * k,
    )
    pair_inputs_df = (
        neighbour_inputs_df.select(base_index, "*")
        .hint("merge")
        .join(base_inputs_df, "base_no")
    )
    candidates_df = sample_ids_df.hint("merge").join(
        pair_inputs_df, call_function("div", pair_index, lit(k)) == col("base_no")
    )
    # A plain equality would become a second join key and shuffle the pair inputs again.
    return candidates_df.filter(pair_index - col("link_no") == 0)


def _build_neighbour_pairs(
    minority_df: DataFrame, n_minority: int, k: int, recall: float | None
) -> DataFrame:
    """Return all (row, neighbour) pairs with consecutive zero-based indices."""
    pairs_df = materialize(
        neighbours_of(minority_df, k, recall).select(
            ROW_ID, "place", "neighbour_row_id"
        ),
        "pairs",
    )
    indexed_df = running_totals(
        pairs_df, ["place"], [ROW_ID], {"base_no": lit(1)}, n_rows=n_minority * k
    )
    pair_index = (col("base_no") * k - col("place")).alias("link_no")
    return materialize(
        indexed_df.select(
            pair_index, col(ROW_ID).alias("base_row_id"), "neighbour_row_id"
        ),
        "links",
    )


def _unit_interval(key: Column) -> Column:
    return shiftrightunsigned(key, 11) / float(2**53)


def with_neighbour_agreement(
    points_df: DataFrame, k: int = 3, recall: float | None = None
) -> DataFrame:
    """Add a ``kept`` flag that is true if all ``k`` nearest neighbours share the point's label (ENN, Wilson 1972).

    All points are evaluated at once against the full dataset, including synthetic points.
    """
    indexed_df = materialize(
        points_df.withColumn("id", monotonically_increasing_id()), "points"
    )
    vectors_df = indexed_df.select("id", LABEL, INPUTS).toDF("id", "label", "vector")
    neighbours_df = (
        boundary_neighbours(vectors_df, k)
        if recall is None
        else nearest_neighbours(vectors_df, k, recall)
    )
    rejected_df = materialize(
        neighbours_df.filter(col("label") != col("neighbour_label"))
        .select("id")
        .distinct(),
        "outvoted",
    )
    flags_df = broadcast_within_limit(
        rejected_df.withColumn("kept", lit(False)), rejected_df.count() * _ROW_BYTES
    )
    return indexed_df.join(flags_df, "id", "left").fillna({"kept": True}).drop("id")


def resample(
    points_df: DataFrame, method: str = "smote", seed: int = SEED
) -> DataFrame:
    """Resample with ``smote``, ``undersample``, ``smoteenn`` (SMOTE, then edited nearest neighbours) or ``none``."""
    methods = {
        "none": lambda: points_df,
        "smote": lambda: smote(points_df, seed=seed),
        "undersample": lambda: undersample(points_df, seed),
        "smoteenn": lambda: with_neighbour_agreement(smote(points_df, seed=seed))
        .filter("kept")
        .drop("kept"),
    }
    if method.lower() not in methods:
        raise ValueError(
            f"Unknown resampling method {method!r}; choose from {', '.join(methods)}."
        )
    return methods[method.lower()]()


def class_report(**stages: DataFrame) -> DataFrame:
    """Return one row per class with ``count_<stage>`` and ``pct_<stage>`` per stage, 0 where the class is absent."""
    labels_df = union_tagged(
        {stage: df.select(LABEL) for stage, df in stages.items()}, "stage"
    )

    def sum_for_stage(stage: str, metric: str) -> Column:
        return F.sum(when(col("stage") == stage, col(metric)).otherwise(0))

    columns = [
        sum_for_stage(stage, metric).alias(f"{prefix}_{stage}")
        for stage in stages
        for prefix, metric in (("count", "n_rows"), ("pct", "pct"))
    ]
    return class_distribution(labels_df, by=["stage"]).groupBy(LABEL).agg(*columns)
