"""Per-group robust Mahalanobis distances based on minimum covariance determinant (MCD) estimates.

Models are fitted with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) and the ridge
regularization of Boudt et al. (2020), for all groups at once and without sampling. Each step pre-aggregates
moments by group and narrow distance bin, so even a huge group contributes only a few hundred rows to the
shuffle. A running sum over the bins then selects the nearest half. Only DataFrame expressions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    max_by,
    posexplode,
    rint,
    row_number,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from riskloom.llm.documents import unpack_with_results
from riskloom.llm.plans import look_up, estimate_broadcast_bytes, working_tables
from riskloom.plans.scratch import Store, materialize

MIN_GROUP_ROWS = 50
MAX_STEPS = 30
# Stop iterating once no group's log-determinant decreases by more than this.
CONVERGENCE_TOLERANCE = 0.02

# Values are quantized to this many units per tolerance, because integer sums do not depend on row order.
_SCALE_FACTOR = 100.0
_BINS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975
_MODEL_KEYS = ["group", "start"]


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``x`` using the series expansion of the incomplete gamma function."""
    shapes = (dof / 2 + term for term in range(200 + int(x)))
    return sum(
        math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance enclosing ``probability`` of a normal distribution."""
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class _MahalanobisSql:
    """SQL builder for points ``x0, x1, ...`` and models with centre ``c0, c1, ...`` and Cholesky factor ``l0_0, ...``."""

    width: int

    def moments(self) -> dict[str, str]:
        """Return the aggregate expressions needed for the mean and covariance, keyed by column name."""
        pairs = combinations_with_replacement(range(self.width), 2)
        sums = {f"s{i}": f"sum(x{i})" for i in range(self.width)}
        return (
            {"n": "count(*)"}
            | sums
            | {f"s{i}_{j}": f"sum(x{i} * x{j})" for j, i in pairs}
        )

    def summed(self, points: DataFrame, *keys: Column | str) -> DataFrame:
        return points.groupBy(*keys).agg(
            *(
                expr(f"{agg_expr} AS {name}")
                for name, agg_expr in self.moments().items()
            )
        )

    def models(
        self, moments: DataFrame, support_fraction: float, *passthrough_cols: str
    ) -> DataFrame:
        """Build models from the moments of each group's nearest ``support_fraction``, with a consistency correction."""
        consistency_factor = 1.0
        if support_fraction < 1:
            consistency_factor = support_fraction / chi_square_cdf(
                chi_square_quantile(support_fraction, self.width), self.width + 2
            )

        def cholesky_residual(i: int, j: int) -> str:
            covariance = f"{consistency_factor}D * (s{i}_{j} - s{i} * s{j} / n) / n + {_SCALE_FACTOR**2 * (i == j)}D"
            return " - ".join([covariance, *(f"l{i}_{k} * l{j}_{k}" for k in range(j))])

        for j in range(self.width):
            below_diagonal = (
                f"({cholesky_residual(i, j)}) / l{j}_{j} AS l{i}_{j}"
                for i in range(j + 1, self.width)
            )
            moments = moments.selectExpr(
                "*", f"sqrt({cholesky_residual(j, j)}) AS l{j}_{j}"
            ).selectExpr("*", *below_diagonal)
        return moments.selectExpr(
            *passthrough_cols,
            *(f"s{i} / n AS c{i}" for i in range(self.width)),
            *(f"l{i}_{j}" for i in range(self.width) for j in range(i + 1)),
            f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in range(self.width))}) AS log_determinant",
        )

    def with_squared_distance(self, points_with_models: DataFrame) -> DataFrame:
        for i in range(self.width):
            residual = " - ".join(
                [f"x{i} - c{i}", *(f"l{i}_{j} * z{j}" for j in range(i))]
            )
            points_with_models = points_with_models.selectExpr(
                "*", f"({residual}) / l{i}_{i} AS z{i}"
            )
        return points_with_models.selectExpr(
            "*", f"{' + '.join(f'z{i} * z{i}' for i in range(self.width))} AS squared"
        )


def with_robust_distance(
    df: DataFrame,
    group_cols: Sequence[str],
    tolerances: Mapping[str, float],
    fit_where: Column | bool = True,
    min_group_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Add ``distance``, each row's robust Mahalanobis distance from its group over the columns in ``tolerances``.

    A tolerance is the minimum standard deviation assumed for a column, which keeps the covariance invertible
    when most rows are equal. Only rows matching ``fit_where`` are used for fitting. A group with fewer than
    ``min_group_rows`` such rows falls back to its parent group, dropping the last of ``group_cols``, and
    finally to the whole table. Null is treated as a regular group value. The distance is null if any of the
    row's features is null, or if there are no rows to fit on. ``df`` should be materialized.
    """
    mahalanobis = _MahalanobisSql(len(tolerances))
    group_hashes = [
        xxhash64(to_json(struct(lit(depth), *group_cols[:depth])))
        for depth in range(len(group_cols) + 1)
    ]
    features = {
        f"x{i}": rint(col(name) * (_SCALE_FACTOR / tolerance))
        for i, (name, tolerance) in enumerate(tolerances.items())
    }
    points = df.select(
        struct("*").alias("row"),
        array(*group_hashes).alias("groups"),
        lit(fit_where).alias("fitted"),
        *(feature.alias(name) for name, feature in features.items()),
        xxhash64(struct("*")).alias("lot"),
    )
    valid_points = points.filter("fitted").dropna(subset=list(features))
    training_points = valid_points.select(
        explode("groups").alias("group"), "lot", *features
    )
    if training_points.isEmpty():
        return df.withColumn("distance", lit(None).cast("double"))

    leaf_group = element_at("groups", -1).alias("own_group")
    with working_tables(df.sparkSession) as store:
        should_fit = (col("n") >= min_group_rows) | (col("group") == group_hashes[0])
        models = _fit_robust_covariance(training_points, mahalanobis, should_fit, store)
        hierarchy = points.select(
            leaf_group, posexplode("groups").alias("depth", "group")
        ).distinct()
        candidates = look_up(
            hierarchy, models, _estimate_model_bytes(models), ["group"], "own_group"
        )
        most_specific = max_by(struct(*models.columns), "depth").alias("model")
        selected_models = materialize(
            candidates.groupBy("own_group")
            .agg(most_specific)
            .select("own_group", "model.*"),
            "estimates",
        )
    joined = look_up(
        points.select("*", leaf_group),
        selected_models,
        _estimate_model_bytes(selected_models),
        ["own_group"],
        "lot",
    )
    return unpack_with_results(
        mahalanobis.with_squared_distance(joined),
        struct(sqrt("squared").alias("distance")),
    )


def _estimate_model_bytes(models: DataFrame) -> int:
    return estimate_broadcast_bytes(models, 8 * len(models.columns))


def _fit_robust_covariance(
    points: DataFrame, mahalanobis: _MahalanobisSql, should_fit: Column, store: Store
) -> DataFrame:
    """Run C-steps from two initial estimates, keep the model with the smaller determinant, and refit on its inliers."""
    models = store(_starts(points, mahalanobis, should_fit))
    n_bytes = _estimate_model_bytes(models)

    def score_points(current_models: DataFrame) -> DataFrame:
        return mahalanobis.with_squared_distance(
            look_up(points, current_models, n_bytes, ["group"], "lot")
        )

    for step in range(MAX_STEPS):
        models = store(_concentration_step(score_points(models), mahalanobis))
        if (
            step
            and models.filter(
                col("previous") - col("log_determinant") > CONVERGENCE_TOLERANCE
            ).isEmpty()
        ):
            break
    rank = row_number().over(
        Window.partitionBy("group").orderBy("log_determinant", "start")
    )
    best_models = models.withColumn("place", rank).filter("place = 1")
    inliers = score_points(best_models).filter(
        col("squared") <= chi_square_quantile(_REWEIGHTING_QUANTILE, mahalanobis.width)
    )
    return store(
        mahalanobis.models(
            mahalanobis.summed(inliers, "group"), _REWEIGHTING_QUANTILE, "group"
        )
    )


def _starts(
    points: DataFrame, mahalanobis: _MahalanobisSql, should_fit: Column
) -> DataFrame:
    """Build two initial models per group: the classical estimate and a spherical one centred on the medians.

    The inputs are quantized, which limits the number of distinct values each median has to track.
    """
    moments = mahalanobis.moments()
    medians = (expr(f"median(x{i}) AS x{i}") for i in range(mahalanobis.width))
    group_stats = points.groupBy("group").agg(
        *(expr(f"{agg_expr} AS {name}") for name, agg_expr in moments.items()), *medians
    )
    median_moments = [
        "1D",
        *(agg_expr.removeprefix("sum") for agg_expr in list(moments.values())[1:]),
    ]
    classical_moments = ["double(n)", *list(moments)[1:]]
    stack_expr = f"stack(2, 0, {', '.join(classical_moments)}, 1, {', '.join(median_moments)}) AS (start, {', '.join(moments)})"
    return mahalanobis.models(
        group_stats.filter(should_fit).selectExpr("group", stack_expr),
        1.0,
        *_MODEL_KEYS,
    )


def _concentration_step(scored: DataFrame, mahalanobis: _MahalanobisSql) -> DataFrame:
    """Refit on the nearest half of each group. The distance bin containing the cutoff gets a fractional weight."""
    distance_bin = floor(log(col("squared") + 0.01) * _BINS_PER_LOG_UNIT).alias("band")
    bins = mahalanobis.summed(
        scored, *_MODEL_KEYS, col("log_determinant").alias("previous"), distance_bin
    )
    window_spec = Window.partitionBy(*_MODEL_KEYS).orderBy("band")
    n_rows = F.sum("n").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_remaining = floor((n_rows + mahalanobis.width + 1) / 2) - (
        F.sum("n").over(window_spec) - col("n")
    )
    support_bins = bins.withColumn(
        "share", least(n_remaining / col("n"), lit(1.0))
    ).filter("share > 0")
    weighted_sums = (
        expr(f"sum(share * {name}) AS {name}") for name in mahalanobis.moments()
    )
    support_moments = support_bins.groupBy(*_MODEL_KEYS, "previous").agg(*weighted_sums)
    return mahalanobis.models(support_moments, 0.5, *_MODEL_KEYS, "previous")
