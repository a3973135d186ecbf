"""Exact classification metrics for any number of models and folds in a single query plan.

Every function takes ``scores`` with a label, a ``score`` and the grouping columns ``by``. A row is
predicted positive when its score is at or above the threshold. Scores are never rounded or binned,
and rows with a missing label or score are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    format_number,
    get,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskloom.functions.numbers import quantile_probabilities_sql, ratio_or_zero
from riskloom.plans.combine import join_groups
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import broadcast_if_small, limit_sketch_partitions
from riskloom.plans.skew import count_at_most, fits_one_task, running_totals
from riskloom.settings import LABEL

DEFAULT_THRESHOLD = 0.5

METRICS = ("auc_pr", "f1", "precision", "recall", "roc_auc")
CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")
EVALUATION_COLUMNS = (*METRICS, "threshold", *CONFUSION_COUNTS)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop rows with a missing label or score."""
    return scores.dropna(subset=[LABEL, "score"])


def _class_counts() -> list[Column]:
    return [
        count_if(col(LABEL) == 1).alias("frauds"),
        count_if(col(LABEL) != 1).alias("legits"),
    ]


def threshold_sweep(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of class counts per group and distinct score, using that score as the threshold.

    ``frauds`` and ``legits`` count rows with exactly that score, ``tp`` and ``fp`` count rows at or above it,
    and ``all_frauds`` and ``all_legits`` are group totals. ``point_no`` ranks the scores in descending order.
    Models with many scores are processed in parallel score ranges.
    """
    n_rows = scores.count()
    score_counts = (
        filter_valid_scores(scores).groupBy(*by, "score").agg(*_class_counts())
    )
    if not fits_one_task(scores, n_rows):
        score_counts = materialize(score_counts, "score-steps")
        n_rows = score_counts.count()
    return _with_cumulative_counts(score_counts, by, n_rows)


def _with_cumulative_counts(
    score_counts: DataFrame, by: Sequence[str], n_rows: int
) -> DataFrame:
    frauds, legits = col("frauds"), col("legits")
    return running_totals(
        score_counts,
        by,
        order=[-col("score")],
        running={"point_no": lit(1), "tp": frauds, "fp": legits},
        overall={"all_frauds": frauds, "all_legits": legits},
        n_rows=n_rows,
    )


def _precision() -> Column:
    return expr("tp / (tp + fp)")


def _average_precision() -> Column:
    """Compute the step-wise area under the PR curve. Differs from MLlib's ``areaUnderPR``, which interpolates."""
    return try_divide(F.sum(col("frauds") * _precision()), F.sum("frauds"))


def _roc_auc() -> Column:
    """Compute ROC AUC as the fraction of correctly ranked fraud-legitimate pairs, counting ties as half."""
    return expr(
        "try_divide(sum(legits * (tp - frauds / 2)), double(sum(frauds)) * sum(legits))"
    )


def _best_f1() -> Column:
    """Aggregate to a struct of the highest ``f1`` and the lowest ``threshold`` that achieves it."""
    best = expr("min(struct(-(2 * tp / (tp + fp + all_frauds)) AS loss, score))")
    return struct(best["score"].alias("threshold"), F.abs(best["loss"]).alias("f1"))


def precision_recall_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every distinct score, plus a random classifier's ``no_skill`` precision."""
    return threshold_sweep(scores, by).select(
        *by,
        "point_no",
        col("score").alias("threshold"),
        "tp",
        "fp",
        _precision().alias("precision"),
        try_divide("tp", "all_frauds").alias("recall"),
        expr("all_frauds / (all_frauds + all_legits)").alias("no_skill"),
    )


def metrics_at_threshold(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute all metrics per group from a threshold sweep with an added ``threshold`` column."""
    is_flagged = col("score") >= col("threshold")
    cells = {
        "tn": ("legits", ~is_flagged),
        "fp": ("legits", is_flagged),
        "fn": ("frauds", ~is_flagged),
        "tp": ("frauds", is_flagged),
    }
    totals = sweep.groupBy(*by, "threshold").agg(
        _average_precision().alias("auc_pr"),
        _roc_auc().alias("roc_auc"),
        *(
            F.sum(when(cond, col(count_col)).otherwise(0)).alias(name)
            for name, (count_col, cond) in cells.items()
        ),
    )
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    rates = {
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
    }
    return totals.withColumns(rates).select(*by, *EVALUATION_COLUMNS)


def classification_metrics(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute average precision, ROC AUC, F1, precision, recall and confusion counts per group.

    When undefined, average precision and ROC AUC are null, while F1, precision and recall are 0.
    """
    return metrics_at_threshold(
        threshold_sweep(scores, by).withColumn("threshold", lit(float(threshold))), by
    )


def confusion_matrix(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return four rows per group, one per combination of ``actual`` and ``predicted``, including zero counts."""
    fraud = col(LABEL) == 1
    flagged = col("score") >= threshold
    cells = {
        "tn": ~fraud & ~flagged,
        "fp": ~fraud & flagged,
        "fn": fraud & ~flagged,
        "tp": fraud & flagged,
    }
    counts = (
        filter_valid_scores(scores)
        .groupBy(*by)
        .agg(*(count_if(cond).alias(name) for name, cond in cells.items()))
    )
    return unpivot_confusion_counts(counts, by)


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the ``tn, fp, fn, tp`` columns into four labelled rows."""
    stack_expr = """stack(4,
        'legitimate', 'legitimate', tn, 'legitimate', 'fraud', fp,
        'fraud', 'legitimate', fn, 'fraud', 'fraud', tp
    ) AS (actual, predicted, n_rows)"""
    return counts.select(*by, expr(stack_expr))


def best_f1_threshold(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the lowest observed score that maximizes F1. Defaults to threshold 0.5 and F1 0 if no rows are valid."""
    best = (
        threshold_sweep(scores, by)
        .groupBy(*by)
        .agg(_best_f1().alias("best"))
        .select(*by, "best.*")
    )
    if by:
        best = join_groups(scores.select(*by).distinct(), best, by, "left")
    return best.fillna({"threshold": DEFAULT_THRESHOLD, "f1": 0.0})


def cost_weighted_thresholds(
    scores: DataFrame, cost_ratios: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Find the lowest observed threshold that minimizes ``cost_ratio * fn + fp`` for each cost ratio."""
    min_cost = F.min(struct("total_cost", col("score").alias("threshold"), "fn", "fp"))
    return (
        threshold_sweep(scores, by)
        .withColumn("cost_ratio", explode(lit(list(cost_ratios))))
        .withColumn("fn", col("all_frauds") - col("tp"))
        .withColumn("total_cost", col("cost_ratio") * col("fn") + col("fp"))
        .groupBy(*by, "cost_ratio")
        .agg(min_cost.alias("best"))
        .select(
            *by, "cost_ratio", "best.threshold", "best.fn", "best.fp", "best.total_cost"
        )
    )


def approximate_ranking_metrics(
    scores: DataFrame, by: Sequence[str] = (), n_bins: int = 4_000
) -> DataFrame:
    """Estimate average precision, ROC AUC and the best F1 threshold in two scans, without shuffling the scores.

    Bin edges are approximate quantiles of the fraud scores, and a score equal to an edge gets its own bin.
    Ordering is therefore lost only within bins that hold about ``1 / n_bins`` of the frauds, regardless of
    the score distribution. This keeps the ROC AUC and F1 errors near ``1 / n_bins``, and the average
    precision error near ``ln(n_bins) / n_bins``.
    """
    scores = filter_valid_scores(scores).select(*by, LABEL, "score")
    fraud_score = when(col(LABEL) == 1, col("score"))
    quantiles = percentile_approx(
        fraud_score, expr(quantile_probabilities_sql(n_bins)), 4 * n_bins
    )
    edges = broadcast_if_small(
        limit_sketch_partitions(scores)
        .groupBy(*by)
        .agg(array_distinct(quantiles).alias("edges"))
    )
    binned = count_at_most(
        join_groups(scores, edges, by), "bin", col("edges"), col("score"), n_bins + 1
    )
    on_edge = (get("edges", col("bin") - 1) == col("score")).alias("on_edge")
    bin_counts = binned.groupBy(*by, "bin", on_edge).agg(
        F.min("score").alias("score"), *_class_counts()
    )
    return (
        _with_cumulative_counts(bin_counts, by, n_rows=2 * n_bins)
        .groupBy(*by)
        .agg(
            F.sum(col("frauds") + col("legits")).alias("n_rows"),
            F.sum("frauds").alias("frauds"),
            _average_precision().alias("auc_pr"),
            _roc_auc().alias("roc_auc"),
            _best_f1()["threshold"].alias("threshold"),
        )
    )


def summarize_folds(fold_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and population standard deviation across folds per group and metric, ignoring nulls."""
    return (
        fold_metrics.unpivot(list(by), list(METRICS), "metric", "value")
        .groupBy(*by, "metric")
        .agg(
            count("value").cast("int").alias("folds"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("std"),
        )
        .withColumn(
            "summary",
            concat(format_number("mean", 4), lit(" ± "), format_number("std", 4)),
        )
    )


def summary_table(fold_summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot to one row per group, with a ``mean ± std`` string column for each metric."""
    metric_cols = (
        F.max(when(col("metric") == name, col("summary"))).alias(name)
        for name in METRICS
    )
    return fold_summary.groupBy(*by).agg(*metric_cols)
