import math

import numpy as np
import pytest
from riskloom.operators import metrics, outcomes
from riskloom.plans.sizing import create_local_df
from riskloom.sources.layouts import MODEL_SCORES
from riskloom.sources.tables import read_table_from_dir
from tests.support import average_precision, collect_sorted_rows, table


def make_scores_df(spark, labels, scores):
    rows = zip(
        range(len(labels)), np.asarray(labels).tolist(), np.asarray(scores).tolist()
    )
    return create_local_df(spark, rows, "row_id int, is_fraud int, score double")


def make_model_scores_df(spark, *rows):
    columns = ("model_key", "fold", "is_fraud", "score")
    return table(
        spark,
        MODEL_SCORES,
        *({"dataset": "shop", **dict(zip(columns, row))} for row in rows),
    )


def test_average_precision_is_not_interpolated(spark):
    actual = metrics.classification_metrics(
        make_scores_df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ).first()
    assert (actual.auc_pr, actual.roc_auc) == pytest.approx((5 / 6, 0.75))


def test_metrics_match_definitions_with_tied_scores(spark, any_limits):
    rng = np.random.default_rng(6)
    labels = (rng.random(400) < 0.3).astype(int)
    scores = np.round(0.7 * rng.random(400) + 0.3 * labels * rng.random(400), 2)
    invalid_df = make_scores_df(spark, [None, 1, 1], [0.9, None, math.nan])
    actual = metrics.classification_metrics(
        make_scores_df(spark, labels, scores).union(invalid_df)
    ).first()

    pairwise_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    tn, fp, fn, tp = np.bincount(2 * labels + (scores >= 0.5))
    rates = 2 * tp / (2 * tp + fp + fn), tp / (tp + fp), tp / (tp + fn)
    roc_auc = (pairwise_signs.mean() + 1) / 2
    assert actual == pytest.approx(
        (average_precision(labels, scores), *rates, roc_auc, 0.5, tn, fp, fn, tp)
    )


def test_undefined_auc_is_null_and_undefined_rates_are_zero(spark):
    metrics_df = metrics.classification_metrics(
        make_scores_df(spark, [0, 0], [0.1, 0.2])
    )
    assert collect_sorted_rows(metrics_df) == [
        (None, 0.0, 0.0, 0.0, None, 0.5, 2, 0, 0, 0)
    ]


def test_confusion_matrix_keeps_zero_counts_and_uses_inclusive_threshold(spark):
    assert collect_sorted_rows(
        metrics.confusion_matrix(make_scores_df(spark, [1, 0], [0.5, 0.49]))
    ) == [
        ("fraud", "fraud", 1),
        ("fraud", "legitimate", 0),
        ("legitimate", "fraud", 0),
        ("legitimate", "legitimate", 1),
    ]


def test_threshold_selection_breaks_ties_by_lowest_value(spark):
    scores = make_scores_df(spark, [1, 0, 0, 1], [0.9, 0.7, 0.5, 0.3])
    assert collect_sorted_rows(metrics.best_f1_threshold(scores)) == [(0.3, 2 / 3)]
    assert collect_sorted_rows(metrics.cost_weighted_thresholds(scores, [1, 2])) == [
        (1, 0.9, 1, 0, 1),
        (2, 0.3, 0, 2, 2),
    ]
    assert collect_sorted_rows(
        metrics.best_f1_threshold(make_scores_df(spark, [1], [math.nan]))
    ) == [(0.5, 0.0)]


@pytest.mark.parametrize("centre, width", [(0.0, 1e-12), (0.5, 1e-9), (1.0, -1e-9)])
def test_approximate_metrics_are_accurate_for_clustered_scores(spark, centre, width):
    rng = np.random.default_rng(7)
    labels = (rng.random(20_000) < 0.2).astype(int)
    raw_scores = np.maximum(rng.normal(1.5 * labels * np.sign(width)), -1) + 1
    scores = make_scores_df(spark, labels, centre + width * raw_scores)
    estimate = metrics.approximate_ranking_metrics(scores, n_bins=200).first()
    compute_exact = metrics.classification_metrics

    exact_metrics = compute_exact(scores, threshold=estimate.threshold).first()
    assert (estimate.n_rows, estimate.frauds) == (20_000, labels.sum())
    assert estimate.auc_pr == pytest.approx(exact_metrics.auc_pr, abs=0.01)
    assert estimate.roc_auc == pytest.approx(exact_metrics.roc_auc, abs=0.005)
    assert exact_metrics.f1 == pytest.approx(
        metrics.best_f1_threshold(scores).first().f1, abs=0.01
    )


def test_extreme_cases_break_ties_by_row_id_and_skip_missing_outcomes(spark):
    scores = make_scores_df(
        spark, [1, 1, 0, 1, 0, 1, None], [0.9, 0.2, 0.1, 0.95, 0.05, 0.95, 0.99]
    )
    cases = outcomes.extreme_cases(outcomes.with_prediction(scores, 0.5)).select(
        "outcome", "row_id"
    )
    assert dict(cases.collect()) == {
        "true_positive": 3,
        "false_negative": 1,
        "true_negative": 4,
    }
