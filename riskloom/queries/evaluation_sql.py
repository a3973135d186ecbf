"""DuckDB reference SQL for the evaluation queries."""

from riskloom.queries.loading_sql import nan_to_null_sql
from riskloom.sources.layouts import MODEL_SCORES, SEARCH_TRIALS

USABLE_SCORES = f"SELECT * FROM ({nan_to_null_sql(MODEL_SCORES)}) WHERE is_fraud IS NOT NULL AND score IS NOT NULL"
_TEST_SCORES = f"{USABLE_SCORES} AND fold = -1"
_TRAINING_SCORES = f"{USABLE_SCORES} AND fold >= 0"
_MODEL = "dataset, model_key"


def _threshold_sweep_sql(scores_sql: str, by: str) -> str:
    """Build SQL that adds true and false positive counts to each row, using its score as the threshold."""
    return f"""
    SELECT *, count(*) FILTER (is_fraud = 1) OVER flagged AS tp, count(*) FILTER (is_fraud = 0) OVER flagged AS fp,
        count(*) FILTER (is_fraud = 1) OVER whole AS frauds, count(*) OVER whole AS total,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({scores_sql})
    WINDOW whole AS (PARTITION BY {by}), flagged AS (PARTITION BY {by} ORDER BY score DESC),
        rising AS (PARTITION BY {by} ORDER BY score)
    """


def metrics_sql(scores_sql: str, by: str) -> str:
    """Build SQL for all metrics over scores with a ``threshold`` column. ROC AUC uses the rank-sum statistic."""
    return f"""
    SELECT {by}, auc_pr, coalesce(2 * hits / nullif(2 * hits + alarms + misses, 0), 0) AS f1,
        coalesce(hits / nullif(hits + alarms, 0), 0) AS "precision",
        coalesce(hits / nullif(hits + misses, 0), 0) AS recall,
        roc_auc, threshold, passes AS tn, alarms AS fp, misses AS fn, hits AS tp
    FROM (
        SELECT {by}, threshold, avg(tp / (tp + fp)) FILTER (is_fraud = 1) AS auc_pr,
            (sum(mid_rank * is_fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * (total - frauds), 0) AS roc_auc,
            count(*) FILTER (is_fraud = 1 AND score >= threshold) AS hits,
            count(*) FILTER (is_fraud = 0 AND score >= threshold) AS alarms,
            count(*) FILTER (is_fraud = 1 AND score < threshold) AS misses,
            count(*) FILTER (is_fraud = 0 AND score < threshold) AS passes
        FROM ({_threshold_sweep_sql(scores_sql, by)}) GROUP BY {by}, threshold, frauds, total
    )
    """


CONFUSION_MATRIX = f"""
SELECT {_MODEL}, actual, predicted,
    count(*) FILTER ((is_fraud = 1) = (actual = 'fraud') AND (score >= 0.5) = (predicted = 'fraud')) AS n_rows
FROM ({_TEST_SCORES}), (VALUES ('fraud'), ('legitimate')) a(actual), (VALUES ('fraud'), ('legitimate')) p(predicted)
GROUP BY 1, 2, 3, 4
"""

CLASSIFICATION_METRICS = metrics_sql(
    f"SELECT *, 0.5::DOUBLE AS threshold FROM ({USABLE_SCORES})", f"{_MODEL}, fold"
)

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT {_MODEL}, dense_rank() OVER (PARTITION BY {_MODEL} ORDER BY score DESC) AS point_no,
    score AS threshold, tp, fp, tp / (tp + fp) AS "precision", tp / nullif(frauds, 0) AS recall,
    frauds / total AS no_skill
FROM ({_threshold_sweep_sql(_TEST_SCORES, _MODEL)})
"""

BEST_F1_THRESHOLD = f"""
SELECT {_MODEL}, coalesce(score, 0.5) AS threshold, coalesce(f1, 0) AS f1
FROM (SELECT DISTINCT {_MODEL} FROM model_scores) LEFT JOIN (
    SELECT {_MODEL}, score, 2 * tp / (tp + fp + frauds) AS f1 FROM ({_threshold_sweep_sql(_TRAINING_SCORES, _MODEL)})
    QUALIFY row_number() OVER (PARTITION BY {_MODEL} ORDER BY f1 DESC, score) = 1
) USING ({_MODEL})
"""

COST_WEIGHTED_THRESHOLD = f"""
SELECT {_MODEL}, cost_ratio, score AS threshold, frauds - tp AS fn, fp, cost_ratio * fn + fp AS total_cost
FROM ({_threshold_sweep_sql(_TRAINING_SCORES, _MODEL)}), (VALUES (1), (10), (100)) ratios(cost_ratio)
QUALIFY row_number() OVER (PARTITION BY {_MODEL}, cost_ratio ORDER BY total_cost, score) = 1
"""

CROSS_VALIDATION_SUMMARY = f"""
SELECT {_MODEL}, metric, count(value)::INT AS folds, avg(value) AS mean, stddev_pop(value) AS std,
    printf('%.4f ± %.4f', mean, std) AS summary
FROM ({CLASSIFICATION_METRICS})
UNPIVOT INCLUDE NULLS (value FOR metric IN (auc_pr, f1, "precision", recall, roc_auc))
WHERE fold >= 0 GROUP BY 1, 2, 3
"""

_DECISIONS = f"""
SELECT *, (score >= threshold)::INT AS predicted FROM ({_TEST_SCORES}) JOIN ({BEST_F1_THRESHOLD}) USING ({_MODEL})
"""

OUTCOME = "if(predicted = is_fraud, 'true_', 'false_') || if(predicted = 1, 'positive', 'negative')"

SELECT_CASES = f"""
SELECT {_MODEL}, {OUTCOME} AS outcome, payment_id, is_fraud, score, predicted FROM ({_DECISIONS})
QUALIFY row_number() OVER (PARTITION BY {_MODEL}, outcome ORDER BY score * (1 - 2 * predicted), payment_id) = 1
"""

OUTCOME_AMOUNT_PROFILE = f"""
SELECT {_MODEL}, CASE WHEN is_fraud = 0 THEN 'legitimate' WHEN predicted = 1 THEN 'caught' ELSE 'missed' END AS outcome,
    count(amount) AS n_amounts, median(amount) AS median_amount, avg(amount) AS mean_amount
FROM ({_DECISIONS}) GROUP BY 1, 2, 3
"""

_SCORES_AT_BOTH_THRESHOLDS = f"""
SELECT {_MODEL}, cut, is_fraud, score, if(cut = 'tuned', threshold, 0.5) AS threshold
FROM ({_DECISIONS}), (VALUES ('default'), ('tuned')) cuts(cut)
"""

MODEL_LEADERBOARD = f"""
WITH board AS MATERIALIZED ({metrics_sql(_SCORES_AT_BOTH_THRESHOLDS, f"{_MODEL}, cut")})
SELECT *, CASE WHEN auc_pr IS NOT NULL THEN (
    SELECT 1 + count(DISTINCT model_key) FROM board other
    WHERE other.dataset = own.dataset AND other.auc_pr > own.auc_pr + 1e-12
)::INT END AS model_rank
FROM board own
"""

SELECT_BEST_MODEL = f"""
WITH best AS (
    SELECT dataset, tested, max(model_key) AS model_key, arg_max(mean, model_key) AS auc_pr
    FROM (
        SELECT {_MODEL}, fold = -1 AS tested, avg(auc_pr) AS mean FROM ({CLASSIFICATION_METRICS}) GROUP BY 1, 2, 3
        QUALIFY mean >= max(mean) OVER (PARTITION BY dataset, tested) - 1e-12
    ) GROUP BY 1, 2
)
SELECT t.dataset, t.model_key, t.auc_pr, threshold, cv.model_key AS cv_model_key, cv.auc_pr AS cv_auc_pr
FROM best t JOIN ({BEST_F1_THRESHOLD}) USING ({_MODEL})
LEFT JOIN best cv ON cv.dataset = t.dataset AND NOT cv.tested
WHERE t.tested
"""

PUBLISH_RUN_SUMMARY = f"""
SELECT dataset, n_rows, coalesce(n_features, 0) AS n_features, fraud_rate, coalesce(test, []) AS test,
    coalesce(cv, []) AS cv
FROM (
    SELECT dataset, count(DISTINCT payment_id) AS n_rows,
        count(DISTINCT payment_id) FILTER (is_fraud = 1) / n_rows AS fraud_rate
    FROM model_scores GROUP BY 1
)
LEFT JOIN (
    SELECT dataset, count(DISTINCT source_column)::INT AS n_features FROM model_inputs GROUP BY 1
) USING (dataset)
LEFT JOIN (
    SELECT dataset,
        list(struct_pack(model_key, cut, tn, fp, fn, tp) ORDER BY model_rank NULLS LAST, model_key, cut) AS test
    FROM ({MODEL_LEADERBOARD}) GROUP BY 1
) USING (dataset)
LEFT JOIN (
    SELECT dataset, list(struct_pack(model_key, auc_pr := summary) ORDER BY model_key) AS cv
    FROM ({CROSS_VALIDATION_SUMMARY}) WHERE metric = 'auc_pr' GROUP BY 1
) USING (dataset)
"""

RANK_SEARCH_RESULTS = f"""
SELECT min(trial_id) AS first_trial_id, search_id, {_MODEL}, param_c, n_trees, max_depth, learning_rate,
    CASE WHEN count(fold_score) = count(*) THEN avg(fold_score ORDER BY fold_score) END AS mean_score,
    CASE WHEN count(fold_score) = count(*) THEN stddev_pop(fold_score) END AS std_score,
    rank() OVER (PARTITION BY search_id, {_MODEL} ORDER BY mean_score DESC NULLS LAST)::INT AS score_rank
FROM ({nan_to_null_sql(SEARCH_TRIALS)}) GROUP BY search_id, {_MODEL}, param_c, n_trees, max_depth, learning_rate
"""

BEST_SEARCH_PARAMS = f"""
SELECT search_id, {_MODEL},
    if(mean_score IS NULL, fallback.param_c, winner.param_c) AS param_c,
    if(mean_score IS NULL, fallback.n_trees, winner.n_trees) AS n_trees,
    if(mean_score IS NULL, fallback.max_depth, winner.max_depth) AS max_depth,
    if(mean_score IS NULL, fallback.learning_rate, winner.learning_rate) AS learning_rate,
    mean_score IS NULL AS from_fallback
FROM (
    SELECT * FROM (SELECT DISTINCT search_id, dataset FROM search_trials), (
        VALUES ('logreg_smote', 1, NULL, NULL, NULL), ('trees_smote', NULL, 400, 3, 0.05),
            ('trees_weighted', NULL, 400, 3, 0.05)
    ) models(model_key, param_c, n_trees, max_depth, learning_rate)
) fallback
LEFT JOIN (
    SELECT * FROM ({RANK_SEARCH_RESULTS}) WHERE mean_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id, {_MODEL} ORDER BY mean_score DESC, first_trial_id) = 1
) winner USING (search_id, {_MODEL})
"""
