"""Model evaluation queries over logged scores and hyperparameter searches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, transform

from riskloom.jobs import reporting
from riskloom.models.presets import FALLBACKS
from riskloom.operators import metrics, outcomes, score_log, search_log
from riskloom.operators.score_log import MODEL
from riskloom.plans.scratch import scratch_folder
from riskloom.settings import LABEL
from riskloom.sources.layouts import MODEL_INPUTS, MODEL_SCORES, SEARCH_TRIALS
from riskloom.sources.tables import read_table_from_dir, table_path


def _read_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_from_dir(spark, data_dir, MODEL_SCORES).filter(
        score_log.is_test_row()
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's confusion matrix on the test set at the default threshold."""
    return metrics.confusion_matrix(_read_test_scores(spark, data_dir), MODEL)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all classification metrics for each logged model, per fold and on the test set."""
    return score_log.fold_metrics(read_table_from_dir(spark, data_dir, MODEL_SCORES))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's full precision-recall curve on the test set."""
    return metrics.precision_recall_curve(_read_test_scores(spark, data_dir), MODEL)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 on each logged model's out-of-fold scores."""
    return score_log.tuned_thresholds(
        read_table_from_dir(spark, data_dir, MODEL_SCORES)
    )


def cost_weighted_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each logged model's minimum-cost threshold when a false negative costs 1, 10 or 100 false positives."""
    training_scores_df = read_table_from_dir(spark, data_dir, MODEL_SCORES).filter(
        score_log.is_training_row()
    )
    return metrics.cost_weighted_thresholds(training_scores_df, [1, 10, 100], MODEL)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each logged model's ranking metrics and best threshold over all of its scores."""
    return metrics.approximate_ranking_metrics(
        read_table_from_dir(spark, data_dir, MODEL_SCORES), MODEL
    )


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of five metrics across each logged model's folds."""
    return score_log.cross_validation_summary(
        read_table_from_dir(spark, data_dir, MODEL_SCORES)
    )


def select_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each logged model's most confident true positive, false positive, false negative and true negative."""
    predictions_df = score_log.tuned_decisions(
        read_table_from_dir(spark, data_dir, MODEL_SCORES)
    )
    cases_df = outcomes.extreme_cases(predictions_df, MODEL, row_id="payment_id")
    return cases_df.select(*MODEL, "outcome", "payment_id", LABEL, "score", "predicted")


def outcome_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the amounts of detected fraud, missed fraud and legitimate payments for each logged model."""
    return outcomes.amount_profile(
        score_log.tuned_decisions(read_table_from_dir(spark, data_dir, MODEL_SCORES)),
        MODEL,
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models by average precision, with test metrics at the default and tuned thresholds."""
    return score_log.leaderboard(read_table_from_dir(spark, data_dir, MODEL_SCORES))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each dataset's best logged model on the test set and its best model by cross-validation."""
    return score_log.best_models(read_table_from_dir(spark, data_dir, MODEL_SCORES))


def rank_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hyperparameter combinations of each logged search by mean fold score."""
    return search_log.rank_grid_points(
        read_table_from_dir(spark, data_dir, SEARCH_TRIALS)
    )


def best_search_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate model's best hyperparameters per logged search, or its fallback values."""
    return search_log.best_parameters(
        read_table_from_dir(spark, data_dir, SEARCH_TRIALS), FALLBACKS
    )


def publish_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON summary of each dataset's logged run and return its main fields."""
    source_paths = table_path(data_dir, MODEL_SCORES), table_path(
        data_dir, MODEL_INPUTS
    )
    summary_df = reporting.publish_logged_run(
        spark, *source_paths, scratch_folder(spark, "summary")
    )

    def select_fields(array_col: str, *fields: str) -> Column:
        return transform(
            array_col,
            lambda record: struct(*(record[name].alias(name) for name in fields)),
        )

    return summary_df.withColumns(
        {
            "test": select_fields(
                "test", "model_key", "cut", *metrics.CONFUSION_COUNTS
            ),
            "cv": select_fields("cv", "model_key", "auc_pr"),
        }
    )
