"""Model training, tuning and validation queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.jobs import end_to_end, training
from riskloom.models import store, validation
from riskloom.models.fitting import UNBALANCED, fit
from riskloom.models.presets import (
    CARD,
    FEATURES,
    LOGREG_SMOTE,
    SHOP,
    TREES_SMOTE,
    TREES_WEIGHTED,
    default_recipe,
    grid_points,
)
from riskloom.operators import metrics
from riskloom.operators.sampling import TEST, TRAIN, side, stratified_split
from riskloom.operators.score_log import TEST_FOLD
from riskloom.plans.combine import union_all
from riskloom.plans.concurrency import map_concurrently
from riskloom.plans.scratch import scratch_folder
from riskloom.plans.sizing import create_local_df, materialize_summary
from riskloom.queries import inputs
from riskloom.settings import LABEL, ROW_ID
from riskloom.sources.layouts import IP_RANGES, PURCHASES, SEARCH_TRIALS
from riskloom.sources.tables import table_path, write_reports

# If each user has only one purchase, the first feature duplicates device_transaction_count and the second is constant.
SUSPECT_FEATURES = ("device_user_count", "user_transaction_count")


def _train_and_score_splits(df: DataFrame, dataset: str, model_key: str) -> DataFrame:
    split_df = stratified_split(df)
    model = fit(side(split_df, TRAIN), default_recipe(dataset, model_key))
    return model.score(split_df).select(ROW_ID, LABEL, "split", "score")


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged L2 logistic regression's coefficients and intercept for unbalanced card payments."""
    recipe = default_recipe(CARD, LOGREG_SMOTE).with_preparation(balance=UNBALANCED)
    model = fit(inputs.clean_cards(spark, data_dir), recipe)
    intercept_df = create_local_df(
        spark,
        [("intercept", model.classifier.intercept)],
        "feature string, coefficient double",
    )
    return model.coefficients(spark).drop("place").union(intercept_df)


def logistic_smote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all purchases with the logistic baseline fitted on the SMOTE-balanced training set."""
    return _train_and_score_splits(
        inputs.materialize_shop_features(spark, data_dir), SHOP, LOGREG_SMOTE
    )


def logistic_coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shop baseline's signed coefficients, largest first, and flag the top twelve."""
    model = fit(
        inputs.materialize_shop_features(spark, data_dir),
        default_recipe(SHOP, LOGREG_SMOTE),
    )
    return model.coefficients(spark).withColumn(
        "in_top", col("place") <= training.TOP_COEFFICIENTS
    )


def cross_validate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the shop baseline on the training set and return per-fold metrics."""
    train_df = side(
        stratified_split(inputs.materialize_shop_features(spark, data_dir)), TRAIN
    )
    trials = validation.cross_validate(
        train_df, [default_recipe(SHOP, LOGREG_SMOTE)], training.VALIDATION_FOLDS
    )
    fold_metrics_df = materialize_summary(
        trials.fold_metrics().select("fold", *metrics.EVALUATION_COLUMNS)
    )
    write_reports(
        {"cv_summary": metrics.summarize_folds(fold_metrics_df)},
        scratch_folder(spark, "validation"),
    )
    return fold_metrics_df


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shop baseline's regularization strengths by three-fold average precision and refit the best model."""
    table = inputs.write_training_table(spark, data_dir, SHOP)
    ranking_df = training.tune(
        spark,
        table,
        SHOP,
        grid_points(SHOP, LOGREG_SMOTE),
        scratch_folder(spark, "tuning"),
    )
    return ranking_df.drop(
        "recipe_no", "model_key", "n_trees", "max_depth", "learning_rate"
    )


def out_of_fold_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card baseline's out-of-fold training scores and the threshold that maximizes F1 on them."""
    split_df = stratified_split(inputs.clean_cards(spark, data_dir))
    trials = validation.cross_validate(
        side(split_df, TRAIN),
        [default_recipe(CARD, LOGREG_SMOTE)],
        training.TUNING_FOLDS,
    )
    best_threshold = trials.thresholds().first()
    test_df = side(split_df, TEST).select(ROW_ID, LABEL, lit(TEST_FOLD).alias("fold"))
    combined_df = union_all(
        [test_df, trials.scores.select(ROW_ID, LABEL, "fold", "score")]
    )
    return combined_df.withColumns(
        {name: lit(best_threshold[name]) for name in ("threshold", "f1")}
    )


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all card payments before saving a model and again after reloading it."""
    cards_df = inputs.clean_cards(spark, data_dir)
    model_dir = scratch_folder(spark, "model")
    trained_model = fit(cards_df, default_recipe(CARD, LOGREG_SMOTE))
    store.save_model(spark, trained_model, CARD, model_dir)
    loaded_model = store.load_model(spark, model_dir, CARD)
    return loaded_model.decide(trained_model.score(cards_df, "score_before")).select(
        ROW_ID,
        LABEL,
        "score_before",
        col("score").alias("score_after"),
        lit(loaded_model.threshold).alias("threshold"),
        "predicted",
    )


def compare_rebalancing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the card baseline's test metrics without rebalancing and with each of the three rebalancing methods."""
    table = inputs.write_training_table(spark, data_dir, CARD)
    return training.compare_rebalancing(
        spark, table, CARD, scratch_folder(spark, "rebalancing")
    )


def weighted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all purchases with class-weighted boosted trees."""
    return _train_and_score_splits(
        inputs.materialize_shop_features(spark, data_dir), SHOP, TREES_WEIGHTED
    )


def smote_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all card payments with boosted trees fitted on the SMOTE-balanced training set."""
    return _train_and_score_splits(
        inputs.clean_cards(spark, data_dir), CARD, TREES_SMOTE
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for the class-weighted shop trees with and without ``SUSPECT_FEATURES``."""
    variants = {
        "all": FEATURES[SHOP],
        "reduced": FEATURES[SHOP].without(*SUSPECT_FEATURES),
    }
    recipes = [
        default_recipe(SHOP, TREES_WEIGHTED).with_preparation(features=features)
        for features in variants.values()
    ]
    split_df = stratified_split(inputs.materialize_shop_features(spark, data_dir))
    metrics_df = validation.run_trials(
        validation.final_holdout(split_df), recipes
    ).fold_metrics()
    variant_rows = [
        (index, name, len(features.columns))
        for index, (name, features) in enumerate(variants.items())
    ]
    variants_df = create_local_df(
        spark, variant_rows, "recipe_no int, feature_set string, n_features int"
    )
    return metrics_df.join(variants_df, "recipe_no").select(
        "feature_set", "n_features", *metrics.EVALUATION_COLUMNS
    )


def train_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree model, score all purchases and compute feature attributions for the test set."""
    source_paths = table_path(data_dir, PURCHASES), table_path(data_dir, IP_RANGES)
    return end_to_end.train_and_explain_shop(
        spark, *source_paths, scratch_folder(spark, "end-to-end")
    )


def explain_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit, save and reload each dataset's class-weighted trees, then explain feature effects on the test set."""
    return _refit_with_recorded_searches(spark, data_dir, end_to_end.refit_and_explain)


def tree_stopping_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class-weighted shop trees' validation learning curves by depth and learning rate; refit the best."""
    table = inputs.write_training_table(spark, data_dir, SHOP)
    return training.tune_by_stopping(
        spark, table, SHOP, scratch_folder(spark, "tuning")
    )


def train_compare_by_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three card models on the test set, tuning the trees with early stopping on a validation set."""
    table = inputs.write_training_table(spark, data_dir, CARD)
    return training.train_and_compare_by_stopping(
        spark, table, CARD, scratch_folder(spark, "training")
    )


def grid_search_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the class-weighted card trees' parameter grid by three-fold average precision and refit the best model."""
    table = inputs.write_training_table(spark, data_dir, CARD)
    ranking_df = training.tune(
        spark,
        table,
        CARD,
        grid_points(CARD, TREES_WEIGHTED),
        scratch_folder(spark, "tuning"),
    )
    return ranking_df.drop("recipe_no", "model_key", "param_c")


def train_compare_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three tuned shop models on the test set at the default and tuned thresholds."""
    table = inputs.write_training_table(spark, data_dir, SHOP)
    return training.train_and_compare(
        spark, table, SHOP, scratch_folder(spark, "training")
    )


def train_compare_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three tuned card models on the test set at the default and tuned thresholds."""
    table = inputs.write_training_table(spark, data_dir, CARD)
    return training.train_and_compare(
        spark, table, CARD, scratch_folder(spark, "training")
    )


def refit_and_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each dataset's candidate models with their recorded hyperparameters and report the selected model."""
    return _refit_with_recorded_searches(spark, data_dir, training.refit_and_select)


def _refit_with_recorded_searches(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame]
) -> DataFrame:
    trials_path = table_path(data_dir, SEARCH_TRIALS)
    output_dir = scratch_folder(spark, "refit")

    def refit(dataset: str) -> DataFrame:
        return job(
            spark,
            inputs.write_training_table(spark, data_dir, dataset),
            dataset,
            trials_path,
            output_dir,
        )

    return union_all(map_concurrently(spark, refit, [SHOP, CARD]).values())
