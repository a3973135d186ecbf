"""Scoring and explainability queries for the saved tree models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.jobs import explanation
from riskloom.models import effects, importance, reasons
from riskloom.models.presets import CARD, SHOP
from riskloom.models.trees import load_tree_model
from riskloom.operators.outcomes import extreme_cases
from riskloom.plans.combine import union_all, union_tagged
from riskloom.plans.concurrency import map_concurrently
from riskloom.plans.scratch import materialize, scratch_folder
from riskloom.queries import inputs
from riskloom.settings import LABEL, ROW_ID
from riskloom.sources.layouts import (
    CARD_PAYMENTS,
    MODEL_INPUTS,
    SHOP_FEATURES,
    TREE_NODES,
)
from riskloom.sources.tables import read_table_from_dir

_DECISION = [ROW_ID, "margin", "score", "predicted"]


def score_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's margin, score and prediction for each raw card payment, without imputation."""
    return (
        load_tree_model(spark, data_dir, CARD)
        .decide(read_table_from_dir(spark, data_dir, CARD_PAYMENTS))
        .select(*_DECISION)
    )


def score_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's margin, score and prediction for each cleaned purchase."""
    model, features_df = inputs.load_model_and_rows(spark, data_dir, SHOP)
    return model.decide(features_df).select(*_DECISION)


def _compute_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes_df = read_table_from_dir(spark, data_dir, TREE_NODES)
    return importance.tree_importance(
        nodes_df, read_table_from_dir(spark, data_dir, MODEL_INPUTS)
    )


def _compute_attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    def compute_importance(dataset: str) -> DataFrame:
        model, features_df = inputs.load_model_and_rows(spark, data_dir, dataset)
        return importance.attribution_importance(model.explain(features_df), model)

    return union_all(map_concurrently(spark, compute_importance, [SHOP, CARD]).values())


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's feature importance by gain, split count and cover."""
    return _compute_tree_importance(spark, data_dir).drop("input_no")


def attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's feature importance as mean absolute and mean signed SHAP values."""
    return _compute_attribution_importance(spark, data_dir).drop("input_no")


def attribution_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pairwise feature interactions and main effects of each saved model."""

    def compute_interactions(dataset: str) -> DataFrame:
        model, features_df = inputs.load_model_and_rows(spark, data_dir, dataset)
        return model.mean_interactions(features_df)

    return union_all(
        map_concurrently(spark, compute_interactions, [SHOP, CARD]).values()
    )


def importance_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between gain and SHAP importance for each saved model."""
    return importance.rank_correlation(
        _compute_tree_importance(spark, data_dir),
        _compute_attribution_importance(spark, data_dir),
    )


def card_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each raw card payment's margin into the base value and one SHAP value per feature."""
    model = load_tree_model(spark, data_dir, CARD)
    explained_df = model.explain(read_table_from_dir(spark, data_dir, CARD_PAYMENTS))
    return reasons.attribution_rows(explained_df, model).withColumn(
        "base_value", lit(model.base_value)
    )


def contribution_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-step waterfall from the model's base value to the margin of each flagged card payment."""
    model = load_tree_model(spark, data_dir, CARD)
    flagged_df = model.flagged(read_table_from_dir(spark, data_dir, CARD_PAYMENTS))
    return reasons.waterfall(model.explain(flagged_df), model)


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six features that contribute most to each cleaned purchase's score."""
    model, features_df = inputs.load_model_and_rows(spark, data_dir, SHOP)
    return reasons.top_contributors(model.explain(features_df), model)


def case_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop model's most confident correct and incorrect predictions with key feature values."""
    model, features_df = inputs.load_model_and_rows(spark, data_dir, SHOP)
    feature_cols = [
        "time_since_signup",
        "device_transaction_count",
        "device_velocity_24h",
        "purchase_value",
        "country",
    ]
    return extreme_cases(model.decide(features_df), strength="margin").select(
        "outcome", ROW_ID, LABEL, "score", *feature_cols
    )


def effect_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean SHAP value and its direction per value bucket for each saved model's top three features."""

    def compute_effects(dataset: str) -> DataFrame:
        model, features_df = inputs.load_model_and_rows(spark, data_dir, dataset)
        explained_df = materialize(
            model.explain(features_df.select(*model.encoding.source_columns)),
            "explained",
        )
        importance_df = importance.attribution_importance(explained_df, model)
        top_features = importance.leading_features(
            importance_df, explanation.EFFECT_INPUTS
        )
        bucket_edges = effects.choose_edges(explained_df, model, top_features)
        return effects.with_bucket_numbers(
            effects.effect_table(explained_df, model, bucket_edges)
        )

    effects_df = union_tagged(
        map_concurrently(spark, compute_effects, [SHOP, CARD]), "dataset"
    )
    return effects_df.select(
        "dataset",
        "feature",
        "bucket_no",
        "lo",
        "hi",
        "n_rows",
        "mean_attribution",
        "direction",
    )


def effect_versus_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shop model's account age and device activity effects with the observed fraud rate."""
    model, features_df = inputs.load_model_and_rows(spark, data_dir, SHOP)
    bucket_edges = {
        **effects.PRESET_EDGES,
        "device_transaction_count": None,
        "device_velocity_24h": None,
    }
    effects_df = effects.effect_table(model.explain(features_df), model, bucket_edges)
    return effects_df.withColumns(
        {bound: col(bound).cast("bigint") for bound in ("lo", "hi")}
    )


def dependence_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP dependence plot data for the shop model's top twelve features on 5,000 sampled purchases."""
    model, features_df = inputs.load_model_and_rows(spark, data_dir, SHOP)
    explained_df = model.explain(
        materialize(features_df.select(*SHOP_FEATURES.columns), SHOP_FEATURES.name)
    )
    top_features = importance.leading_features(
        importance.attribution_importance(explained_df, model), explanation.CHART_INPUTS
    )
    return effects.dependence_points(
        explained_df, model, top_features, explanation.CHART_ROWS
    )


def _explain(spark: SparkSession, data_dir: str, dataset: str) -> explanation.Findings:
    training_table = inputs.write_training_table(spark, data_dir, dataset)
    return explanation.explain_model(
        spark, data_dir, dataset, training_table, scratch_folder(spark, "explain")
    )


def explain_shop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the explanation job for the shop model and compare gain with SHAP importance."""
    comparison_df = _explain(spark, data_dir, SHOP).comparison
    return comparison_df.select(
        "feature",
        "gain",
        "mean_abs_attribution",
        "gain_rank",
        "attribution_rank",
        "rank_gap",
    )


def explain_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the explanation job for the card model and return the top six contributors for each extreme case."""
    contributions_df = _explain(spark, data_dir, CARD).contributions
    return contributions_df.select(
        "outcome",
        "place",
        ROW_ID,
        LABEL,
        "score",
        "feature",
        "feature_value",
        "attribution",
        "direction",
    )
