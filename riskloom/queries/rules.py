"""Queries for rule-based detection and fraud rings, standalone and alongside the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs import reporting
from riskloom.models.presets import SHOP
from riskloom.operators import rings, rules
from riskloom.plans.scratch import scratch_folder
from riskloom.queries import inputs
from riskloom.settings import LABEL, ROW_ID
from riskloom.sources.layouts import PURCHASES
from riskloom.sources.tables import read_table_from_dir


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six candidate rules on each cleaned purchase, returning one flag per rule."""
    candidates = rules.candidate_rules()
    return rules.with_rule_flags(
        inputs.shop_features(spark, data_dir), candidates
    ).select(ROW_ID, *candidates, LABEL)


def rule_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate rule, reporting detected fraud and false positives."""
    features_path = inputs.write_training_table(spark, data_dir, SHOP)
    return reporting.backtest_rules(
        spark, features_path, scratch_folder(spark, "backtest")
    )


def uncovered_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraudulent and legitimate purchases among those not flagged by any time or device rule."""
    columns = [
        "time_since_signup",
        "device_transaction_count",
        "device_velocity_24h",
        "purchase_value",
        "age",
    ]
    is_covered = rules.new_account() | rules.busy_device()
    return rules.uncovered_profile(
        inputs.materialize_shop_features(spark, data_dir), is_covered, columns
    )


def route_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each purchase to decline, verify, review or approve. Rules take precedence over the saved model."""
    model, features_df = inputs.load_model_and_rows(spark, data_dir, SHOP)
    return rules.route(model.decide(features_df)).select(
        ROW_ID, "new_account", "high_velocity", "score", "decision"
    )


def rule_model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily disagreement rate between the rules and the saved model; a rise may indicate concept drift."""
    model, features_df = inputs.load_model_and_rows(spark, data_dir, SHOP)
    purchase_day = col("purchase_time").cast("date").alias("purchase_day")
    flagged_by_rules = rules.new_account() | rules.high_velocity()
    return rules.disagreement(
        model.decide(features_df), purchase_day, flagged_by_rules, col("predicted") == 1
    )


def device_freeze_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each device reached five accounts and how many purchases a freeze then would have blocked."""
    return rules.device_freezes(read_table_from_dir(spark, data_dir, PURCHASES))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared devices into rings, with each ring's size and fraud count."""
    return rings.fraud_rings(read_table_from_dir(spark, data_dir, PURCHASES))
