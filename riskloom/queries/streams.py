"""Queries that run a streaming job until it has consumed its source table, then return the final result."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.updates import ACTIVITY_FEATURES
from riskloom.plans.scratch import scratch_folder
from riskloom.settings import LABEL, ROW_ID
from riskloom.sources.layouts import CARD_PAYMENTS, IP_RANGES, PURCHASE_LINES, PURCHASES
from riskloom.sources.tables import table_path
from riskloom.streaming import cards, ingestion, purchases, scoring


def stream_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest purchase lines as a stream and return the load report for each export file."""
    source_path = table_path(data_dir, PURCHASE_LINES)
    return ingestion.ingest_purchases(
        spark, source_path, scratch_folder(spark, "stream")
    ).finish()


def stream_dedup_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed card payments and count the occurrences of each."""
    source_path = table_path(data_dir, CARD_PAYMENTS)
    deduplicated_df = cards.distinct_payments(
        spark, source_path, scratch_folder(spark, "stream")
    ).finish()
    return deduplicated_df.select(ROW_ID, "elapsed_seconds", "amount", LABEL, "copies")


def stream_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert, with its main reason, for each card payment flagged by the saved model."""
    source_path = table_path(data_dir, CARD_PAYMENTS)
    return cards.model_alerts(
        spark, source_path, data_dir, scratch_folder(spark, "stream")
    ).finish()


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each purchase by a new account or on a device used in the previous 24 hours."""
    return purchases.rule_alerts(
        spark, table_path(data_dir, PURCHASES), scratch_folder(spark, "stream")
    ).finish()


def stream_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime purchase, account and fraud counts for each device."""
    return purchases.device_profiles(
        spark, table_path(data_dir, PURCHASES), scratch_folder(spark, "stream")
    ).finish()


def stream_country_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase volume and fraud rate per day and country."""
    source_paths = table_path(data_dir, PURCHASES), table_path(data_dir, IP_RANGES)
    return purchases.country_fraud_rates(
        spark, *source_paths, scratch_folder(spark, "stream")
    ).finish()


def stream_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final score of each streamed purchase line, based on all streamed and stored purchases."""
    source_paths = (
        table_path(data_dir, layout)
        for layout in (PURCHASE_LINES, PURCHASES, IP_RANGES)
    )
    scores_df = scoring.purchase_scores(
        spark, *source_paths, data_dir, scratch_folder(spark, "stream")
    ).finish()
    return scores_df.select(
        ROW_ID, "country", "time_since_signup", *ACTIVITY_FEATURES, "score", "predicted"
    )
