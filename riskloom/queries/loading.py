"""Queries that load, clean and update the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import ingestion, preparation, updates
from riskloom.operators import cleaning
from riskloom.operators.geolocation import with_ip_integer
from riskloom.plans.combine import union_tagged
from riskloom.plans.scratch import scratch_folder
from riskloom.queries import inputs
from riskloom.sources import purchase_lines
from riskloom.sources.layouts import (
    CARD_PAYMENTS,
    IP_RANGES,
    PURCHASE_LINES,
    PURCHASE_UPDATES,
    PURCHASES,
)
from riskloom.sources.tables import read_table_from_dir, table_path


def ingest_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV export lines into typed purchases, quarantining malformed lines."""
    return ingestion.ingest_purchases(
        spark, table_path(data_dir, PURCHASE_LINES), scratch_folder(spark, "ingest")
    )


def parse_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP address of each well-formed export line as raw text and as an integer."""
    purchases_df = purchase_lines.loaded_purchases(
        purchase_lines.classify_lines(
            read_table_from_dir(spark, data_dir, PURCHASE_LINES)
        )
    )
    return with_ip_integer(purchases_df).selectExpr(
        "row_id AS line_id", "ip_address AS ip_text", "ip_int"
    )


def load_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load IP ranges with integer bounds, deduplicate by lower bound and flag inverted or overlapping ranges."""
    return ingestion.ingest_ip_ranges(
        spark, table_path(data_dir, IP_RANGES), scratch_folder(spark, "ranges")
    )


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases, impute missing values and set mostly empty columns to null."""
    return preparation.clean_purchase_table(
        spark, table_path(data_dir, PURCHASES), scratch_folder(spark, "clean")
    )


def card_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate card payments and impute missing values with column medians."""
    return preparation.clean_card_table(
        spark, table_path(data_dir, CARD_PAYMENTS), scratch_folder(spark, "clean")
    )


def first_purchase_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases by account and device, keeping the first row in load order."""
    return cleaning.drop_duplicates(
        read_table_from_dir(spark, data_dir, PURCHASES), subset=["user_id", "device_id"]
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in both raw datasets, omitting columns that have none."""
    tables = inputs.read_raw_tables(spark, data_dir)
    return union_tagged(
        {name: cleaning.missing_value_report(df) for name, df in tables.items()},
        "dataset",
    )


def missing_value_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value strategy and fill value for each purchase column."""
    return cleaning.clean_purchases(
        read_table_from_dir(spark, data_dir, PURCHASES)
    ).policy.to_frame(spark)


def merge_purchase_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases after upserting all re-extracted records."""
    source_paths = table_path(data_dir, PURCHASES), table_path(
        data_dir, PURCHASE_UPDATES
    )
    return updates.merge_updates(spark, *source_paths, scratch_folder(spark, "merge"))
