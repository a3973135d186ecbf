"""Helpers that load and prepare the input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models import presets
from riskloom.models.trees import TreeModel, load_tree_model
from riskloom.operators import cleaning, features, geolocation
from riskloom.plans.concurrency import run_concurrently
from riskloom.plans.scratch import materialize, scratch_folder
from riskloom.sources.layouts import CARD_PAYMENTS, IP_RANGES, PURCHASES, SHOP_FEATURES
from riskloom.sources.tables import read_table_from_dir, table_path, write_table


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        presets.SHOP: read_table_from_dir(spark, data_dir, PURCHASES),
        presets.CARD: read_table_from_dir(spark, data_dir, CARD_PAYMENTS),
    }


def load_geolocated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw purchases and add their country."""
    return geolocation.geolocate(
        read_table_from_dir(spark, data_dir, PURCHASES),
        read_table_from_dir(spark, data_dir, IP_RANGES),
    )


def shop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned purchases with all features, unmaterialized and intended for a single pass."""
    return features.shop_features(
        read_table_from_dir(spark, data_dir, PURCHASES),
        read_table_from_dir(spark, data_dir, IP_RANGES),
    )


def materialize_shop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the shop feature table for reuse across multiple passes."""
    return materialize(
        shop_features(spark, data_dir).select(*SHOP_FEATURES.columns),
        SHOP_FEATURES.name,
    )


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned card payments, which are cheap to re-read."""
    return cleaning.clean_cards(
        read_table_from_dir(spark, data_dir, CARD_PAYMENTS)
    ).rows


def load_model_rows(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load a dataset's model input rows, intended for a single pass."""
    return (
        shop_features(spark, data_dir)
        if dataset == presets.SHOP
        else clean_cards(spark, data_dir)
    )


def load_model_and_rows(
    spark: SparkSession, data_dir: str, dataset: str
) -> tuple[TreeModel, DataFrame]:
    model, features_df = run_concurrently(
        spark,
        lambda: load_tree_model(spark, data_dir, dataset),
        lambda: load_model_rows(spark, data_dir, dataset),
    )
    return model, features_df


def write_training_table(spark: SparkSession, data_dir: str, dataset: str) -> str:
    """Write a dataset's training table to a scratch directory and return the table path."""
    layout = presets.TRAINING_TABLES[dataset]
    output_dir = scratch_folder(spark, "prepared")
    write_table(
        load_model_rows(spark, data_dir, dataset).select(*layout.columns),
        output_dir,
        layout.name,
    )
    return table_path(output_dir, layout)
