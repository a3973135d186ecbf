"""Queries for purchase feature engineering, scaling and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from riskloom.jobs import preparation, updates
from riskloom.models.presets import CARD, FEATURES, SHOP
from riskloom.models.store import load_encoding
from riskloom.operators import features
from riskloom.operators.encoding import (
    Encoding,
    FeatureSet,
    encode_long_format,
    level_assignments,
)
from riskloom.operators.updates import ACTIVITY_KEYS
from riskloom.plans.scratch import scratch_folder
from riskloom.queries import inputs
from riskloom.settings import LABEL, ROW_ID
from riskloom.sources.layouts import IP_RANGES, PURCHASE_UPDATES, PURCHASES
from riskloom.sources.tables import read_table_from_dir, table_path


def shop_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: cleaned purchases with country, time, frequency and velocity features."""
    source_paths = table_path(data_dir, PURCHASES), table_path(data_dir, IP_RANGES)
    return preparation.build_shop_features(
        spark, *source_paths, scratch_folder(spark, "features")
    )


def purchase_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour of day, day of week and account age for each raw purchase."""
    features_df = features.with_time_features(
        read_table_from_dir(spark, data_dir, PURCHASES)
    )
    return features_df.select(ROW_ID, "hour_of_day", "day_of_week", "time_since_signup")


def frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and device transaction counts, and distinct users per device, for each raw purchase."""
    features_df = features.with_frequency_features(
        read_table_from_dir(spark, data_dir, PURCHASES)
    )
    return features_df.select(
        ROW_ID,
        "user_transaction_count",
        "device_transaction_count",
        "device_user_count",
    )


def device_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases on the same device in the trailing 24-hour window of each raw purchase."""
    return features.with_device_velocity(
        read_table_from_dir(spark, data_dir, PURCHASES)
    ).select(ROW_ID, "device_velocity_24h")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative user and device counts as of each raw purchase."""
    activity_df = read_table_from_dir(spark, data_dir, PURCHASES).select(
        ROW_ID, *ACTIVITY_KEYS
    )
    features_df = features.with_point_in_time_features(activity_df)
    return features_df.select(
        ROW_ID,
        "user_purchases_so_far",
        "device_purchases_so_far",
        "device_users_so_far",
    )


def refresh_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases whose frequency or velocity features change when the updates are applied."""
    source_paths = table_path(data_dir, PURCHASES), table_path(
        data_dir, PURCHASE_UPDATES
    )
    return updates.refresh_activity_features(
        spark, *source_paths, scratch_folder(spark, "refresh")
    )


def _fit_and_store_encoding(
    df: DataFrame, columns: FeatureSet, dataset: str
) -> Encoding:
    return preparation.store_encoding(
        df, columns, dataset, scratch_folder(df.sparkSession, "encoding")
    )


def _get_encoding_and_updates(
    spark: SparkSession, data_dir: str, columns: FeatureSet
) -> tuple[Encoding, DataFrame]:
    """Return an encoding fitted on the stored purchases and the deduplicated updates to apply it to."""
    updates_df = (
        read_table_from_dir(spark, data_dir, PURCHASE_UPDATES)
        .select("update_id", *columns.columns)
        .distinct()
    )
    return (
        _fit_and_store_encoding(
            read_table_from_dir(spark, data_dir, PURCHASES), columns, SHOP
        ),
        updates_df,
    )


def standard_scale_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feature of the cleaned card payments to mean 0 and population standard deviation 1."""
    cards_df = inputs.clean_cards(spark, data_dir)
    return (
        _fit_and_store_encoding(cards_df, FEATURES[CARD], CARD)
        .apply(cards_df, keep=[ROW_ID, LABEL])
        .select(*cards_df.columns)
    )


def minmax_scale_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale purchase value and age in the updates using the stored purchases' range, without clipping."""
    encoding, updates_df = _get_encoding_and_updates(
        spark, data_dir, FeatureSet(("purchase_value", "age"), scaler="minmax")
    )
    scaled_df = encoding.apply(updates_df, keep=["update_id"])
    return scaled_df.withColumnsRenamed(
        {name: f"{name}_scaled" for name in encoding.features}
    )


def one_hot_encode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode channel, browser and sex in the updates using the categories of the stored purchases."""
    columns = FeatureSet(categorical=("channel", "browser", "sex"))
    encoding, updates_df = _get_encoding_and_updates(spark, data_dir, columns)
    one_hot_cols = (
        array(*encoding.of_column(name).model_values())
        .cast("array<int>")
        .alias(f"{name}_flags")
        for name in columns.categorical
    )
    return updates_df.select("update_id", *one_hot_cols)


def fold_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each level of the shop's categorical features to its one-hot indicator, grouping levels under 1%."""
    features_df = inputs.materialize_shop_features(spark, data_dir)
    columns = FEATURES[SHOP].without(*FEATURES[SHOP].numeric)
    return level_assignments(
        features_df,
        _fit_and_store_encoding(features_df, columns, SHOP),
        columns.categorical,
    )


def apply_saved_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved model's encoding to the shop features, returning both encoded and original values."""
    return encode_long_format(
        inputs.shop_features(spark, data_dir), load_encoding(spark, data_dir, SHOP)
    )
