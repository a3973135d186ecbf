"""Profiling queries for the shop and card datasets and the engineered features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from riskloom.jobs import exploration
from riskloom.models.presets import CARD, FEATURES, SHOP
from riskloom.operators import cleaning, profiling
from riskloom.operators.features import with_time_features
from riskloom.operators.quantiles import melt
from riskloom.operators.rules import SIGNUP_GAP_EDGES
from riskloom.plans.combine import union_tagged
from riskloom.plans.scratch import scratch_folder
from riskloom.queries import inputs
from riskloom.settings import LABEL
from riskloom.sources.layouts import CARD_INPUTS, CARD_PAYMENTS, PURCHASES
from riskloom.sources.tables import read_table_from_dir, table_path

# Card-testing threshold: stolen cards are tested with payments of at most this amount.
CARD_TEST_AMOUNT = 1.0


def shop_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shop data: nulls, duplicates, class balance, summary statistics and fraud rate per category."""
    return exploration.explore_shop(
        spark, table_path(data_dir, PURCHASES), scratch_folder(spark, "explore")
    )


def card_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the card data: nulls, duplicates, class balance, summary statistics and correlations with fraud."""
    return exploration.explore_cards(
        spark, table_path(data_dir, CARD_PAYMENTS), scratch_folder(spark, "explore")
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column in both raw datasets."""
    tables = inputs.read_raw_tables(spark, data_dir)
    return union_tagged(
        {name: profiling.table_overview(df) for name, df in tables.items()}, "dataset"
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each raw dataset, excluding first occurrences."""
    tables = inputs.read_raw_tables(spark, data_dir)
    return union_tagged(
        {name: profiling.duplicate_counts(df) for name, df in tables.items()}, "dataset"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts, percentages and balancing weights for both raw datasets."""
    label_dfs = {
        name: df.select(LABEL)
        for name, df in inputs.read_raw_tables(spark, data_dir).items()
    }
    return profiling.class_distribution(
        union_tagged(label_dfs, "dataset"), by=["dataset"]
    )


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and fraud rate of each channel, browser and sex in the raw data, before imputation."""
    return profiling.level_profile(
        read_table_from_dir(spark, data_dir, PURCHASES), ["channel", "browser", "sex"]
    )


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account and fraud counts for devices with more than one distinct purchase."""
    return profiling.shared_devices(
        cleaning.drop_duplicates(read_table_from_dir(spark, data_dir, PURCHASES))
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of purchase value, age, card amount and card elapsed time."""
    tables = inputs.read_raw_tables(spark, data_dir)
    values_df = melt(tables[SHOP], ["purchase_value", "age"]).union(
        melt(tables[CARD], ["amount", "elapsed_seconds"])
    )
    return profiling.histograms(
        values_df,
        {"purchase_value": 40, "age": 40, "amount": 50, "elapsed_seconds": 48},
    )


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of purchase value, age and card amount for fraudulent and legitimate rows."""
    tables = inputs.read_raw_tables(spark, data_dir)
    shop_values_df = melt(tables[SHOP], ["purchase_value", "age"], keep=[LABEL])
    return profiling.box_statistics(
        shop_values_df.union(melt(tables[CARD], ["amount"], keep=[LABEL]))
    )


def approx_card_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each card feature in one scan, with a relative rank error of at most 0.001."""
    values_df = melt(read_table_from_dir(spark, data_dir, CARD_PAYMENTS), CARD_INPUTS)
    return profiling.approximate_quantiles(values_df, [10, 25, 50, 75, 90])


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card features with the four lowest and four highest correlations with the fraud label."""
    correlations_df = profiling.label_correlations(
        inputs.clean_cards(spark, data_dir), CARD_INPUTS
    )
    return profiling.correlation_extremes(correlations_df)


def small_amount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of payments in each class at or below the card-testing threshold."""
    unused_columns = [name for name in CARD_INPUTS if name != "amount"]
    cards_df = cleaning.clean_cards(
        read_table_from_dir(spark, data_dir, CARD_PAYMENTS), unused_columns
    ).rows
    shares_df = profiling.share_by_class(cards_df, col("amount") <= CARD_TEST_AMOUNT)
    return shares_df.toDF(LABEL, "payments", "small_payments", "small_share")


def signup_gap_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate bucketed by account age at the time of purchase."""
    purchases_df = with_time_features(read_table_from_dir(spark, data_dir, PURCHASES))
    rates_df = profiling.rate_by_bucket(
        purchases_df, col("time_since_signup"), SIGNUP_GAP_EDGES
    )
    return rates_df.withColumnRenamed("n_rows", "n_purchases")


def feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric shop feature, overall and per class."""
    class_name = when(col(LABEL) == 1, "fraud").when(col(LABEL) == 0, "legitimate")
    values_df = (
        melt(
            inputs.materialize_shop_features(spark, data_dir),
            FEATURES[SHOP].numeric,
            keep=[LABEL],
        )
        .withColumn("population", explode(array(lit("all"), class_name)))
        .filter(col("population").isNotNull())
    )
    summary_df = profiling.describe(values_df, by=["population"]).drop("n_values")
    return summary_df.withColumnsRenamed(
        {"column_name": "feature", "min": "minimum", "max": "maximum"}
    )


def feature_redundancy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pair of numeric shop features for identical values, constant columns and correlation."""
    return profiling.redundancy_audit(
        inputs.shop_features(spark, data_dir), FEATURES[SHOP].numeric
    )
