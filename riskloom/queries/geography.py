"""Queries for purchase geolocation and fraud rates by country."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cleaning, geolocation
from riskloom.operators.profiling import top_rows
from riskloom.queries import inputs
from riskloom.settings import LABEL, ROW_ID
from riskloom.sources.layouts import IP_RANGES, PURCHASES
from riskloom.sources.tables import read_table_from_dir


def geolocate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer IP address and country of each raw purchase."""
    return inputs.load_geolocated_purchases(spark, data_dir).select(
        ROW_ID, "ip_int", "country"
    )


def country_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume and fraud rate for purchases with and without a match in the country lookup."""
    return geolocation.country_match_rate(
        inputs.load_geolocated_purchases(spark, data_dir)
    )


def fraud_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and fraud rate of each country with at least 50 labelled raw purchases."""
    return geolocation.fraud_rate_by_country(
        inputs.load_geolocated_purchases(spark, data_dir)
    )


def riskiest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by fraud rate, among those with at least 100 cleaned purchases."""
    unused_columns = [
        name for name in PURCHASES.columns if name not in (ROW_ID, "ip_address", LABEL)
    ]
    cleaned_df = cleaning.clean_purchases(
        read_table_from_dir(spark, data_dir, PURCHASES), unused_columns
    ).rows
    geolocated_df = geolocation.geolocate(
        cleaned_df, read_table_from_dir(spark, data_dir, IP_RANGES)
    )
    rates_df = geolocation.fraud_rate_by_country(geolocated_df, min_transactions=100)
    return top_rows(rates_df, geolocation.fraud_rate_sort_order(), 10)


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and device counts per country to show where device sharing is concentrated."""
    return geolocation.approximate_distinct_by_country(
        inputs.load_geolocated_purchases(spark, data_dir)
    )
