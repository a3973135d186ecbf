"""Map IP addresses to countries using a table of IP ranges.

Each address is checked only against the range with the greatest lower bound at or below it. Truncating
each range at the start of the next makes the ranges disjoint, so the lookup becomes an equi-join on
the address prefix that never duplicates or drops rows.
"""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.numbers import round_half_even
from riskloom.functions.parsing import parse_ip_address, ip_address_to_long
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import (
    collect_bounded,
    fits_broadcast,
    limit_sketch_partitions,
)
from riskloom.plans.skew import fits_one_task, skew_join
from riskloom.settings import LABEL

UNKNOWN_COUNTRY = "Unknown"
ADDRESS_SPACE = 2**32

# Ranges are sorted within each of the 256 /8 networks and joined on the /16 prefix.
_NETWORK_SHIFT = 24
_BUCKET_SHIFT = 16
_LOOKUP_ROW_BYTES = 48

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def _normalize_ranges(ip_ranges: DataFrame) -> DataFrame:
    normalized_df = ip_ranges.select(
        ip_address_to_long(col("lower_bound_ip_address")).alias("lower_bound"),
        ip_address_to_long(col("upper_bound_ip_address")).alias("upper_bound"),
        "country",
    )
    return normalized_df.dropna().withColumn(
        "network", shiftright("lower_bound", _NETWORK_SHIFT)
    )


def _collect_network_stats(normalized_df: DataFrame) -> list[dict]:
    """Collect bounds and size statistics for each /8 network in which a range starts, sorted by start address."""
    stats_df = normalized_df.groupBy("network").agg(
        F.min("lower_bound").alias("start"),
        F.max(greatest("lower_bound", "upper_bound")).alias("end"),
        count("*").alias("n_ranges"),
        F.max(octet_length("country")).alias("name_bytes"),
    )
    networks = sorted(
        collect_bounded(stats_df, "/8 networks"), key=lambda network: network["start"]
    )
    if any(
        network["start"] < 0 or network["end"] >= ADDRESS_SPACE for network in networks
    ):
        raise ValueError(
            "Address range bounds must be IPv4 addresses: at least 0 and below 2^32."
        )
    return networks


def _deduplicate_ranges(normalized_df: DataFrame) -> DataFrame:
    """Keep the widest range for each lower bound, breaking ties by the country that sorts last."""
    widest = F.max(struct("upper_bound", "country")).alias("widest")
    deduplicated_df = normalized_df.groupBy("network", "lower_bound").agg(
        widest, count("*").alias("source_rows")
    )
    return deduplicated_df.select("network", "lower_bound", "widest.*", "source_rows")


def _next_lower_bound(networks: list[dict]) -> Column:
    """Return the next range's lower bound, avoiding a single-partition sort of all ranges."""
    next_starts_sql = ", ".join(
        f"{network['network']}L, {next_network['start']}L"
        for network, next_network in pairwise(networks)
    )
    window = Window.partitionBy("network").orderBy(
        "lower_bound", "upper_bound", "country"
    )
    next_network_start = expr(
        f"CAST(map({next_starts_sql}) AS map<bigint, bigint>)[network]"
    )
    return coalesce(
        lead("lower_bound").over(window), next_network_start, lit(ADDRESS_SPACE)
    )


def audit_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Return one range per integer lower bound, marked ``ok``, ``inverted`` or ``overlaps`` (the next range).

    ``source_rows`` counts the ranges that share the lower bound; only the widest is kept.
    """
    normalized_df = _normalize_ranges(ip_ranges)
    status = (
        when(col("upper_bound") < col("lower_bound"), "inverted")
        .when(
            col("upper_bound")
            >= _next_lower_bound(_collect_network_stats(normalized_df)),
            "overlaps",
        )
        .otherwise("ok")
    )
    return (
        _deduplicate_ranges(normalized_df).withColumn("status", status).drop("network")
    )


class CountryLookup(NamedTuple):
    """Disjoint IP ranges, exploded to one row per /16 network spanned, and whether they can be broadcast."""

    rows: DataFrame
    is_small: bool


def build_country_lookup(ip_ranges: DataFrame) -> CountryLookup:
    normalized_df = _normalize_ranges(ip_ranges)
    networks = _collect_network_stats(normalized_df)
    n_ranges = sum(network["n_ranges"] for network in networks)
    # Truncation already keeps only the last range for each lower bound, so deduplication is optional.
    if not fits_one_task(normalized_df, n_ranges):
        normalized_df = _deduplicate_ranges(normalized_df)
    disjoint_df = normalized_df.select(
        col("lower_bound").alias("_first"),
        least("upper_bound", _next_lower_bound(networks) - 1).alias("_last"),
        col("country").alias("_country"),
    ).filter("_first <= _last")
    buckets = sequence(
        shiftright("_first", _BUCKET_SHIFT), shiftright("_last", _BUCKET_SHIFT)
    )

    # The ranges are disjoint, so at most one of them crosses each bucket boundary.
    max_rows = n_ranges + (ADDRESS_SPACE >> _BUCKET_SHIFT)
    row_bytes = _LOOKUP_ROW_BYTES + max(
        (network["name_bytes"] for network in networks), default=0
    )
    can_broadcast = fits_broadcast(normalized_df, max_rows * row_bytes)
    return CountryLookup(
        disjoint_df.withColumn("_bucket", explode(buckets)), can_broadcast
    )


def with_ip_integer(
    df: DataFrame, address_col: str = "ip_address", output_col: str = "ip_int"
) -> DataFrame:
    """Add the IP address as an integer. The input may be a number, a numeric string or a dotted-quad string."""
    is_string = dict(df.dtypes)[address_col] == "string"
    return df.withColumn(
        output_col,
        ip_address_to_long(
            parse_ip_address(col(address_col)) if is_string else col(address_col)
        ),
    )


def with_country(
    df: DataFrame, lookup: CountryLookup | None, ip_int_col: str = "ip_int"
) -> DataFrame:
    """Add a ``country`` column, defaulting to ``Unknown`` when no range matches or ``lookup`` is None.

    For batch input, a lookup too large to broadcast is joined to the distinct addresses, resolving each only once.
    """
    if lookup is None:
        return df.withColumn("country", lit(UNKNOWN_COUNTRY))
    if lookup.is_small or df.isStreaming:
        return _join_ip_ranges(
            df, broadcast(lookup.rows) if lookup.is_small else lookup.rows, ip_int_col
        )
    materialized_df = materialize(
        df.drop("country").withColumn("_spread", monotonically_increasing_id()),
        "addressed",
    )
    ip_countries_df = _join_ip_ranges(
        materialized_df.select(ip_int_col).distinct(), lookup.rows, ip_int_col
    )
    geolocated_df = skew_join(
        materialized_df, ip_countries_df, [ip_int_col], "_spread", "left"
    )
    return geolocated_df.fillna({"country": UNKNOWN_COUNTRY}).drop("_spread")


def _join_ip_ranges(df: DataFrame, ip_ranges: DataFrame, ip_int_col: str) -> DataFrame:
    address = col(ip_int_col)
    same_bucket = shiftright(address, _BUCKET_SHIFT) == col("_bucket")
    return (
        df.join(
            ip_ranges,
            same_bucket & address.between(col("_first"), col("_last")),
            "left",
        )
        .withColumn("country", coalesce("_country", lit(UNKNOWN_COUNTRY)))
        .drop("_bucket", "_first", "_last", "_country")
    )


def geolocate(
    df: DataFrame, ip_ranges: DataFrame | None, address_col: str = "ip_address"
) -> DataFrame:
    """Add ``ip_int`` and ``country`` to a batch or streaming DataFrame."""
    return with_country(
        with_ip_integer(df, address_col),
        None if ip_ranges is None else build_country_lookup(ip_ranges),
    )


def country_match_rate(geolocated_df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the count, share and fraud rate of rows with and without a known country."""

    def build_group_stats(has_country: bool) -> Column:
        in_group = (col("country") != UNKNOWN_COUNTRY) == has_country
        return struct(
            lit(has_country).alias("has_country"),
            count_if(in_group).alias("n_purchases"),
            try_divide(count_if(in_group), count("*")).alias("share"),
            avg(when(in_group, col(label_col))).alias("fraud_rate"),
        )

    stats_df = geolocated_df.agg(
        array(build_group_stats(True), build_group_stats(False)).alias("groups")
    )
    return stats_df.select(inline("groups")).filter(col("n_purchases") > 0)


def fraud_rate_by_country(
    geolocated_df: DataFrame, min_transactions: int = 50, label_col: str = LABEL
) -> DataFrame:
    """Return the labelled transaction count and fraud rate (to four decimals) per country, highest rate first.

    Countries with fewer than ``min_transactions`` labelled transactions are excluded.
    """
    return (
        geolocated_df.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(
            count(label_col).alias("transactions"),
            count_if(col(label_col) == 1).alias("frauds"),
        )
        .filter(col("transactions") >= min_transactions)
        .withColumn(
            "fraud_rate", round_half_even(try_divide("frauds", "transactions"), 4)
        )
        .orderBy(*fraud_rate_sort_order())
    )


def fraud_rate_sort_order() -> list[Column]:
    return [desc("fraud_rate"), asc("country")]


def approximate_distinct_by_country(geolocated_df: DataFrame) -> DataFrame:
    """Count purchases and estimate distinct users and devices per country with HyperLogLog, shuffling no raw rows."""

    def estimate_distinct(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))

    return (
        limit_sketch_partitions(geolocated_df)
        .groupBy("country")
        .agg(
            count("*").alias("n_purchases"),
            estimate_distinct("user_id").alias("accounts"),
            estimate_distinct("device_id").alias("devices"),
        )
    )
