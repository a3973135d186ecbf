import math
import random

import pytest
from pyspark.sql.functions import count, count_distinct

from riskloom.operators import geolocation
from riskloom.plans.sizing import create_local_df
from riskloom.queries import geography, inputs
from riskloom.sources.layouts import IP_RANGES
from tests.support import column, physical_plan, collect_sorted_rows


def geolocate_addresses(spark, addresses, ranges):
    purchases = create_local_df(
        spark, enumerate(addresses), "row_id int, ip_address double"
    )
    return geolocation.geolocate(
        purchases,
        None if ranges is None else create_local_df(spark, ranges, IP_RANGES.schema),
    )


def test_lookup_checks_only_range_with_nearest_lower_bound(spark):
    expected = {
        -1.0: None,
        -0.9: "A",
        10.0: "B",
        20.9: "B",
        50.0: None,
        1e30: None,
        math.nan: None,
        None: None,
    }
    actual = column(
        geolocate_addresses(spark, expected, [(0.0, 100.0, "A"), (10.7, 20.0, "B")]),
        "country",
    )
    assert actual == [country or "Unknown" for country in expected.values()]


def test_lookup_matches_linear_scan(spark, any_limits):
    rng = random.Random(3)
    starts = [rng.randrange(2**28) for _ in range(60)] + [2**24 - 1, 2**24, 2**16]
    widths = [-5, 0, 900, 2**26]
    ranges = [
        (float(start), float(start + rng.choice(widths)), rng.choice("ABÉ"))
        for start in starts * 2
    ]
    addresses = [
        bound + offset
        for ip_range in ranges
        for bound in ip_range[:2]
        for offset in (-1, 0, 1)
    ]

    def lookup_country(address):
        _, upper, name = max(
            (ip_range for ip_range in ranges if ip_range[0] <= address),
            default=(0, -1, ""),
        )
        return name if address <= upper else "Unknown"

    assert column(geolocate_addresses(spark, addresses, ranges), "country") == list(
        map(lookup_country, addresses)
    )


@pytest.mark.parametrize("ranges", [None, []])
def test_country_is_unknown_without_ranges(spark, ranges):
    assert column(geolocate_addresses(spark, [5.0], ranges), "country") == ["Unknown"]


def test_rejects_bounds_outside_ipv4(spark):
    with pytest.raises(ValueError, match="IPv4"):
        geolocate_addresses(spark, [5.0], [(0.0, 2.0**40, "A")])


def test_lookup_uses_broadcast_hash_join_and_column_pruning(spark, data_dir):
    plan = physical_plan(geography.geolocate_purchases(spark, data_dir))
    assert (
        "BroadcastHashJoin" in plan
        and "struct<row_id:bigint,ip_address:double>" in plan
    )
    assert "NestedLoop" not in plan and "SinglePartition" not in plan


def test_lookup_above_size_limit_is_not_broadcast(spark, tight_limits):
    assert "Broadcast" not in physical_plan(
        geolocate_addresses(spark, [5.0], [(0.0, 9.0, "A")])
    )


def test_fraud_rate_requires_minimum_labelled_rows(spark):
    rows = (
        [("A", int(i < 2)) for i in range(64)]
        + [("A", None)]
        + [("B", 1)] * 49
        + [("B", None)]
    )
    rates = geolocation.fraud_rate_by_country(
        create_local_df(spark, rows, "country string, is_fraud int")
    )
    assert collect_sorted_rows(rates) == [("A", 64, 2, 0.0312)]


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_df = (
        inputs.load_geolocated_purchases(spark, data_dir)
        .groupBy("country")
        .agg(count("*"), count_distinct("user_id"), count_distinct("device_id"))
    )
    for estimate, expected in zip(
        collect_sorted_rows(geography.approx_country_reach(spark, data_dir)),
        collect_sorted_rows(exact_df),
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_empty_device_id_counts_as_distinct_device(spark):
    df = create_local_df(
        spark,
        [("A", 1, ""), ("B", 1, None)],
        "country string, user_id bigint, device_id string",
    )
    assert collect_sorted_rows(geolocation.approximate_distinct_by_country(df)) == [
        ("A", 1, 1, 1),
        ("B", 1, 1, 0),
    ]
