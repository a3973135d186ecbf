from datetime import datetime

import numpy as np
from pyspark.sql.functions import col, expr

from riskloom.functions import numbers, parsing, times
from riskloom.plans.sizing import create_local_df
from tests.support import column


def evaluate(spark, column_fn, values, data_type="string"):
    input_df = create_local_df(
        spark, enumerate(values), f"row_id int, value {data_type}"
    )
    return column(input_df.withColumn("result", column_fn(col("value"))), "result")


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_parses_dotted_quad_and_numeric_ip_addresses(spark):
    valid = {
        "1.2.3.4": 16_909_060,
        " 192.0.2.17 ": 3_221_226_001,
        "0.0.0.0": 0,
        "255.255.255.255": 2**32 - 1,
        "732758368.79972": 732_758_368,
        "-1.9": -1,
        "+4.1e9": 4_100_000_000,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "10.256.1.1",
        "010.2.3.4",
        "10.1.2",
        "10..2.3",
        "1.2.3.4.5",
        "1d",
        "0x10",
        "inf",
        "nan",
        "1e30",
    ]
    invalid += ["9223372036854775808", "12\n", "\t12", "١٢", "", None]
    cases = valid | dict.fromkeys(invalid)
    check(
        spark,
        lambda text: parsing.ip_address_to_long(parsing.parse_ip_address(text)),
        cases,
    )


def test_parse_integer_requires_plain_digits_within_range(spark):
    cases = {
        " 41": 41,
        "+7": 7,
        "-007": -7,
        "2147483648": None,
        "4.0": None,
        "4 1": None,
        "yes": None,
    }
    check(spark, lambda text: parsing.parse_integer(text, "int"), cases)


def test_parse_amount_requires_plain_finite_decimals(spark):
    cases = {
        " 18.5 ": 18.5,
        "-12": -12.0,
        "1d": None,
        "$31": None,
        "nan": None,
        "1e3": None,
        "9" * 400: None,
    }
    check(spark, parsing.parse_amount, cases)


def test_parse_time_requires_valid_complete_timestamps(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-13-01 08:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01",
        "now",
    ]
    invalid += ["0000-01-01 00:00:00", "2024-03-01T08:00:00"]
    check(spark, parsing.parse_time, valid | dict.fromkeys(invalid))


def test_hour_arithmetic_ignores_daylight_saving(spark):
    before_dst_transition = expr("TIMESTAMP_NTZ '2024-03-10 01:00:00'")
    cases = {
        datetime(2024, 3, 10, 2, 30): 1.5,
        datetime(2024, 3, 11, 1): 24.0,
        datetime(2024, 3, 10): -1.0,
    }
    check(
        spark,
        lambda end: times.hours_between(before_dst_transition, end),
        cases,
        "timestamp_ntz",
    )
    add_hours_cases = {datetime(2024, 3, 9, 2, 30): datetime(2024, 3, 10, 2, 30)}
    check(
        spark,
        lambda start: times.add_hours(start, 24),
        add_hours_cases,
        "timestamp_ntz",
    )


def test_rounding_matches_numpy(spark):
    ratios = [
        numerator / denominator
        for denominator in (64, 160, 800, 4000)
        for numerator in range(denominator)
    ]
    rounded = evaluate(
        spark, lambda ratio: numbers.round_half_even(ratio, 4), ratios, "double"
    )
    assert rounded == np.round(ratios, 4).tolist()


def test_buckets_exclude_lower_bound_and_include_upper_bound(spark):
    cases = {-1.0: None, 1.0: 1, 1.5: 2, 6.0: 2, 7.0: None, None: None}
    check(
        spark,
        lambda value: numbers.bucket(value, [-1, 1, 6])["bucket"],
        cases,
        "double",
    )
    check(
        spark,
        lambda value: numbers.bucket(value, [-1, 1], include_lowest=True)["bucket"],
        {-1.0: 1},
        "double",
    )
