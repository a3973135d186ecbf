from datetime import timedelta
from operator import itemgetter

import pytest
from riskloom.operators import features
from riskloom.queries import inputs
from riskloom.sources.layouts import PURCHASES
from riskloom.sources.tables import write_csv
from tests.support import (
    at,
    column,
    make_edge_case_purchases,
    physical_plan,
    collect_sorted_rows,
    table,
)


def test_time_features_count_weekdays_from_monday(spark):
    rows = [
        {"signup_time": at(0), "purchase_time": at(hours)} for hours in (5.5, 72, -1)
    ] + [{"purchase_time": at(48)}]
    features_df = features.with_time_features(table(spark, PURCHASES, *rows))
    assert collect_sorted_rows(
        features_df.select("row_id", "hour_of_day", "day_of_week", "time_since_signup")
    ) == [
        (0, 5, 4, 5.5),
        (1, 0, 0, 72.0),
        (2, 23, 3, -1.0),
        (3, 0, 6, None),
    ]


@pytest.mark.parametrize(
    "window, expected", [(24, [1, 2, 3, 3, 2]), (1.5, [1, 2, 3, 1, 2])]
)
def test_velocity_window_excludes_lower_bound(spark, window, expected):
    purchases_df = table(
        spark,
        PURCHASES,
        *({"device_id": "D", "purchase_time": at(hour)} for hour in (0, 1, 1, 24, 25)),
    )
    assert (
        column(
            features.with_device_velocity(purchases_df, window),
            f"device_velocity_{int(window)}h",
        )
        == expected
    )


def test_features_match_reference_implementation(spark, any_limits):
    rows = make_edge_case_purchases(150)
    sort_key = itemgetter("purchase_time", "row_id")

    def get_window_rows(row, key, point_in_time=False):
        partition_rows = [
            other for other in rows if row[key] is not None and other[key] == row[key]
        ]
        if not point_in_time:
            return partition_rows
        timestamped_rows = [
            other
            for other in partition_rows
            if other["purchase_time"] and row["purchase_time"]
        ]
        return [other for other in timestamped_rows if sort_key(other) <= sort_key(row)]

    def get_distinct_users(group):
        return {other["user_id"] for other in group}

    def get_device_purchases_24h(row):
        history = get_window_rows(row, "device_id", point_in_time=True)
        return [
            other
            for other in history
            if row["purchase_time"] - other["purchase_time"] < timedelta(hours=24)
        ]

    definitions = {
        "user_transaction_count": lambda row: get_window_rows(row, "user_id"),
        "device_transaction_count": lambda row: get_window_rows(row, "device_id"),
        "device_user_count": lambda row: get_distinct_users(
            get_window_rows(row, "device_id")
        ),
        "device_velocity_24h": get_device_purchases_24h,
        "user_purchases_so_far": lambda row: get_window_rows(
            row, "user_id", point_in_time=True
        ),
        "device_purchases_so_far": lambda row: get_window_rows(
            row, "device_id", point_in_time=True
        ),
        "device_users_so_far": lambda row: get_distinct_users(
            get_window_rows(row, "device_id", point_in_time=True)
        ),
    }
    operators = (
        features.with_activity_features,
        features.with_frequency_features,
        features.with_point_in_time_features,
    )
    for operator in operators:
        actual = (
            operator(table(spark, PURCHASES, *rows))
            .orderBy("row_id")
            .drop(*PURCHASES.columns)
            .toArrow()
        )
        assert actual.num_columns >= 3
        for name, values in actual.to_pydict().items():
            assert values == [len(definitions[name](row)) or None for row in rows], name


def test_shop_features_shuffle_once_by_device_and_once_by_user(spark, data_dir):
    plan = physical_plan(inputs.shop_features(spark, data_dir))
    assert (
        plan.count("Exchange hashpartitioning(device_id")
        == plan.count("Exchange hashpartitioning(user_id")
        == 1
    )
    assert not any(
        slow_operator in plan
        for slow_operator in (
            "Python",
            "NestedLoop",
            "SinglePartition",
            "SortMergeJoin",
        )
    )
