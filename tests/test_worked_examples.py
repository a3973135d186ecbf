"""Check reports on small datasets against hand-calculated values."""

import pytest
from pyspark.sql.functions import col, desc

from riskloom.jobs.exploration import explore_shop
from riskloom.operators import metrics, outcomes, profiling
from riskloom.plans.sizing import create_local_df
from riskloom.sources.layouts import PURCHASES
from tests.support import at, physical_plan, read_report, collect_sorted_rows, table

SCHEMA = "row_id bigint, user_id bigint, device_id string, amount double, is_fraud int, score double, predicted int"
ROWS = [
    (1, 10, "A", 5.0, 1, 0.9, 1),
    (2, 11, "A", 7.0, 0, 0.8, 1),
    (3, 11, "A", 1.0, 1, 0.4, 0),
    (4, 12, "B", 3.0, 1, 0.4, 0),
    (5, 13, None, 20.0, 0, 0.1, 0),
    (6, 13, None, 20.0, 0, 0.1, 0),
]


@pytest.fixture
def payments(spark):
    return create_local_df(spark, ROWS, SCHEMA)


@pytest.fixture
def importances(spark):
    rows = [("d", 0, "a", 0.1, 6.0), ("d", 1, "b", 0.6, 1.0), ("d", 2, "c", 0.3, 1.0)]
    schema = "dataset string, input_no int, feature string, gain double, mean_abs_attribution double"
    return create_local_df(spark, rows, schema)


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_table_overview_and_duplicate_counts(payments):
    overview_df = profiling.table_overview(payments.select("device_id", "amount"))
    assert collect_sorted_rows(overview_df) == [
        ("amount", "double", 6, 6),
        ("device_id", "string", 4, 6),
    ]
    assert collect_sorted_rows(profiling.duplicate_counts(payments)) == [(6, 5, 1)]


def test_counts_and_fraud_rates_per_category(payments):
    expected = [("device_id", "A", 3, 2 / 3), ("device_id", "B", 1, 1.0)]
    assert (
        collect_sorted_rows(profiling.level_profile(payments, ["device_id"]))
        == expected
    )


def test_shared_devices_require_non_null_id_and_multiple_purchases(payments):
    shared_df = profiling.shared_devices(
        payments.withColumn("purchase_time", col("row_id"))
    )
    assert collect_sorted_rows(shared_df) == [("A", 3, 2, 2, 1, 3)]


def test_proportions_and_summary_statistics_per_class(payments):
    assert collect_sorted_rows(
        profiling.share_by_class(payments, col("amount") <= 3)
    ) == [(0, 3, 0, 0.0), (1, 3, 2, 2 / 3)]
    values_df = payments.selectExpr(
        "is_fraud", "'amount' AS column_name", "amount AS value"
    )
    summary_df = profiling.describe(values_df, ["is_fraud"]).select(
        "is_fraud", "mean", "median", "q25"
    )
    assert collect_sorted_rows(summary_df) == approx_rows(
        (0, 47 / 3, 20, 13.5), (1, 3, 3, 2)
    )


def test_top_rows_breaks_ties_by_secondary_sort_key(payments):
    top_df = profiling.top_rows(payments, [desc("amount"), desc("row_id")], 3)
    assert collect_sorted_rows(top_df.select("place", "row_id")) == [
        (1, 6),
        (2, 5),
        (3, 2),
    ]


def test_precision_recall_curve_has_one_point_per_distinct_score(payments):
    assert collect_sorted_rows(metrics.precision_recall_curve(payments)) == approx_rows(
        (1, 0.9, 1, 0, 1, 1 / 3, 0.5),
        (2, 0.8, 1, 1, 0.5, 1 / 3, 0.5),
        (3, 0.4, 3, 1, 0.75, 1, 0.5),
        (4, 0.1, 3, 3, 0.5, 1, 0.5),
    )


def test_fold_summary_uses_population_stddev(spark):
    folds_df = create_local_df(
        spark,
        [[0.5] * 5, [0.75] * 5],
        ", ".join(f"{name} double" for name in metrics.METRICS),
    )
    assert collect_sorted_rows(
        metrics.summary_table(metrics.summarize_folds(folds_df), [])
    ) == [("0.6250 ± 0.1250",) * 5]


def test_amount_profile_and_extreme_cases_per_outcome(payments):
    expected = approx_rows(
        ("caught", 1, 5, 5), ("legitimate", 3, 20, 47 / 3), ("missed", 2, 2, 2)
    )
    assert collect_sorted_rows(outcomes.amount_profile(payments)) == expected
    cases_df = outcomes.extreme_cases(payments).select("row_id", "outcome")
    assert collect_sorted_rows(cases_df) == [
        (1, "true_positive"),
        (2, "false_positive"),
        (3, "false_negative"),
        (5, "true_negative"),
    ]
    assert "Window" not in physical_plan(cases_df)


def test_exploration_job_writes_histograms_and_box_plot_statistics(
    spark, tmp_path, output
):
    common_fields = {
        "signup_time": at(0),
        "purchase_time": at(1),
        "age": 30,
        "ip_address": 1.0,
        "is_fraud": 0,
    }
    categorical_fields = {
        "device_id": "D",
        "channel": "Ads",
        "browser": "Nuvik",
        "sex": "F",
    }
    rows = [
        common_fields
        | categorical_fields
        | {"user_id": value, "purchase_value": float(value)}
        for value in (0, 1, 2, 3, 80)
    ]
    table(spark, PURCHASES, *rows).write.parquet(f"{tmp_path}/purchases")
    explore_shop(spark, f"{tmp_path}/purchases", output)

    histogram_df, box_plot_df = (
        read_report(spark, output, name).filter("column_name = 'purchase_value'")
        for name in ("shop_histograms", "shop_box_statistics")
    )
    assert collect_sorted_rows(
        histogram_df.filter("n_rows > 0").select("lo", "hi", "n_rows")
    ) == [(0, 2, 2), (2, 4, 2), (78, 80, 1)]
    stats_df = box_plot_df.select(
        "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )
    assert collect_sorted_rows(stats_df) == [(1, 2, 3, 0, 3, 1)]
