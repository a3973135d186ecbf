import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from riskloom.jobs import exploration
from riskloom.operators import profiling
from riskloom.operators.quantiles import exact_quantiles, melt
from riskloom.plans.sizing import create_local_df
from riskloom.queries import profiling as queries
from riskloom.sources.layouts import CARD_PAYMENTS
from riskloom.sources.tables import read_table_from_dir
from tests.support import column, collect_sorted_rows

QUANTILES = {"least": 0.0, "tenth": 0.1, "median": 0.5, "upper": 0.75, "most": 1.0}


def numbers(spark, *values):
    return melt(
        create_local_df(
            spark, [(value, 1) for value in values], "x double, is_fraud int"
        ),
        ["x"],
        ["is_fraud"],
    )


def test_quantiles_are_exact_after_multiple_refinement_passes(
    spark, tight_limits, tmp_path
):
    rng = np.random.default_rng(1)
    groups = {
        "long tail": rng.lognormal(0, 4, 500_000),
        "mostly one value": np.where(
            rng.random(40_000) < 0.6, 7.0, rng.normal(7, 1, 40_000)
        ),
        "two values": np.repeat([1.0, 2.0], 5_000),
        "sorted": np.arange(4_002.0),
        None: np.array([3.0, 1.0]),
    }
    names = [name for name, values in groups.items() for _ in values]
    pq.write_table(
        pa.table({"name": names, "value": np.concatenate(list(groups.values()))}),
        tmp_path / "v.parquet",
    )
    df = spark.read.parquet(f"{tmp_path}/v.parquet").repartition(7)
    actual = {
        name: quantiles
        for name, *quantiles in exact_quantiles(df, ["name"], QUANTILES).collect()
    }
    for name, group in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(group, list(QUANTILES.values())), rel=1e-12
        )


def test_describe_keeps_group_with_only_missing_values(spark):
    assert collect_sorted_rows(profiling.describe(numbers(spark, None, math.nan))) == [
        ("x", 2, 0, *[None] * 7)
    ]


def test_histogram_includes_empty_bins_and_rightmost_edge(spark):
    histogram_df = profiling.histograms(numbers(spark, 0.0, 1.0, 8.0, None), {"x": 4})
    assert collect_sorted_rows(histogram_df.drop("column_name")) == [
        (0, 0, 2, 2),
        (1, 2, 4, 0),
        (2, 4, 6, 0),
        (3, 6, 8, 1),
    ]


def test_histogram_of_constant_column_spans_one_unit(spark):
    histogram_df = profiling.histograms(numbers(spark, 3.0, 3.0), {"x": 2})
    assert collect_sorted_rows(histogram_df.drop("column_name")) == [
        (0, 2.5, 3.0, 0),
        (1, 3.0, 3.5, 2),
    ]
    assert profiling.histograms(numbers(spark, None), {"x": 2}).count() == 0


def test_box_plot_whiskers_exclude_outliers_and_clamp_to_quartiles(spark):
    (stats,) = profiling.box_statistics(numbers(spark, 1.0, 1.0, 1.0, 101.0)).collect()
    assert (
        stats.q1,
        stats.q3,
        stats.whisker_low,
        stats.whisker_high,
        stats.outliers,
    ) == (1.0, 26.0, 1.0, 26.0, 1)


def test_constant_columns_have_null_correlation(spark):
    df = spark.range(999, numPartitions=7).selectExpr(
        "id AS a", "id AS b", "0.1D AS c", "int(id % 2) AS is_fraud"
    )
    assert column(
        profiling.label_correlations(df, ["c"]), "pearson", "column_name"
    ) == [None]
    assert collect_sorted_rows(profiling.redundancy_audit(df, ["c", "b", "a"])) == [
        ("a", "b", True, False, False, pytest.approx(1.0)),
        ("a", "c", False, False, True, None),
        ("b", "c", False, False, True, None),
    ]


def test_unlabelled_rows_count_only_toward_the_total(spark):
    labels = create_local_df(
        spark, [(0,), (0,), (0,), (1,), (None,), (None,)], "is_fraud int"
    )
    assert collect_sorted_rows(profiling.class_distribution(labels)) == [
        (0, 3, 50.0, 1.0),
        (1, 1, 16.667, 3.0),
    ]


def test_null_and_out_of_range_values_share_separate_bucket(spark):
    df = create_local_df(
        spark, [(-1.0, 1), (None, 0), (1.0, 1), (0.5, None)], "gap double, is_fraud int"
    )
    rates = profiling.rate_by_bucket(df, col("gap"), [-1, 1, 6])
    assert collect_sorted_rows(rates) == [
        (0, None, None, 2, 1, 0.5),
        (1, -1.0, 1.0, 1, 1, 1.0),
    ]


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    cards = read_table_from_dir(spark, data_dir, CARD_PAYMENTS).toArrow()
    estimates = queries.approx_card_quantiles(spark, data_dir).collect()
    assert len(estimates) == 30 * 5
    for row in estimates:
        values = np.sort(cards[row.column_name].drop_null().to_numpy())
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert row.n_values == len(values)
        assert (
            np.abs(ranks - len(values) * row.quantile_pct / 100).min()
            <= 0.001 * len(values) + 1
        )


def test_missing_card_data_is_skipped_but_missing_shop_data_raises(
    spark, tmp_path, output, caplog
):
    assert (
        exploration.explore_cards(spark, f"{tmp_path}/absent.csv", output).count() == 0
    )
    assert "skipping" in caplog.text
    with pytest.raises(FileNotFoundError):
        exploration.explore_shop(spark, f"{tmp_path}/absent.csv", output)
