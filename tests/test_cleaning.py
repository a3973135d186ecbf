import math
from riskloom.operators import cleaning
from riskloom.plans.sizing import create_local_df
from tests.support import at, column, collect_sorted_rows, measure_shuffle_bytes, table


def clean_values(spark, values, data_type):
    df = create_local_df(
        spark,
        [(n, n, value) for n, value in enumerate(values)],
        f"row_id int, other int, x {data_type}",
    )
    return column(cleaning.clean(df).rows, "x")


def test_dedup_keeps_smallest_id_and_treats_nan_as_null(spark):
    rows = [
        (5, 1.0, "x"),
        (2, 1.0, "x"),
        (3, 1.0, "X"),
        (9, math.nan, None),
        (7, None, None),
    ]
    df = create_local_df(spark, rows, "row_id int, a double, `b.c` string")
    assert collect_sorted_rows(cleaning.drop_duplicates(df)) == [
        (2, 1.0, "x"),
        (3, 1.0, "X"),
        (7, None, None),
    ]
    assert collect_sorted_rows(cleaning.drop_duplicates(df, subset=["a"])) == [
        (2, 1.0, "x"),
        (7, None, None),
    ]


def test_report_lists_only_columns_with_missing_values(spark):
    df = create_local_df(
        spark,
        [(1.0, "", None), (math.nan, "", None), (3.0, "", 1)],
        "a double, b string, c int",
    )
    assert collect_sorted_rows(cleaning.missing_value_report(df)) == [
        ("a", 1, 33.333, 2),
        ("c", 2, 66.667, 1),
    ]


def test_imputes_numeric_columns_with_exact_median(spark):
    assert clean_values(spark, [1.0, None, 4.0, math.nan], "double") == [
        1.0,
        2.5,
        4.0,
        2.5,
    ]
    assert clean_values(spark, [0, 1, None], "int") == [0, 1, 0]


def test_imputes_non_numeric_columns_with_smallest_mode(spark):
    assert clean_values(spark, ["b", "a", "b", "a", "c", None], "string")[-1] == "a"
    assert clean_values(spark, ["", "", "a", None, None, None], "string")[-1] == ""
    dst_gap_timestamp = at(9 * 24 + 2.5 + 1e-7)
    timestamps = [at(999), dst_gap_timestamp, None]
    assert clean_values(spark, timestamps, "timestamp_ntz")[-1] == dst_gap_timestamp


def test_drops_column_only_when_more_than_half_missing(spark):
    assert clean_values(spark, [None, None, 1.0, 3.0], "double") == [2.0, 2.0, 1.0, 3.0]
    assert clean_values(spark, [None, None, None, 1.0], "double") == [None] * 4


def test_computes_statistics_after_dedup_and_keeps_imputed_duplicates(spark):
    df = create_local_df(
        spark, enumerate([9.0, 9.0, 9.0, 1.0, 2.0, None]), "row_id int, x double"
    )
    assert collect_sorted_rows(cleaning.clean(df).rows) == [
        (0, 9.0),
        (3, 1.0),
        (4, 2.0),
        (5, 2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert clean_values(spark, [], "double") == []


def test_cleaning_shuffles_only_duplicate_candidates(spark):
    value_exprs = [
        f"double(xxhash64(id % 19900, {index})) AS v{index}" for index in range(30)
    ]
    df = spark.range(20_000, numPartitions=2).selectExpr("id AS row_id", *value_exprs)
    results = []
    assert (
        measure_shuffle_bytes(spark, lambda: results.append(cleaning.clean(df)))
        < 20_000 * 30
    )
    assert column(results[0].rows.select("row_id"), "row_id") == list(range(19_900))


def test_cleaning_compares_values_not_hashes(spark, any_limits):
    # Hashing skips nulls, so the first two rows collide.
    edge_case_rows = [
        (1.0, None),
        (None, 1.0),
        (math.nan, 1.0),
        (-0.0, 2.0),
        (0.0, 2.0),
        (-0.0, 3.0),
    ]
    duplicate_rows = [(float(index // 2), 9.0) for index in range(200)]
    df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(edge_case_rows + duplicate_rows)],
        "row_id int, a double, b float",
    )
    cleaned_df = cleaning.clean(df).rows
    assert cleaned_df.dtypes == df.dtypes and column(cleaned_df, "row_id") == [
        0,
        1,
        3,
        5,
        *range(6, 206, 2),
    ]
    assert [str(value) for value in column(cleaned_df, "a")[2:4]] == ["0.0", "0.0"]
