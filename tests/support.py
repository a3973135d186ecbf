"""Helpers that build small tables and compare results."""

import math
import random
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.plans.sizing import create_local_df
from riskloom.sources.layouts import Layout

START = datetime(2024, 3, 1)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def table(spark: SparkSession, layout: Layout, *rows: dict) -> DataFrame:
    """Build a DataFrame with the layout's schema. The first column defaults to the row index, the rest to null."""
    indexed_rows = [{layout.columns[0]: index, **row} for index, row in enumerate(rows)]
    return create_local_df(
        spark,
        [[row.get(name) for name in layout.columns] for row in indexed_rows],
        layout.schema,
    )


def make_edge_case_purchases(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate synthetic purchases with skewed device and user keys, nulls, tied timestamps and exact 24-hour gaps."""
    rng = random.Random(seed)

    def make_purchase(row_id: int) -> dict:
        hour = rng.randrange(0, 120, 4)
        return {
            "row_id": row_id,
            "user_id": rng.choice(
                [1, rng.randrange(n_rows // 3), rng.randrange(n_rows)]
            ),
            "signup_time": rng.choice([None, at(hour - 1), at(-50), at(-90), at(-900)]),
            "purchase_time": None if rng.random() < 0.1 else at(hour),
            "purchase_value": rng.choice([math.nan, 0.0, 9.99, 25.0, 140.0]),
            "device_id": rng.choice(
                [
                    "HOT",
                    "HOT",
                    "HOT",
                    "hot",
                    "",
                    None,
                    f"D{rng.randrange(9)}",
                    f"E{row_id}",
                ]
            ),
            "ip_address": rng.choice([None, 5.5, 15.0, 99.0]),
            "is_fraud": rng.choice([0, 0, 0, 1, None]),
        }

    return [make_purchase(row_id) for row_id in range(n_rows)]


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def average_precision(labels, scores) -> float:
    """Compute average precision by definition: mean precision using each fraud row's score as the threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def distance_matrix(vectors) -> np.ndarray:
    """Return pairwise Euclidean distances with the diagonal set to infinity."""
    vectors = np.asarray(vectors)
    distances = np.array(
        [np.sqrt(np.square(vectors - vector).sum(axis=1)) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def assert_attributions_add_up(rows: list[Row]) -> None:
    """Assert that exactly the test rows have attributions, which sum with the base value to the score's logit."""
    for row in rows:
        assert (
            (row.attributions is None)
            == (row.base_value is None)
            == (row.split == "train")
        )
        if row.attributions:
            margin = row.base_value + sum(row.attributions.values())
            assert math.isclose(1 / (1 + math.exp(-margin)), row.score, abs_tol=1e-9)


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return spark.read.csv(
        f"{output_dir}/reports/{name}.csv", header=True, inferSchema=True
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file or directory in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    column_types = [
        [_normalize_type(field.type) for field in data.schema]
        for data in (actual, expected)
    ]
    assert (
        column_types[0] == column_types[1]
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )

    def to_sorted_rows(result: pa.Table) -> list[tuple]:
        return sorted(
            zip(*result.select(sort_columns).to_pydict().values()), key=_sort_key
        )

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def _normalize_type(data_type: pa.DataType) -> str:
    """Return a type name common to Spark and DuckDB, omitting nested fields because their names differ."""
    return str(data_type).partition("<")[0].removeprefix("large_")


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, str(value) if isinstance(value, (list, dict)) else value)
        for value in row
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def measure_shuffle_bytes(spark, action):
    """Return the total size in bytes of the shuffle files the local session writes while ``action`` runs."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        file_sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
