"""Read Parquet or CSV inputs with their declared schema, and write tables and reports."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from riskloom.functions.names import quoted
from riskloom.functions.parsing import parse_ip_address
from riskloom.plans.concurrency import map_concurrently
from riskloom.plans.scratch import Store, materialize
from riskloom.plans.sizing import broadcast_if_small, materialize_summary
from riskloom.plans.skew import running_totals
from riskloom.settings import ROW_ID
from riskloom.sources import files
from riskloom.sources.layouts import Layout

# Quotes are escaped by doubling, as in RFC 4180. Setting nullValue to a sentinel that never occurs
# reads empty fields as null while preserving quoted empty strings.
CSV_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "nullValue": "\0",
}
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class MissingColumnsError(KeyError):
    """Raised when a table is missing required columns."""

    def __str__(self) -> str:
        return self.args[0]


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    actual_columns = set(df.columns)
    if missing_columns := [
        name for name in required_columns if name not in actual_columns
    ]:
        raise MissingColumnsError(
            f"Columns missing from {input_name}: {', '.join(missing_columns)}."
        )


def table_path(data_dir: str, layout: Layout) -> str:
    """Return the Parquet path of the layout's table under ``data_dir``."""
    return f"{data_dir}/{layout.name}.parquet"


def read_table_from_dir(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    """Read the layout's table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, layout), layout)


def is_csv_source(spark: SparkSession, path: str) -> bool:
    return ".csv" in (files.find_first_data_file(spark, path) or path).lower()


def read_table(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a Parquet or CSV file, directory or glob and conform it to ``layout``.

    CSV schemas are not inferred. Payment tables without a ``row_id`` column are assigned IDs in
    file order. Fails fast with ``FileNotFoundError`` or ``MissingColumnsError``.
    """
    files.require_path(spark, path, layout.name)
    is_csv = is_csv_source(spark, path)
    raw_df = (
        spark.read.csv(path, **CSV_READ_OPTIONS) if is_csv else spark.read.parquet(path)
    )
    if layout.columns[0] == ROW_ID and ROW_ID not in map(str.lower, raw_df.columns):
        raw_df = add_row_ids_in_file_order(raw_df, ROW_ID)
    return normalize_export(raw_df, layout, path)


def normalize_export(raw_df: DataFrame, layout: Layout, path: str) -> DataFrame:
    """Normalize the column names of a batch or streaming export and conform it to ``layout``."""
    headers = [name.strip().lower() for name in raw_df.columns]
    aliases = {
        alias: name for alias, name in layout.aliases.items() if name not in headers
    }
    renamed_df = raw_df.toDF(*(aliases.get(name, name) for name in headers))
    require_columns(
        renamed_df,
        [name for name in layout.columns if name not in layout.optional],
        path,
    )
    return conform_to_layout(renamed_df, layout)


def conform_to_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Select and cast the layout's columns. NaN, unparseable values and missing columns become null."""
    if (
        dict(df.dtypes).get("ip_address") == "string"
        and layout.types.get("ip_address") == "double"
    ):
        df = df.withColumn("ip_address", parse_ip_address(col("ip_address")))
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            _build_cast_expr(name, dtypes.get(name), target_type)
            for name, target_type in layout.types.items()
        )
    )


def _build_cast_expr(name: str, source_type: str | None, target_type: str) -> str:
    expr = quoted(name) if source_type else "NULL"
    if source_type == "string" and target_type in ("int", "bigint"):
        # Integer columns that contain nulls are exported as floats (e.g. 31.0), so cast via decimal.
        expr = f"try_cast({expr} AS decimal(38, 6))"
    if source_type != target_type:
        expr = f"try_cast({expr} AS {target_type})"
    if target_type == "double":
        expr = f"nanvl({expr}, NULL)"
    return f"{expr} AS {quoted(name)}"


def add_row_ids_in_file_order(
    scan_df: DataFrame, id_column: str, store: Store = materialize
) -> DataFrame:
    """Add sequential zero-based IDs to a file scan, ordered by file path and then position in the file.

    The scan is materialized once so that IDs are stable across task retries. After that, only one row
    per file split is shuffled.
    """
    split_keys = ["_path", "_offset"]
    position_columns = {
        "_path": col("_metadata.file_path"),
        "_offset": col("_metadata.file_block_start"),
        "_position": monotonically_increasing_id(),
    }
    rows_df = store(scan_df.withColumns(position_columns))
    splits_df = materialize_summary(
        rows_df.groupBy(*split_keys).agg(
            count("*").alias("_rows"), F.max("_position").alias("_last")
        )
    )
    split_ends_df = broadcast_if_small(
        running_totals(splits_df, [], split_keys, {"_end": col("_rows")})
    )
    row_id = col("_end") - 1 - (col("_last") - col("_position"))
    return rows_df.join(split_ends_df, split_keys).select(
        row_id.alias(id_column), *map(quoted, scan_df.columns)
    )


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if the first data file at ``path`` is not a Spark part file."""
    existing_file = files.find_first_data_file(df.sparkSession, path)
    if existing_file and not existing_file.startswith("part-"):
        raise FileExistsError(
            f"Will not replace {path}: it holds {existing_file}, which no job wrote."
        )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>.parquet``, overwriting any previous output, and read it back."""
    path = f"{output_dir}/{name}.parquet"
    _safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to ``<output_dir>/<name>.csv`` as CSV files with a header."""
    path = f"{output_dir}/{name}.csv"
    _safe_overwrite_writer(df, path).options(**_CSV_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).csv(path)


def write_json(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>.json`` as JSON Lines and read it back."""
    path = f"{output_dir}/{name}.json"
    _safe_overwrite_writer(df, path).json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_reports(reports: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write the reports concurrently, each to ``<output_dir>/reports/<name>.csv``."""
    spark = next(iter(reports.values())).sparkSession
    map_concurrently(
        spark,
        lambda name: write_csv(reports[name], f"{output_dir}/reports", name),
        reports,
    )
