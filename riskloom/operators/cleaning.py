"""Deduplicate rows and handle missing values."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from riskloom.functions.names import quoted_col, quoted
from riskloom.functions.numbers import percentage
from riskloom.operators.quantiles import exact_medians, exact_quantiles, melt
from riskloom.plans.concurrency import map_concurrently, run_concurrently
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import fits_broadcast, create_local_df
from riskloom.plans.skew import fits_one_task
from riskloom.settings import ROW_ID
from riskloom.sources.layouts import CARD_PAYMENTS, PURCHASES
from riskloom.sources.tables import conform_to_layout

KEEP = "keep"
DROP = "drop"
MEDIAN = "median"
MODE = "mode"

_BROADCAST_HASH_BYTES = 48


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise include NaN in counts and averages and sort it above all numbers."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def drop_duplicates(
    df: DataFrame, subset: Sequence[str] | None = None, row_id: str = ROW_ID
) -> DataFrame:
    """Deduplicate on ``subset``, keeping the row with the smallest ID. Nulls compare as equal.

    ``subset`` defaults to all columns except the ID. With or without it, each task deduplicates locally
    before the shuffle, so heavily duplicated rows do not cause skew.
    """
    df = nan_to_null(df)
    if subset is None:
        data_cols = [quoted(name) for name in df.columns if name != row_id]
        return (
            df.groupBy(*data_cols)
            .agg(F.min(row_id).alias(row_id))
            .select(*map(quoted, df.columns))
        )
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, subset)).orderBy(row_id)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Like :func:`drop_duplicates`, but shuffle only rows with duplicate hashes if those hashes can be broadcast."""
    # Grouping normalizes -0.0 to 0.0; adding 0 does the same for rows that bypass the aggregation.
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    df = nan_to_null(df).withColumns(
        {
            name: quoted_col(name) + lit(0).cast(df.schema[name].dataType)
            for name in float_cols
        }
    )
    row_hash = xxhash64(
        struct(*(quoted(name) for name in df.columns if name != ROW_ID))
    )
    duplicate_hashes = materialize(
        df.groupBy(row_hash.alias("_hash")).count().filter("count > 1").drop("count"),
        "repeated",
    )
    if not fits_broadcast(
        duplicate_hashes, duplicate_hashes.count() * _BROADCAST_HASH_BYTES
    ):
        return drop_duplicates(df)
    candidates_df, unique_df = (
        df.join(broadcast(duplicate_hashes), row_hash == col("_hash"), how)
        for how in ("left_semi", "left_anti")
    )
    return unique_df.union(drop_duplicates(candidates_df))


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's ``n_rows``, the ``column_name`` and its ``non_null`` count."""
    count_exprs = [f"count({quoted(name)}) AS {quoted(name)}" for name in df.columns]
    totals_df = nan_to_null(df).selectExpr("count(*) AS _rows", *count_exprs)
    return totals_df.unpivot(
        "_rows", None, "column_name", "non_null"
    ).withColumnRenamed("_rows", "n_rows")


def missing_value_report(df: DataFrame) -> DataFrame:
    """Return the missing count and percentage for each incomplete column, ranked by ``place`` (1 is most missing)."""
    missing_count = col("n_rows") - col("non_null")
    return (
        non_null_counts(df)
        .filter(missing_count > 0)
        .select(
            "column_name",
            missing_count.alias("missing"),
            percentage(missing_count, col("n_rows")).alias("missing_pct"),
            F.row_number()
            .over(Window.partitionBy("n_rows").orderBy("non_null", "column_name"))
            .alias("place"),
        )
    )


@dataclass(frozen=True)
class ColumnPolicy:
    """Missing-value treatment for one column. ``fill`` is a number for a median and a string for a mode."""

    name: str
    data_type: DataType
    null_share: float
    treatment: str
    fill: float | str | None

    def filled(self) -> Column:
        return coalesce(quoted_col(self.name), lit(self.fill).cast(self.data_type))


@dataclass(frozen=True)
class MissingValuePolicy:
    """Missing-value treatments fitted on ``n_rows`` rows, applicable to any DataFrame with the same columns."""

    n_rows: int
    columns: tuple[ColumnPolicy, ...]

    @property
    def dropped(self) -> list[str]:
        return [column.name for column in self.columns if column.treatment == DROP]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Dropped columns are set to null, so the schema never depends on the data."""
        imputed_cols = {
            column.name: column.filled()
            for column in self.columns
            if column.treatment in (MEDIAN, MODE)
        }
        null_cols = {
            name: lit(None).cast(df.schema[name].dataType) for name in self.dropped
        }
        return nan_to_null(df).withColumns(imputed_cols | null_cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per column, with its fill value in the ``fill_*`` field that matches its type."""
        rows = []
        for column in self.columns:
            is_temporal = isinstance(
                column.data_type, (DateType, TimestampNTZType, TimestampType)
            )
            fill_kind = (
                "number"
                if column.treatment == MEDIAN
                else "time" if is_temporal else "text"
            )
            fill_values = [
                column.fill if fill_kind == kind else None
                for kind in ("number", "text", "time")
            ]
            rows.append(
                (column.name, column.null_share, column.treatment, *fill_values)
            )
        schema = (
            "column_name string, null_share double, treatment string, "
            "fill_number double, fill_text string, fill_time string"
        )
        return create_local_df(spark, rows, schema).withColumn(
            "fill_time", col("fill_time").cast("timestamp_ntz")
        )


def fit_missing_value_policy(
    df: DataFrame, max_null_share: float = 0.5, row_id: str = ROW_ID
) -> MissingValuePolicy:
    """Decide whether to keep, drop or impute each column.

    Columns whose fraction of nulls exceeds ``max_null_share`` are dropped. Numeric columns are imputed
    with the exact median, rounded down for integral types. Other columns use the mode, with ties broken
    by the smallest value. Columns without nulls need no computation beyond the initial count.
    """
    df = nan_to_null(df.drop(row_id))
    n_rows, *valid_counts = df.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in df.columns)
    ).first()
    null_shares = {
        name: (n_rows - count) / max(n_rows, 1)
        for name, count in zip(df.columns, valid_counts)
    }
    types = {field.name: field.dataType for field in df.schema}
    treatments = {
        name: _choose_treatment(null_shares[name], types[name], max_null_share)
        for name in df.columns
    }
    numeric_counts = {
        name: count
        for name, count in zip(df.columns, valid_counts)
        if treatments[name] == MEDIAN
    }

    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: _compute_medians(df, numeric_counts, n_rows),
        lambda: _compute_modes(
            df, [name for name in treatments if treatments[name] == MODE]
        ),
    )
    fill_values = medians | modes
    columns = (
        ColumnPolicy(
            name,
            types[name],
            null_shares[name],
            treatments[name],
            fill_values.get(name),
        )
        for name in types
    )
    return MissingValuePolicy(n_rows, tuple(columns))


def _choose_treatment(
    null_share: float, data_type: DataType, max_null_share: float
) -> str:
    if null_share > max_null_share:
        return DROP
    if null_share == 0:
        return KEEP
    return MEDIAN if isinstance(data_type, NumericType) else MODE


def _compute_medians(
    df: DataFrame, numeric_counts: Mapping[str, int], n_rows: int
) -> dict[str, float]:
    if not (columns := list(numeric_counts)):
        return {}
    integral_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, IntegralType)
    ]
    if not fits_one_task(df, n_rows):
        medians = exact_medians(df, numeric_counts)
        return {
            name: float(math.floor(median)) if name in integral_cols else median
            for name, median in medians.items()
        }
    medians_df = exact_quantiles(
        melt(df, columns), ["column_name"], {"median": 0.5}, group_rows=n_rows
    )
    fill_value = when(
        col("column_name").isin(integral_cols), floor("median")
    ).otherwise(col("median"))
    return dict(medians_df.select("column_name", fill_value).collect())


def _compute_modes(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Compute each column's mode separately to keep shuffled rows narrow and avoid sorting them."""

    def compute_mode(name: str) -> str | None:
        counts_df = (
            df.select(quoted_col(name).alias("value")).dropna().groupBy("value").count()
        )
        top_rows = (
            counts_df.orderBy(desc("count"), "value")
            .limit(1)
            .select(col("value").cast("string"))
            .collect()
        )
        return top_rows[0][0] if top_rows else None

    return map_concurrently(df.sparkSession, compute_mode, columns)


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned rows, which are cheap to re-read, and the policy used to impute them."""

    rows: DataFrame
    policy: MissingValuePolicy

    def without_dropped_columns(self) -> DataFrame:
        return self.rows.drop(*self.policy.dropped)


def clean(
    df: DataFrame, max_null_share: float = 0.5, unused: Sequence[str] = ()
) -> CleaningResult:
    """Deduplicate rows, then impute missing values using statistics from the deduplicated data.

    ``unused`` columns take part in deduplication but are dropped before materialization and imputation.
    ``df`` is scanned more than once.
    """
    deduplicated_df = materialize(_distinct_rows(df).drop(*unused), "distinct")
    policy = fit_missing_value_policy(deduplicated_df, max_null_share)
    return CleaningResult(policy.apply(deduplicated_df), policy)


def clean_purchases(purchases: DataFrame, unused: Sequence[str] = ()) -> CleaningResult:
    """Cast shop purchases to their schema and clean them. Age is cast to double, as its median may be fractional."""
    typed_df = conform_to_layout(purchases, PURCHASES).withColumn(
        "age", col("age").cast("double")
    )
    return clean(typed_df, unused=unused)


def clean_cards(payments: DataFrame, unused: Sequence[str] = ()) -> CleaningResult:
    """Cast card payments to their schema and clean them."""
    return clean(conform_to_layout(payments, CARD_PAYMENTS), unused=unused)
