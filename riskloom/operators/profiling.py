"""Descriptive statistics. Each function reduces its input to a small table with map-side aggregation.

The numeric functions take ``values`` in the long format produced by :func:`riskloom.operators.quantiles.melt`,
so any number of columns, even from different tables, can be profiled in the same scans.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from riskloom.functions.names import quoted_col, quoted
from riskloom.functions.numbers import bucket, is_constant, pearson, percentage
from riskloom.operators.cleaning import nan_to_null, non_null_counts
from riskloom.operators.quantiles import QUARTILES, exact_quantiles, melt
from riskloom.plans.combine import join_groups, union_tagged
from riskloom.plans.sizing import broadcast_if_small, limit_sketch_partitions
from riskloom.settings import LABEL, ROW_ID


def _lookup_by_column_name(mapping: Mapping[str, object]) -> Column:
    return create_map(*map(lit, chain.from_iterable(mapping.items())))[
        col("column_name")
    ]


def table_overview(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count, along with the table's row count."""
    data_type = _lookup_by_column_name(dict(df.dtypes)).alias("data_type")
    return non_null_counts(df).select("column_name", data_type, "non_null", "n_rows")


def duplicate_counts(df: DataFrame, row_id: str = ROW_ID) -> DataFrame:
    """Return a single row with ``n_rows``, ``distinct_rows`` and ``duplicate_rows``, ignoring the id column."""
    content = nan_to_null(df.drop(row_id))
    row_counts = content.groupBy(*map(quoted, content.columns)).agg(
        count("*").alias("_copies")
    )
    totals = row_counts.agg(
        coalesce(F.sum("_copies"), lit(0)).alias("n_rows"),
        count("*").alias("distinct_rows"),
    )
    return totals.withColumn("duplicate_rows", col("n_rows") - col("distinct_rows"))


def class_distribution(
    df: DataFrame, by: Sequence[str] = (), label_col: str = LABEL
) -> DataFrame:
    """Compute the row count and percentage per class, and the ``class_weight`` that balances the two classes.

    Unlabelled rows count toward the total but are excluded from the output.
    """
    group_window = Window.partitionBy(*by)
    n_legitimate = F.sum(when(col(label_col) == 0, col("n_rows")).otherwise(0)).over(
        group_window
    )
    return (
        df.groupBy(*by, label_col)
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "pct", percentage(col("n_rows"), F.sum("n_rows").over(group_window))
        )
        .withColumn(
            "class_weight",
            when(col(label_col) == 1, n_legitimate / col("n_rows")).otherwise(1.0),
        )
        .filter(col(label_col).isNotNull())
    )


def share_by_class(
    df: DataFrame, condition: Column, label_col: str = LABEL
) -> DataFrame:
    """Compute ``n_rows`` per class, the number ``matching`` the condition, and their ``share`` of the class."""
    counts = df.groupBy(label_col).agg(
        count("*").alias("n_rows"), count_if(condition).alias("matching")
    )
    return counts.withColumn("share", col("matching") / col("n_rows"))


def level_profile(
    df: DataFrame, columns: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute the row count and fraud rate for every non-null ``level`` of each categorical column."""
    string_df = df.select(
        label_col, *(quoted_col(name).cast("string") for name in columns)
    )
    return (
        string_df.unpivot(label_col, None, "column_name", "level")
        .filter(col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(count("*").alias("n_rows"), avg(label_col).alias("fraud_rate"))
    )


def rate_by_bucket(
    df: DataFrame, value: Column, edges: Sequence[float], label_col: str = LABEL
) -> DataFrame:
    """Compute labelled row count, fraud count and fraud rate per ``(lo, hi]`` bucket; bucket 0 holds unmatched rows."""
    return (
        df.filter(col(label_col).isNotNull())
        .select(label_col, bucket(value, edges).alias("interval"))
        .groupBy(
            coalesce("interval.bucket", lit(0)).alias("bucket"),
            "interval.lo",
            "interval.hi",
        )
        .agg(count("*").alias("n_rows"), count_if(col(label_col) == 1).alias("frauds"))
        .withColumn("fraud_rate", col("frauds") / col("n_rows"))
    )


def shared_devices(purchases: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return devices with multiple purchases, with account and fraud counts and first and last purchase times."""
    return (
        purchases.filter(col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            count("*").alias("n_purchases"),
            count_distinct("user_id").alias("accounts"),
            count_if(col(label_col) == 1).alias("frauds"),
            F.min("purchase_time").alias("first_purchase"),
            F.max("purchase_time").alias("last_purchase"),
        )
        .filter(col("n_purchases") > 1)
    )


def describe(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column and group."""
    group_keys = ["column_name", *by]
    summary = exact_quantiles(
        values,
        group_keys,
        QUARTILES,
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return summary.select(
        *group_keys, "n_rows", "n_values", "mean", "std", "min", *QUARTILES, "max"
    )


def approximate_quantiles(
    values: DataFrame, percentiles: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate column quantiles in one scan. Each is an observed value at most ``rank_error * n_values`` ranks off."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], round(4 / rank_error)
    )
    return (
        limit_sketch_partitions(values)
        .groupBy("column_name")
        .agg(count("value").alias("n_values"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "quantile_pct"))
        .select(
            "column_name",
            "quantile_pct",
            "n_values",
            get("estimates", "place").alias("estimate"),
        )
    )


def histograms(values: DataFrame, bins_by_column: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram over each column's range, with the number of bins from ``bins_by_column``.

    Empty bins are included, the maximum falls in the last bin, and a constant column gets a range of width 1.
    """
    values = values.filter(col("value").isNotNull())
    padding = when(is_constant(col("value")), 0.5).otherwise(0.0)
    ranges = broadcast_if_small(
        values.groupBy("column_name")
        .agg(
            (F.min("value") - padding).alias("start"),
            (F.max("value") + padding).alias("end"),
        )
        .withColumn("bins", _lookup_by_column_name(bins_by_column))
    )
    start = col("start")
    span = col("end") - col("start")
    n_bins = col("bins")
    bin_index = least(
        floor(try_divide((col("value") - start) * n_bins, span)), n_bins - 1
    )
    return (
        values.join(ranges, "column_name")
        .groupBy(*ranges.columns, bin_index.cast("int").alias("bin"))
        .count()
        .groupBy(*ranges.columns)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), n_bins - 1)))
        .select(
            "column_name",
            "bin",
            (start + col("bin") * span / n_bins).alias("lo"),
            (start + (col("bin") + 1) * span / n_bins).alias("hi"),
            coalesce(col("counts")[col("bin")], lit(0)).alias("n_rows"),
        )
    )


def box_statistics(values: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Compute quartiles, whiskers (the furthest values within 1.5 IQR) and outlier counts per column and class."""
    group_keys = ["column_name", label_col]
    values = values.dropna(subset=[label_col, "value"])
    quartiles = broadcast_if_small(
        exact_quantiles(values, group_keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_low_outlier = value < q1 - 1.5 * (q3 - q1)
    is_high_outlier = value > q3 + 1.5 * (q3 - q1)
    return (
        join_groups(values, quartiles, group_keys)
        .groupBy(*group_keys, "q1", "median", "q3")
        .agg(
            count("*").alias("n_rows"),
            least(F.min(when(~is_low_outlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(~is_high_outlier, value)), q3).alias("whisker_high"),
            count_if(is_low_outlier | is_high_outlier).alias("outliers"),
        )
        .select(
            *group_keys,
            "n_rows",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "outliers",
        )
    )


def label_correlations(
    df: DataFrame, columns: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute each column's ``pearson`` correlation with the label, or null if either is constant."""
    correlation = pearson(col("value"), col(label_col)).alias("pearson")
    return melt(df, columns, keep=[label_col]).groupBy("column_name").agg(correlation)


def correlation_extremes(correlations: DataFrame, n: int = 4) -> DataFrame:
    """Return the ``n`` lowest and ``n`` highest non-null correlations, ranked most extreme first per ``side``."""
    non_null = correlations.filter(col("pearson").isNotNull())
    lowest = top_rows(non_null, [asc("pearson"), asc("column_name")], n)
    highest = top_rows(non_null, [desc("pearson"), asc("column_name")], n)
    return union_tagged({"lowest": lowest, "highest": highest}, "side")


def redundancy_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check whether the numeric columns in each pair are identical or constant, and compute their correlation."""
    names = sorted(columns)
    pairs_sql = ", ".join(
        f"struct({a} AS a_no, {b} AS b_no, double({quoted(names[a])}) AS a, double({quoted(names[b])}) AS b)"
        for a, b in combinations(range(len(names)), 2)
    )
    a, b = col("a"), col("b")
    agg_exprs = {
        "identical": bool_and(a.eqNullSafe(b)),
        "a_constant": is_constant(a),
        "b_constant": is_constant(b),
        "correlation": pearson(a, b),
    }
    return (
        df.selectExpr(f"inline(array({pairs_sql}))")
        .groupBy("a_no", "b_no")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            get(lit(names), "a_no").alias("feature_a"),
            get(lit(names), "b_no").alias("feature_b"),
            *agg_exprs,
        )
    )


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, ranked in ``place``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )
