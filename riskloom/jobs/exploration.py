"""Profile a dataset in one run. The main report has one ``figure`` per section, subject and statistic."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from riskloom.operators import cleaning, profiling
from riskloom.operators.quantiles import melt
from riskloom.plans.combine import union_all
from riskloom.plans.concurrency import run_concurrently
from riskloom.plans.sizing import create_local_df, materialize_summary
from riskloom.settings import LABEL
from riskloom.sources import files
from riskloom.sources.layouts import CARD_INPUTS, CARD_PAYMENTS, PURCHASES
from riskloom.sources.tables import read_table, write_reports

log = logging.getLogger(__name__)

PROFILE_SCHEMA = "section string, subject string, statistic string, figure double"
_SUMMARY_STATISTICS = ("mean", "std", "min", "q25", "median", "q75", "max")


def explore_shop(spark: SparkSession, purchases: str, output: str) -> DataFrame:
    """Report the shop data's quality, class balance, summary statistics and fraud rate per category."""
    raw = read_table(spark, purchases, PURCHASES)
    overview, cleaned = run_concurrently(
        spark,
        lambda: materialize_summary(profiling.table_overview(raw)),
        lambda: cleaning.clean_purchases(raw, unused=["referrer"]),
    )
    melted_df = melt(cleaned.rows, ["purchase_value", "age"], keep=[LABEL])
    devices = (
        cleaned.rows.filter(col("device_id").isNotNull())
        .groupBy("device_id")
        .count()
        .filter("count > 1")
    )
    device_stats = devices.selectExpr(
        "count(*) AS shared_devices", "coalesce(sum(count), 0) AS shared_device_rows"
    )
    levels = profiling.level_profile(
        cleaned.rows, ["channel", "browser", "sex"]
    ).withColumnRenamed("n_rows", "rows")
    extra_sections = [
        _unpivot_statistics(
            device_stats, lit("quality"), lit("table"), device_stats.columns
        ),
        _unpivot_statistics(
            levels, col("column_name"), col("level"), ["rows", "fraud_rate"]
        ),
    ]
    profile, histograms, box_stats = run_concurrently(
        spark,
        lambda: _build_profile(overview, cleaned, melted_df, extra_sections),
        lambda: profiling.histograms(melted_df, {"purchase_value": 40, "age": 40}),
        lambda: profiling.box_statistics(melted_df),
    )
    reports = {
        "profile": profile,
        "columns": overview,
        "histograms": histograms,
        "box_statistics": box_stats,
    }
    write_reports({f"shop_{name}": report for name, report in reports.items()}, output)
    return profile


def explore_cards(spark: SparkSession, payments: str, output: str) -> DataFrame:
    """Report the card data's quality, class balance, amounts, times and each feature's correlation with fraud.

    The card data is optional: if it is missing, the job logs a warning and returns an empty report.
    """
    if not files.exists(spark, payments):
        log.warning(
            "No card payments found at %s; skipping their exploration.", payments
        )
        return create_local_df(spark, [], PROFILE_SCHEMA)
    raw = read_table(spark, payments, CARD_PAYMENTS)
    overview, cleaned = run_concurrently(
        spark,
        lambda: materialize_summary(profiling.table_overview(raw)),
        lambda: cleaning.clean_cards(raw),
    )
    df = cleaned.rows.withColumn("elapsed_hours", col("elapsed_seconds") / 3600)
    correlations = materialize_summary(profiling.label_correlations(df, CARD_INPUTS))
    extra_sections = [
        _unpivot_statistics(
            correlations, lit("correlation"), col("column_name"), ["pearson"]
        )
    ]
    profile, histograms, box_stats = run_concurrently(
        spark,
        lambda: _build_profile(
            overview, cleaned, melt(df, ["amount", "elapsed_seconds"]), extra_sections
        ),
        lambda: profiling.histograms(
            melt(df, ["amount", "elapsed_hours"]), {"amount": 50, "elapsed_hours": 48}
        ),
        lambda: profiling.box_statistics(melt(df, ["amount"], keep=[LABEL])),
    )
    reports = {
        "profile": profile,
        "columns": overview,
        "histograms": histograms,
        "box_statistics": box_stats,
        "correlation_extremes": profiling.correlation_extremes(correlations),
    }
    write_reports({f"card_{name}": report for name, report in reports.items()}, output)
    return profile


def _unpivot_statistics(
    df: DataFrame, section: Column, subject: Column, statistics: Sequence[str]
) -> DataFrame:
    stat_columns = (col(name).cast("double") for name in statistics)
    wide_df = df.select(
        section.alias("section"), subject.alias("subject"), *stat_columns
    )
    return wide_df.unpivot(["section", "subject"], None, "statistic", "figure")


def _build_profile(
    overview: DataFrame,
    cleaned: cleaning.CleaningResult,
    melted_df: DataFrame,
    extra_sections: Sequence[DataFrame],
) -> DataFrame:
    """Union the profile sections common to both datasets with the dataset-specific ``extra_sections``."""
    null_counts = overview.withColumn("nulls", col("n_rows") - col("non_null")).filter(
        "nulls > 0"
    )
    n_raw = overview.first()["n_rows"]
    n_clean = cleaned.policy.n_rows
    row_counts = {
        "raw_rows": n_raw,
        "clean_rows": n_clean,
        "duplicate_rows": n_raw - n_clean,
    }
    quality_rows = [
        ("quality", "table", name, float(count)) for name, count in row_counts.items()
    ]
    class_balance = (
        cleaned.rows.selectExpr(
            f"count_if({LABEL} = 1) AS fraud", f"count_if({LABEL} = 0) AS legitimate"
        )
        .unpivot([], None, "class", "rows")
        .withColumn("share", try_divide("rows", lit(n_clean)))
    )
    sections = [
        _unpivot_statistics(null_counts, lit("missing"), col("column_name"), ["nulls"]),
        create_local_df(overview.sparkSession, quality_rows, PROFILE_SCHEMA),
        _unpivot_statistics(
            class_balance, lit("balance"), col("class"), ["rows", "share"]
        ),
        _unpivot_statistics(
            profiling.describe(melted_df),
            lit("numeric"),
            col("column_name"),
            _SUMMARY_STATISTICS,
        ),
    ]
    return materialize_summary(
        union_all([*sections, *extra_sections]).orderBy(
            "section", "subject", "statistic"
        )
    )
