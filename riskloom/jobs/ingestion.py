"""Ingest raw exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.geolocation import audit_ranges
from riskloom.plans.concurrency import run_concurrently
from riskloom.sources import purchase_lines
from riskloom.sources.layouts import IP_RANGES, PURCHASES
from riskloom.sources.tables import read_table, write_reports, write_table


def ingest_purchases(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load purchase CSV files, or a table of raw CSV lines, into ``purchases``.

    Invalid values become null without dropping the row or failing the job. Malformed lines are written to
    ``quarantine``, and ``load_report`` accounts for every line of every file.
    """
    lines = purchase_lines.classify_lines(purchase_lines.read_lines(spark, source))
    purchases, _, _ = run_concurrently(
        spark,
        lambda: write_table(
            purchase_lines.loaded_purchases(lines), output, PURCHASES.name
        ),
        lambda: write_table(purchase_lines.rejected_lines(lines), output, "quarantine"),
        lambda: write_reports(
            {"load_report": purchase_lines.load_report(lines)}, output
        ),
    )
    return purchases


def ingest_ip_ranges(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load IP address ranges into ``ip_lookup``, with integer bounds and data quality flags."""
    return write_table(
        audit_ranges(read_table(spark, source, IP_RANGES)), output, "ip_lookup"
    )
