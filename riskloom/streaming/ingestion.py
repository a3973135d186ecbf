"""Streaming ingestion of purchase exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from riskloom.plans.concurrency import map_concurrently
from riskloom.plans.scratch import Store, short_lived_tables
from riskloom.plans.sizing import create_local_df
from riskloom.sources import files, purchase_lines
from riskloom.sources.layouts import PURCHASE_LINES
from riskloom.sources.tables import add_row_ids_in_file_order
from riskloom.streaming.runtime import (
    IDS_PER_BATCH,
    TriggerConfig,
    RunningStream,
    build_stream_reader,
    read_stream,
    is_csv_stream,
    start,
)

_COUNT_COLUMNS = ("skipped", "rejected", "loaded", "without_time")
_REPORT_SCHEMA = f"file_name string, {' bigint, '.join(_COUNT_COLUMNS)} bigint, latest_purchase timestamp_ntz"

_OUTPUTS = {
    "purchases": purchase_lines.loaded_purchases,
    "quarantine": purchase_lines.rejected_lines,
    "load_reports": purchase_lines.load_report,
}


def ingest_purchases(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunningStream:
    """Append parsed rows to ``purchases`` and malformed lines to ``quarantine``; the result is the load report.

    ``source`` may contain CSV exports or Parquet files of raw lines.
    """

    def write_outputs(classified_df: DataFrame, batch_id: int, store: Store) -> None:
        map_concurrently(
            spark,
            lambda name: write_batch(
                _OUTPUTS[name](classified_df), f"{output}/{name}", batch_id
            ),
            _OUTPUTS,
        )

    query = start(
        for_each_batch_of_lines(spark, source, pace, write_outputs),
        output,
        "purchase_files",
        pace,
    )
    return RunningStream(query, lambda: load_report(spark, output))


def for_each_batch_of_lines(
    spark: SparkSession,
    source: str,
    pace: TriggerConfig,
    callback: Callable[[DataFrame, int, Store], None],
) -> DataStreamWriter:
    """Build a stream writer that calls ``callback`` for each micro-batch.

    The callback receives the classified lines with their IDs, the batch ID and a batch-scoped store.
    """
    if is_csv_stream(spark, source, pace):
        text_df = (
            build_stream_reader(spark, source, "purchase files", pace)
            .format("text")
            .load()
        )
        lines_df = text_df.select(
            "_metadata", "_metadata.file_name", col("value").alias("line_text")
        )
    else:
        lines_df = read_stream(spark, source, PURCHASE_LINES, pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(spark) as store:
            if "line_id" not in batch_df.columns:
                numbered_df = add_row_ids_in_file_order(batch_df, "line_id", store)
                batch_df = numbered_df.withColumn(
                    "line_id", col("line_id") + batch_id * IDS_PER_BATCH
                )
            callback(purchase_lines.classify_lines(batch_df), batch_id, store)

    return lines_df.writeStream.foreachBatch(process_batch)


def write_batch(df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, overwriting any earlier attempt so that replays are idempotent."""
    df.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")


def load_report(spark: SparkSession, output: str) -> DataFrame:
    """Aggregate per-file load statistics across all batches processed so far."""
    reports_dir = f"{output}/load_reports"
    if not files.exists(spark, reports_dir):
        return create_local_df(spark, [], _REPORT_SCHEMA)
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    batch_reports_df = spark.read.schema(_REPORT_SCHEMA).parquet(reports_dir)
    return batch_reports_df.groupBy("file_name").agg(
        *totals, F.max("latest_purchase").alias("latest_purchase")
    )
