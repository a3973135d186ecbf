"""Sources, triggers and sinks shared by the streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from riskloom.functions.names import quoted
from riskloom.session import STATE_STORE_SETTINGS
from riskloom.sources import files
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.layouts import Layout
from riskloom.sources.tables import CSV_READ_OPTIONS, normalize_export, is_csv_source

# Size of each micro-batch's ID range. A row without an ID gets batch_id * IDS_PER_BATCH plus its row number in the batch.
IDS_PER_BATCH = 2**40


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, rate limit and input format options for a stream.

    By default the stream processes all available files and stops. With an ``interval`` such as ``1 minute``
    it keeps running. Each micro-batch is limited to ``max_files`` files if set, otherwise to ``max_bytes``.
    ``file_format`` and the CSV header ``columns`` are inferred from an existing file by default. An empty
    directory is assumed to receive CSV files with the layout's declared columns.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 2**30
    file_format: str | None = None
    columns: Sequence[str] | None = None


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a callable that reads its output so far."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its stored result."""
        self.query.awaitTermination()
        return self.result()


def build_stream_reader(
    spark: SparkSession, source: str, description: str, trigger_config: TriggerConfig
) -> DataStreamReader:
    """Return a rate-limited stream reader for the files at ``source``. The caller must set the format."""
    files.require_path(spark, source, description)
    rate_limit = (
        {"maxFilesPerTrigger": trigger_config.max_files}
        if trigger_config.max_files
        else {"maxBytesPerTrigger": trigger_config.max_bytes}
    )
    # The file source only accepts directories and globs, so convert a single file path to a glob.
    source_path = (
        f"{source[:-1]}[{source[-1]}]" if files.is_file(spark, source) else source
    )
    return spark.readStream.options(path=source_path, **rate_limit)


def is_csv_stream(
    spark: SparkSession, source: str, trigger_config: TriggerConfig
) -> bool:
    if trigger_config.file_format:
        return trigger_config.file_format == "csv"
    return is_csv_source(spark, source) or not (
        files.find_first_data_file(spark, source) or ".parquet" in source
    )


def read_stream(
    spark: SparkSession, source: str, layout: Layout, trigger_config: TriggerConfig
) -> DataFrame:
    """Read Parquet or CSV files as a stream, normalizing headers and values the same way as :func:`read_table`."""
    reader = build_stream_reader(spark, source, layout.name, trigger_config)
    has_files = files.find_first_data_file(spark, source)
    if is_csv_stream(spark, source, trigger_config):
        header = trigger_config.columns or (
            spark.read.csv(source, **CSV_READ_OPTIONS).columns
            if has_files
            else layout.columns
        )
        string_schema = ", ".join(f"{quoted(name)} string" for name in header)
        reader = reader.format("csv").options(**CSV_READ_OPTIONS).schema(string_schema)
    else:
        reader = reader.format("parquet").schema(
            spark.read.parquet(source).schema if has_files else layout.schema
        )
    return normalize_export(reader.load(), layout, source)


def start(
    writer: DataStreamWriter, output: str, name: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    output: str,
    name: str,
    trigger_config: TriggerConfig,
) -> RunningStream:
    """Start a query that upserts a streaming aggregate into a table, writing only each micro-batch's changed groups.

    Uses the RocksDB state store unless the session already configures one.
    """
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{output}/{name}",
        key_columns,
        aggregated_df.schema.toNullable().toDDL(),
    )
    for setting, value in STATE_STORE_SETTINGS.items():
        if table.spark.conf.get(setting, None) is None:
            table.spark.conf.set(setting, value)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return RunningStream(start(writer, output, name, trigger_config), table.read)
