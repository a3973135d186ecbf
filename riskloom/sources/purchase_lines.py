"""Read, validate and parse raw lines from purchase exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    nullif,
    size,
    split,
    when,
)

from riskloom.functions.parsing import parse_amount, parse_integer, parse_time
from riskloom.settings import LABEL, ROW_ID
from riskloom.sources import files
from riskloom.sources.layouts import PURCHASE_LINES
from riskloom.sources.tables import is_csv_source, add_row_ids_in_file_order, read_table

SKIPPED = "skipped"
REJECTED = "rejected"
LOADED = "loaded"

HEADER_PREFIX = "user_id,"

# Parser for each field, in CSV column order. String fields have no parser and are left unchanged.
FIELD_PARSERS = {
    "user_id": parse_integer,
    "signup_time": parse_time,
    "purchase_time": parse_time,
    "purchase_value": parse_amount,
    "device_id": None,
    "channel": None,
    "browser": None,
    "sex": None,
    "age": lambda text: parse_integer(text, "int"),
    "ip_address": None,
    LABEL: lambda text: parse_integer(text, "int"),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id, file_name, line_text`` from a directory of CSV exports or a table of raw lines."""
    files.require_path(spark, path, "purchase files")
    if not is_csv_source(spark, path):
        return read_table(spark, path, PURCHASE_LINES)
    lines_df = spark.read.text(path).select(
        "_metadata.file_name", col("value").alias("line_text")
    )
    return add_row_ids_in_file_order(lines_df, "line_id")


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and assign it a ``status``.

    Headers and blank lines are skipped, lines with the wrong number of fields are rejected, and the
    rest are loaded. Exports do not quote fields, so every comma is a delimiter.
    """
    text = coalesce("line_text", lit(""))
    status = (
        when((text == "") | text.startswith(HEADER_PREFIX), SKIPPED)
        .when(size("fields") != len(FIELD_PARSERS), REJECTED)
        .otherwise(LOADED)
    )
    return lines_df.withColumn("fields", split(text, ",")).withColumn("status", status)


def with_typed_fields(triaged: DataFrame) -> DataFrame:
    """Add a typed column for each field. Empty or unparseable values become null."""
    typed_columns = {}
    for index, (name, parser) in enumerate(FIELD_PARSERS.items()):
        text = nullif(get("fields", index), lit(""))
        typed_columns[name] = parser(text) if parser else text
    return triaged.withColumns(typed_columns)


def loaded_purchases(triaged: DataFrame) -> DataFrame:
    """Parse each loaded line into a purchase record, using ``line_id`` as its ``row_id``."""
    loaded_df = with_typed_fields(triaged.filter(col("status") == LOADED))
    return loaded_df.select(col("line_id").alias(ROW_ID), *FIELD_PARSERS)


def rejected_lines(triaged: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their field counts."""
    rejected_df = triaged.filter(col("status") == REJECTED)
    return rejected_df.select(*PURCHASE_LINES.columns, size("fields").alias("n_fields"))


def load_report(triaged: DataFrame) -> DataFrame:
    """Summarize each file: line counts by status, count of missing purchase times, and latest purchase time."""
    is_loaded = col("status") == LOADED
    return (
        with_typed_fields(triaged)
        .groupBy("file_name")
        .agg(
            *(
                count_if(col("status") == status).alias(status)
                for status in (SKIPPED, REJECTED, LOADED)
            ),
            count_if(is_loaded & col("purchase_time").isNull()).alias("without_time"),
            F.max(when(is_loaded, col("purchase_time"))).alias("latest_purchase"),
        )
    )
