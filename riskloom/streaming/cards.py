"""Streaming jobs for card payments.

A payment without a ``row_id`` is assigned a hash of its values. The ID is stable across both jobs, micro-batches
and restarts, so alerts can be joined to the deduplicated payments. Duplicates get the same hash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct, to_json, xxhash64

from riskloom.models import presets
from riskloom.models.reasons import with_main_reason
from riskloom.models.trees import load_tree_model
from riskloom.settings import ROW_ID
from riskloom.sources.layouts import CARD_PAYMENTS
from riskloom.streaming.runtime import (
    TriggerConfig,
    RunningStream,
    start_upsert_stream,
    read_stream,
    start,
)


def _read_payments(spark: SparkSession, source: str, pace: TriggerConfig) -> DataFrame:
    payments_df = read_stream(spark, source, CARD_PAYMENTS.with_optional(ROW_ID), pace)
    # Serialize to JSON to include field names; hashing the values alone would not distinguish which column is null.
    row_hash = xxhash64(to_json(struct(*payments_df.drop(ROW_ID).columns)))
    return payments_df.withColumn(ROW_ID, coalesce(ROW_ID, row_hash))


def distinct_payments(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunningStream:
    """Deduplicate payments, keeping the smallest ``row_id`` for each and counting occurrences in ``copies``.

    Uses an aggregation instead of ``dropDuplicates`` because a smaller ID may arrive later, and because
    partial aggregation combines heavily duplicated payments before the shuffle.
    """
    payments_df = _read_payments(spark, source, pace)
    dedup_keys = [name for name in payments_df.columns if name != ROW_ID]
    deduped_df = payments_df.groupBy(*dedup_keys).agg(
        F.min(ROW_ID).alias(ROW_ID), count("*").alias("copies")
    )
    return start_upsert_stream(
        deduped_df.select(*payments_df.columns, "copies"),
        dedup_keys,
        output,
        "distinct_payments",
        pace,
    )


def model_alerts(
    spark: SparkSession,
    source: str,
    models: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningStream:
    """Append an alert for each payment flagged by the saved model, computing attributions only for those payments."""
    model = load_tree_model(spark, models, presets.CARD)
    flagged_df = model.flagged(_read_payments(spark, source, pace))
    alerts_df = with_main_reason(model.explain(flagged_df), model).select(
        ROW_ID, "amount", "score", "main_reason", "attribution"
    )
    alerts_dir = f"{output}/card_alerts"

    def read_alerts() -> DataFrame:
        return spark.read.schema(alerts_df.schema).parquet(alerts_dir)

    writer = alerts_df.writeStream.format("parquet").option("path", alerts_dir)
    return RunningStream(start(writer, output, "card_alerts", pace), read_alerts)
