"""Streaming jobs over shop purchases."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    try_divide,
)

from riskloom.operators import rules
from riskloom.operators.features import with_device_velocity, with_time_features
from riskloom.operators.geolocation import geolocate
from riskloom.plans.scratch import short_lived_tables
from riskloom.plans.sizing import collect_bounded, create_local_df
from riskloom.plans.skew import lookup_join, running_totals
from riskloom.settings import LABEL, ROW_ID
from riskloom.sources import files
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.layouts import IP_RANGES, PURCHASES
from riskloom.sources.tables import read_table
from riskloom.streaming.runtime import (
    IDS_PER_BATCH,
    TriggerConfig,
    RunningStream,
    start_upsert_stream,
    read_stream,
    start,
)

_EXPORT_LAYOUT = PURCHASES.with_optional(ROW_ID, *PURCHASES.optional)
_EVENT_SCHEMA = f"{ROW_ID} bigint, device_id string, purchase_time timestamp_ntz, new_account boolean"
_EVENT_COLUMNS = [ROW_ID, "device_id", "purchase_time", "new_account"]


def device_profiles(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunningStream:
    """Maintain each device's purchase count, exact distinct account count, fraud count and first and last purchase times.

    The state holds one small row per device and one per (device, account) pair, so no entry grows
    with a device's traffic. A pair increments its device's account count only the first time it is seen.
    """
    purchases = read_stream(spark, source, _EXPORT_LAYOUT, pace).filter(
        col("device_id").isNotNull()
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Streaming deduplication has no map-side step, so deduplicate here to keep hot keys from skewing the shuffle.
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    device_users = purchases.select("device_id", "user_id").dropna()
    new_device_users = device_users.mapInArrow(
        deduplicate_batches, device_users.schema
    ).dropDuplicates()
    activity = purchases.select(
        "device_id", lit(True).alias("is_purchase"), LABEL, "purchase_time"
    )
    profiles = (
        activity.unionByName(new_device_users, allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            count("is_purchase").alias("device_transaction_count"),
            count("user_id").alias("device_user_count"),
            count_if(col(LABEL) == 1).alias("frauds"),
            F.min("purchase_time").alias("first_purchase"),
            F.max("purchase_time").alias("last_purchase"),
        )
    )
    return start_upsert_stream(profiles, ["device_id"], output, "device_profiles", pace)


def country_fraud_rates(
    spark: SparkSession,
    source: str,
    ranges: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningStream:
    """Maintain purchase volume and fraud rate per day and country. Late purchases count toward their event date."""
    purchases = read_stream(spark, source, _EXPORT_LAYOUT, pace).filter(
        col("purchase_time").isNotNull()
    )
    daily_rates = (
        geolocate(purchases, read_table(spark, ranges, IP_RANGES))
        .groupBy(col("purchase_time").cast("date").alias("purchase_day"), "country")
        .agg(
            count("*").alias("n_purchases"),
            count(LABEL).alias("labelled"),
            count_if(col(LABEL) == 1).alias("frauds"),
        )
        .withColumn("fraud_rate", try_divide("frauds", "labelled"))
    )
    return start_upsert_stream(
        daily_rates, ["purchase_day", "country"], output, "country_fraud_rates", pace
    )


def rule_alerts(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunningStream:
    """Alert on purchases within an hour of signup, or on a device already used in the last 24 hours.

    A late-arriving purchase raises the velocity of subsequent ones, so purchases are stored in a history table
    partitioned by day, and each micro-batch recomputes the device-days it affects. Velocities only increase, so
    alerts are never retracted. Purchases without a ``row_id`` are assigned one from the batch ID and time order.
    """
    purchases = with_time_features(read_stream(spark, source, _EXPORT_LAYOUT, pace))
    events = purchases.withColumn("new_account", rules.new_account()).select(
        *_EVENT_COLUMNS
    )
    alerts = KeyedTable(
        spark,
        f"{output}/rule_alerts",
        [ROW_ID],
        f"{_EVENT_SCHEMA}, device_velocity_24h bigint",
    )
    history_path = f"{output}/device_history"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(spark) as materialize:
            new_events = materialize(
                batch_df.withColumn("day", col("purchase_time").cast("date"))
            )
            if not new_events.filter(col(ROW_ID).isNull()).isEmpty():
                new_events = materialize(_numbered(new_events, batch_id))
            combined_events = new_events.withColumn("affected", lit(True))
            if batch_id > 0:
                combined_events = combined_events.unionByName(
                    materialize(
                        _read_purchase_history(
                            materialize(_get_affected_device_days(new_events)),
                            history_path,
                            batch_id,
                        )
                    )
                )
            _append_to_history(new_events, history_path, batch_id)
            should_alert = col("affected") & (
                col("new_account") | rules.high_velocity()
            )
            alerts.upsert(
                with_device_velocity(combined_events)
                .filter(should_alert)
                .select(*_EVENT_COLUMNS, "device_velocity_24h"),
                batch_id,
            )

    return RunningStream(
        start(
            events.writeStream.foreachBatch(process_batch), output, "rule_alerts", pace
        ),
        alerts.read,
    )


def _numbered(new_events: DataFrame, batch_id: int) -> DataFrame:
    """Fill in missing row IDs. Rows that tie on the sort key are identical, so a replayed batch gets the same IDs."""
    batch_df = new_events.withColumn("batch", lit(batch_id))
    numbered_df = running_totals(
        batch_df,
        ["batch"],
        ["purchase_time", "device_id", "new_account"],
        {"number": lit(1)},
    )
    row_id = coalesce(ROW_ID, col("number") + batch_id * IDS_PER_BATCH)
    return numbered_df.withColumn(ROW_ID, row_id).select(new_events.columns)


def _append_to_history(new_events: DataFrame, history_path: str, batch_id: int) -> None:
    """Write a micro-batch to the history table, partitioned by day and batch."""
    valid_events = new_events.dropna(subset=["device_id", "day"]).hint(
        "rebalance", "day"
    )
    writer = valid_events.withColumn("batch", lit(batch_id)).write.partitionBy(
        "day", "batch"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        history_path
    )


def _get_affected_device_days(new_events: DataFrame) -> DataFrame:
    """Return the device-days around new events. The event day and the next are affected; the previous is lookback only."""
    return (
        new_events.dropna(subset=["device_id", "day"])
        .withColumn("offset", explode(lit([-1, 0, 1])))
        .groupBy("device_id", date_add("day", "offset").alias("day"))
        .agg((F.max("offset") >= 0).alias("affected"))
    )


def _read_purchase_history(
    device_days: DataFrame, history_path: str, batch_id: int
) -> DataFrame:
    """Read earlier batches' purchases for the given device-days, listing and scanning only those days' partitions."""
    spark = device_days.sparkSession
    schema = f"{_EVENT_SCHEMA}, day date, batch bigint"
    days = collect_bounded(
        device_days.select(col("day").cast("string")).distinct(),
        "purchase days in one batch",
    )
    partition_paths = [
        path
        for row in days
        if files.exists(spark, path := f"{history_path}/day={row['day']}")
    ]
    reader = spark.read.schema(schema).option("basePath", history_path)
    history_df = (
        reader.parquet(*partition_paths)
        if partition_paths
        else create_local_df(spark, [], schema)
    )
    return lookup_join(
        history_df.filter(col("batch") < batch_id).drop("batch"),
        device_days,
        ["device_id", "day"],
        ROW_ID,
    )
