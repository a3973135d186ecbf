"""Join helpers and intermediate table management for multi-pass operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from riskloom.plans.scratch import Store, short_lived_tables
from riskloom.plans.sizing import broadcast_within_limit, fits_broadcast

N_SALT_BUCKETS = 1024

# Per-row broadcast overhead, excluding the payload.
_ROW_BYTES = 64
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a store for tables scoped to the block. Each step's shuffle files are deleted once its table is written."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with short_lived_tables(spark) as store:
            yield store
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def estimate_broadcast_bytes(table: DataFrame, payload_bytes: Column | int = 0) -> int:
    """Estimate the broadcast size of a materialized table with ``payload_bytes`` of payload per row."""
    return (
        table.agg(F.sum(lit(payload_bytes).cast("bigint") + _ROW_BYTES)).first()[0] or 0
    )


def broadcast_if_fits(table: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Estimate a materialized table's size and add a broadcast hint if it is within the limit."""
    return broadcast_within_limit(table, estimate_broadcast_bytes(table, payload_bytes))


def look_up(
    df: DataFrame,
    table: DataFrame,
    table_bytes: int,
    join_keys: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Inner join a possibly skewed ``df`` to a lookup ``table`` that has few rows per key.

    A table too large to broadcast uses a salted join, with each row replicated only to the salts that occur
    for its key in ``df``. The salt is derived from ``spread_by``, a column that varies within each key.
    """
    if fits_broadcast(table, table_bytes):
        return df.join(broadcast(table), list(join_keys))
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(N_SALT_BUCKETS)))
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(table, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"]).drop("_salt")


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
