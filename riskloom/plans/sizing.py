"""Size checks for data collected to the driver or broadcast to executors."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from riskloom.plans.scratch import materialize, ensure_checkpoint_folder
from riskloom.settings import BROADCAST_BYTES

SUMMARY_ROWS = 20_000
MAX_SKETCHES = 20_000
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 1_000_000


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = SUMMARY_ROWS
) -> list[dict]:
    """Collect all rows to the driver, raising rather than truncating if there are more than ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}.")
    return table.to_pylist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows that has size statistics and needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([list(values) for values in columns], names=struct_type.names),
        struct_type,
    )


def choose_partition_count(df: DataFrame, n_rows: int) -> int:
    """Choose a partition count for ``n_rows``: one per core, fewer for small inputs and more for large ones."""
    parallelism = min(
        math.ceil(n_rows / MIN_PARTITION_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return max(parallelism, math.ceil(n_rows / MAX_PARTITION_ROWS), 1)


def fits_broadcast(df: DataFrame, n_bytes: int) -> bool:
    return n_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_within_limit(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within the limit; otherwise return ``df`` as is for a shuffle join."""
    return broadcast(df) if fits_broadcast(df, n_bytes) else df


def _materialize_with_size_check(summary_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a summary as a local relation if small, or a table otherwise, and return ``(df, is_small)``."""
    ensure_checkpoint_folder(summary_df.sparkSession)
    checkpointed_df = summary_df.checkpoint()
    table = checkpointed_df.limit(SUMMARY_ROWS + 1).toArrow()
    if table.num_rows > SUMMARY_ROWS or not fits_broadcast(summary_df, table.nbytes):
        return materialize(checkpointed_df, "summary"), False
    return summary_df.sparkSession.createDataFrame(table, summary_df.schema), True


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary for reuse: as a local relation if small, otherwise as a temporary table."""
    return _materialize_with_size_check(summary_df)[0]


def broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary for joining back to its source rows, adding a broadcast hint if it is small."""
    materialized_df, is_small = _materialize_with_size_check(summary_df)
    return broadcast(materialized_df) if is_small else materialized_df


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count of ``df``, since each partition sends a sketch to the task that merges them."""
    return df.coalesce(MAX_SKETCHES)
