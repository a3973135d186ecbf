"""Shared column names, and size limits that can be tuned through Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

ROW_ID = "row_id"
LABEL = "is_fraud"
SEED = 42


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
TASK_ROWS = IntSetting("spark.riskloom.taskRows", 250_000)

# A join side is broadcast only if its measured size does not exceed this threshold.
BROADCAST_BYTES = IntSetting("spark.riskloom.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of points per block in a nearest-neighbour search.
BLOCK_POINTS = IntSetting("spark.riskloom.blockPoints", 16_384)

# Maximum number of independent Spark jobs, such as hyperparameter search fits, to run concurrently.
CONCURRENT_JOBS = IntSetting("spark.riskloom.concurrentJobs", 12)
