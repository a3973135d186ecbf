"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, and gives downstream steps column pruning
and accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.RLock()


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, initializing it for ``DataFrame.checkpoint`` if needed.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_folder and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_folder or _create_temp_folder(spark))
        return configured_folder or sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> str:
    return files.create_temp_dir(spark, f"file://{tempfile.gettempdir()}", "riskloom")


def _get_run_folder(spark: SparkSession) -> str:
    with _lock:
        checkpoint_folder = ensure_checkpoint_folder(spark)
        run_key = (spark.sparkContext.applicationId, checkpoint_folder)
        if run_key not in _run_folders:
            _run_folders[run_key] = files.create_temp_dir(
                spark, checkpoint_folder, "riskloom"
            )
        return _run_folders[run_key]


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path that is valid until the application ends."""
    return f"{_get_run_folder(spark)}/{name}-{uuid.uuid4().hex}"


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, so it is computed only once."""
    return _materialize_at(df, scratch_folder(df.sparkSession, name))


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`materialize` variant whose tables are deleted on exit, so long streams do not accumulate them."""
    with files.temporary_folder(spark, _get_run_folder(spark), "batch") as folder:
        yield lambda df: _materialize_at(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def successive_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`materialize` variant for loops. Each table is deleted once the next is written, or on exit."""
    with ExitStack() as cleanup_stack:

        def replace_table(df: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                return cleanup_stack.enter_context(short_lived_tables(spark))(df)

        yield replace_table
