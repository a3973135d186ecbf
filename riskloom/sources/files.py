"""Path utilities built on the Hadoop FileSystem API, so they work with any cluster storage."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which may be a glob, matches any file or directory."""
    return len(_glob_statuses(spark, path)) > 0


def require_path(spark: SparkSession, path: str, input_name: str) -> None:
    """Raise ``FileNotFoundError`` naming the input if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot read {input_name}: nothing found at {path}.")


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found at or under ``path``, if any, without a full listing."""
    file_system, _ = _resolve_hadoop_path(spark, path)
    for status in _glob_statuses(spark, path):
        file_iterator = file_system.listFiles(status.getPath(), True)
        while file_iterator.hasNext():
            name = file_iterator.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def _create_unique_dir(spark: SparkSession, parent: str, prefix: str):
    """Create a uniquely named directory. This package only ever deletes directories created here."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    file_system, hadoop_path = _create_unique_dir(spark, parent, prefix)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a temporary directory under ``parent`` that is deleted when the context exits."""
    file_system, hadoop_path = _create_unique_dir(spark, parent, prefix)
    try:
        yield hadoop_path.toString()
    finally:
        file_system.delete(hadoop_path, True)
