"""Helpers for quoting column names that contain spaces, dots or punctuation."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column named ``name``, treating special characters literally."""
    return col(quoted(name))
