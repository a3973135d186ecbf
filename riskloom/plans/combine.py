"""Join and union helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def join_groups(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, matching how ``groupBy`` treats nulls.

    With no join keys, ``left_df`` is treated as a single group and ``right_df`` as its summary.
    """
    key_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases),
        reduce(and_, conditions, lit(True)),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a first column named by ``tag_col``."""
    return union_all(df.select(lit(key).alias(tag_col), "*") for key, df in dfs.items())
