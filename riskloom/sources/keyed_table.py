"""Upserts on plain Parquet directories."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from riskloom.plans.combine import join_groups, union_tagged
from riskloom.plans.sizing import create_local_df
from riskloom.sources import files
from riskloom.sources.tables import write_table


class _BatchRange(NamedTuple):
    """A table part holding the rows changed by batches ``first`` to ``last``, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return (
            f"batch-{self.last}"
            if self.first == self.last
            else f"batches-{self.first}-{self.last}"
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per ``key``, stored as numbered batches of changed rows.

    An upsert writes only the incoming rows. A batch becomes visible once Spark writes its ``_SUCCESS`` marker,
    so an interrupted job leaves the table unchanged, and replaying a batch is idempotent. Every ``merge_every``
    batches are compacted into one part, every ``merge_every`` such parts are compacted again, and so on. Read
    and write amplification therefore grow logarithmically with the number of batches.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    schema: str
    merge_every: int = 8

    def _parts(
        self, after: float = -math.inf, before: float = math.inf
    ) -> list[_BatchRange]:
        """Return the fewest committed parts covering the batches strictly between the bounds, oldest first."""
        success_markers = files.glob_paths(
            self.spark, f"{self.folder}/batch*.parquet/_SUCCESS"
        )
        batch_bounds = (
            re.findall(r"\d+", marker.split("/")[-2]) for marker in success_markers
        )
        committed_parts = (
            _BatchRange(int(bounds[0]), int(bounds[-1])) for bounds in batch_bounds
        )
        selected_parts = []
        for part in sorted(committed_parts, key=lambda part: (-part.last, part.first)):
            if after < part.first and part.last < (
                selected_parts[0].first if selected_parts else before
            ):
                selected_parts.insert(0, part)
        return selected_parts

    def last_batch(self) -> int | None:
        return max((part.last for part in self._parts()), default=None)

    def exists(self) -> bool:
        return self.last_batch() is not None

    def read(self, after: float = -math.inf, before: float = math.inf) -> DataFrame:
        """Return the latest row per key, optionally limited to batches strictly between ``after`` and ``before``."""
        return self._read(self._parts(after, before))

    def _read(self, parts: list[_BatchRange]) -> DataFrame:
        """Merge ``parts`` by key. The oldest holds most of the data and is only anti-joined against the rest."""
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        base_df, *delta_dfs = (
            reader.parquet(f"{self.folder}/{part.name}.parquet") for part in parts
        )
        if not delta_dfs:
            return base_df
        changes_df = union_tagged(dict(enumerate(delta_dfs)), "_batch")
        unchanged_df = join_groups(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        if len(delta_dfs) > 1:
            latest_first_window = Window.partitionBy(*self.key).orderBy(desc("_batch"))
            changes_df = changes_df.withColumn(
                "_age", row_number().over(latest_first_window)
            ).filter("_age = 1")
        return unchanged_df.unionByName(changes_df.select(*base_df.columns))

    def upsert(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the written rows.

        Streaming callers pass their micro-batch ID as ``batch`` so that a replay overwrites the same path.
        """
        if batch is None:
            batch = max((part.last + 1 for part in self._parts()), default=0)
        self._merge_before(batch)
        return write_table(df, self.folder, _BatchRange(batch, batch).name)

    def _merge_before(self, batch: int) -> None:
        """Compact the batches just before ``batch`` when due. The latest is excluded because it may be replayed."""
        span = 1
        while batch and batch % (span * self.merge_every) == 0:
            span *= self.merge_every
        if span > 1 and len(parts := self._parts(batch - span - 1, batch)) > 1:
            write_table(
                self._read(parts),
                self.folder,
                _BatchRange(batch - span, batch - 1).name,
            )
