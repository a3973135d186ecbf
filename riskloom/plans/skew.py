"""Windows and joins that stay spread over the cluster when one key holds much of the table.

A plain window sends a whole group to one task. Here a bounded sample finds the groups that are too
large for that and cuts them into slices. Windows then run per slice, and a small broadcast table adds
what a slice needs to know about the rest of its group, so the rows are still shuffled just once. The
sample steers how work is divided; the results never depend on it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    get,
    lag,
    lit,
    octet_length,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from riskloom.plans.combine import join_groups
from riskloom.plans.sizing import fits_broadcast, materialize_summary
from riskloom.settings import SEED, TASK_ROWS

# Slices grow once a table would need more than this many. That bounds the sample, the number of hot
# groups and every table broadcast below, whatever the size of the input.
MAX_SLICES = 16_000
SAMPLES_PER_SLICE = 32
# Slices are hashed to tasks, so several small ones even out better than one that fills a task.
SLICES_PER_TASK = 4

SLICE = "_slice"

_BROADCAST_ROW_BYTES = 48


def fits_one_task(df: DataFrame, n_rows: int) -> bool:
    """Whether ``n_rows`` are so few that no group among them needs splitting."""
    return n_rows <= TASK_ROWS.of(df.sparkSession)


def count_at_most(
    df: DataFrame, name: str, sorted_array: Column, key: Column, max_length: int
) -> DataFrame:
    """Add column ``name``: how many entries of ``sorted_array`` are at most ``key``.

    The binary search is unrolled into projections, which keeps it in generated code.
    """
    searched = df.withColumns({"_sought": key, name: lit(0)})
    for bit in reversed(range(max_length.bit_length())):
        reached = get(sorted_array, col(name) + (2**bit - 1)) <= col("_sought")
        searched = searched.withColumn(
            name, col(name) + when(reached, 2**bit).otherwise(0)
        )
    return searched.drop("_sought")


class Slices:
    """A division of the groups ``by`` into runs of consecutive rows that each fit a task.

    ``order`` is ascending and must tell a group's rows apart. ``source`` is scanned once here, and once
    more per calculation if a group is hot, so it should be stored or cheap to compute. The calculations
    take the same rows as ``source``, perhaps with more columns, after :meth:`assign`; several in a row
    share one shuffle. ``n_rows``, the row count or a close upper bound, saves counting.
    """

    def __init__(
        self,
        source: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        n_rows: int | None = None,
    ):
        self._source = source
        self._by = list(by)
        self._order = [col(key) if isinstance(key, str) else key for key in order]
        self._position = struct(
            *(key.alias(f"key_{place}") for place, key in enumerate(self._order))
        )
        self._cuts, self._most_cuts = self._find_cuts(
            source.count() if n_rows is None else n_rows
        )
        self._keys = [*by, SLICE] if self._most_cuts else self._by

    def _find_cuts(self, n_rows: int) -> tuple[DataFrame | None, int]:
        """For each hot group the sorted positions at which its slices start, and the longest such list."""
        if fits_one_task(self._source, n_rows):
            return None, 0
        slice_rows = max(
            TASK_ROWS.of(self._source.sparkSession) // SLICES_PER_TASK,
            n_rows // MAX_SLICES,
            1,
        )
        per_slice = min(SAMPLES_PER_SLICE, slice_rows)
        sample = self._source.select(*self._by, self._position.alias("_cut")).sample(
            per_slice / slice_rows, seed=SEED
        )
        numbered = sample.withColumn(
            "_place", row_number().over(Window.partitionBy(*self._by).orderBy("_cut"))
        )
        starts = numbered.filter(col("_place") % per_slice == 0)
        cuts = materialize_summary(
            starts.groupBy(*self._by).agg(
                sort_array(collect_list("_cut")).alias("_cuts")
            )
        )
        return broadcast(cuts), max(
            (size for (size,) in cuts.select(F.size("_cuts")).collect()), default=0
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """The rows with their number in column ``SLICE``, if any group is cut at all."""
        return self._numbered(rows, "left") if self._most_cuts else rows

    @property
    def keys(self) -> list[str]:
        """The columns by which a further window must be partitioned to share the shuffle."""
        return self._keys

    def mark_cut(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name``: whether the row's group is cut into slices."""
        if not self._most_cuts:
            return rows.withColumn(name, lit(False))
        with_cuts = join_groups(rows, self._cuts, self._by, "left")
        return with_cuts.withColumn(name, col("_cuts").isNotNull()).drop("_cuts")

    def _numbered(self, rows: DataFrame, how: str) -> DataFrame:
        with_cuts = join_groups(rows, self._cuts, self._by, how)
        return count_at_most(
            with_cuts, SLICE, col("_cuts"), self._position, self._most_cuts
        ).drop("_cuts")

    def running_totals(
        self,
        sliced: DataFrame,
        running: Mapping[str, Column],
        overall: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add sums of non-null amounts: ``running`` up to and including the row, ``overall`` over its group."""
        amounts = {**running, **(overall or {})}

        def sums(
            values: Mapping[str, Column], ordered: WindowSpec
        ) -> dict[str, Column]:
            so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            whole = ordered.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return {
                name: F.sum(value).over(so_far if name in running else whole)
                for name, value in values.items()
            }

        summed = sliced.withColumns(
            sums(amounts, Window.partitionBy(*self._keys).orderBy(*self._order))
        )
        if not self._most_cuts:
            return summed

        hot_rows = self._numbered(self._source, "inner")
        subtotals = hot_rows.groupBy(*self._keys).agg(
            *(F.sum(value).alias(name) for name, value in amounts.items())
        )
        across = sums(
            {name: col(name) for name in amounts},
            Window.partitionBy(*self._by).orderBy(SLICE),
        )
        carried = struct(*((across[name] - col(name)).alias(name) for name in amounts))
        from_other_slices = subtotals.select(*self._keys, carried.alias("_carried"))
        return (
            join_groups(summed, broadcast(from_other_slices), self._keys, "left")
            .withColumns(
                {
                    name: col(name) + coalesce(col("_carried")[name], lit(0))
                    for name in amounts
                }
            )
            .drop("_carried")
        )

    def group_totals(
        self,
        sliced: DataFrame,
        totals: Mapping[str, Column],
        distinct_counts: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add aggregates over each row's whole group.

        ``totals`` are plain aggregates such as ``count`` or ``min``. ``distinct_counts`` name columns whose
        non-null values are counted exactly. Hot groups get theirs from a map-side aggregation.
        """
        distinct = {
            name: col(column) for name, column in (distinct_counts or {}).items()
        }
        group = Window.partitionBy(*self._keys)
        is_new_value = {
            name: value.isNotNull()
            & ~lag(value).over(group.orderBy(value)).eqNullSafe(value)
            for name, value in distinct.items()
        }
        windowed = {**totals, **{name: count_if(name) for name in distinct}}
        flagged = sliced.withColumns(is_new_value)
        counted = flagged.withColumns(
            {name: each.over(group) for name, each in windowed.items()}
        )
        if not self._most_cuts:
            return counted

        aggregates = {
            **totals,
            **{name: count_distinct(value) for name, value in distinct.items()},
        }
        hot_totals = (
            join_groups(self._source, self._cuts, self._by, "left_semi")
            .groupBy(*self._by)
            .agg(
                struct(
                    *(value.alias(name) for name, value in aggregates.items())
                ).alias("_hot")
            )
        )
        hot = col("_hot")
        return (
            join_groups(counted, broadcast(hot_totals), self._by, "left")
            .withColumns(
                {
                    name: when(hot.isNull(), col(name)).otherwise(hot[name])
                    for name in aggregates
                }
            )
            .drop("_hot")
        )

    def join(
        self, sliced: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table that has one row per group, by giving each slice of a hot group its own copy of that row."""
        if self._most_cuts:
            every_slice = sequence(lit(0), coalesce(array_size("_cuts"), lit(0)))
            with_cuts = join_groups(lookup, self._cuts, self._by, "left")
            lookup = with_cuts.withColumn(SLICE, explode(every_slice)).drop("_cuts")
        return join_groups(sliced, lookup, self._keys, how)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """:meth:`Slices.running_totals` as a single step."""
    slices = Slices(df, by, order, n_rows)
    return slices.running_totals(slices.assign(df), running, overall).drop(SLICE)


def group_totals(
    df: DataFrame,
    by: Sequence[str],
    totals: Mapping[str, Column],
    spread_by: str,
    n_rows: int | None = None,
) -> DataFrame:
    """:meth:`Slices.group_totals` as a single step; ``spread_by`` is a column that varies within a group."""
    slices = Slices(df, by, [spread_by], n_rows)
    return slices.group_totals(slices.assign(df), totals).drop(SLICE)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    spread_by: str,
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """:meth:`Slices.join` as a single step, for a ``lookup`` of any size. Null keys match nothing."""
    slices = Slices(df, by, [spread_by], n_rows)
    return slices.join(slices.assign(df), lookup.dropna(subset=list(by)), how).drop(
        SLICE
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """:func:`spread_join` to a stored ``lookup``, which is broadcast instead if its measured size allows."""
    n_bytes = lookup.agg(
        F.sum(octet_length(to_json(struct("*"))) + _BROADCAST_ROW_BYTES)
    ).first()[0]
    if fits_broadcast(lookup, n_bytes or 0):
        return df.join(broadcast(lookup), list(by), how)
    return skew_join(df, lookup, by, spread_by, how)
