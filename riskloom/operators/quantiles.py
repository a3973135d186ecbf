"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds every distinct value of a group in one task. Clamping all values to
bounds around a quantile does not change that quantile, and narrow bounds leave few distinct values.
Sketches therefore narrow the bounds first, by a factor of a few hundred per scan, before the built-in
computes the exact result. Only sketches and small value counts are shuffled, never the input rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from math import isqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    percentile,
    posexplode,
    raise_error,
    rand,
    when,
)

from riskloom.functions.names import quoted
from riskloom.functions.numbers import quantile_probabilities_sql
from riskloom.plans.combine import join_groups
from riskloom.plans.sizing import (
    broadcast_if_small,
    limit_sketch_partitions,
    materialize_summary,
)
from riskloom.settings import SEED, TASK_ROWS

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Number of evenly spaced ranks at which a sketch is queried, each accurate to within one step.
_GRID_STEPS = 2_000
# Margin on either side of the quantile, in steps, to cover sketch error and interpolation.
_MARGIN_STEPS = 3
_SHRINK_FACTOR = (2 * _MARGIN_STEPS + 3) / _GRID_STEPS
# Buffering one value for the exact percentile costs about as much as processing this many rows in a task.
_ROWS_PER_VALUE = 8
_GRID = quantile_probabilities_sql(_GRID_STEPS)
_UNBOUNDED = "named_struct('low', double('-inf'), 'high', double('inf'))"


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to long format: ``keep``, ``column_name`` and a double ``value`` (NaN as null)."""
    double_exprs = [
        f"nanvl(double({quoted(name)}), NULL) AS {quoted(name)}" for name in columns
    ]
    id_columns = list(map(quoted, keep))
    return df.selectExpr(*id_columns, *double_exprs).unpivot(
        id_columns, list(map(quoted, columns)), "column_name", "value"
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    *aggregates: Column,
    group_rows: int | None = None,
) -> DataFrame:
    """Return one row per group with the named ``quantiles`` of column ``value`` and any extra ``aggregates``.

    Nulls are ignored. Quantiles are interpolated linearly at position ``p * (n - 1)``. ``group_rows`` is a
    known upper bound on group size; sketching is skipped if it is small enough.
    """
    bracket_columns = {
        probability: f"_bracket_{index}"
        for index, probability in enumerate(quantiles.values())
    }
    df = limit_sketch_partitions(df)
    bracketed_df = df.withColumns(
        dict.fromkeys(bracket_columns.values(), expr(_UNBOUNDED))
    )
    max_values = max(TASK_ROWS.of(df.sparkSession) // _ROWS_PER_VALUE, _GRID_STEPS)
    within_limit = group_rows is not None and group_rows <= max_values
    while not within_limit:
        sketches_df = bracketed_df.groupBy(*by).agg(
            *(_sketch_bracket(name, p) for p, name in bracket_columns.items())
        )
        brackets_df = materialize_summary(
            sketches_df.withColumns(
                {name: _narrow_bracket(name) for name in bracket_columns.values()}
            )
        )
        bracketed_df = join_groups(df, broadcast_if_small(brackets_df), by)
        max_bracket_size = array_max(
            array(*(f"{name}.max_values" for name in bracket_columns.values()))
        )
        within_limit = brackets_df.filter(max_bracket_size > max_values).isEmpty()
    quantile_exprs = [
        _clamped_percentile(bracket_columns[p], p).alias(name)
        for name, p in quantiles.items()
    ]
    return bracketed_df.groupBy(*by).agg(*aggregates, *quantile_exprs)


class _RankSearch(NamedTuple):
    """A search for adjacent, zero-based ascending ``ranks`` among a column's ``n_values`` that satisfy ``within``."""

    column: str
    within: Column
    n_values: int
    ranks: list[int]

    @property
    def value(self) -> Column:
        return expr(f"double({quoted(self.column)})")


def exact_medians(df: DataFrame, valid_counts: Mapping[str, int]) -> dict[str, float]:
    """Compute exact column medians of a materialized table (Floyd and Rivest 1975).

    ``valid_counts`` gives each column's number of non-null, non-NaN values; columns with none are omitted.
    A bounded sample provides two pivots likely to enclose the median. Exact counts then identify its range,
    so a poor sample costs extra scans but never changes the result. This is faster than sketching on large tables.
    """
    middle_values = {name: [] for name, n in valid_counts.items() if n}
    searches = [
        _RankSearch(
            name,
            expr(f"nanvl(double({quoted(name)}), NULL) IS NOT NULL"),
            n,
            [(n - 1) // 2, n // 2],
        )
        for name, n in valid_counts.items()
        if n
    ]
    while searches:
        search_pivots = []
        for search, sample in zip(searches, _collect_sorted_samples(df, searches)):
            if len(sample) == search.n_values:
                middle_values[search.column] += sample[search.ranks].tolist()
            else:
                expected_rank = search.ranks[0] * len(sample) // search.n_values
                margin = 2 * isqrt(len(sample))
                search_pivots.append(
                    (
                        search,
                        *sample.take(
                            [expected_rank - margin, expected_rank + margin],
                            mode="clip",
                        ).tolist(),
                    )
                )
        searches = []
        for search, constant in (
            _split_searches(df, search_pivots) if search_pivots else ()
        ):
            if constant is None:
                searches.append(search)
            else:
                middle_values[search.column] += [constant] * len(search.ranks)
    return {
        name: a if a == b else 0.5 * a + 0.5 * b
        for name, (a, b) in middle_values.items()
    }


def _collect_sorted_samples(
    df: DataFrame, searches: Sequence[_RankSearch]
) -> list[np.ndarray]:
    """Collect a sorted, bounded sample per search in a single scan. Small searches return all their values."""
    sample_size = max(TASK_ROWS.of(df.sparkSession) // _ROWS_PER_VALUE, _GRID_STEPS)
    sample_exprs = (
        when(search.within & (rand(SEED) < sample_size / search.n_values), search.value)
        for search in searches
    )
    samples = (
        df.select(posexplode(array(*sample_exprs)).alias("search", "value"))
        .dropna()
        .toArrow()
    )
    search_indices = samples["search"].to_numpy()
    values = samples["value"].to_numpy()
    return [np.sort(values[search_indices == index]) for index in range(len(searches))]


def _split_searches(
    df: DataFrame, search_pivots: Sequence[tuple[_RankSearch, float, float]]
) -> Iterator[tuple[_RankSearch, float | None]]:
    """Split searches at their pivots and yield each range containing a target rank, with its value if constant."""

    def build_range_predicates(
        search: _RankSearch, low: float, high: float
    ) -> list[Column]:
        value = search.value
        above_low = search.value > low
        inner_predicates = (
            value == low,
            above_low & (value < high),
            above_low & (value == high),
        )
        return [
            search.within & (value < low),
            *inner_predicates,
            search.within & (value > high),
        ]

    all_predicates = [build_range_predicates(*entry) for entry in search_pivots]
    all_sizes = df.agg(
        *(array(*map(count_if, predicates)) for predicates in all_predicates)
    ).first()
    for (search, low, high), predicates, sizes in zip(
        search_pivots, all_predicates, all_sizes
    ):
        for predicate, size, end, constant in zip(
            predicates, sizes, accumulate(sizes), (None, low, None, high, None)
        ):
            if ranks := [
                rank - (end - size) for rank in search.ranks if end - size <= rank < end
            ]:
                yield _RankSearch(search.column, predicate, size, ranks), constant


def _sketch_bracket(bracket_col: str, probability: float) -> Column:
    """Build an aggregate that sketches the values strictly inside a bracket and ranks the quantile among them."""
    inner_value = (
        f"IF(value > {bracket_col}.low AND value < {bracket_col}.high, value, NULL)"
    )
    return expr(f"""struct(
            min({bracket_col}.low) AS low,
            min({bracket_col}.high) AS high,
            count({inner_value}) AS n_inner,
            percentile_approx({inner_value}, {_GRID}, {_GRID_STEPS}) AS grid,
            {probability!r}D * (count(value) - 1) - count_if(value <= {bracket_col}.low) AS rank
        )""").alias(bracket_col)


def _narrow_bracket(sketch_col: str) -> Column:
    """Return a tighter bracket with an upper bound on the number of values strictly inside it."""
    step = f"int({_GRID_STEPS} * least(1, greatest(0, try_divide({sketch_col}.rank, {sketch_col}.n_inner))))"
    # With fewer than two values per step, the margin would not cover interpolation and narrowing is unnecessary.
    grid = f"IF({sketch_col}.n_inner > {2 * _GRID_STEPS}, {sketch_col}.grid, NULL)"
    return expr(f"""struct(
            coalesce(get({grid}, {step} - {_MARGIN_STEPS}), {sketch_col}.low) AS low,
            coalesce(get({grid}, {step} + {_MARGIN_STEPS + 1}), {sketch_col}.high) AS high,
            {sketch_col}.n_inner * {_SHRINK_FACTOR!r}D AS max_values
        )""")


def _clamped_percentile(bracket_col: str, probability: float) -> Column:
    """Build an aggregate for the clamped quantile that raises if exact counts show the bracket missed it."""
    value = col("value")
    low = col(f"{bracket_col}.low")
    high = col(f"{bracket_col}.high")
    clamped = when(value < low, low).when(value > high, high).otherwise(value)
    max_rank = greatest(count(value) - 1, lit(0))
    position = probability * max_rank
    is_out_of_bounds = (count_if(value < low) > position) | (
        count_if(value > high) > max_rank - position
    )
    error = raise_error("A quantile sketch exceeded its error bound.")
    return when(is_out_of_bounds, error).otherwise(percentile(clamped, probability))
