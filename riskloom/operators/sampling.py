"""Deterministic splits, folds and samples of exact size, without shuffling the rows.

A seeded hash of each row's unique id defines a pseudo-random order. A subset of exact size consists of
all rows up to a hash threshold, which is found from small histograms. Assignment is then a
per-row comparison, so the result is independent of storage layout and task retries.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from riskloom.plans.sizing import collect_bounded
from riskloom.settings import LABEL, ROW_ID, SEED

TRAIN, TEST = "train", "test"

# Number of additional leading hash bits resolved by each histogram.
_BITS_PER_SCAN = 10
_MAX_HISTOGRAM_ROWS = 1_000_000

Counts = Mapping[object, int]


def _histogram(
    keyed_df: DataFrame, shift: int, parent_shift: int | None
) -> dict[tuple, list[tuple[int, int]]]:
    """Return each bucket's maximum key and row count, grouped by stratum and parent bucket and sorted by key."""
    buckets_df = keyed_df.groupBy(
        "stratum", shiftright("key", shift).alias("bucket")
    ).agg(F.max("key").alias("last"), F.count("*").alias("size"))
    histogram = defaultdict(list)
    for row in collect_bounded(
        buckets_df, "strata and hash buckets", _MAX_HISTOGRAM_ROWS
    ):
        parent = None if parent_shift is None else row["last"] >> parent_shift
        histogram[row["stratum"], parent].append((row["last"], row["size"]))
    return {group: sorted(buckets) for group, buckets in histogram.items()}


def assign_stratified_parts(
    df: DataFrame,
    stratum: Column,
    key: Column,
    get_part_sizes: Callable[[Counts], Mapping[object, Sequence[int]]],
) -> Column:
    """Return a column with the zero-based index of the part that each row of ``df`` is assigned to.

    ``get_part_sizes`` maps the row counts per stratum to the sizes of each stratum's leading parts; remaining
    rows form a final part. Rows are assigned in order of ``key``, a unique, uniformly distributed bigint.
    Two scans suffice for a million rows, and four for a trillion.
    """
    keyed_df = df.select(stratum.alias("stratum"), key.alias("key"))
    shift = 64 - _BITS_PER_SCAN
    histogram = _histogram(keyed_df, shift, None)
    sizes = get_part_sizes(
        {
            name: sum(size for _, size in buckets)
            for (name, _), buckets in histogram.items()
        }
    )

    # Inclusive upper key bound of each part, or None for an empty leading part.
    upper_bounds = {
        name: [None for rank in accumulate(sizes[name]) if rank == 0] for name in sizes
    }
    pending = [
        (name, None, rank)
        for name in sizes
        for rank in accumulate(sizes[name])
        if rank > 0
    ]
    while pending:
        unresolved, max_bucket_size = [], 0
        for name, parent, rank in pending:
            buckets = histogram[name, parent]
            cumulative_counts = list(accumulate(size for _, size in buckets))
            index = bisect_left(cumulative_counts, rank)
            max_key, size = buckets[index]
            if cumulative_counts[index] == rank:
                upper_bounds[name].append(max_key)
            elif shift == 0:
                raise ValueError(
                    "Rows can only be dealt exactly if their ids are unique."
                )
            else:
                unresolved.append(
                    (name, max_key >> shift, rank - (cumulative_counts[index] - size))
                )
                max_bucket_size = max(max_bucket_size, size)
        pending = unresolved
        if pending:
            candidates_df = keyed_df.filter(
                shiftright("key", shift).isin([parent for _, parent, _ in pending])
            )
            parent_shift = shift
            shift = (
                0
                if max_bucket_size <= 2**_BITS_PER_SCAN
                else max(0, shift - _BITS_PER_SCAN)
            )
            histogram = _histogram(candidates_df, shift, parent_shift)

    part_index = lit(None).cast("int")
    for name, bounds in upper_bounds.items():
        bounds_exceeded = (
            lit(1) if bound is None else (key > bound).cast("int") for bound in bounds
        )
        part_index = when(
            stratum.eqNullSafe(name), sum(bounds_exceeded, lit(0))
        ).otherwise(part_index)
    return part_index


def shuffle_key(salt: str, seed: int, row_id: str = ROW_ID) -> Column:
    """Return a pseudo-random bigint per row. Different salts give independent orderings for the same seed.

    The hash maps distinct bigint ids to distinct keys, so there are no ties.
    """
    return xxhash64(lit(f"{salt}:{seed}"), col(row_id))


def _to_fraction(share: float) -> Fraction:
    """Convert ``share`` to an exact decimal fraction to avoid floating-point error in row counts."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share of the rows must lie between 0 and 1, not {share}.")
    return Fraction(str(share))


def split_quotas(counts: Counts, test_share: float) -> dict[object, int]:
    """Allocate test rows to classes by largest remainder. The total is rounded up; ties go to the greater label."""
    total = sum(counts.values())
    n_test = math.ceil(total * _to_fraction(test_share))
    quotas = {label: count * n_test // total for label, count in counts.items()}
    labels_by_remainder = sorted(
        counts, key=lambda label: (counts[label] * n_test % total, label), reverse=True
    )
    for label in labels_by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def fold_sizes(counts: Counts, n_folds: int) -> dict[object, list[int]]:
    """Return row counts per class and fold. Remainders are assigned round-robin, continuing across classes."""
    sizes, n_assigned = {}, 0
    for label, count in sorted(counts.items()):
        base_size, remainder = divmod(count, n_folds)
        sizes[label] = [
            base_size + ((fold - n_assigned) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        n_assigned += count
    return sizes


def stratified_split(
    df: DataFrame,
    test_share: float = 0.2,
    seed: int = SEED,
    label_col: str = LABEL,
    row_id: str = ROW_ID,
) -> DataFrame:
    """Return the labelled rows with a ``split`` column (``train`` or ``test``), preserving the class ratio in both."""
    labelled_df = df.filter(col(label_col).isNotNull())

    def get_test_sizes(counts: Counts) -> dict:
        return {
            label: [quota] for label, quota in split_quotas(counts, test_share).items()
        }

    part_index = assign_stratified_parts(
        labelled_df, col(label_col), shuffle_key("split", seed, row_id), get_test_sizes
    )
    return labelled_df.withColumn("split", when(part_index == 0, TEST).otherwise(TRAIN))


def side(split_df: DataFrame, split_name: str) -> DataFrame:
    """Filter a split DataFrame to its training or test rows."""
    return split_df.filter(col("split") == split_name)


def stratified_folds(
    df: DataFrame,
    n_folds: int = 5,
    seed: int = SEED,
    label_col: str = LABEL,
    row_id: str = ROW_ID,
) -> DataFrame:
    """Return the labelled rows with a ``fold`` column. Fold sizes differ by at most one, per class and in total."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    labelled_df = df.filter(col(label_col).isNotNull())
    key = shuffle_key("folds", seed, row_id)
    return labelled_df.withColumn(
        "fold",
        assign_stratified_parts(
            labelled_df, col(label_col), key, lambda counts: fold_sizes(counts, n_folds)
        ),
    )


def sample_rows(
    df: DataFrame,
    n: int | None = None,
    share: float | None = None,
    seed: int = SEED,
    row_id: str = ROW_ID,
) -> DataFrame:
    """Sample exactly ``n`` rows (all if there are fewer), or the fraction ``share`` of rows, rounded half to even."""
    if (n is None) == (share is None):
        raise ValueError("Give either a number of rows or a share of them.")

    def get_sample_sizes(counts: Counts) -> dict:
        return {
            stratum: [
                round(count * _to_fraction(share)) if n is None else min(n, count)
            ]
            for stratum, count in counts.items()
        }

    return df.filter(
        assign_stratified_parts(
            df,
            col(row_id).isNotNull(),
            shuffle_key("sample", seed, row_id),
            get_sample_sizes,
        )
        == 0
    )


def undersample(
    df: DataFrame, seed: int = SEED, label_col: str = LABEL, row_id: str = ROW_ID
) -> DataFrame:
    """Return all minority class rows and an equally sized random sample of the majority class."""

    def get_balanced_sizes(counts: Counts) -> dict:
        if len(counts) < 2:
            raise ValueError("Undersampling needs rows of both classes.")
        return dict.fromkeys(counts, [min(counts.values())])

    labelled_df = df.filter(col(label_col).isNotNull())
    return labelled_df.filter(
        assign_stratified_parts(
            labelled_df,
            col(label_col),
            shuffle_key("undersample", seed, row_id),
            get_balanced_sizes,
        )
        == 0
    )
