"""The difference-cover (DC3) algorithm (Kärkkäinen, Sanders and Burkhardt, 2006) on a table with one row per symbol.

Suffixes at positions 1 and 2 modulo 3 form the sample. Their leading triples are sorted and ranked, the
algorithm recurses on the shorter strings of ranks, and the remaining suffixes are then merged in. Every
sort is partitioned across the cluster, so it scales to large and highly repetitive inputs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lead, lit, when

from riskloom.plans.scratch import Store
from riskloom.plans.skew import running_totals, skew_join

SUFFIX_KEYS = ["string", "position"]


def with_running_sum(
    df: DataFrame, order_cols: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add a global running sum that includes the current row. ``df`` should be materialized."""
    return running_totals(
        df.withColumn("table", lit(0)), ["table"], order_cols, {output_col: value}
    ).drop("table")


def _lead_in_string(column: str, offset: int) -> Column:
    return lead(column, offset, 0).over(
        Window.partitionBy("string").orderBy("position")
    )


def rank_suffixes(symbols: DataFrame, prefix_length: int, store: Store) -> DataFrame:
    """Return ``string, position, rank``, ranking suffixes lexicographically by their first ``prefix_length`` symbols.

    ``symbols`` has a numeric ``string`` id, a zero-based ``position`` and a positive ``symbol``. Suffixes that
    share a prefix of that length get adjacent or equal ranks.
    """
    triple = array(
        col("symbol"), _lead_in_string("symbol", 1), _lead_in_string("symbol", 2)
    )
    triples = store(symbols.select(*SUFFIX_KEYS, triple.alias("triple")))
    sample = triples.filter("position % 3 != 0")
    triple_ranks = store(
        with_running_sum(
            store(sample.select("triple").distinct()), ["triple"], "rank", lit(1)
        )
    )
    sample_ranks = skew_join(sample, triple_ranks, ["triple"], "string").select(
        *SUFFIX_KEYS, "rank"
    )
    if prefix_length > 3:
        reduced = sample_ranks.selectExpr(
            "2 * string + position % 3 - 1", "position DIV 3", "rank"
        ).toDF(*SUFFIX_KEYS, "symbol")
        reduced_ranks = rank_suffixes(reduced, -(-prefix_length // 3), store)
        sample_ranks = reduced_ranks.selectExpr(
            "string DIV 2", "3 * position + string % 2 + 1", "rank"
        ).toDF(*SUFFIX_KEYS, "rank")
    return _merge_suffix_ranks(triples.join(sample_ranks, SUFFIX_KEYS, "left"), store)


def _merge_suffix_ranks(suffixes: DataFrame, store: Store) -> DataFrame:
    """Rank all suffixes using the ranks of the sample suffixes.

    Any two residues modulo 3 reach sampled positions at a common offset of at most two, which gives each pair
    a sort key. Sort group ``s`` contains residues ``s`` and ``s + 1``. A suffix's rank is the running count of both
    residues in its own residue's group, plus the running count of the third residue in the preceding group.
    """
    first = col("triple")[0]
    second = col("triple")[1]
    padding = lit(0)
    sort_keys = array(
        array(first, _lead_in_string("rank", 1), padding),
        array(col("rank"), padding, padding),
        array(first, second, _lead_in_string("rank", 2)),
    )
    residue = (col("position") % 3).cast("int")
    keyed = suffixes.select(*SUFFIX_KEYS, sort_keys.alias("keys"))
    keyed = keyed.withColumn("sort", explode(array(residue, (residue + 2) % 3)))
    entries = store(
        keyed.select(*SUFFIX_KEYS, "sort", col("keys")[col("sort")].alias("key"))
    )
    is_own_group = col("sort") == residue
    count_exprs = {"n_both": lit(1), "n_own": is_own_group.cast("int")}
    running_counts = running_totals(
        entries, ["sort"], ["key", *SUFFIX_KEYS], count_exprs
    )
    rank = F.sum(when(is_own_group, col("n_both")).otherwise(col("n_own")))
    return running_counts.groupBy(*SUFFIX_KEYS).agg(rank.alias("rank"))
