"""Pack documents into training sequences with hierarchical residual best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing.
Nearly full bins are final. Underfull bins from several groups become the items of one group at the next
level, and this repeats until a single group remains. Only lengths, not token ids, are shuffled between levels.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.documents import DOC_ID, unpack_with_results, sanitize_text
from riskloom.llm.kernels.best_fit import best_fit, underfull_mask
from riskloom.llm.plans import repartition_without_coalescing
from riskloom.llm.tokens import ID_BYTES, token_count, token_ids
from riskloom.plans.scratch import materialize

SEQUENCE_LENGTH = 2048

_PLACEMENTS_SCHEMA = "item bigint, group bigint, bin bigint, offset bigint, fill bigint, passed_on boolean"


@dataclass(frozen=True)
class PackingTree:
    """Configuration for hierarchical packing.

    Groups hold about ``group_items`` items and are merged ``fan_in`` at a time. A bin is final once its fill
    ratio reaches ``full_share``. To bound task size, each group promotes only its emptiest bins to the next
    level, at most ``group_items // fan_in`` of them.
    """

    group_items: int = 65_536
    fan_in: int = 8
    full_share: float = 0.995

    def __post_init__(self):
        if not 2 <= self.fan_in <= self.group_items:
            raise ValueError("fan_in must be at least 2 and at most group_items.")


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into pieces with columns ``doc_id, piece, start, length`` and packed ``ids``.

    Only documents longer than ``capacity`` are split. ``end_id`` is appended to every document, so a null or
    empty text yields a single one-token piece. Duplicate rows and rows with a null id are processed normally.
    """

    def split_ids(ids: Column) -> Column:
        def build_piece(start: Column, index: Column) -> Column:
            return struct(
                index.alias("piece"),
                start.alias("start"),
                least(token_count(ids) - start, lit(capacity)).alias("length"),
                ids.substr(
                    (start * ID_BYTES + 1).cast("int"), lit(capacity * ID_BYTES)
                ).alias("ids"),
            )

        return transform(
            sequence(lit(0), token_count(ids) - 1, lit(capacity)), build_piece
        )

    encoded = docs.select(
        DOC_ID,
        token_ids(docs.sparkSession, sanitize_text(), tokenizer, end_id).alias("ids"),
    )
    return encoded.select(DOC_ID, inline_outer(split_ids(col("ids"))))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tree: PackingTree = PackingTree(),
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row based on its ``length``.

    Every row, including duplicates, is assigned exactly once, and each sequence is contiguous from offset 0.
    The result is independent of input order and partitioning. A length outside 1 to ``capacity`` raises an
    error, and empty input yields empty output.
    """
    length_error = raise_error(lit(f"A piece's length must be from 1 to {capacity}."))
    indexed = pieces.select(
        struct("*").alias("row"),
        monotonically_increasing_id().alias("item"),
        when(col("length").between(1, capacity), col("length").cast("bigint"))
        .otherwise(length_error)
        .alias("length"),
        xxhash64(struct("*")).alias("lot"),
    )
    indexed = materialize(indexed, "pieces")
    n_groups = max(1, math.ceil(indexed.count() / tree.group_items))
    items = indexed.select(
        "item", "length", "lot", pmod("lot", lit(n_groups)).alias("group")
    )
    with_placements = indexed.join(_place(items, n_groups, capacity, tree), "item")
    return unpack_with_results(
        with_placements, struct(col("bin").alias("sequence_id"), "offset")
    )


def _place(
    items: DataFrame,
    n_groups: int,
    capacity: int,
    tree: PackingTree,
    group_offset: int = 0,
) -> DataFrame:
    """Pack this level recursively and return the final ``bin`` and ``offset`` of each ``item``."""
    max_promoted = tree.group_items // tree.fan_in if n_groups > 1 else 0
    packer = _make_group_packer(
        capacity, math.ceil(tree.full_share * capacity), max_promoted, group_offset
    )
    placements = materialize(
        repartition_without_coalescing(items, "group")
        .groupBy("group")
        .applyInArrow(packer, _PLACEMENTS_SCHEMA),
        "bins",
    )
    if n_groups == 1:
        return placements.select("item", "bin", "offset")

    residual_bins = placements.filter("passed_on AND offset = 0").selectExpr(
        "bin AS item",
        "fill AS length",
        "bin AS lot",
        f"group DIV {tree.fan_in} AS group",
    )
    parent_placements = _place(
        residual_bins,
        math.ceil(n_groups / tree.fan_in),
        capacity,
        tree,
        group_offset + n_groups,
    )
    promoted = placements.filter("passed_on").join(
        parent_placements.toDF("bin", "final_bin", "shift"), "bin"
    )
    finalized = placements.filter("NOT passed_on").select("item", "bin", "offset")
    return finalized.union(
        promoted.select("item", "final_bin", col("offset") + col("shift"))
    )


def _make_group_packer(
    capacity: int, full_threshold: int, max_promoted: int, group_offset: int
) -> Callable:
    def pack_group(items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending"), ("lot", "ascending")])
        lengths = items["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        fills = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "item": items["item"],
                "group": items["group"],
                "bin": (group_offset + items["group"][0].as_py()) << 32 | bins,
                "offset": offsets,
                "fill": fills[bins],
                "passed_on": underfull_mask(fills, full_threshold, max_promoted)[bins],
            }
        )

    return pack_group


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", DOC_ID, "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
