"""An exact Jaccard self-join of documents, using prefix filters under several global orderings (Rong et al., 2013).

1. Count all shingles in a fixed-size sketch, which gives the first ordering: rarest first.
2. Deduplicate identical shingle sets, keeping the smallest id as the representative.
3. Index the prefixes under that ordering. A document that shares too few prefix tokens cannot have a match.
4. Group the documents that share a token under its *leader*, the smallest of their ids. A document's set is then
   shuffled once per leader rather than once per token or match, and candidate pairs are never materialized as rows.
5. Compare each group's candidates in tiles (block pairs) of bounded size. A pair must pass the prefix filter of
   every ordering before its sets are intersected.

Shingles are compared as 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from riskloom.llm.documents import DOC_ID, TEXT, sanitize_text
from riskloom.llm.kernels import ragged, shingles
from riskloom.llm.plans import (
    broadcast_if_fits,
    look_up,
    estimate_broadcast_bytes,
    repartition_without_coalescing,
    working_tables,
)
from riskloom.operators.rings import connected_components
from riskloom.plans.scratch import Store, materialize
from riskloom.plans.sizing import limit_sketch_partitions
from riskloom.plans.skew import group_totals, running_totals

_SKETCH_SLICES = 256
_LEFT, _RIGHT = 1, 2
_TILE_KEYS = ("leader", "left_block", "right_block")

FiltersLoader = Callable[[], shingles.PrefixFilters]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard index >= ``threshold``.

    A-Z is lower-cased first. A text with fewer words is a single shingle, and one with no words is never linked.
    The other settings only control how the work is divided and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    block_shingles: int = 262_144
    block_documents: int = 1_024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )


@dataclass(frozen=True)
class SimilarityJoinResult:
    """``sizes`` has each row's ``doc_id`` and ``n_shingles``. The other tables link ``doc_id`` to a smaller ``other_id``.

    ``copies`` maps documents with identical sets to their representative, and ``links`` connects representatives.
    """

    sizes: DataFrame
    copies: DataFrame
    links: DataFrame


def similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    every_link: bool = True,
) -> SimilarityJoinResult:
    """Find all links between distinct shingle sets, or only enough to preserve connectivity if ``every_link`` is false.

    Rows with a null id are never linked. Rows that share an id are treated as one document with several sets.
    """
    texts = docs.select(col(DOC_ID).cast("bigint"), sanitize_text().alias(TEXT))
    with working_tables(docs.sparkSession) as store:
        load_filters = _fit_filters(texts, similarity)
        summaries = store(
            texts.select(
                DOC_ID, _summarize_shingle_set(similarity, load_filters).alias("set")
            ).select(DOC_ID, "set.*")
        )
        sizes = materialize(summaries.select(DOC_ID, "n_shingles"), "sizes")

        linkable = summaries.filter(col(DOC_ID).isNotNull() & (col("n_shingles") > 0))
        id_bounds = linkable.groupBy("digest").agg(
            F.min(DOC_ID).alias("other_id"), F.max(DOC_ID).alias("last")
        )
        duplicate_digests = store(id_bounds.filter("other_id < last"))
        with_representative = look_up(
            linkable.select(DOC_ID, "digest"),
            duplicate_digests,
            estimate_broadcast_bytes(duplicate_digests),
            ["digest"],
            DOC_ID,
        )
        copies = materialize(
            with_representative.filter(col("other_id") < col(DOC_ID)), "copies"
        )
        representatives = linkable.join(
            broadcast_if_fits(copies), [DOC_ID, "digest"], "left_anti"
        )

        candidates = store(_build_candidate_groups(representatives, store))
        comparator = _BlockPairComparator(
            texts, similarity, load_filters, every_link, store
        )
        links = materialize(
            comparator.links_among(candidates).select(DOC_ID, "other_id").distinct(),
            "links",
        )
    return SimilarityJoinResult(sizes, copies.select(DOC_ID, "other_id"), links)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts each form their own group. A null id gives a null group, duplicate ids share a group,
    and an empty table gives no rows.
    """
    matches = similarity_join(docs, similarity, every_link=False)
    components = connected_components(matches.copies.union(matches.links)).toDF(
        DOC_ID, "least"
    )
    grouped = matches.sizes.join(components, DOC_ID, "left")
    return grouped.select(
        DOC_ID, "n_shingles", coalesce("least", DOC_ID).alias("component_id")
    )


def link_counts(matches: SimilarityJoinResult) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id with the same shingle set) and ``n_links``.

    ``matches`` must contain every link. The count includes duplicates of the document and of each linked set, but
    is derived from class sizes, so those pairs are never enumerated. A document with a null id or no words has
    no links. An id with several distinct sets is assigned to the first class in which it is a duplicate, if any.
    """
    members = matches.copies.groupBy(DOC_ID).agg(F.min("other_id").alias("class_id"))
    doc_classes = matches.sizes.join(members, DOC_ID, "left").withColumn(
        "class_id", coalesce("class_id", DOC_ID)
    )
    doc_classes = materialize(doc_classes.select(DOC_ID, "class_id"), "classes")
    with working_tables(doc_classes.sparkSession) as store:
        class_sizes = store(
            doc_classes.dropna()
            .distinct()
            .groupBy("class_id")
            .count()
            .toDF("other_id", "n_links")
        )
        symmetric_links = matches.links.union(
            matches.links.select("other_id", DOC_ID)
        ).toDF("class_id", "other_id")
        linked_sizes = look_up(
            symmetric_links,
            class_sizes,
            estimate_broadcast_bytes(class_sizes),
            ["other_id"],
            "class_id",
        )
        partial_counts = linked_sizes.select("class_id", "n_links").union(
            class_sizes.selectExpr("other_id", "n_links - 1")
        )
        totals = materialize(
            partial_counts.groupBy("class_id").agg(F.sum("n_links").alias("n_links")),
            "link-counts",
        )
    with_counts = look_up(
        doc_classes.dropna(),
        totals,
        estimate_broadcast_bytes(totals),
        ["class_id"],
        DOC_ID,
    )
    return (
        doc_classes.filter(col(DOC_ID).isNull())
        .withColumn("n_links", lit(0))
        .unionByName(with_counts)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row with the smallest id from each of the :func:`near_duplicate_groups`, and all null-id rows."""
    groups = (
        near_duplicate_groups(docs, similarity)
        .dropna()
        .groupBy(DOC_ID, "component_id")
        .count()
    )
    is_representative = col(DOC_ID) == col("component_id")
    duplicates = materialize(
        groups.filter(~is_representative | (col("count") > 1)), "contested"
    )
    packed = docs.select(struct("*").alias("row"), DOC_ID)
    unique_docs = packed.join(
        broadcast_if_fits(duplicates), DOC_ID, "left_anti"
    ).select("row.*")
    repeated_ids = duplicates.filter(is_representative)
    if repeated_ids.isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy(DOC_ID).orderBy(xxhash64(to_json("row")))
    )
    ranked = packed.join(
        broadcast_if_fits(repeated_ids), DOC_ID, "left_semi"
    ).withColumn("place", row_number)
    return unique_docs.union(ranked.filter("place = 1").select("row.*"))


def _fit_filters(texts: DataFrame, similarity: SimilarityConfig) -> FiltersLoader:
    """Build the filters' shingle frequency sketch. Per-task counts are summed by slice, and only the sum is collected."""
    n_words = similarity.shingle_words
    n_orders = similarity.n_orders
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**shingles.SKETCH_BITS, np.uint32)
        for chunk in ragged.iter_chunks(batch[0] for batch in batches):
            np.add.at(
                counts,
                shingles.sketch_slots(shingles.shingle_hashes(chunk, n_words)[0]),
                np.uint32(1),
            )
        if counts.any():
            slices = [
                sketch_slice.tobytes()
                for sketch_slice in np.split(counts, _SKETCH_SLICES)
            ]
            yield pa.record_batch(
                {"strip": np.arange(_SKETCH_SLICES), "counts": slices}
            )

    def sum_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(counts.as_buffer(), np.uint32)
            for batch in batches
            for counts in batch["counts"]
        )
        yield pa.record_batch({"strip": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "strip bigint, counts binary"
    partial_counts = limit_sketch_partitions(texts.select(TEXT)).mapInArrow(
        count_shingles, schema
    )
    slices = sorted(
        partial_counts.groupBy("strip").applyInArrow(sum_counts, schema).collect()
    )
    sketch = texts.sparkSession.sparkContext.broadcast(
        b"".join(counts for _, counts in slices)
    )
    return lambda: shingles.PrefixFilters(
        threshold, np.frombuffer(sketch.value, np.uint32), n_orders
    )


def _summarize_shingle_set(
    similarity: SimilarityConfig, load_filters: FiltersLoader
) -> Column:
    """Return a shingle set's size, digest, index ``keys`` and ``quota``, the number of keys any match must share."""
    n_words = similarity.shingle_words

    @arrow_udf("n_shingles bigint, digest binary, keys array<bigint>, quota bigint")
    def summarize_sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefix_filters = load_filters()
        for chunk in ragged.iter_chunks(texts):
            sets = shingles.shingle_sets(chunk, n_words)
            sizes = np.array(list(map(len, sets)))
            keys = list(map(prefix_filters.index_keys, sets))
            fields = {
                "n_shingles": sizes,
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "keys": ragged.to_lists(
                    np.concatenate(keys).view(np.int64),
                    ragged.lengths_to_offsets(list(map(len, keys))),
                ),
                "quota": prefix_filters.quota(prefix_filters.least_overlap(sizes)),
            }
            yield pa.record_batch(fields).to_struct_array()

    return summarize_sets(TEXT)


def _pack_shingle_set(similarity: SimilarityConfig) -> Column:
    n_words = similarity.shingle_words

    @arrow_udf("binary")
    def pack_sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in ragged.iter_chunks(texts):
            yield pa.array(
                [
                    shingle_set.tobytes()
                    for shingle_set in shingles.shingle_sets(chunk, n_words)
                ],
                pa.binary(),
            )

    return pack_sets(TEXT)


def _shared_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings whose ``key`` occurs in multiple documents, adding the key's smallest id as ``leader``."""
    with_id_bounds = group_totals(
        postings, ["key"], {"leader": F.min(DOC_ID), "last": F.max(DOC_ID)}, DOC_ID
    )
    return with_id_bounds.filter("leader < last").drop("last")


def _build_candidate_groups(summaries: DataFrame, store: Store) -> DataFrame:
    """Return ``leader, doc_id, n_shingles`` rows. Any two linked documents share at least one leader."""
    shared = store(
        _shared_postings(summaries.select(DOC_ID, explode("keys").alias("key"))).drop(
            "leader"
        )
    )
    shared_key_counts = (
        shared.groupBy(DOC_ID)
        .count()
        .join(summaries.select(DOC_ID, "quota", "n_shingles"), DOC_ID)
    )
    candidates = store(
        shared_key_counts.filter("count >= quota")
        .groupBy(DOC_ID)
        .agg(F.max("n_shingles").alias("n_shingles"))
    )
    candidate_postings = _shared_postings(
        shared.join(broadcast_if_fits(candidates), DOC_ID)
    )
    return candidate_postings.select("leader", DOC_ID, "n_shingles").distinct()


@dataclass(frozen=True)
class _BlockPairComparator:
    """Compares the documents in each candidate group, one pair of blocks at a time."""

    texts: DataFrame
    similarity: SimilarityConfig
    filters: FiltersLoader
    every_link: bool
    store: Store

    def links_among(self, candidates: DataFrame) -> DataFrame:
        """Find links by comparing each block with itself and the leader, then comparing blocks with each other.

        Two candidates linked to the leader in the first pass are already connected. Unless ``every_link`` is set,
        the second pass skips such pairs, so a large cluster of near-duplicates takes linear work.
        """
        blocks = self.store(
            self._in_blocks(candidates.withColumn("settled", lit(False)))
        )
        leaders = (
            blocks.filter("block > 0")
            .selectExpr("leader", "block", f"leader AS {DOC_ID}")
            .distinct()
        )
        block_members = blocks.select("leader", "block", DOC_ID).union(leaders)
        tile_assignments = block_members.selectExpr(
            "*",
            "block AS left_block",
            "block AS right_block",
            f"{_LEFT | _RIGHT} AS side",
        )
        intra_block_links = self.store(self._compare(tile_assignments))
        multi_block_groups = blocks.filter("last_block > 0").select(*candidates.columns)
        if multi_block_groups.isEmpty():
            return intra_block_links

        leader_links = intra_block_links.filter(
            lit(not self.every_link) & (col("other_id") == col("leader"))
        )
        flags = leader_links.select(
            "leader", DOC_ID, lit(True).alias("settled")
        ).distinct()
        is_leader = lit(not self.every_link) & (col(DOC_ID) == col("leader"))
        flagged = multi_block_groups.join(flags, ["leader", DOC_ID], "left")
        flagged = flagged.withColumn("settled", coalesce("settled", is_leader))
        blocks = self.store(
            self._in_blocks(self.store(flagged)).filter("last_open_block >= 0")
        )
        left_assignments = blocks.filter("NOT settled").selectExpr(
            "*",
            "block AS left_block",
            "explode(sequence(block, last_block)) AS right_block",
            f"{_LEFT} AS side",
        )
        left_blocks_expr = "explode(sequence(0, least(block, last_open_block)))"
        right_assignments = blocks.selectExpr(
            "*",
            f"{left_blocks_expr} AS left_block",
            "block AS right_block",
            f"{_RIGHT} AS side",
        )
        return intra_block_links.union(
            self._compare(left_assignments.union(right_assignments))
        )

    def _in_blocks(self, candidates: DataFrame) -> DataFrame:
        """Assign block numbers within each group, placing the candidates that are not ``settled`` first."""
        capacity = self.similarity.block_shingles
        min_weight = max(1, capacity // self.similarity.block_documents)
        weight = least(greatest("n_shingles", lit(min_weight)), lit(capacity))
        total_columns = {
            "last_block": weight,
            "last_open_block": when(col("settled"), 0).otherwise(weight),
        }
        with_totals = running_totals(
            candidates,
            ["leader"],
            ["settled", DOC_ID],
            {"block": weight},
            total_columns,
        )
        return with_totals.withColumns(
            {
                name: floor((col(name) - 1) / capacity)
                for name in ("block", *total_columns)
            }
        )

    def _compare(self, tile_assignments: DataFrame) -> DataFrame:
        load_filters = self.filters
        every_link = self.every_link

        def compare_tile(tile: pa.Table) -> pa.Table:
            tokens, offsets = ragged.from_binary(
                tile["set"].combine_chunks(), np.uint64
            )
            sets = np.split(tokens, offsets[1:-1])
            ids = tile[DOC_ID].to_numpy()
            sides = tile["side"].to_numpy()
            left = np.flatnonzero(sides & _LEFT)
            right = np.flatnonzero(sides & _RIGHT)
            is_same_id = ids[left, None] == ids[right]
            pair_mask = (
                ids[left, None] < ids[right]
                if sides[0] == _LEFT | _RIGHT
                else ~is_same_id
            )
            linked = load_filters().links(
                [sets[row] for row in left], [sets[row] for row in right], pair_mask
            )
            if every_link:
                rows, columns = np.nonzero(linked)
                other_ids, doc_ids = np.sort(
                    [ids[left[rows]], ids[right[columns]]], axis=0
                )
            else:
                components = shingles.connected_groups(
                    linked | (is_same_id & linked.any(axis=1)[:, None])
                )
                groups = [
                    np.union1d(ids[left[rows]], ids[right[columns]])
                    for rows, columns in components
                ]
                doc_ids = np.concatenate([ids[:0], *(group[1:] for group in groups)])
                other_ids = np.concatenate(
                    [ids[:0], *(np.full(len(group) - 1, group[0]) for group in groups)]
                )
            return pa.table(
                {
                    "leader": pa.repeat(tile["leader"][0], len(doc_ids)),
                    DOC_ID: doc_ids,
                    "other_id": other_ids,
                }
            )

        # Recompute the shingle sets in the texts' partitions so they are shuffled only once, directly to their tiles.
        assignments_by_doc = self.store(
            tile_assignments.groupBy(DOC_ID).agg(
                collect_list(struct(*_TILE_KEYS, "side")).alias("seats")
            )
        )
        candidate_texts = self.texts.join(
            broadcast_if_fits(assignments_by_doc, 48 * size("seats")), DOC_ID
        )
        sets = candidate_texts.select(
            DOC_ID, "seats", _pack_shingle_set(self.similarity).alias("set")
        )
        tiles = (
            repartition_without_coalescing(
                sets.select(DOC_ID, "set", inline("seats")), *_TILE_KEYS
            )
            .distinct()
            .groupBy(*_TILE_KEYS)
        )
        return tiles.applyInArrow(
            compare_tile, f"leader bigint, {DOC_ID} bigint, other_id bigint"
        )
