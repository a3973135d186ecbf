"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007): each line emits
the hash of every variant with up to ``max_edits`` words deleted, lines are joined on that hash, and the edit
distance of each match is verified. The variants are larger than the text, so two lossless prefilters run first:
exact duplicates are reduced to their first occurrence, and lines that share no segment with another line are
skipped because they cannot have a near duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm.documents import (
    IDENTITY_COLUMNS,
    TEXT,
    WHITE_SPACE,
    WORD_PATTERN,
    join_findings,
    identity_columns,
    indices,
    let,
    unpack_with_results,
    sanitize_text,
)
from riskloom.llm.kernels import ragged
from riskloom.llm.kernels.deletions import HashedLines, is_within_edit_distance
from riskloom.llm.plans import (
    broadcast_if_fits,
    look_up,
    estimate_broadcast_bytes,
    repartition_without_coalescing,
    working_tables,
)
from riskloom.plans.scratch import Store, materialize
from riskloom.plans.skew import group_totals

MAX_EDITS = 1
MIN_WORDS = 8

_LINE_KEYS = [*IDENTITY_COLUMNS, "line_no"]


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines``, ``exact_repeats`` and ``near_repeats``.

    The last two list the zero-based numbers of the dropped lines. A line is dropped if, after trimming
    whitespace, it equals an earlier input line in the same or a preceding document. If both lines have at least
    ``min_words`` words, they also match within ``max_edits`` word insertions, deletions or substitutions.
    Lines are compared in full regardless of length. Blank lines are kept, null text stays null, and a document
    may end up empty. Rows with the same id and text are treated as one document and get the same result.
    """
    if not 0 <= 2 * max_edits < min_words:
        raise ValueError(
            "max_edits must not be negative, and min_words must be more than twice as large."
        )
    with working_tables(docs.sparkSession) as store:
        lines = store(_fingerprint_lines(docs, max_edits, min_words))
        line_digests = lines.select(struct(*_LINE_KEYS).alias("place"), "digest")
        digest_stats = line_digests.groupBy("digest").agg(
            F.min("place").alias("first"), count("*").alias("n_lines")
        )
        duplicate_digests = store(digest_stats.filter("n_lines > 1"))
        with_first = look_up(
            line_digests,
            duplicate_digests,
            estimate_broadcast_bytes(duplicate_digests, 64),
            ["digest"],
            "place",
        )
        exact_duplicates = store(with_first.filter("first < place").select("place.*"))
        near_duplicates = _find_near_duplicates(
            _find_candidates(docs, lines, exact_duplicates, store), max_edits, store
        )

        def collect_line_numbers(is_exact: bool) -> Column:
            return sort_array(
                collect_set(when(col("exact") == is_exact, col("line_no")))
            )

        dropped = exact_duplicates.withColumn("exact", lit(True)).unionByName(
            near_duplicates.withColumn("exact", lit(False))
        )
        dropped_by_doc = dropped.groupBy(*IDENTITY_COLUMNS).agg(
            collect_line_numbers(True).alias("exact"),
            collect_line_numbers(False).alias("near"),
        )
        dropped_by_doc = materialize(dropped_by_doc, "repeats")

    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = array_except(
            indices(size(doc_lines)), concat("exact", "near")
        )
        return array_join(
            transform(retained_indices, lambda line_no: doc_lines[line_no]), "\n"
        )

    text = col("row")[TEXT]
    text_lines = split(sanitize_text(f"row.{TEXT}"), "\n")
    results = struct(
        when(col("exact").isNull(), text)
        .otherwise(let(text_lines, rebuild_text))
        .alias(TEXT),
        when(text != "", size(text_lines)).otherwise(0).cast("bigint").alias("n_lines"),
        *(
            coalesce(name, array()).alias(f"{name}_repeats")
            for name in ("exact", "near")
        ),
    )
    return unpack_with_results(
        join_findings(docs, dropped_by_doc, 4 * (size("exact") + size("near"))), results
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its key columns and trimmed ``line``."""
    keyed_docs = docs.select(
        *identity_columns(), split(sanitize_text(), "\n").alias("lines")
    )
    lines = keyed_docs.select(
        *IDENTITY_COLUMNS, posexplode_outer("lines").alias("line_no", "line")
    )
    return lines.filter(col("line").rlike(WORD_PATTERN)).withColumn(
        "line", btrim("line", lit(WHITE_SPACE))
    )


def _fingerprint_lines(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return each line's key columns, ``digest`` and ``segments`` keys (empty if it has fewer than ``min_words`` words)."""

    @arrow_udf("array<bigint>")
    def segment_keys(lines: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in ragged.iter_chunks(lines):
            is_eligible = np.diff(ragged.from_binary(chunk)[1]) > 0
            keys = HashedLines(chunk.filter(is_eligible), max_edits).segment_keys()
            yield ragged.to_lists(
                keys.ravel(), ragged.lengths_to_offsets(is_eligible * keys.shape[1])
            )

    has_enough_words = col("line").rlike(rf"^(?:\S++\s*+){{{min_words}}}")
    keys = segment_keys(when(has_enough_words, col("line")).otherwise(""))
    return _explode_lines(docs).select(
        *_LINE_KEYS, unhex(md5("line")).alias("digest"), keys.alias("segments")
    )


def _find_candidates(
    docs: DataFrame, lines: DataFrame, exact_duplicates: DataFrame, store: Store
) -> DataFrame:
    """Return the key (``place``), key hash (``tag``) and ``line`` of first occurrences sharing a segment with another line."""
    first_occurrences = lines.join(
        broadcast_if_fits(exact_duplicates), _LINE_KEYS, "left_anti"
    )
    postings = first_occurrences.select(
        xxhash64(*_LINE_KEYS).alias("tag"), explode("segments").alias("segment")
    )
    with_counts = group_totals(postings, ["segment"], {"n_lines": count("*")}, "tag")
    candidate_tags = store(with_counts.filter("n_lines > 1").select("tag").distinct())
    tagged_lines = _explode_lines(docs).select(
        struct(*_LINE_KEYS).alias("place"), xxhash64(*_LINE_KEYS).alias("tag"), "line"
    )
    return store(
        repartition_without_coalescing(
            tagged_lines.join(broadcast_if_fits(candidate_tags), "tag", "left_semi"),
            "tag",
        ).distinct()
    )


def _generate_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = batch["tag"].to_numpy()
            for chunk in ragged.iter_chunks([batch["line"]]):
                for line_indices, variant_hashes, gaps in HashedLines(
                    chunk, max_edits
                ).variants():
                    gap_lists = ragged.to_lists(
                        gaps.ravel(), np.arange(len(gaps) + 1) * gaps.shape[1]
                    )
                    yield pa.record_batch(
                        {
                            "tag": tags[line_indices],
                            "variant": variant_hashes,
                            "gaps": gap_lists,
                        }
                    )
                tags = tags[len(chunk) :]

    return candidates.select("tag", "line").mapInArrow(
        generate_variants, "tag bigint, variant bigint, gaps array<bigint>"
    )


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Return the key columns of candidates that are near duplicates of an earlier line.

    Lines with the same variant and gaps form an equivalence class for matching. Each line is joined only to the
    earliest line of each class, so the join output for a hot variant grows linearly rather than quadratically.
    """
    variants = store(_generate_deletion_variants(candidates, max_edits))
    with_tag_range = group_totals(
        variants, ["variant"], {"least": F.min("tag"), "greatest": F.max("tag")}, "tag"
    )
    shared_variants = store(
        with_tag_range.filter("least < greatest")
        .join(candidates, "tag")
        .select("variant", "gaps", "place")
    )
    representatives = store(
        shared_variants.groupBy("variant", "gaps")
        .agg(F.min("place"))
        .toDF("variant", "other_gaps", "other")
    )
    joined = look_up(
        shared_variants,
        representatives,
        estimate_broadcast_bytes(representatives, 48 + 8 * max_edits),
        ["variant"],
        "place",
    )
    is_match = (col("other") < col("place")) & (
        size(array_union("gaps", "other_gaps")) <= max_edits
    )
    pairs = store(joined.filter(is_match).select("place", "other").distinct())

    @arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        line_pairs = zip(
            lines.cast(pa.binary()).to_pylist(),
            other_lines.cast(pa.binary()).to_pylist(),
        )
        return pa.array(
            [
                is_within_edit_distance(line.split(), other.split(), max_edits)
                for line, other in line_pairs
            ],
            pa.bool_(),
        )

    texts = candidates.select("place", "line").toDF("other", "other_line")
    other_texts = store(texts.join(pairs.select("other").distinct(), "other"))
    with_other = look_up(
        pairs,
        other_texts,
        estimate_broadcast_bytes(other_texts, 2 * octet_length("other_line")),
        ["other"],
        "place",
    )
    return (
        with_other.join(candidates, "place")
        .filter(is_near_duplicate("line", "other_line"))
        .select("place.*")
    )
