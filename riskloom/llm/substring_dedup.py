"""Deduplicate exact substrings across a corpus using suffix sorting (Lee et al., 2022).

A *window* is a substring of length ``min_bytes``. Equal windows are adjacent in suffix order, so it is enough
to compare adjacent prefixes and keep the first occurrence in each run. Only equal windows need to be
co-located, so the sort can be partitioned without missing matches:

1. Each window has an anchor that depends only on its bytes. If the anchor is unique, so is the window.
2. All windows sharing an anchor are routed to the block of one of its occurrences. A copied passage is therefore
   shuffled as a single chunk, and identical chunks are deduplicated, keeping the earliest.
3. Each block's suffixes are sorted with the difference-cover algorithm: locally if the block fits in one task,
   and otherwise with a distributed version of the same steps.

Hashes are used only for routing. Windows are compared for equality on their bytes.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    conv,
    count_if,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.documents import (
    IDENTITY_COLUMNS,
    TEXT,
    join_findings,
    identity_columns,
    let,
    unpack_with_results,
    sanitize_text,
)
from riskloom.llm.kernels import ragged, suffixes
from riskloom.llm.plans import (
    broadcast_if_fits,
    repartition_without_coalescing,
    working_tables,
)
from riskloom.llm.suffix_array import SUFFIX_KEYS, with_running_sum, rank_suffixes
from riskloom.plans.scratch import Store, materialize
from riskloom.plans.skew import group_totals

MIN_BYTES = 100

# Blocks of this size can be sorted within the CPU cache.
_TARGET_BLOCK_BYTES = 131_072
_PIECE_BITS = 16
_START_BITS = 31
_POSITION_KEYS = [*IDENTITY_COLUMNS, "start"]
_SPANS_SCHEMA = "doc_key bigint, text_hash bigint, start bigint, end bigint"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    task_bytes: int = suffixes.MAX_BLOCK_BYTES,
) -> DataFrame:
    """Add ``removed_spans``, the maximal removed ranges as UTF-8 byte offsets, and ``kept``, the remaining bytes.

    A byte is removed if it lies in a substring of length ``min_bytes`` that also starts earlier in the same or a
    previous document. Matches may overlap but never cross documents. A span may split a multi-byte character.
    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows with the same id and text
    count as one document and get the same result. ``task_bytes`` is the largest block that is sorted in one task.
    """
    if not 8 <= min_bytes <= 2**_PIECE_BITS or task_bytes > suffixes.MAX_BLOCK_BYTES:
        raise ValueError(
            f"min_bytes must be from 8 to 65,536, and task_bytes at most {suffixes.MAX_BLOCK_BYTES:,}."
        )
    doc_bytes = docs.select(
        *identity_columns(), sanitize_text().cast("binary").alias("bytes")
    )
    texts = doc_bytes.withColumn("doc", xxhash64(*IDENTITY_COLUMNS))
    with working_tables(docs.sparkSession) as store:
        chunks = store(
            _extract_region_bytes(
                texts, _find_shared_regions(texts, min_bytes, store), min_bytes
            )
        )
        spans = _merge_spans(
            _find_repeated_spans(chunks, min_bytes, task_bytes, store), IDENTITY_COLUMNS
        )
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        spans_by_doc = materialize(
            spans.groupBy(*IDENTITY_COLUMNS).agg(sorted_spans), "spans"
        )

    def remove_spans(text_bytes: Column) -> Column:
        starts = array_prepend("spans.end", lit(0).cast("bigint"))
        ends = array_append("spans.start", octet_length(text_bytes).cast("bigint"))
        parts = zip_with(
            starts, ends, lambda start, end: _cut(text_bytes, start, end).cast("string")
        )
        return array_join(parts, "").cast("binary")

    original = sanitize_text(f"row.{TEXT}").cast("binary")
    results = struct(
        coalesce("spans", array()).alias("removed_spans"),
        when(col("spans").isNull(), original)
        .otherwise(let(original, remove_spans))
        .alias("kept"),
    )
    return unpack_with_results(
        join_findings(docs, spans_by_doc, 32 * size("spans")), results
    )


def _cut(text_bytes: Column, start: Column, end: Column) -> Column:
    return text_bytes.substr((start + 1).cast("int"), (end - start).cast("int"))


def _merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans per group. Each group must belong to a single document."""
    window_spec = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = flagged.withColumn("run", count_if("opens").over(window_spec))
    return (
        runs.groupBy(*group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_shared_regions(texts: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return, per ``doc``, the ``regions`` of windows with repeated anchors, each with its target ``bucket``."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                np.diff(ragged.from_binary(batch["bytes"])[1]) >= min_bytes
            )
            doc_hashes = batch["doc"].to_numpy()
            for chunk in ragged.iter_chunks([batch["bytes"]]):
                runs = suffixes.anchor_runs(*ragged.from_binary(chunk), min_bytes)
                yield pa.record_batch({"doc": doc_hashes[runs.pop("row")], **runs})
                doc_hashes = doc_hashes[len(chunk) :]

    with working_tables(texts.sparkSession) as temp_store:
        schema = "doc bigint, anchor bigint, start int, end int, n_seeds int"
        anchors = temp_store(
            texts.select("doc", "bytes").mapInArrow(find_anchors, schema)
        )
        # Pack each run's document hash and start offset into one integer. Collisions only cause extra shuffling.
        packed_position = shiftleft("doc", _START_BITS).bitwiseOR(col("start"))
        with_counts = group_totals(
            anchors,
            ["anchor"],
            {"home": F.min(packed_position), "n_places": F.sum("n_seeds")},
            "doc",
        )
        # The more frequent an anchor is, the narrower the range around its ``home`` position that shares its bucket.
        max_bits = log2(suffixes.MAX_BLOCK_BYTES / 4 / col("n_places")).cast("int")
        bucket_bits = greatest(least(max_bits, lit(_PIECE_BITS)), lit(0))
        shared_anchors = with_counts.filter("n_places > 1").withColumn(
            "bits", bucket_bits
        )
        bucketed = shared_anchors.selectExpr(
            "doc", "shiftleft(shiftright(home, bits), bits) AS bucket", "start", "end"
        )
        regions = _merge_spans(bucketed.repartition("doc"), ["doc", "bucket"])
        split_regions = regions.withColumn(
            "start", explode(sequence("start", col("end") - 1, lit(2**_PIECE_BITS)))
        )
        region = struct(
            "bucket", "start", least("end", col("start") + 2**_PIECE_BITS).alias("end")
        )
        return store(
            split_regions.groupBy("doc").agg(collect_list(region).alias("regions"))
        )


def _extract_region_bytes(
    texts: DataFrame, regions: DataFrame, min_bytes: int
) -> DataFrame:
    """Return one row per region with its position, ``bucket`` and ``bytes``."""

    def extract_chunks(text_bytes: Column) -> Column:
        def build_chunk(region: Column) -> Column:
            region_bytes = _cut(text_bytes, region.start, region.end + min_bytes - 1)
            start = region.start.cast("bigint")
            return struct(
                start.alias("start"),
                region.bucket.alias("bucket"),
                region_bytes.alias("bytes"),
            )

        return transform("regions", build_chunk)

    joined = texts.join(broadcast_if_fits(regions, 40 * size("regions")), "doc")
    return joined.select(
        *IDENTITY_COLUMNS, inline_outer(let(col("bytes"), extract_chunks))
    )


def _find_repeated_spans(
    chunks: DataFrame, min_bytes: int, task_bytes: int, store: Store
) -> DataFrame:
    """Return the byte spans to remove, which may overlap."""
    keyed = chunks.withColumns(
        {"place": struct(*_POSITION_KEYS), "digest": unhex(sha2("bytes", 256))}
    )
    with_first = group_totals(
        keyed, ["bucket", "digest"], {"first": F.min("place")}, "place"
    )
    is_first = col("place") == col("first")
    end = col("start") + octet_length("bytes")
    bytes_if_first = when(is_first, col("bytes")).alias("bytes")
    occurrences = with_first.select(
        *_POSITION_KEYS, end.alias("end"), "bucket", "digest", bytes_if_first
    )
    occurrences = store(occurrences.distinct().drop("digest"))
    duplicate_spans = occurrences.filter(col("bytes").isNull()).select(
        *_POSITION_KEYS, "end"
    )

    unique_chunks = occurrences.filter(col("bytes").isNotNull())
    total_bytes = F.sum(col("end") - col("start"))
    n_blocks = math.ceil(
        (unique_chunks.agg(total_bytes).first()[0] or 1) / _TARGET_BLOCK_BYTES
    )
    with_block = unique_chunks.select(
        *_POSITION_KEYS,
        "end",
        "bytes",
        pmod(xxhash64("bucket"), lit(n_blocks)).alias("block"),
    )
    oversized = store(
        with_block.groupBy("block")
        .agg(total_bytes.alias("size"))
        .filter(col("size") > task_bytes)
        .select("block")
    )
    if oversized.isEmpty():
        return duplicate_spans.union(_find_spans_by_local_sort(with_block, min_bytes))
    oversized = broadcast_if_fits(oversized)
    small, large = (
        with_block.join(oversized, "block", how) for how in ("left_anti", "left_semi")
    )
    return duplicate_spans.union(_find_spans_by_local_sort(small, min_bytes)).union(
        _find_spans_by_distributed_sort(large, min_bytes, store)
    )


def _find_spans_by_local_sort(chunks: DataFrame, min_bytes: int) -> DataFrame:
    def find_block_spans(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in _POSITION_KEYS])
        doc_keys, text_hashes, starts = (
            block[name].to_numpy() for name in _POSITION_KEYS
        )
        doc_indices = ragged.lengths_to_offsets(
            (doc_keys[1:] != doc_keys[:-1]) | (text_hashes[1:] != text_hashes[:-1])
        )
        data, offsets = ragged.from_binary(block["bytes"].combine_chunks())
        chunk_idx, first, last = suffixes.repeated_windows(
            data, offsets, doc_indices << 32 | starts, min_bytes
        )
        columns = [
            doc_keys[chunk_idx],
            text_hashes[chunk_idx],
            starts[chunk_idx] + first,
            starts[chunk_idx] + last + min_bytes,
        ]
        return pa.table(columns, [*_POSITION_KEYS, "end"])

    return (
        repartition_without_coalescing(chunks, "block")
        .groupBy("block")
        .applyInArrow(find_block_spans, _SPANS_SCHEMA)
    )


def _find_spans_by_distributed_sort(
    chunks: DataFrame, min_bytes: int, store: Store
) -> DataFrame:
    """Find repeated spans with one row per suffix: rank them, compare adjacent prefixes, and skip first occurrences."""
    strings = store(
        with_running_sum(
            store(chunks), [*_POSITION_KEYS, "end", "block"], "string", lit(1)
        )
    )
    position = col("position")
    positions = strings.withColumn(
        "position", explode(sequence(lit(0), col("end") - col("start") - 1))
    )
    byte = conv(F.hex(_cut(col("bytes"), position, position + 1)), 16, 10).cast(
        "bigint"
    )
    ranks = rank_suffixes(
        positions.select(*SUFFIX_KEYS, (byte + 1).alias("symbol")), min_bytes, store
    )

    windows = positions.filter(
        position + min_bytes <= col("end") - col("start")
    ).select(
        *SUFFIX_KEYS,
        struct(*IDENTITY_COLUMNS, (col("start") + position).alias("start")).alias(
            "place"
        ),
        _cut(col("bytes"), position, position + min_bytes).alias("prefix"),
    )
    ordered = store(
        with_running_sum(
            store(windows.join(ranks, SUFFIX_KEYS)),
            ["rank", *SUFFIX_KEYS],
            "index",
            lit(1),
        )
    )
    previous = ordered.selectExpr("index + 1 AS index", "prefix AS previous")
    is_run_start = (
        (~col("prefix").eqNullSafe(col("previous"))).cast("int").alias("differs")
    )
    flagged = store(
        ordered.join(previous, "index", "left").select("index", "place", is_run_start)
    )
    runs = store(with_running_sum(flagged, ["index"], "run", col("differs")))
    duplicates = group_totals(
        runs, ["run"], {"earliest": F.min("place")}, "index"
    ).filter("earliest < place")
    return duplicates.select("place.*", (col("place.start") + min_bytes).alias("end"))
