import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.kernels.best_fit import best_fit
from riskloom.llm.packing import (
    PackingTree,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from riskloom.llm.tokens import WORD_BPE, tokenizer_file
from riskloom.plans.sizing import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    pack_token_ids,
    generate_text,
    read_documents,
)
from tests.support import collect_sorted_rows


def validate_sequence_lengths(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the lengths by sequence ID."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def expected_pieces(rows, tokenize, capacity):
    for doc_id, text in rows:
        ids = [*tokenize(text), 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(
                ids[start : start + capacity]
            ), pack_token_ids(ids[start : start + capacity])


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 2], [0, 0, 7, 6, 0])


def test_merging_underfilled_bins_improves_packing_efficiency(spark):
    lengths = random.Random(1).choices(range(1, 30), k=800)
    pieces = create_local_df(spark, enumerate(lengths), "item bigint, length int")
    tree = PackingTree(group_items=12, fan_in=6, full_share=0.95)
    merged = pack_pieces(pieces, 100, tree)
    unmerged = pack_pieces(
        pieces, 100, PackingTree(group_items=12, fan_in=12, full_share=0)
    )

    n_merged, n_unmerged = (
        len(validate_sequence_lengths(df.collect(), 100)) for df in (merged, unmerged)
    )
    assert collect_sorted_rows(merged.select("item", "length")) == list(
        enumerate(lengths)
    )
    assert n_merged <= 1.1 * sum(lengths) / 100 < 0.92 * n_unmerged
    assert collect_sorted_rows(
        pack_pieces(pieces.repartition(5), 100, tree)
    ) == collect_sorted_rows(merged)


def test_splits_packs_and_assembles_edge_case_documents(spark, word_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(9_000, 0), "a " * 63, "a " * 64]),
        (3, "x"),
        (None, "no id"),
    ]
    pieces = split_into_pieces(
        documents(spark, rows), tokenizer_file(WORD_BPE), 0, capacity=64
    )
    packed_df = pack_pieces(
        pieces.withColumn("offset", pieces.piece), 64, PackingTree(group_items=100)
    )
    actual = packed_df.collect()

    assert Counter(tuple(row[:5]) for row in actual) == Counter(
        expected_pieces(rows, word_ids, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == validate_sequence_lengths(actual, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_empty_input_returns_no_pieces(spark):
    assert queries.packing_plan(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(create_local_df(spark, [(length,)], "length int"), 10)


def test_corpus_packs_within_one_percent_of_lower_bound(spark, data_dir, word_ids):
    actual = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(read_documents(data_dir), word_ids, 2048)
    assert sorted(tuple(row[:5]) for row in actual) == [
        (*piece, crc32(ids)) for *piece, ids in expected
    ]
    sequence_lengths = validate_sequence_lengths(actual, 2048)
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )
