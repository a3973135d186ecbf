import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.kernels import ragged, suffixes
from riskloom.llm.substring_dedup import remove_repeated_substrings
from riskloom.llm.suffix_array import rank_suffixes
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_documents


def brute_force_substring_dedup(texts, min_bytes):
    """Yield the removed spans and retained bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        kept_bytes = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", removal_mask)
        )
        yield [run.span() for run in re.finditer(b"x+", removal_mask)], kept_bytes


def make_overlapping_texts(n_texts, max_fragment_chars):
    """Generate texts by concatenating overlapping substrings of one source and repeating patterns."""
    rng = random.Random(0)
    source = generate_text(max_fragment_chars, "source")

    def sample_fragment():
        start = rng.randrange(len(source))
        return rng.choice([source[start:], source[start:], "ab" * 999, "é" * 999])[
            : rng.randrange(max_fragment_chars)
        ]

    return [
        "".join(sample_fragment() for _ in range(rng.randint(1, 4)))
        for _ in range(n_texts)
    ]


def run_substring_dedup(spark, rows, **options):
    result_rows = (
        remove_repeated_substrings(documents(spark, rows), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        ([tuple(span) for span in row.removed_spans], row.kept) for row in result_rows
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 256]), min_size=1, max_size=150),
    st.integers(1, 160),
)
def test_sorts_suffixes_to_requested_depth(symbols, depth):
    order = suffixes.sort_suffixes(np.array(symbols), depth).tolist()
    prefixes = [symbols[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(symbols))) and prefixes == sorted(prefixes)


def test_identical_windows_share_anchor_regardless_of_offset():
    texts = [
        text.encode() for text in make_overlapping_texts(400, 400) if len(text) >= 100
    ]
    runs = suffixes.anchor_runs(*ragged.from_binary(pa.array(texts)), 100)
    anchors, n_windows = {}, 0
    for row, anchor, start, end in zip(
        *(runs[name] for name in ("row", "anchor", "start", "end"))
    ):
        assert all(
            anchors.setdefault(texts[row][offset : offset + 100], anchor) == anchor
            for offset in range(start, end)
        )
        n_windows += end - start
    assert n_windows == sum(len(text) - 99 for text in texts)


def test_distributed_ranking_orders_suffixes_lexicographically(spark):
    strings = [
        random.Random(length).choices([1, 1, 2], k=length)
        for length in (1, 2, 3, 40, 41, 42)
    ]
    rows = [
        (string_id, *entry)
        for string_id, string in enumerate(strings)
        for entry in enumerate(string)
    ]
    ranks_df = rank_suffixes(
        create_local_df(spark, rows, "string long, position long, symbol long"),
        8,
        materialize,
    )
    prefixes = [
        strings[row.string][row.position : row.position + 8]
        for row in ranks_df.orderBy("rank").collect()
    ]
    assert len(prefixes) == len(rows) and prefixes == sorted(prefixes)


def test_dedup_matches_brute_force(spark, any_limits):
    long_text = generate_text(30_000, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *make_overlapping_texts(80, 400),
        long_text[:99],
        long_text,
        long_text[7:],
        "a" * 200_000,
    ]
    texts += [generate_text(50, 1)] * 40
    assert run_substring_dedup(spark, enumerate(texts)) == list(
        brute_force_substring_dedup(texts, 100)
    )


def test_dedup_matches_brute_force_when_blocks_exceed_task_size(spark):
    texts = [*EDGE_CASE_TEXTS, *make_overlapping_texts(40, 70)]
    assert run_substring_dedup(
        spark, enumerate(texts), min_bytes=20, task_bytes=0
    ) == list(brute_force_substring_dedup(texts, 20))


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    text = generate_text(60, 0)
    full_text_spans = [(0, len(text.encode()))]
    assert run_substring_dedup(spark, [(None, text), (5, text), (5, text)]) == [
        (full_text_spans, b""),
        *[([], text.encode())] * 2,
    ]


def test_handles_empty_input_and_rejects_too_small_min_bytes(spark):
    assert run_substring_dedup(spark, []) == []
    with pytest.raises(ValueError, match="min_bytes"):
        run_substring_dedup(spark, [], min_bytes=7)


def test_corpus_dedup_matches_brute_force(spark, data_dir):
    docs = read_documents(data_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, brute_force_substring_dedup((text for _, text in docs), 100)
        )
    ]
    assert (
        sorted(
            tuple(row[:5])
            for row in queries.repeated_substrings(spark, data_dir).collect()
        )
        == expected
    )
