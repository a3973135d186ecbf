import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.documents import WHITE_SPACE
from riskloom.llm.kernels.deletions import HashedLines, is_within_edit_distance
from riskloom.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_documents,
    split_words,
)


def edit_distance(words, other_words):
    row = list(range(len(other_words) + 1))
    for i, word in enumerate(words, start=1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(other_words):
            row.append(
                min(prev_row[j] + (word != other_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def make_near_duplicate_lines(n_lines, lengths):
    rng = random.Random(0)
    return [
        " ".join(rng.choices(["a", "b", "ç"], [5, 4, 1], k=rng.choice(lengths)))
        for _ in range(n_lines)
    ]


def brute_force_line_dedup(texts, max_edits, min_words):
    seen_lines = {}
    for text in texts:
        exact_repeats = []
        near_repeats = []
        retained_lines = []
        for line_no, line in enumerate(text.split("\n") if text else []):
            words, trimmed = split_words(line), line.strip(WHITE_SPACE)
            candidates = (
                candidate
                for candidate in seen_lines.values()
                if min(len(words), len(candidate)) >= min_words
            )
            if words and trimmed in seen_lines:
                exact_repeats.append(line_no)
            elif any(
                edit_distance(words, candidate) <= max_edits for candidate in candidates
            ):
                near_repeats.append(line_no)
            else:
                retained_lines.append(line)
            seen_lines[trimmed] = words
        yield text and "\n".join(retained_lines), exact_repeats, near_repeats


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_keys_match_iff_lines_are_within_edit_distance(max_edits):
    lines = make_near_duplicate_lines(70, range(7, 11))
    hashed_lines = HashedLines(pa.array(lines), max_edits)
    segment_keys = hashed_lines.segment_keys()
    variants = [defaultdict(list) for _ in lines]
    for batch in hashed_lines.variants():
        for line_index, variant, gaps in zip(*(array.tolist() for array in batch)):
            variants[line_index][variant].append(set(gaps))

    for i, j in combinations(range(len(lines)), 2):
        is_near_duplicate = (
            edit_distance(lines[i].split(), lines[j].split()) <= max_edits
        )
        shared_keys = variants[i].keys() & variants[j].keys()
        gap_unions = (
            a | b
            for key in shared_keys
            for a in variants[i][key]
            for b in variants[j][key]
        )
        assert any(len(gaps) <= max_edits for gaps in gap_unions) == is_near_duplicate
        assert (
            is_within_edit_distance(lines[i].split(), lines[j].split(), max_edits)
            == is_near_duplicate
        )
        assert not is_near_duplicate or set(segment_keys[i]) & set(segment_keys[j])


@pytest.mark.parametrize("max_edits, limits", [(1, "tight_limits"), (2, "spark")])
def test_line_dedup_matches_brute_force(spark, request, max_edits, limits):
    request.getfixturevalue(limits)
    lines = make_near_duplicate_lines(240, [0, 2, *range(5, 16)])
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join([" a common header\r", *lines[start : start + 6]])
            for start in range(0, 240, 6)
        ),
    ]
    actual = (
        drop_repeated_lines(documents(spark, enumerate(texts)), max_edits, min_words=6)
        .orderBy("doc_id")
        .collect()
    )

    assert [(row.text, row.exact_repeats, row.near_repeats) for row in actual] == list(
        brute_force_line_dedup(texts, max_edits, 6)
    )
    assert any(row.near_repeats for row in actual)


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    line = generate_text(30_000, 0, line_words=30_000)
    rows = [
        (None, f"{line} more\nown"),
        (1, f"{line}\nx\nx"),
        (1, f"{line}\nx\nx"),
        (2, f"two {line} edits"),
    ]
    result = drop_repeated_lines(documents(spark, rows))

    assert result.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "text",
        "n_lines",
        "exact_repeats",
        "near_repeats",
    ]
    actual = [(row.text, row.n_lines) for row in result.orderBy("doc_id").collect()]
    assert actual == [("own", 2), (f"{line}\nx", 3), (f"{line}\nx", 3), (rows[3][1], 1)]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_deduplicated_corpus_has_no_duplicate_lines(spark, data_dir):
    actual = queries.texts_without_repeated_lines(spark, data_dir).collect()
    retained_lines = [
        line.strip() for row in actual for line in row.text.split("\n") if line.strip()
    ]
    distinct_input_lines = {
        line.strip()
        for _, text in read_documents(data_dir)
        for line in text.split("\n")
        if line.strip()
    }
    assert (
        len(retained_lines)
        == len(set(retained_lines))
        == len(distinct_input_lines) - sum(len(row.near_repeats) for row in actual)
    )
