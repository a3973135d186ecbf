import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    link_counts,
    near_duplicate_groups,
    similarity_join,
)
from riskloom.llm.kernels import shingles
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import column, collect_sorted_rows

SMALL_BLOCKS = {"block_shingles": 1_000, "block_documents": 7}


def shingle_set(text, n_words):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    }


def make_near_duplicate_corpus():
    """Generate exact duplicates, near duplicates around the threshold, a chain of edits, and texts sharing a passage."""
    rng = random.Random(3)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = [f"w{rng.randrange(9)}"][
                : rng.randint(0, 1)
            ]
        return " ".join(words)

    edit_chain = [generate_text(120, "chain")]
    long_text = generate_text(30_000, "long")
    while len(edit_chain) < 25:
        edit_chain.append(apply_random_edits(edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A  B",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 50),
        *edit_chain,
        *[generate_text(40, 1)] * 30,
    ]
    texts += [
        apply_random_edits(generate_text(130, "crowd"), rng.randint(1, 6))
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(70, 'passage')} {generate_text(rng.randint(1, 12), seed)}"
        for seed in range(30)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_multi_order_prefix_filters_have_no_false_negatives(threshold):
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(2**64, size=150, dtype=np.uint64)
    shingle_sets = [
        np.sort(hash_pool[:size][rng.random(size) < 0.95])
        for size in rng.integers(4, 150, 200)
    ]
    sketch = rng.integers(3, size=2**shingles.SKETCH_BITS, dtype=np.uint32)
    filters = shingles.PrefixFilters(Fraction(str(threshold)), sketch, n_orders=4)

    match_matrix = filters.links(
        shingle_sets, shingle_sets, np.triu(np.ones((200, 200), bool), 1)
    )
    expected = brute_force_similar_pairs(
        [set(doc_shingles.tolist()) for doc_shingles in shingle_sets], threshold
    )
    assert expected and set(zip(*np.nonzero(match_matrix))) == expected
    for pair in expected:
        shared_keys = np.intersect1d(
            *(filters.index_keys(shingle_sets[i]) for i in pair)
        )
        assert all(
            len(shared_keys)
            >= filters.quota(filters.least_overlap(len(shingle_sets[i])))
            for i in pair
        )


def test_near_duplicate_groups_match_brute_force(spark, any_limits):
    texts = make_near_duplicate_corpus()
    shingle_sets = [shingle_set(text, 3) for text in texts]
    group_ids = list(range(len(texts)))
    for pair in brute_force_similar_pairs(shingle_sets, 0.9):
        min_id, max_id = sorted(group_ids[doc_id] for doc_id in pair)
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]

    actual = near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 0.9, **SMALL_BLOCKS)
    )
    assert collect_sorted_rows(actual) == list(
        zip(range(len(texts)), map(len, shingle_sets), group_ids)
    )


def test_similarity_join_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicate_corpus()
    shingle_sets = [shingle_set(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(doc_shingles) if doc_shingles else doc_id
        for doc_id, doc_shingles in enumerate(shingle_sets)
    ]
    similar_pairs = brute_force_similar_pairs(shingle_sets, 0.8)
    matches = similarity_join(
        documents(spark, [(None, texts[0]), *enumerate(texts)]),
        SimilarityConfig(**SMALL_BLOCKS),
    )

    assert collect_sorted_rows(matches.copies) == [
        (doc_id, canonical_id)
        for doc_id, canonical_id in enumerate(canonical_ids)
        if canonical_id < doc_id
    ]
    assert collect_sorted_rows(matches.links) == sorted(
        (j, i)
        for i, j in similar_pairs
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    )
    expected_counts = [
        (doc_id, canonical_id, sum(doc_id in pair for pair in similar_pairs))
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]
    assert link_counts(matches).orderBy("doc_id").collect() == [
        (None, None, 0),
        *expected_counts,
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(200, 0)
    other_text = generate_text(200, 1)
    rows = [
        (7, text),
        (7, text),
        (8, text + " more"),
        (9, other_text),
        (9, text),
        (10, other_text),
    ]
    rows += [(None, text), (1, None), (2, "")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and column(
        deduplicated_df, "doc_id", "doc_id"
    ) == [None, 1, 2, 7]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
