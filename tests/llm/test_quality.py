from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from riskloom.llm import queries
from riskloom.llm.quality import evaluate_quality, filter_by_quality
from riskloom.llm.robust_distance import chi_square_quantile, with_robust_distance
from riskloom.plans.sizing import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_documents,
    split_words,
)
from tests.support import column, physical_plan

SCHEMA = "doc_id bigint, text string, lang string, source string"


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)


def get_quality_counts(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_chi_square_quantiles_match_published_values():
    quantiles = [
        chi_square_quantile(*args) for args in [(0.5, 1), (0.975, 6), (0.999, 5)]
    ]
    assert quantiles == pytest.approx([0.455, 14.449, 20.515], abs=5e-4)


def test_robust_distance_detects_outliers_at_one_third_contamination(spark, any_limits):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 800)
    outliers = rng.normal([2, -2], 0.2, (400, 2))
    rows = [("a", "x", *point) for point in [*inliers.tolist(), *outliers.tolist()]]
    rows += [(None, "x", *point) for point in outliers[:100].tolist()] + [
        ("a", "small", 2.0, -2.0),
        ("a", "x", None, 0.0),
    ]
    schema = "row_id int, a string, b string, u double, x0 double"
    df = create_local_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
    )
    distances = column(
        with_robust_distance(df, ["a", "b"], {"u": 0.02, "x0": 0.02}), "distance"
    )

    true_distances = np.sqrt(
        np.einsum("ij,jk,ik->i", inliers, np.linalg.inv(covariance), inliers)
    )
    assert distances[:800] == pytest.approx(true_distances, rel=0.1, abs=0.2)
    assert min(distances[800:1200]) > 6
    # The same points are inliers in their own group, while a single-row group falls back to its parent group.
    assert (
        max(distances[1200:1300]) < 4.5
        and distances[1300] > 6
        and distances[1301] is None
    )


def test_computes_counts_for_edge_cases_and_rejects_low_quality_documents(spark):
    clean_texts = [generate_text(80 + 9 * seed, seed) for seed in range(70)] + [
        generate_text(60_000, "long")
    ]
    low_quality_texts = [
        clean_texts[5].replace(" ", " | "),
        clean_texts[6].upper(),
        clean_texts[7].replace(" ", "### "),
        "x" * 900 + " " + clean_texts[0],
    ]
    base_failed_texts = [
        *EDGE_CASE_TEXTS,
        "a b c " * 30_000,
        "one line\n \n \none line\none line \n",
        generate_text(49, 0),
    ]
    texts = [*clean_texts, *low_quality_texts, *base_failed_texts]
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id % 9 else None,
            f"s{doc_id % 2}" if doc_id % 7 else None,
        )
        for doc_id, text in enumerate(texts)
    ]
    docs = documents(
        spark, [*rows, rows[1], (None, clean_texts[2], None, None)], SCHEMA
    )
    quality_df = evaluate_quality(docs)

    assert (
        "Python" not in physical_plan(quality_df)
        and quality_df.count() == len(rows) + 2
    )
    for row in quality_df.dropna(subset="doc_id").collect():
        assert get_quality_counts(row) == expected_counts(texts[row.doc_id])
        assert row.kept == (row.doc_id < len(clean_texts))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and column(
        filtered_df, "doc_id", "doc_id"
    ) == [None, 0, 1, *range(1, len(clean_texts))]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_keeps_no_documents_without_training_data(spark, rows):
    assert [
        row.kept for row in evaluate_quality(documents(spark, rows, SCHEMA)).collect()
    ] == [False] * len(rows)


def test_corpus_quality_results_agree_with_held_out_labels(spark, data_dir):
    quality_df = queries.quality_verdicts(spark, data_dir)
    actual = {row.doc_id: get_quality_counts(row) for row in quality_df.collect()}
    assert actual == {
        doc_id: expected_counts(text) for doc_id, text in read_documents(data_dir)
    }

    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.97 and pass_rate_by_label[0] < 0.1
