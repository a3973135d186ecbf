"""Filter out documents whose text statistics are outliers for their language and source.

Two rule-based filters run first: too few words, and too many repeated words. Each remaining document is mapped
to a vector of six transformed statistics and rejected if its robust distance from its group is extreme.
The text is scanned once, and only the counts are materialized. Only built-in SQL functions are used.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from riskloom.llm.documents import (
    DOC_ID,
    IDENTITY_COLUMNS,
    WHITE_SPACE,
    WORD_PATTERN,
    identity_columns,
    indices,
    let,
    sanitize_text,
)
from riskloom.llm.plans import broadcast_if_fits
from riskloom.llm.robust_distance import chi_square_quantile, with_robust_distance
from riskloom.plans.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
# Probability mass of a normal distribution beyond the distance threshold for rejecting a document.
TAIL_PROBABILITY = 1e-6

# Statistic name -> (variance-stabilizing SQL expression, minimum standard deviation assumed for any group).
STATISTICS = {
    "word_length": ("ln(try_divide(word_chars, n_words))", 0.08),
    "symbols": ("asin(sqrt(try_divide(n_symbols, word_chars)))", 0.03),
    "capitals": ("asin(sqrt(try_divide(n_capitals, word_chars)))", 0.06),
    "non_letters": ("asin(sqrt(try_divide(n_non_letters, word_chars)))", 0.08),
    "repeated_lines": ("asin(sqrt(try_divide(n_dup_lines, n_lines)))", 0.2),
    "repeated_words": ("asin(sqrt(try_divide(n_repeat_words, n_words)))", 0.15),
}

_WINDOW_WORDS = 3
_POSITION_BITS = 32


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        return (key(entry) == key(get(sorted_array, index - 1))) | (
            key(entry) == key(get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact match."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), _POSITION_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    sorted_hashes = sort_array(
        transform(indices(size(words) - _WINDOW_WORDS + 1), pack_hash_and_start)
    )
    candidates = let(
        sorted_hashes,
        lambda keys: _find_adjacent_duplicates(
            keys, lambda key: shiftright(key, _POSITION_BITS)
        ),
    )
    candidate_ngrams = sort_array(transform(candidates, unpack_ngram))
    duplicates = let(
        candidate_ngrams,
        lambda ngrams: _find_adjacent_duplicates(ngrams, lambda entry: entry.words),
    )
    word_positions = transform(
        duplicates,
        lambda entry: array(*(entry.start + offset for offset in range(_WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(word_positions)))


def text_counts(text: Column) -> Column:
    """Return the counts for a non-null text as a single-element struct array, to be expanded with ``inline``."""

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(array_join(parts.words, "")),
            "n_symbols": regexp_count(parts.unusual, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": let(parts.words, _count_repeated_words),
            "n_lines": size(parts.lines),
            "n_capitals": regexp_count(parts.unusual, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(
                parts.unusual, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    # Regexes are slow per character, so strip the common characters once and run the others on the remainder.
    uncommon_chars = regexp_replace(text, "[a-z ]+", "")
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")),
        WHITE_SPACE.strip(" "),
        text,
    )
    words = array_remove(split(normalized, " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return transform(
        array(
            struct(
                uncommon_chars.alias("unusual"),
                words.alias("words"),
                lines.alias("lines"),
            )
        ),
        compute_counts,
    )


def _group_hash(group_cols: Sequence[str]) -> Column:
    return xxhash64(to_json(struct(lit(0), *group_cols))).alias("group_hash")


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    tail_probability: float = TAIL_PROBABILITY,
) -> DataFrame:
    """Return each input row's identity and group columns, counts, ``base_failed``, ``distance`` and ``kept``.

    Null, empty and short texts fail the rule-based filters, and failing documents are excluded from fitting.
    A null language or source forms its own group, and a small group falls back to its language or the
    whole table. Duplicate rows are counted separately. An empty input produces an empty result.
    """
    counts = docs.select(
        DOC_ID,
        *identity_columns(),
        *group_cols,
        inline_outer(text_counts(sanitize_text()))
    )
    fails_rules = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    features = materialize(counts, "counts").withColumns(
        {"base_failed": fails_rules}
        | {name: expr(formula) for name, (formula, _) in STATISTICS.items()}
    )
    tolerances = {name: tolerance for name, (_, tolerance) in STATISTICS.items()}
    scored = with_robust_distance(
        features, group_cols, tolerances, fit_where=~col("base_failed")
    )
    is_inlier = col("distance") <= math.sqrt(
        chi_square_quantile(1 - tail_probability, len(STATISTICS))
    )
    return scored.withColumn("kept", ~col("base_failed") & is_inlier).drop(*STATISTICS)


def filter_by_quality(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality`, unchanged."""
    rejected = (
        evaluate_quality(docs, group_cols)
        .filter(~col("kept"))
        .select(*IDENTITY_COLUMNS, _group_hash(group_cols))
        .distinct()
    )
    rejected = materialize(rejected, "rejected")
    packed = docs.select(
        struct("*").alias("row"), *identity_columns(), _group_hash(group_cols)
    )
    return packed.join(
        broadcast_if_fits(rejected), rejected.columns, "left_anti"
    ).select("row.*")
