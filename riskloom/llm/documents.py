"""Shared conventions and helpers for the document operators.

Null text is treated as empty. Documents are identified and ordered by ``doc_id`` and a hash of the text,
with null ids last. Rows that match on both are duplicates of the same document.
A result column replaces an input column of the same name, and all other columns pass through.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.plans import broadcast_if_fits

DOC_ID, TEXT = "doc_id", "text"
IDENTITY_COLUMNS = ("doc_key", "text_hash")

# A word is a run of characters other than ASCII whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_DOC_KEY = 2**63 - 1


def sanitize_text(column: str = TEXT) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def identity_columns() -> list[Column]:
    """Return the expressions for ``IDENTITY_COLUMNS``, which are never null."""
    doc_key = coalesce(col(DOC_ID).cast("bigint"), lit(_MAX_DOC_KEY))
    return [
        doc_key.alias(IDENTITY_COLUMNS[0]),
        xxhash64(coalesce(col(TEXT), lit(""))).alias(IDENTITY_COLUMNS[1]),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inlined into a lambda it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(length: Column) -> Column:
    """Return the array 0 to ``length`` - 1, or an empty array if ``length`` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(
        array_repeat(lit(0), 0)
    )


def unpack_with_results(packed: DataFrame, results: Column) -> DataFrame:
    """Flatten the ``row`` struct followed by ``results``, whose fields replace any of the same name."""
    temp_column = f"results_{uuid.uuid4().hex}"
    # In a single projection, a name inside a lambda in the results would resolve to the row's field of that name.
    combined = packed.withColumn(temp_column, results).select("row.*", temp_column)
    return (
        combined.drop(*combined.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    payload_bytes: Column | int = 0,
    on: Sequence[str] = IDENTITY_COLUMNS,
) -> DataFrame:
    """Pack each document into a ``row`` struct, add its identity columns and left join the materialized ``findings``.

    The texts are shuffled only if the findings are too large to broadcast.
    """
    packed = docs.select(struct("*").alias("row"), *identity_columns())
    return packed.join(broadcast_if_fits(findings, payload_bytes), list(on), "left")
