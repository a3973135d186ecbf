"""Detect and redact credentials based on their format and the names they are assigned to.

Three patterns match well-known formats. A lexer then parses the assignments in each text (code, JSON, YAML,
XML, environment files, command-line options or URLs) into name/literal pairs. It folds constants through
variables, concatenation and interpolation, and scores each value by the name it is finally assigned to. This
catches secrets that are split into parts or first given a generic name. The scan is a single map with no shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from riskloom.llm.documents import TEXT, sanitize_text
from riskloom.llm.kernels import secret_spans

MASK = "<SECRET>"
SCORE_THRESHOLD = 0.5


def scan_secrets(
    docs: DataFrame, threshold: float = SCORE_THRESHOLD, mask: str = MASK
) -> DataFrame:
    """Add ``secrets`` and ``redacted_text``, in which each secret is replaced with ``mask``.

    ``secrets`` holds ``kind, start, end`` structs sorted by start. Offsets are code points in the full text,
    end-exclusive. The kinds are ``assign``, ``access``, ``hex``, and ``literal`` for additional lexer matches.
    An ``assign`` span runs from the name to the end of the value, but only the value is masked.
    Rows are scanned independently. A null or empty text has no secrets and is left unchanged.
    """

    @arrow_udf(
        "spans array<struct<kind: string, start: bigint, end: bigint>>, redacted string"
    )
    def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield secret_spans.scan(texts, threshold, mask)

    result = find_secrets(sanitize_text())
    return docs.withColumns(
        {
            "secrets": result["spans"],
            "redacted_text": coalesce(result["redacted"], col(TEXT)),
        }
    )
