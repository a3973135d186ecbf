"""All credentials in this file are synthetic test data."""

import random
import re
import time
from hashlib import sha256

import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.secret_scan import scan_secrets
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)


def find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


ADVERSARIAL_FRAGMENTS = [
    "a",
    "a-",
    "$-",
    "a$-",
    "a.",
    "a=",
    "pwd=",
    'a="',
    '"""',
    "<a>",
    " ",
    "a = a + a\n",
    'a += "x"\n',
]
ADVERSARIAL_FRAGMENTS += [
    "://a:",
    "--a ",
    "ENV ",
    "pwd: |\n ",
    "a: |\n ",
    'a=("x"\n',
    "a[",
    "a=\n",
    "a<-",
]


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_text(50_000, 0)
    redactions = {
        f'😀 token = "{"0f" * 20}" and AKIA{"Z9" * 8}': '😀 token = "<SECRET>" and <SECRET>',
        f"{long_text}\npassword=abcdefgh!9 end": f"{long_text}\npassword=<SECRET> end",
    }
    rows = [(1, text) for text in [*EDGE_CASE_TEXTS, *redactions, *redactions]] + [
        (None, None)
    ]
    scanned_df = scan_secrets(documents(spark, rows))

    assert scanned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "redacted_text",
    ] and scanned_df.count() == len(rows)
    for row in scanned_df.collect():
        assert row.redacted_text == redactions.get(row.text, row.text)
        assert bool(row.secrets) == (row.text in redactions)
    assert scan_secrets(documents(spark, [])).collect() == []
