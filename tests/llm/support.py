"""Synthetic test corpora, including edge cases that every operator must handle."""

import random
import re
import struct

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.plans.sizing import create_local_df

SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row ids start length words line spans secrets kept count piece exact near edits doc_key text_hash component_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "It's 'tis we'RE they'll'd ''s  'm\n\n\n  indented\ttab  ",
    "Ünïcödé İSTANBUL ΟΔΟΣ straße ÀÉ. é ́a 中文字符 😀👍🏽 ²٣ a b c\u0085d\x1c\x00e \U000323b0",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> '<|endoftext|>'s <|endoftext|",
    "3.14 1,000,000 wait... what?!, (yes); $$$ word### end.",
]


def generate_text(n_words: int, seed: object, line_words: int = 25) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share almost no word trigrams."""
    rng = random.Random(str(seed))
    syllables = "ba ko ri tu men sol da vi ner lo pa gu é ün".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    formatted_words = [
        word.title() if i % 9 == 0 else word + "." * (i % 9 == 8)
        for i, word in enumerate(words)
    ]
    return "\n".join(
        " ".join(formatted_words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows, schema: str = SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        create_local_df(spark, rows, schema).withColumns(extra_columns).repartition(3)
    )


def read_documents(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).sort_by("doc_id")
    return list(zip(*table.to_pydict().values()))


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_token_ids(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))
