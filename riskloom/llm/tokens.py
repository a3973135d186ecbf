"""Token id columns, packed as binary values of little-endian unsigned 32-bit integers."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit, octet_length

from riskloom.llm.kernels.ragged import TOKEN_ID, iter_chunks
from riskloom.llm.kernels.word_encoder import WordEncoder

ID_BYTES = TOKEN_ID.itemsize

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Read a tokenizer's JSON definition. It is sent to the executors, so they do not need the file."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def token_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def token_ids(
    spark: SparkSession, text: Column, tokenizer_path: str, end_id: int
) -> Column:
    """Encode non-null text to the same ids as the ``tokenizers`` library, and append ``end_id``."""
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": read_tokenizer_definition(tokenizer_path)}
    )

    @arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = WordEncoder(
                broadcast_state.value["definition"]
            )
        yield from map(broadcast_state.value["encoder"].encode, iter_chunks(texts))

    return concat(encode(text), lit(end_id.to_bytes(ID_BYTES, "little")))
