"""Byte-level BPE encoding and decoding, with a precompiled lexicon of frequent words.

The most frequent words in the corpus are BPE-encoded once and compiled, with their ids, into a minimal
acyclic transducer that every host memory-maps. Encoding looks words up in the transducer and falls back
to BPE merges on a miss, so the ids never depend on the lexicon's contents.
"""

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    log,
    make_valid_utf8,
    octet_length,
)

from riskloom.llm.documents import TEXT, sanitize_text
from riskloom.llm.kernels import ragged
from riskloom.llm.kernels.byte_bpe import ByteBpe
from riskloom.llm.kernels.transducer import Transducer, compile_lexicon
from riskloom.llm.plans import working_tables
from riskloom.llm.tokens import read_tokenizer_definition
from riskloom.plans.scratch import scratch_folder
from riskloom.sources import files

LEXICON_WORDS = 65_536
MAX_WORD_BYTES = 64

_BINS_PER_LOG_UNIT = 64


@dataclass(frozen=True)
class Lexicon:
    """A BPE vocabulary and the path to the shared transducer file for its frequent words."""

    bpe: ByteBpe
    path: str

    def _encoder(self) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
        bpe = self.bpe
        file_name = posixpath.basename(self.path)

        def encode_with_lexicon(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            transducer = Transducer(SparkFiles.get(file_name))
            for chunk in ragged.iter_chunks(texts):
                words, offsets = bpe.split(chunk)
                dict_encoded = words.dictionary_encode()
                found, lexicon_ids = transducer.look_up(dict_encoded.dictionary)
                ids = pa.concat_arrays(
                    [lexicon_ids, bpe.merge(dict_encoded.dictionary.filter(~found))]
                )
                row_indices = (
                    np.where(
                        found, np.cumsum(found), len(lexicon_ids) + np.cumsum(~found)
                    )
                    - 1
                )
                yield ragged.concat_groups(
                    ids.take(row_indices[dict_encoded.indices.to_numpy()]), offsets
                )

        return encode_with_lexicon

    def encode(self, column: str = TEXT) -> Column:
        """Encode the full text as packed ids (empty for null text). Added tokens are recognised in the text."""
        return arrow_udf(self._encoder(), "binary")(sanitize_text(column))

    def round_trip(self, column: str = TEXT) -> Column:
        """Return a struct of the text's ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        bpe, encode = self.bpe, self._encoder()

        @arrow_udf("ids binary, decoded binary")
        def encode_and_decode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, bpe.decode(ids)], ["ids", "decoded"]
                )

        result = encode_and_decode(sanitize_text(column))
        return result.withField(
            "decoded", make_valid_utf8(result["decoded"].cast("string"))
        )

    def decode(self, ids: Column) -> Column:
        """Decode packed ids to text (empty for null). Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        bpe = self.bpe

        @arrow_udf("binary")
        def decode_to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(bpe.decode, ragged.iter_chunks(batches))

        return make_valid_utf8(decode_to_bytes(coalesce(ids, lit(b""))).cast("string"))


def count_words(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Pre-tokenize the whole corpus and return the ``count`` of each ``word``."""

    def count_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.iter_chunks(batch[0] for batch in batches):
            yield pa.record_batch(
                bpe.split(chunk)[0].value_counts().flatten(), ["word", "count"]
            )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_in_chunks, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_top_words(counts: DataFrame, n_words: int) -> list[bytes]:
    """Collect up to ``n_words`` top words. A histogram sets the frequency cutoff, so only those reach the driver."""
    log_bin = floor(log("count") * _BINS_PER_LOG_UNIT).alias("band")
    histogram = sorted(counts.groupBy(log_bin).count().collect(), reverse=True)
    top_bins = [
        row.band
        for row, total in zip(histogram, accumulate(size for _, size in histogram))
        if total <= n_words
    ]
    return [bytes(word) for word, _ in counts.filter(log_bin.isin(top_bins)).collect()]


def fit_lexicon(
    docs: DataFrame, tokenizer: str, n_words: int = LEXICON_WORDS
) -> Lexicon:
    """Compile a lexicon from up to ``n_words`` of the most frequent words that occur at least twice.

    Duplicate rows are each counted, and null texts are treated as empty. An empty corpus yields an empty
    lexicon, which can still encode any text.
    """
    spark = docs.sparkSession
    bpe = ByteBpe(read_tokenizer_definition(tokenizer))
    eligible = count_words(docs, bpe).filter(
        (col("count") > 1) & (octet_length("word") <= MAX_WORD_BYTES)
    )
    with working_tables(spark) as store:
        words = _collect_top_words(store(eligible), n_words)
    ids = bpe.merge(pa.array(words, pa.binary())).to_pylist()

    path = f"{scratch_folder(spark, 'lexicon')}.arrow"
    files.write_bytes(spark, path, compile_lexicon(zip(words, ids)))
    spark.sparkContext.addFile(path)
    return Lexicon(bpe, path)
