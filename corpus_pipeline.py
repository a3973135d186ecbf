"""Turn raw documents into packed training sequences in five stages, materializing the output of each.

The stages wrap ``riskloom.llm`` operators. Each takes the session, the previous stage's documents and the
data directory. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct

from riskloom.llm import jaccard, line_dedup, packing, quality, secret_scan
from riskloom.llm.documents import DOC_ID, TEXT, WORD_PATTERN
from riskloom.llm.queries import read_documents
from riskloom.llm.tokens import WORD_BPE, tokenizer_file
from riskloom.plans.scratch import materialize

END_ID = 0


def _prepare_for_rewrite(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the full row in ``original`` to avoid name collisions with operator output."""
    return docs.select(DOC_ID, TEXT, struct("*").alias("original"))


def _apply_rewritten_text(rewritten: DataFrame, text_column: str) -> DataFrame:
    """Restore the original rows with their text replaced by ``text_column``, recomputing ``n_chars`` if present."""
    original_schema = rewritten.schema["original"].dataType
    row = col("original").withField(TEXT, col(text_column))
    if "n_chars" in original_schema.names:
        row = row.withField(
            "n_chars", length(text_column).cast(original_schema["n_chars"].dataType)
        )
    return rewritten.select(row.alias("row")).select("row.*")


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, as well as outliers within each language and source."""
    return quality.filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all their words as a result."""
    cleaned = line_dedup.drop_repeated_lines(_prepare_for_rewrite(docs))
    is_unchanged = size("exact_repeats") + size("near_repeats") == 0
    return _apply_rewritten_text(
        cleaned.filter(is_unchanged | col(TEXT).rlike(WORD_PATTERN)), TEXT
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity on five-word shingles. Documents without words are all kept."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from the text. No documents are dropped, and those without secrets are unchanged."""
    return _apply_rewritten_text(
        secret_scan.scan_secrets(_prepare_for_rewrite(docs)), "redacted_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its packed token ``ids``, ``sequence_id`` and ``offset`` in the sequence."""
    pieces = packing.split_into_pieces(docs, tokenizer_file(WORD_BPE), END_ID)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``. Each stage's output is written to Parquet and read back."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
