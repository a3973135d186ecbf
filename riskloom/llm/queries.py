"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, octet_length, sha2, size

from riskloom.llm import (
    jaccard,
    lexicon_bpe,
    line_dedup,
    metric_search,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    surrogates,
    token_files,
)
from riskloom.llm.documents import DOC_ID, TEXT, sanitize_text
from riskloom.llm.tokens import BYTE_BPE, WORD_BPE, token_count, tokenizer_file
from riskloom.plans.scratch import materialize, scratch_folder

SURROGATE_KEY_SETTING = "spark.riskloom.surrogateSecret"
# Default when the setting is missing. It is public, so it gives no protection against guessing an original value.
_PUBLIC_SURROGATE_KEY = "riskloom"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def lexicon_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with a lexicon fitted on the corpus, returning the token count and both digests."""
    docs = read_documents(spark, data_dir)
    lexicon = lexicon_bpe.fit_lexicon(docs, tokenizer_file(BYTE_BPE))
    return docs.select(DOC_ID, lexicon.round_trip().alias("trip")).select(
        DOC_ID,
        token_count("trip.ids").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, ``base_failed`` and ``kept`` flags, and robust distance."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = quality.evaluate_quality(read_documents(spark, data_dir))
    return results.select(DOC_ID, *count_cols, "base_failed", "kept", "distance")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each text's counts, remaining-bytes digest and removed spans."""
    n_bytes = octet_length(sanitize_text()).cast("bigint")
    return substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir)
    ).select(
        DOC_ID,
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "removed_spans",
    )


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by inner product after quantization."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = materialize(
        metric_search.quantize_vectors(embeddings, "vec_id", "embedding", scale=256),
        "vectors",
    )
    return metric_search.search(
        metric_search.build_index(vectors), vectors.filter("id % 50 = 0"), k=5
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read it back, returning each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_file(WORD_BPE), end_id=1
    )
    return token_files.read_token_files(spark, output_dir).select(
        DOC_ID,
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates generated from the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _PUBLIC_SURROGATE_KEY).encode()
    return surrogates.replace_personal_data(
        read_documents(spark, data_dir).select(DOC_ID, TEXT), key
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    config = jaccard.SimilarityConfig(shingle_words=3, threshold=0.9)
    return jaccard.near_duplicate_groups(read_documents(spark, data_dir), config)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that match an earlier line exactly or differ by one word, and report their numbers with each text."""
    return line_dedup.drop_repeated_lines(
        read_documents(spark, data_dir).select(DOC_ID, TEXT)
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the 2048-token sequences, with a checksum of its token ids."""
    chunks = packing.split_into_pieces(docs, tokenizer_file(WORD_BPE), end_id=0)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_plan` for the whole corpus."""
    return packing_plan(read_documents(spark, data_dir))
