"""Write a corpus as Arrow stream files of fixed-length token sequences, and read it back.

The texts are range-partitioned by ``doc_id``, which is the only shuffle; each task then tokenizes its
partition and streams it into files. A Parquet manifest, committed last by Spark, lists the files from
successful task attempts and their start offsets. Readers use it, so orphaned files from failed tasks are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from riskloom.llm.documents import (
    DOC_ID,
    IDENTITY_COLUMNS,
    TEXT,
    identity_columns,
    sanitize_text,
)
from riskloom.llm.kernels.sequence_files import FileLayout, read_documents, write_files
from riskloom.llm.plans import repartition_without_coalescing, working_tables
from riskloom.llm.tokens import token_ids
from riskloom.plans.skew import running_totals
from riskloom.sources import files

MANIFEST = "manifest.parquet"

_FILES_SCHEMA = "part bigint, file_no bigint, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    layout: FileLayout = FileLayout(),
) -> DataFrame:
    """Write each document's token ids and ``end_id`` in ascending ``doc_id`` order, and return the manifest.

    Null or empty text produces only ``end_id``, long text spans multiple sequences, and duplicate rows are
    kept. Null document ids sort last. Empty input produces an empty manifest. Token ids use 16 bits if the
    vocabulary allows. ``output_dir`` must be new, and on storage that PyArrow can access from every executor.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(f"{output_dir} already holds token files.")
    max_token_id = max(
        *Tokenizer.from_file(tokenizer_path).get_vocab().values(), end_id, layout.pad_id
    )
    id_dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in write_files(
            batches, output_dir, TaskContext.get().partitionId(), layout, id_dtype
        ):
            yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(col(DOC_ID).cast("bigint"), TEXT, *identity_columns())
    ordered = texts.repartitionByRange(*IDENTITY_COLUMNS).sortWithinPartitions(
        *IDENTITY_COLUMNS
    )
    encoded = ordered.select(
        DOC_ID, token_ids(spark, sanitize_text(), tokenizer_path, end_id).alias("ids")
    )
    with working_tables(spark) as store:
        file_stats = store(encoded.mapInArrow(write_partition, _FILES_SCHEMA))
        sizes = {"first_token": col("n_tokens"), "first_sequence": col("n_sequences")}
        cumulative = running_totals(
            file_stats.withColumn("corpus", lit(0)),
            ["corpus"],
            ["part", "file_no"],
            sizes,
        )
        manifest = cumulative.withColumns(
            {name: col(name) - size for name, size in sizes.items()}
        )
        manifest.drop("corpus", "part", "file_no").write.parquet(
            f"{output_dir}/{MANIFEST}"
        )
    return spark.read.parquet(f"{output_dir}/{MANIFEST}")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, packed ``ids`` and ``start`` (its token offset in the corpus)."""
    files.require_path(spark, f"{input_dir}/{MANIFEST}", "the token files")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from read_documents(
                f"{input_dir}/{entry['file']}", entry["first_token"]
            )

    manifest = spark.read.parquet(f"{input_dir}/{MANIFEST}").select(
        "file", "first_token"
    )
    return repartition_without_coalescing(manifest, "file").mapInArrow(
        read_files, "doc_id bigint, start bigint, ids binary"
    )
