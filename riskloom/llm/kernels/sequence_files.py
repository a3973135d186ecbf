"""Read and write Arrow stream files of fixed-length token sequences.

Each row is one sequence. ``input_ids`` and ``attention_mask`` are fixed-size lists, so a sequence can be located
by index in a memory-mapped file. ``documents`` lists the documents whose last token is in the
sequence, which makes each file self-contained. Only a file's last sequence is padded.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs

from riskloom.llm.kernels import ragged

_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]
)


@dataclass(frozen=True)
class FileLayout:
    """Sizing and padding options. Files roll over at a document boundary after about ``file_tokens`` tokens."""

    sequence_length: int = 2048
    batch_sequences: int = 512
    file_tokens: int = 128 * 1024 * 1024
    pad_id: int = 0

    def schema(self, id_dtype: np.dtype) -> pa.Schema:
        columns = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), self.sequence_length),
            "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
            "documents": pa.list_(_DOCUMENT_TYPE),
        }
        return pa.schema(columns)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class _FileWriter:
    """Writes a stream of documents as full record batches, buffering the remainder."""

    def __init__(self, sink: pa.NativeFile, layout: FileLayout, id_dtype: np.dtype):
        self._layout = layout
        self._schema = layout.schema(id_dtype)
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._documents = pa.array([], _DOCUMENT_TYPE)
        self.n_tokens = self.n_documents = 0

    def add(self, doc_ids: pa.Array, packed_ids: pa.BinaryArray) -> None:
        ids, offsets = ragged.from_binary(packed_ids, ragged.TOKEN_ID)
        fields = [
            doc_ids,
            pa.array(self.n_tokens + offsets[:-1]),
            pa.array(np.diff(offsets)),
        ]
        self._documents = pa.concat_arrays(
            [self._documents, pa.StructArray.from_arrays(fields, fields=_DOCUMENT_TYPE)]
        )
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self.n_tokens += len(ids)
        self.n_documents += len(doc_ids)
        batch_tokens = self._layout.batch_sequences * self._layout.sequence_length
        while len(self._ids) >= batch_tokens:
            self._write(batch_tokens)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()

    def _write(self, n_unpadded: int) -> None:
        seq_len = self._layout.sequence_length
        batch_start = self.n_tokens - len(self._ids)
        ids = np.pad(
            self._ids[:n_unpadded],
            (0, -n_unpadded % seq_len),
            constant_values=self._layout.pad_id,
        )
        doc_ends = (
            self._documents.field("start").to_numpy()
            + self._documents.field("n_tokens").to_numpy()
        )
        doc_offsets = np.searchsorted(
            doc_ends, batch_start + np.arange(0, len(ids) + 1, seq_len), "right"
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_len),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids)) < n_unpadded), seq_len
            ),
            ragged.to_lists(self._documents, doc_offsets),
        ]
        self._stream.write_batch(pa.record_batch(columns, self._schema))
        self._ids, self._documents = (
            self._ids[n_unpadded:],
            self._documents[doc_offsets[-1] :],
        )


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], file_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    token_offset = 0
    for batch in batches:
        offsets = ragged.from_binary(batch["ids"], ragged.TOKEN_ID)[1]
        file_numbers = (token_offset + offsets[:-1]) // file_tokens
        token_offset += offsets[-1]
        for start, end in pairwise(ragged.run_offsets(file_numbers)):
            yield int(file_numbers[start]), batch[start:end]


def write_files(
    batches: Iterable[pa.RecordBatch],
    output_dir: str,
    partition_id: int,
    layout: FileLayout,
    id_dtype: np.dtype,
) -> Iterator[dict]:
    """Write batches of ``doc_id`` and packed ``ids`` in order, yielding metadata for each completed file.

    File names are unique per attempt, so a retried or speculative task cannot overwrite another attempt's files.
    """
    file_system, resolved_dir = _resolve_filesystem(output_dir)
    file_system.create_dir(resolved_dir)
    for file_no, group in groupby(
        _split_batches_by_file(batches, layout.file_tokens), key=lambda entry: entry[0]
    ):
        file_name = (
            f"sequences-{partition_id:06d}-{file_no:04d}-{uuid.uuid4().hex}.arrows"
        )
        with file_system.open_output_stream(f"{resolved_dir}/{file_name}") as sink:
            writer = _FileWriter(sink, layout, id_dtype)
            for _, batch in group:
                writer.add(batch["doc_id"], batch["ids"])
            writer.close()
        yield {
            "part": partition_id,
            "file_no": file_no,
            "file": file_name,
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
            "n_sequences": -(-writer.n_tokens // layout.sequence_length),
        }


def _read_batches(path: str) -> Iterator[pa.RecordBatch]:
    file_system, resolved_path = _resolve_filesystem(path)
    with file_system.open_input_file(resolved_path) as source:
        yield from pa.ipc.open_stream(source)


def read_documents(path: str, token_offset: int) -> Iterator[pa.RecordBatch]:
    """Read a file's documents as batches of ``doc_id``, ``start`` (shifted by ``token_offset``) and packed ``ids``."""
    buffered_ids = np.empty(0, ragged.TOKEN_ID)
    for batch in _read_batches(path):
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.concatenate(
            [buffered_ids, unpadded_ids.to_numpy()], dtype=ragged.TOKEN_ID
        )
        doc_ids, starts, lengths = batch["documents"].flatten().flatten()
        offsets = ragged.lengths_to_offsets(lengths.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": token_offset + starts.to_numpy(),
                "ids": ragged.to_binary(ids, offsets),
            }
        )
        buffered_ids = ids[offsets[-1] :]


class SequenceFile:
    """Random-access file reader for training loops. Local files are memory-mapped, and sequence access is zero-copy."""

    def __init__(self, path: str):
        self._batches = list(_read_batches(path))

    def __len__(self) -> int:
        return len(self._batches[0]) * (len(self._batches) - 1) + len(self._batches[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the sequence's token ids and attention mask, which is false for padding."""
        batch_idx, row = divmod(range(len(self))[number], len(self._batches[0]))
        batch = self._batches[batch_idx]
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )
