from itertools import accumulate
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.kernels import word_encoder
from riskloom.llm.kernels.sequence_files import FileLayout, SequenceFile
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.tokens import (
    BYTE_BPE,
    WORD_BPE,
    read_tokenizer_definition,
    tokenizer_file,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    pack_token_ids,
    generate_text,
    read_documents,
    unpack_token_ids,
)
from tests.support import collect_sorted_rows

SMALL_LAYOUT = FileLayout(
    sequence_length=16, batch_sequences=4, file_tokens=500, pad_id=7
)
FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "Éa", "ß", ".", ",", "7", "́", "<|endoftext|>"]
) | st.text(max_size=3)


@pytest.fixture(scope="module")
def encoder():
    return word_encoder.WordEncoder(read_tokenizer_definition(tokenizer_file(WORD_BPE)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, word_ids, texts):
    assert [
        unpack_token_ids(ids) for ids in encoder.encode(pa.array(texts)).to_pylist()
    ] == list(map(word_ids, texts))


def test_word_cache_eviction_preserves_token_ids(encoder, word_ids, monkeypatch):
    monkeypatch.setattr(word_encoder, "MAX_REMEMBERED_WORDS", 10)
    for text in (generate_text(300, seed) for seed in range(3)):
        assert unpack_token_ids(
            encoder.encode(pa.array([text]))[0].as_py()
        ) == word_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_text(byte_tokenizer):
    encoder = word_encoder.WordEncoder(
        read_tokenizer_definition(tokenizer_file(BYTE_BPE))
    )
    assert (
        unpack_token_ids(encoder.encode(pa.array(["a  b\n"]))[0].as_py())
        == byte_tokenizer.encode("a  b\n").ids
    )


def test_round_trip_preserves_edge_case_documents_and_order(spark, output, word_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        *(generate_text(40, seed) for seed in range(60)),
    ]
    rows = [
        (-5, "first"),
        (-5, "first"),
        *((3 * index, text) for index, text in enumerate(texts)),
        (None, "last"),
    ]
    manifest_df = write_token_files(
        documents(spark, rows), output, tokenizer_file(WORD_BPE), 1, SMALL_LAYOUT
    )
    # Simulate a partial file left by a failed task.
    Path(output, "sequences-000000-0000-lost.arrows").write_bytes(b"half a file")

    tokens_by_doc = [[*word_ids(text), 1] for _, text in rows]
    start_offsets = accumulate(map(len, tokens_by_doc), initial=0)
    actual = read_token_files(spark, output).orderBy("start").collect()
    expected = list(zip((doc_id for doc_id, _ in rows), start_offsets, tokens_by_doc))
    assert [
        (row.doc_id, row.start, unpack_token_ids(row.ids)) for row in actual
    ] == expected

    token_stream = [token for doc_tokens in tokens_by_doc for token in doc_tokens]
    n_sequences = 0
    for entry in manifest_df.orderBy("first_token").collect():
        sequences = SequenceFile(f"{output}/{entry.file}")
        assert (entry.first_sequence, entry.n_sequences) == (
            n_sequences,
            len(sequences),
        )
        n_sequences += len(sequences)
        for seq_index in {0, len(sequences) // 2, len(sequences) - 1}:
            unpadded_tokens = token_stream[
                entry.first_token : entry.first_token + entry.n_tokens
            ][16 * seq_index : 16 * seq_index + 16]
            tokens, mask = sequences[seq_index]
            assert tokens.tolist() == unpadded_tokens + [7] * (
                16 - len(unpadded_tokens)
            )
            assert mask.to_pylist() == [True] * len(unpadded_tokens) + [False] * (
                16 - len(unpadded_tokens)
            )


def test_files_are_arrow_ipc_streams_with_zero_copy_reads(spark, output):
    manifest_df = write_token_files(
        documents(spark, [(1, generate_text(9_000, 0))]),
        output,
        tokenizer_file(WORD_BPE),
        70_000,
    )
    path = f"{output}/{manifest_df.first().file}"
    assert pa.ipc.open_stream(path).schema.field("input_ids").type == pa.list_(
        pa.uint32(), 2048
    )

    allocated_before = pa.total_allocated_bytes()
    tokens, mask = SequenceFile(path)[-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert tokens[mask.true_count - 1] == 70_000


def test_writes_empty_table_and_rejects_overwrite(spark, output):
    assert write_token_files(
        documents(spark, []), output, tokenizer_file(WORD_BPE), 1
    ).isEmpty()
    assert read_token_files(spark, output).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output, tokenizer_file(WORD_BPE), 1)


def test_corpus_round_trip_matches_reference_tokenizer(spark, data_dir, word_ids):
    tokens_by_doc = {
        doc_id: [*word_ids(text), 1] for doc_id, text in read_documents(data_dir)
    }
    start_offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(doc_tokens), crc32(pack_token_ids(doc_tokens)))
        for (doc_id, doc_tokens), start in zip(tokens_by_doc.items(), start_offsets)
    ]
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, data_dir)) == expected
    )
