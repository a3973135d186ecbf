import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskloom.llm import queries
from riskloom.llm.kernels import ragged
from riskloom.llm.kernels.byte_bpe import ByteBpe
from riskloom.llm.kernels.transducer import Transducer, compile_lexicon
from riskloom.llm.lexicon_bpe import fit_lexicon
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

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "re",
    "a",
    "7",
    "!",
    "<|endoftext|>",
]
FRAGMENTS = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(read_tokenizer_definition(tokenizer_file(BYTE_BPE)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4))
def test_split_and_merge_match_reference_tokenizer(bpe, byte_tokenizer, texts):
    words, offsets = bpe.split(pa.array(texts))
    actual = [
        unpack_token_ids(ids)
        for ids in ragged.concat_groups(bpe.merge(words), offsets).to_pylist()
    ]
    assert actual == [
        byte_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_transducer_shares_suffixes_and_accepts_only_lexicon_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [3], b"ing": [4]}
    lexicon = {
        stem + suffix: pack_token_ids([stem_id, *suffix_ids])
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(compile_lexicon(lexicon.items()))
    transducer = Transducer(str(tmp_path / "lexicon"))

    # One start state, four along "_alk", three within the suffixes, one before the last arc and one after it.
    assert transducer.n_states == 10
    in_lexicon, ids = transducer.look_up(
        pa.array([b"wal", b"", b"walkinged", b"balk", *lexicon])
    )
    assert in_lexicon.tolist() == [False] * 4 + [True] * 6
    assert ids.to_pylist() == list(lexicon.values())


@pytest.mark.parametrize("n_words", [0, 40, 10_000])
def test_token_ids_are_independent_of_lexicon_size(spark, byte_tokenizer, n_words):
    long_word = "".join(random.Random(0).choices("abcdeéth", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(60_000, 1),
        "a" * 5_001,
        " " * 999 + "x",
        long_word,
    ]
    docs = documents(spark, [(None, text) for text in texts])
    lexicon = fit_lexicon(docs, tokenizer_file(BYTE_BPE), n_words)
    ids = lexicon.encode()
    actual = docs.select("text", ids, lexicon.decode(ids)).collect()

    assert len(actual) == len(texts)
    for text, encoded, decoded in actual:
        assert (
            unpack_token_ids(encoded)
            == byte_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == (text or "")


def test_lexicon_from_empty_corpus_decodes_like_reference_tokenizer(
    spark, byte_tokenizer
):
    empty_df = documents(spark, [])
    lexicon = fit_lexicon(empty_df, tokenizer_file(BYTE_BPE))
    assert empty_df.select(lexicon.encode()).collect() == []

    malformed_ids = [
        *byte_tokenizer.encode("😀").ids[:1],
        64,
        99_999,
        50_256,
        *range(94, 256),
    ]
    decoded = (
        spark.range(1)
        .select(
            lexicon.decode(lit(pack_token_ids(malformed_ids))),
            lexicon.decode(lit(None)),
        )
        .first()
    )
    assert tuple(decoded) == (
        byte_tokenizer.decode(malformed_ids, skip_special_tokens=False),
        "",
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(read_tokenizer_definition(tokenizer_file(WORD_BPE)))


def test_corpus_round_trip_matches_reference_tokenizer(spark, data_dir, byte_tokenizer):
    def build_expected_row(doc_id, text):
        ids = byte_tokenizer.encode(text, add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = collect_sorted_rows(queries.lexicon_round_trip(spark, data_dir))
    assert actual == [build_expected_row(*doc) for doc in read_documents(data_dir)]
