"""Encode texts with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json
import re
import struct

import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.kernels import ragged
from riskloom.llm.kernels.byte_bpe import BYTE_TO_CODE_POINT
from riskloom.llm.kernels.words import split_words

# Per-worker cache limit. Above it, the newest half is evicted, since words first seen later tend to be rarer.
MAX_REMEMBERED_WORDS = 700_000

# Preprocessing for lowercasing, word-level BPE. It drops whitespace, and no step uses context across whitespace.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For words matching this pattern, preprocessing only lowercases and splits off trailing punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)")


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """An encoder equivalent to ``Tokenizer.encode`` without special tokens, truncation or padding.

    Word-level tokenizers are applied per word with a bounded cache. All others are applied per text.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        steps = (spec["normalizer"] or {}).get("normalizers"), (
            spec["pre_tokenizer"] or {}
        ).get("pretokenizers")
        markers_only = all(
            re.fullmatch(r"<\S+>", token["content"]) for token in spec["added_tokens"]
        )
        self._word_by_word = markers_only and steps == (
            _WORD_LEVEL_NORMALIZERS,
            _WORD_LEVEL_SPLITTERS,
        )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known = {"": b""}

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if not self._word_by_word:
            return pa.array(
                [self._encode_text(text) for text in texts.to_pylist()], pa.binary()
            )
        if len(self._known) > MAX_REMEMBERED_WORDS:
            for _ in range(len(self._known) // 2):
                self._known.popitem()
        words, offsets = split_words(texts)
        get_cached = self._known.get
        ids = [
            get_cached(word) or self._encode_word(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        return ragged.concat_groups(
            pa.array(ids, pa.binary()).take(words.indices), offsets
        )

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if match:
            return self._encode_prepared(match[1].lower()) + self._encode_prepared(
                match[2]
            )
        ids = self._known[word] = self._encode_text(word)
        return ids

    def _encode_prepared(self, piece: str) -> bytes:
        ids = self._known.get(piece)
        if ids is None:
            byte_level_text = (
                piece
                if piece.isascii()
                else piece.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
            )
            ids = self._known[piece] = _pack_ids(
                [token.id for token in self._model.tokenize(byte_level_text)]
            )
        return ids
