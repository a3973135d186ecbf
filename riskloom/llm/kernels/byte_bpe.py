"""Batched byte-level BPE: pre-tokenization, merging and decoding."""

import heapq
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.kernels import ragged

# Vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CODE_POINT = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + i
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}

_UNSEEN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_NO_MERGE = 2**31 - 1
# Vectorized merging takes one pass per merge, so longer words are merged individually with a heap.
_MAX_VECTORIZED_BYTES = 64


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a JSON definition in the ``tokenizers`` library's format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._byte_ids = np.array(
            [vocabulary[chr(BYTE_TO_CODE_POINT[byte])] for byte in range(0x100)]
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(re.escape(token.decode()) for token in longest_first) or "(?!)"
        )
        self._kinds = None

        byte_decoder = {
            code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()
        }
        id_to_bytes = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocabulary.items()
        }
        id_to_bytes |= {i: token for token, i in self._added.items()}
        self._token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize texts into words that merges never cross. Return the words and each text's offset into them."""
        data, text_offsets = ragged.from_binary(texts)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_start = self._word_starts(
            str(data.data, "utf-8"), np.searchsorted(char_offsets, text_offsets)
        )
        word_offsets = char_offsets[np.flatnonzero(is_start)]
        return ragged.to_binary(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _word_starts(self, text: str, text_offsets: np.ndarray) -> np.ndarray:
        """Return a word-start mask with one entry per character of the concatenated texts, plus one for the end."""
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        char_classes = self._kinds_of(chars)
        bounds = zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
        added_spans = [
            m.span()
            for start, end in bounds
            for m in self._added_pattern.finditer(text, start, end)
        ]
        is_hard_boundary = np.zeros(len(chars) + 1, bool)
        is_hard_boundary[text_offsets] = True
        is_hard_boundary[[offset for span in added_spans for offset in span]] = True

        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        is_leading_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_start[:-2] |= is_leading_space
        is_start[1:-1] &= ~(is_leading_space & (chars[:-1] == ord(" ")))
        for start, end in (m.span() for m in _CONTRACTION.finditer(text)):
            if is_start[start] and not is_hard_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return is_start

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        """Return character classes, probing ``tokenizers`` on a cache miss to match its Unicode version."""
        if self._kinds is None:
            self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        char_classes = self._kinds.take(chars)
        uncached = np.flatnonzero(char_classes == _UNSEEN)
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        for code in np.unique(chars[uncached]).tolist():
            probes = ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!"))
            matches = (
                kind
                for kind, probe in probes
                if len(pre_tokenizer.pre_tokenize_str(probe + chr(code))) == 1
            )
            self._kinds[code] = next(matches, _SPACE)
        char_classes[uncached] = self._kinds[chars[uncached]]
        return char_classes

    def merge(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each word as token ids by repeatedly applying the lowest-ranked merge, leftmost first."""
        data, offsets = ragged.from_binary(words)
        lengths = np.diff(offsets)
        is_added = pc.is_in(words, pa.array(list(self._added), pa.binary())).to_numpy(
            zero_copy_only=False
        )
        needs_fallback = is_added | (lengths > _MAX_VECTORIZED_BYTES)

        rows = ragged.lengths_to_row_indices(lengths)
        vectorized = ~needs_fallback[rows]
        results = [
            (rows[:0], rows[:0]),
            *self._merge_in_lockstep(
                rows[vectorized], self._byte_ids[data[vectorized]]
            ),
        ]
        for row in np.flatnonzero(needs_fallback):
            word = words[row].as_py()
            ids = [self._added[word]] if is_added[row] else self._merge_with_heap(word)
            results.append((np.full(len(ids), row), ids))

        rows, ids = map(np.concatenate, zip(*results))
        ordered_ids = ids[np.argsort(rows, kind="stable")].astype(ragged.TOKEN_ID)
        return ragged.to_binary(
            ordered_ids,
            ragged.lengths_to_offsets(np.bincount(rows, minlength=len(words))),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right) & _NO_MERGE

    def _merge_in_lockstep(self, rows: np.ndarray, ids: np.ndarray):
        """Apply one merge per word in each pass, yielding the row indices and token ids of fully merged words."""
        while len(ids):
            offsets = ragged.run_offsets(rows)
            ranks = np.append(self._ranks(ids[:-1], ids[1:]), _NO_MERGE)
            ranks[offsets[1:] - 1] = _NO_MERGE
            rank, pos = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1]),
                1 << 32,
            )
            has_merge = rank != _NO_MERGE
            is_active = np.repeat(has_merge, np.diff(offsets))
            yield rows[~is_active], ids[~is_active]
            ids[pos[has_merge]] = self._merged_ids[rank[has_merge]]
            is_active[pos[has_merge] + 1] = False
            rows, ids = rows[is_active], ids[is_active]

    def _merge_with_heap(self, word: bytes) -> list[int]:
        ids = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def get_rank(pos: int) -> int | None:
            if ids[pos] is None or ids[next_pos[pos]] is None:
                return None
            pair = ids[pos] << 32 | ids[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if (rank := get_rank(affected_pos)) is not None:
                    heapq.heappush(heap, (rank, affected_pos))
        return [token_id for token_id in ids if token_id is not None]

    def decode(self, packed_ids: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each row's token ids to bytes. Out-of-vocabulary ids are skipped."""
        ids, offsets = ragged.from_binary(packed_ids, ragged.TOKEN_ID)
        return ragged.concat_groups(
            self._token_bytes.take(np.minimum(ids, len(self._token_bytes) - 1)), offsets
        )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_settings = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in options),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_settings
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE without normalizer, prefix space or word markers."
        )
