"""Tokenize texts piece by piece, caching the token ids so that a repeated piece is encoded only once."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickmart.llm import arrays

_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 2**9
_SEPARATOR = "^"
_IDS_TYPE = pa.list_(pa.int32())
# Initial pre-tokenizers that drop whitespace and split letters from punctuation, and normalizers that act per word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# The concatenated token ids of a block of texts, and each text's offsets into them.
EncodedTexts = tuple[np.ndarray, np.ndarray]


def build_ids_array(encoded: EncodedTexts, packed: bool) -> pa.Array:
    """Return each text's token ids as a list or, if ``packed``, as the bytes of little-endian 32-bit integers."""
    ids, offsets = encoded
    return (arrays.binaries if packed else arrays.lists)(
        ids.astype("<i4", copy=False), offsets
    )


def ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


class PieceCache:
    """A cache of token ids by piece. When over capacity, it evicts all pieces that are not in the current block."""

    def __init__(
        self,
        encode_new: Callable[[pa.Array], pa.ListArray],
        capacity: int = _CACHE_BYTES,
    ):
        self._encode_new = encode_new
        self._capacity = capacity
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS_TYPE)

    def _slots(self, distinct_pieces: pa.Array) -> np.ndarray:
        indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        if self._pieces.nbytes + self._ids.nbytes > self._capacity:
            in_use = indices >= 0
            self._pieces, self._ids, indices = (
                self._pieces.filter(in_use),
                self._ids.filter(in_use),
                indices[in_use],
            )
        slots = np.full(len(distinct_pieces), -1)
        slots[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        misses = distinct_pieces.filter(slots < 0)
        if len(misses):
            slots[slots < 0] = len(self._pieces) + np.arange(len(misses))
            ids = pa.concat_arrays([self._ids, self._encode_new(misses)])
            self._pieces, self._ids = pa.concat_arrays([self._pieces, misses]), ids
        return slots

    def encode(
        self, data: np.ndarray, is_boundary: np.ndarray, text_offsets: np.ndarray
    ) -> EncodedTexts:
        """Split ``data`` at ``is_boundary`` and at text starts, encode the pieces, and concatenate the ids per text."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = arrays.binaries(data, boundaries).dictionary_encode()
        slots = self._slots(pieces.dictionary)
        ids = self._ids.take(slots[pieces.indices.to_numpy()])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ].astype(np.int64)


def _pretokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remove whitespace and mark boundaries before each word and between a lowercase letter and a period or comma."""
    words = arrays.split_words(texts)
    data = words.data[~arrays.is_space(words.data)]
    word_offsets = arrays.lengths_to_offsets(words.ends - words.starts)
    is_boundary = (data == ord(".")) | (data == ord(","))
    is_boundary[1:] &= data[:-1] - ord("a") <= ord("z") - ord("a")
    is_boundary[word_offsets[:-1]] = True
    return data, is_boundary, word_offsets[words.offsets]


def encodes_words_apart(definition: dict) -> bool:
    """Return whether a tokenizer definition guarantees that ``_pretokenize`` pieces can be encoded independently."""

    def get_steps(component: str, list_key: str) -> list[dict]:
        return (
            definition[component].get(list_key, [definition[component]])
            if definition.get(component)
            else []
        )

    first_step, *later_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        first_step in _WORD_SPLITS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in later_steps
        )
        and all(
            step in _WORD_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and not definition["model"].get("dropout")
        and not any(
            token["single_word"] or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )


class HuggingFaceEncoder:
    """An encoder that wraps any tokenizer from the ``tokenizers`` library.

    If ``encodes_words_apart`` holds, each distinct word is encoded once and cached. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache = PieceCache(self._encode_words)
        self._goes_by_words = encodes_words_apart(json.loads(definition))

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each batch of words as one text for speed, joined by a rare separator whose id marks word ends."""
        chunks, (separator_ids,) = [], self._encode_each([_SEPARATOR])
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = np.array(
                self._encode_each([f" {_SEPARATOR} ".join([*batch, ""])])[0], np.int32
            )
            ends = np.flatnonzero(np.isin(ids, separator_ids))
            if len(separator_ids) == 1 and len(ends) == len(batch):
                chunks.append(
                    arrays.lists(
                        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                    )
                )
            else:
                chunks.append(pa.array(self._encode_each(batch), _IDS_TYPE))
        return pa.concat_arrays(chunks)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        if self._goes_by_words:
            return self._cache.encode(*_pretokenize(texts))
        ids = pa.array(self._encode_each(texts.fill_null("").to_pylist()), _IDS_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
