"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If two bytes stand side by side in no token of the vocabulary, no merge can ever join them. So a text can be
cut between them, as well as where the tokenizer's own split pattern cuts it, and each fragment encoded alone.
Fragments are short and recur: a task merges only the new ones, all at once, and concatenates their ids.
The ids are those of the ``tokenizers`` library without added special tokens, truncation or padding.
"""

from __future__ import annotations

import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tickmart.llm import arrays
from tickmart.llm.pieces import EncodedTexts, PieceCache, build_ids_array, ids_type

# The bytes that a vocabulary file writes as themselves. The others are written as the characters from 256 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# What the split pattern keeps together with an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One character of each class that the split pattern knows: white space, letter, number and other.
_CLASS_SAMPLES = "\ta1!"
_WHITE, _UNCLASSED = 0, -1
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """The bytes of each id, the id of each byte, the merges by rank as (left, right, result), and added tokens."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[bytes, int]


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    splitter = definition.get("pre_tokenizer") or {}
    options = [
        definition.get("normalizer"),
        splitter.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(name)
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    if "merges" not in model or not is_byte_level or any(options):
        raise ValueError(
            "The tokenizer must be plain byte-level BPE with the standard split pattern."
        )


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a ``tokenizers`` JSON file. Only the submitting machine needs the file."""
    definition = json.loads(Path(path).read_text("utf-8"))
    _validate_tokenizer(definition)
    ids = definition["model"]["vocab"]
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_of = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(n): byte for n, byte in enumerate(unprintable, 256)
    }
    added = {token["content"]: token["id"] for token in definition["added_tokens"]}
    tokens = [b""] * (max((ids | added).values()) + 1)
    for token, number in (ids | added).items():
        tokens[number] = (
            bytes(map(byte_of.get, token))
            if byte_of.keys() >= set(token)
            else token.encode()
        )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in definition["model"]["merges"]
    )
    return Vocabulary(
        tokens,
        np.array(
            [ids[character] for character in sorted(byte_of, key=byte_of.get)], np.int32
        ),
        np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        ).reshape(-1, 3),
        {content.encode(): number for content, number in added.items()},
    )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def forced_boundaries(tokens: list[bytes]) -> np.ndarray:
    """For each of the 65,536 pairs of bytes, whether no token holds it."""
    data, offsets = arrays.flatten_bytes(pa.array(tokens, pa.binary()))
    owners = np.repeat(np.arange(len(tokens)), np.diff(offsets))
    is_forced = np.ones(2**16, bool)
    is_forced[_byte_pairs(data)[owners[:-1] == owners[1:]]] = False
    return is_forced


class _PreTokenizer:
    """The cuts of the standard split pattern, for a whole block at once.

    A character's class is learned from the library's own splitter, so their Unicode versions cannot differ.
    """

    def __init__(self) -> None:
        self._splitter = ByteLevel(add_prefix_space=False)
        self._known = np.full(0x110000, _UNCLASSED, np.int8)

    def _classes(self, characters: np.ndarray) -> np.ndarray:
        for character in np.unique(characters[self._known[characters] == _UNCLASSED]):
            pieces = [
                len(self._splitter.pre_tokenize_str(sample + chr(character)))
                for sample in _CLASS_SAMPLES
            ]
            self._known[character] = pieces.index(1)
        return self._known[characters]

    def cuts(self, characters: np.ndarray, is_edge: np.ndarray) -> np.ndarray:
        """Whether a piece starts at each character. ``is_edge`` marks where texts start, and the very end."""
        classes = self._classes(characters)
        is_cut = is_edge.copy()
        is_cut[1:-1] |= classes[1:] != classes[:-1]
        # The last white character before a word leaves its run, and joins the word if it is a space.
        leads_word = (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_edge[1:-1]
        is_cut[:-2] |= leads_word
        is_cut[1:-1] &= ~(leads_word & (characters[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_cut[:-1] & (characters == ord("'")))
        for ending in _CONTRACTIONS:
            found = apostrophes
            for step, letter in enumerate(ending, start=1):
                found = found[~is_edge[found + step]]
                found = found[characters[found + step] == ord(letter)]
            is_cut[found + 1], is_cut[found + 1 + len(ending)] = False, True
        return is_cut[:-1]


class FragmentEncoder:
    """Encodes blocks of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._is_forced = forced_boundaries(vocabulary.tokens)
        self._pattern = _PreTokenizer()
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        pairs = self._pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32)
        self._cache = PieceCache(self._merge_fragments)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _ranks(
        self, ids: np.ndarray, owners: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """The rank of merging the symbol at each of the ``places`` with the next one of its fragment."""
        following = np.minimum(places + 1, len(ids) - 1)
        keys = self._pair_keys(ids[places], ids[following])
        slots = np.searchsorted(self._pairs, keys)
        can_merge = (
            (self._pairs[slots] == keys)
            & (owners[places] == owners[following])
            & (places < following)
        )
        return np.where(can_merge, self._pair_ranks[slots], _NO_MERGE)

    def _first_symbols(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A symbol per byte, or one for an added token, and the fragment that each belongs to."""
        data, offsets = arrays.flatten_bytes(fragments)
        ids = self._vocabulary.byte_ids[data]
        stays = np.ones(len(data), bool)
        for content, number in self._vocabulary.added.items():
            if (row := fragments.index(content).as_py()) >= 0:
                ids[offsets[row]], stays[offsets[row] + 1 : offsets[row + 1]] = (
                    number,
                    False,
                )
        return (
            ids[stays],
            np.repeat(np.arange(len(fragments), dtype=np.int32), np.diff(offsets))[
                stays
            ],
        )

    def _merge_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """In each step, every unfinished fragment merges its best pair wherever it has it, from the left."""
        ids, owners = self._first_symbols(fragments)
        ranks = self._ranks(ids, owners, np.arange(len(ids)))
        finished = []
        while len(ids):
            bounds = arrays.run_boundaries(owners)
            best = np.repeat(np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds))
            stays = best != _NO_MERGE
            finished.append((ids[~stays], owners[~stays]))
            places = np.flatnonzero(stays & (ranks == best))
            overlaps = arrays.run_boundaries(places - np.arange(len(places)))
            places = places[
                (np.arange(len(places)) - np.repeat(overlaps[:-1], np.diff(overlaps)))
                % 2
                == 0
            ]
            ids[places], stays[places + 1] = (
                self._vocabulary.merges[ranks[places], 2],
                False,
            )
            ranks[places] = ranks[places - 1] = -1
            ids = ids[stays]
            owners = owners[stays]
            ranks = ranks[stays]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(ids, owners, changed)
        ids, owners = map(np.concatenate, zip(*finished))
        return arrays.lists(
            ids[np.argsort(owners, kind="stable")],
            arrays.lengths_to_offsets(np.bincount(owners)),
        )

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Whether a fragment starts at each byte."""
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[text_offsets] = True
        texts = zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
        added = [
            match.span()
            for first, beyond in texts
            for match in self._added.finditer(data.data, first, beyond)
        ]
        is_edge[np.array(added, np.int64).ravel()] = True

        starts_character = data & 0xC0 != 0x80
        is_cut = np.zeros(len(data), bool)
        character_edges = is_edge[np.append(starts_character, True)]
        is_cut[starts_character] = self._pattern.cuts(
            arrays.code_points(data), character_edges
        )
        is_cut[1:] |= self._is_forced[_byte_pairs(data)]
        for first, beyond in added:
            is_cut[first + 1 : beyond] = False
        return is_cut

    def encode(self, texts: pa.Array) -> EncodedTexts:
        data, offsets = arrays.flatten_bytes(texts)
        return self._cache.encode(data, self.cuts(data, offsets), offsets)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and ``ids``, without a shuffle.

    The ids are an array or, if ``packed``, the bytes of little-endian 32-bit integers. The string of an added
    token, such as the end-of-text mark, becomes its id.

    Null and empty texts give no ids, long ones are encoded whole, and bytes that are no UTF-8 count as U+FFFD.
    Every row is treated alone, so ids may be null or repeated and the table empty. Other columns stay, unless a
    new one has their name.
    """
    encoder = arrays.cache_per_worker(
        docs.sparkSession,
        lambda *parts: FragmentEncoder(Vocabulary(*parts)),
        *vocabulary,
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder().encode(texts)
        return [pa.array(np.diff(offsets)), build_ids_array((ids, offsets), packed)]

    valid = docs.withColumn("text", F.make_valid_utf8("text"))
    return arrays.with_computed_columns(
        valid, "text", f"n_tokens long, ids {ids_type(packed)}", encode
    )


def _decode(column: pa.Array, tokens: pa.Array) -> pa.Array:
    if pa.types.is_list(column.type):
        ids = column.flatten().fill_null(-1).to_numpy()
        offsets = arrays.lengths_to_offsets(
            column.value_lengths().fill_null(0).to_numpy()
        )
    else:
        data, byte_offsets = arrays.flatten_bytes(column)
        ids, offsets = data.view("<i4"), byte_offsets // 4
    data, token_offsets = arrays.flatten_bytes(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    texts = arrays.binaries(data, token_offsets[offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``text`` that the ``ids``, packed or not, stand for; a column of that name is replaced.

    Null and unknown ids are skipped, a null list is an empty text, and bytes that are no UTF-8 become U+FFFD.
    """
    tokens = arrays.cache_per_worker(encoded.sparkSession, pa.array, vocabulary.tokens)
    copied = encoded.withColumn("text", F.col("ids"))
    return arrays.with_computed_columns(
        copied, "text", "text string", lambda ids: [_decode(ids, tokens())]
    )
