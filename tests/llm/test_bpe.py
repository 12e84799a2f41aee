from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    documents,
    edge_case_documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows, sample_data_dir, collect_sorted_rows
from tickmart.llm import arrays, bpe, queries
from tickmart.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tickmart.llm.pieces import PieceCache

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003'sStdm1²é.!<|",
    "re",
    "ve",
    "ll",
    "aaa",
    "  ",
    "\u0301",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.FragmentEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(st.none() | TEXTS, min_size=1, max_size=8))
def test_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert arrays.lists(*encoder.encode(pa.array(texts, pa.string()))).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_byte_pair_absent_from_all_tokens_forces_boundary(encoder):
    mergeable_pairs = np.flatnonzero(~bpe.forced_boundaries([b"abc", b"d", b"ba"]))
    assert [int(pair).to_bytes(2) for pair in mergeable_pairs] == [b"ab", b"ba", b"bc"]
    data, offsets = arrays.flatten_bytes(pa.array(["theqZone"]))
    assert 4 in np.flatnonzero(encoder.cuts(data, offsets))


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, library, packed):
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(documents(spark, edge_case_documents())),
        vocabulary,
        packed,
    )
    rows = collect_rows(
        bpe.decode_documents(encoded_df, vocabulary),
        "doc_id",
        "text",
        "n_tokens",
        "ids",
        "size",
    )
    expected = [
        (doc_id, text or "", reference_token_ids(library, text))
        for doc_id, text in edge_case_documents()
    ]
    to_column_value = (lambda ids: np.array(ids, "<u4").tobytes()) if packed else list
    assert rows == [
        (doc_id, text, len(ids), to_column_value(ids), "mine")
        for doc_id, text, ids in expected
    ]


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    spark, vocabulary, library
):
    # Synthetic token ID sequences that split multi-byte characters.
    id_lists = [reference_token_ids(library, "東京🙂")[1:-1], [50256, 10**6, 262]]
    id_lists += np.random.default_rng(0).integers(256, size=(50, 9)).tolist()
    encoded_df = frame(
        spark, "ids array<int>", [(ids,) for ids in id_lists] + [(None,), ([None, -1],)]
    )
    expected = [
        (library.decode(ids, skip_special_tokens=False),) for ids in id_lists
    ] + [("",), ("",)]
    assert (
        collect_rows(bpe.decode_documents(encoded_df, vocabulary), "text") == expected
    )


def test_sample_corpus_digests_match_reference(spark, library):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = np.array(reference_token_ids(library, text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = sorted(
        compute_digests(*row) for row in sample_rows("documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.bpe_round_trip(spark, sample_data_dir("sf0.01")))
        == expected
    )


def test_cache_eviction_does_not_change_token_ids():
    cache = PieceCache(
        lambda pieces: pa.array(map(list, pieces.to_pylist()), pa.list_(pa.int32())),
        capacity=100,
    )
    for data in np.random.default_rng(0).integers(4, size=(20, 60), dtype=np.uint8):
        ids, offsets = cache.encode(data, data == 0, np.array([0, 7, 7, 60]))
        assert (ids.tolist(), offsets.tolist()) == (data.tolist(), [0, 7, 7, 60])


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, vocabulary):
    assert (
        bpe.decode_documents(
            bpe.encode_documents(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(tokenizer_path(WORD_TOKENIZER))
