from __future__ import annotations

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    Documents,
    documents,
    edge_case_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, sample_data_dir, collect_sorted_rows
from tickmart.llm import arrays, pfor, queries
from tickmart.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tickmart.llm.pieces import HuggingFaceEncoder, encodes_words_apart
from tickmart.llm.token_files import ShardReader, read_token_files, write_token_files


def reference_token_files(
    rows: Documents, tokenizer_name: str = WORD_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    records = []
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        records.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return records


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_pfor_round_trips_all_bit_widths(percentile):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(2**bits, size=2 * pfor.BLOCK_SIZE) for bits in range(33)]
    )
    values[::301] = 2**32 - 1
    data, sizes = pfor.pack(values, percentile)
    assert (
        pfor.unpack(data, arrays.lengths_to_offsets(sizes)[:-1]).tolist()
        == values.tolist()
    )


def test_pfor_byte_layout_with_single_outlier():
    values = np.tile([1000, 1001], 64)
    values[2] = 1000 + 600
    header = [0xE8, 0x03, 0, 0, 1, 1, 2]
    bit_plane = [0b10101010] * 16
    exception = [2, 0x2C, 0x01]
    assert pfor.pack(values, 90)[0].tolist() == header + bit_plane + exception


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, name):
    rows = [
        *edge_case_documents(),
        (12, "ΟΔΟΣ e \u0301a It'S ^ 2^3 <|endoftext|>x <|startoftext|> <|END oftext|>"),
    ]
    output_dir = str(tmp_path / "with space")
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        output_dir,
        tokenizer_path(name),
        end_id=1,
    )
    assert collect_rows(
        read_token_files(spark, output_dir).orderBy("start")
    ) == reference_token_files(rows, name)


def test_shards_roll_over_allow_random_access_and_ignore_failed_attempts(
    spark, tmp_path
):
    rows = [
        (doc_id // 3, random_text(doc_id, 200) + " " * 2**21) for doc_id in range(6)
    ]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path(WORD_TOKENIZER),
        1,
        shard_tokens=10,
    )
    shards = sorted(tmp_path.glob("*.pfor"))
    assert len(shards) == len(rows)
    assert (
        ShardReader(pa.OSFile(str(shards[1]))).ids(130, 400).tolist()
        == reference_token_files(rows)[1][3][130:400]
    )

    # Simulate a partially written file left by a lost executor.
    truncated_shard = tmp_path / "shard-000000-0000-lost.pfor"
    truncated_shard.write_bytes(shards[0].read_bytes()[:99])
    assert collect_rows(
        read_token_files(spark, str(tmp_path)).orderBy("start")
    ) == reference_token_files(rows)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.OSFile(str(truncated_shard)))


def test_sample_corpus_checksums_match_reference(spark):
    records = reference_token_files(sample_rows("documents", "doc_id", "text"))
    expected = [
        (*index_fields, zlib.crc32(np.array(ids, "<u4")))
        for *index_fields, ids in records
    ]
    assert (
        collect_sorted_rows(
            queries.packed_token_files(spark, sample_data_dir("sf0.01"))
        )
        == expected
    )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_encodes_per_word_only_when_tokenizer_respects_word_boundaries():
    paths = map(tokenizer_path, (WORD_TOKENIZER, BYTE_TOKENIZER))
    word_config, byte_config = (json.loads(Path(path).read_bytes()) for path in paths)
    cross_word_config = word_config | {
        "normalizer": {
            "type": "Replace",
            "pattern": {"String": "new york"},
            "content": "nyc",
        }
    }
    assert [
        *map(encodes_words_apart, (word_config, byte_config, cross_word_config))
    ] == [True, False, False]
    ids, _ = HuggingFaceEncoder(json.dumps(cross_word_config)).encode(
        pa.array(["in new york"])
    )
    assert (
        ids.tolist() == Tokenizer.from_str(json.dumps(word_config)).encode("in nyc").ids
    )
