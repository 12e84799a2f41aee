"""Store a tokenized corpus as binary shard files, written and read by the executors.

Shard layout (little-endian throughout):

    blocks      concatenated token ids of all documents, as ``pfor`` blocks; the last is padded with its final id
    index       start offset of each block, then the end offset of the last (8 bytes each)
    documents   per document: doc_id (8 bytes), its null flag (1 byte), and the token count (8 bytes)
    trailer     block count and document count (8 bytes each), and the magic bytes ``TOKPFOR1``

The index allows random access to any range of token ids. Each task attempt writes to unique file names, and
the folder's Parquet ``manifest`` lists only the shards of attempts that Spark committed. A lost executor
therefore leaves at most an orphaned file, and a folder without a manifest contains no committed data.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import arrays, pfor
from tickmart.llm.pieces import HuggingFaceEncoder, build_ids_array, ids_type
from tickmart.operators.ordering import aggregate_preceding_rows
from tickmart.session import get_shuffle_partitions
from tickmart.sources.storage import Folder

_MAGIC_BYTES = b"TOKPFOR1"
_TRAILER_FORMAT = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<i8")])
_MANIFEST_DDL = "part long, number long, file string, n_tokens long"
_IDS_PER_READ = 2**19
_PARTS_PER_CHUNK = 1024

# Document table entries and their concatenated token ids.
TokenizedBlock = tuple[np.ndarray, np.ndarray]


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_shard(
    stream: pa.NativeFile,
    tokenized: Iterator[TokenizedBlock],
    max_tokens: int,
    percentile: float,
) -> int:
    """Write blocks of documents until ``max_tokens`` is reached or the input ends, and return the token count."""
    document_tables = []
    sizes = []
    buffered_ids = np.empty(0, np.int32)
    n_tokens = 0

    def write_blocks(ids: np.ndarray) -> None:
        data, block_sizes = pfor.pack(ids, percentile)
        stream.write(data)
        sizes.append(block_sizes)

    for documents, ids in tokenized:
        document_tables.append(documents)
        n_tokens += len(ids)
        buffered_ids = np.concatenate([buffered_ids, ids])
        full_blocks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) - len(buffered_ids) % pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        if n_tokens >= max_tokens:
            break
    write_blocks(
        np.pad(buffered_ids, (0, -len(buffered_ids) % pfor.BLOCK_SIZE), "edge")
    )
    index = arrays.lengths_to_offsets(np.concatenate(sizes)).astype("<i8")
    documents = np.concatenate(document_tables)
    stream.write(
        index.tobytes()
        + documents.tobytes()
        + struct.pack(_TRAILER_FORMAT, len(index) - 1, len(documents), _MAGIC_BYTES)
    )
    return n_tokens


class ShardReader:
    """Reader for an open shard file, exposing its ``documents`` table and random access to its token ids."""

    def __init__(self, file: pa.NativeFile):
        trailer_start = file.size() - struct.calcsize(_TRAILER_FORMAT)
        if (
            trailer_start < 0
            or file.read_at(len(_MAGIC_BYTES), file.size() - len(_MAGIC_BYTES))
            != _MAGIC_BYTES
        ):
            raise ValueError("This is not a complete token shard.")
        n_blocks, n_documents, _ = struct.unpack(
            _TRAILER_FORMAT,
            file.read_at(struct.calcsize(_TRAILER_FORMAT), trailer_start),
        )
        index_bytes = 8 * (n_blocks + 1)
        table_bytes = n_documents * _DOCUMENT_DTYPE.itemsize
        footer = file.read_at(
            index_bytes + table_bytes, trailer_start - table_bytes - index_bytes
        )
        self._file = file
        self._index = np.frombuffer(footer, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(footer, _DOCUMENT_DTYPE, offset=index_bytes)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)``, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, pfor.BLOCK_SIZE)
        bounds = self._index[first_block : -(-end // pfor.BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return pfor.unpack(data, bounds[:-1] - bounds[0])[
            offset_in_block : offset_in_block + end - start
        ]


def _tokenize(
    block: pa.RecordBatch, encoder: HuggingFaceEncoder, end_id: int
) -> TokenizedBlock:
    ids, offsets = encoder.encode(block["text"])
    documents = np.empty(len(block), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["lacks_id"] = (
        block["doc_id"].fill_null(0),
        block["doc_id"].is_null(),
    )
    documents["n_tokens"] = np.diff(offsets) + 1
    return documents, np.insert(ids, offsets[1:], end_id)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    shard_tokens: int = 2**28,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new ``folder`` in ``doc_id`` order.

    ``tokenizer_path`` is a JSON file for the ``tokenizers`` library. Each block's bit width is chosen to fit
    ``percentile`` percent of its ids. The folder must be on storage that PyArrow can reach from every executor.

    A null or empty text is written as just ``end_id``. Duplicate rows are all written. Rows with the same ``doc_id``
    are ordered by text, and null ids sort last. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    get_encoder = arrays.cache_per_worker(
        spark, HuggingFaceEncoder, Path(tokenizer_path).read_text("utf-8")
    )
    root = Folder(spark, folder).path

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokenized = (
            _tokenize(block, get_encoder(), end_id)
            for block in arrays.iter_blocks(batches, "text")
        )
        for shard_index, first_block in enumerate(tokenized):
            file_name = (
                f"shard-{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.pfor"
            )
            filesystem, path = _resolve_filesystem(f"{root}/{file_name}")
            with filesystem.open_output_stream(path) as stream:
                n_tokens = _write_shard(
                    stream, chain([first_block], tokenized), shard_tokens, percentile
                )
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "number": [shard_index],
                    "file": [file_name],
                    "n_tokens": [n_tokens],
                }
            )

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    sort_key = F.asc_nulls_last("doc_id")
    ordered = texts.repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key, "text")
    arrays.map_batches(ordered, write_shards, _MANIFEST_DDL).write.parquet(
        f"{root}/manifest"
    )


def _read_documents(
    shard: ShardReader, shard_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    offsets = arrays.lengths_to_offsets(shard.documents["n_tokens"])
    for start, end in pairwise(arrays.run_boundaries(offsets[:-1] // _IDS_PER_READ)):
        documents = shard.documents[start:end]
        bounds = offsets[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
                ),
                "start": shard_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": build_ids_array(
                    (shard.ids(bounds[0], bounds[-1]), bounds - bounds[0]), packed
                ),
            }
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document, where ``start`` is its token offset in the corpus.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian 32-bit integers.
    """
    root = Folder(spark, folder).path

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = _resolve_filesystem(f"{root}/{entry['file']}")
            with filesystem.open_input_file(path) as file:
                yield from _read_documents(ShardReader(file), entry["start"], packed)

    manifest = (
        spark.read.schema(_MANIFEST_DDL)
        .parquet(f"{root}/manifest")
        .withColumn("corpus", F.lit(True))
    )
    chunk_expr = f"part div {_PARTS_PER_CHUNK}"
    shards = aggregate_preceding_rows(
        manifest, ["corpus"], "part, number", chunk_expr, "sum", "n_tokens", "start"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}"
    return (
        shards.select("file", "start")
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_shards, schema)
    )
