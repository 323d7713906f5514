"""Binary storage for token IDs, bit-packed to the minimum width the vocabulary allows.

A token store is a directory of `.tokens` files plus a Parquet `manifest` table that lists them in order.
Each file has the following layout:

    blocks    up to `IDS_PER_BLOCK` IDs each, least significant bit first; every block is byte-aligned
    index     64-bit integers: block byte offsets, block token offsets and document token offsets
              (each with a final end offset), followed by the non-null document IDs
    trailer   `_TRAILER_FORMAT`: magic bytes, bits per ID, block count, document count, and the number
              of leading documents with a null ID

All numbers are little-endian. Tasks write through Arrow filesystems, using unique file names for each
attempt. Spark commits the manifest, so orphaned files from failed attempts are never read.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.ragged import (
    binary_array,
    list_array,
    lengths_to_offsets,
    slice_by_size,
)
from ordermart.llm.tasks import broadcast
from ordermart.llm.tokenization import (
    ByteLevelTokenizer,
    append_end_id,
    iter_id_chunks,
    id_source_column,
)
from ordermart.sources.files import Folder

IDS_PER_BLOCK = 1 << 15
IDS_PER_FILE = 1 << 28

_MAGIC = b"OMTOKEN1"
_TRAILER_FORMAT = "<8s4q"
_INDEX_TYPE = np.dtype("<i8")
_IDS_PER_BATCH = 1 << 20


def bits_per_id(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bit_width:
        raise ValueError(
            f"Ids from {ids.min()} to {ids.max()} do not fit into {bit_width} bits."
        )
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(
        -1, 32
    )
    return np.packbits(bits[:, :bit_width], bitorder="little").tobytes()


def unpack_bits(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack `count` IDs from bit-packed data.

    Eight IDs occupy exactly `bit_width` bytes, so each of the eight lanes needs one strided read, shift and mask.
    """
    n_groups = count // 8 + 1
    padded = data.ljust(n_groups * bit_width + 8, b"\0")
    ids = np.empty((n_groups, 8), np.int32)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, byte_offset, bit_width) >> shift
            & (1 << bit_width) - 1
        )
    return ids.ravel()[:count]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a local path or Hadoop-style URI."""
    return FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
    )


class TokenFile:
    """Random-access token file reader for Spark tasks or training loops. Reads only the requested blocks."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        index_end = self._file.seek(
            self._file.size() - struct.calcsize(_TRAILER_FORMAT)
        )
        magic, self.width, n_blocks, n_documents, n_null_ids = struct.unpack(
            _TRAILER_FORMAT, self._file.read()
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is no complete token file")
        bounds = lengths_to_offsets(
            [n_blocks + 1, n_blocks + 1, n_documents + 1, n_documents - n_null_ids]
        )
        index_bytes = bounds[-1] * _INDEX_TYPE.itemsize
        index = np.frombuffer(
            self._file.read_at(index_bytes, index_end - index_bytes), _INDEX_TYPE
        )
        self._block_bytes, self._block_starts, self.document_starts, doc_ids = np.split(
            index, bounds[1:-1]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_null_ids, pa.int64()), pa.array(doc_ids)]
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs at positions `[start, stop)` in this file."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}.")
        first_block = np.searchsorted(self._block_starts, start, "right") - 1
        blocks = [
            self._block(index)
            for index in range(first_block, np.searchsorted(self._block_starts, stop))
        ]
        base_offset = self._block_starts[first_block]
        return np.concatenate([np.zeros(0, np.int32), *blocks])[
            start - base_offset : stop - base_offset
        ]

    def document(self, index: int) -> np.ndarray:
        """Read the token IDs of the document at the given zero-based index in this file."""
        return self.ids(self.document_starts[index], self.document_starts[index + 1])

    def _block(self, index: int) -> np.ndarray:
        start, stop = self._block_bytes[index : index + 2]
        count = self._block_starts[index + 1] - self._block_starts[index]
        return unpack_bits(self._file.read_at(stop - start, start), self.width, count)


def _write_file(
    uri: str, chunks: Iterator[tuple], bit_width: int, file_ids: int
) -> tuple[int, int]:
    """Write (doc_ids, ids, offsets) chunks until the file reaches `file_ids` tokens or the input ends.

    Return the number of documents and tokens written.
    """
    filesystem, path = _resolve_filesystem(uri)
    block_bytes = []
    block_lengths = []
    doc_lengths = []
    doc_ids = []
    with filesystem.open_output_stream(path) as file:
        for chunk_doc_ids, ids, offsets in chunks:
            doc_ids.append(chunk_doc_ids.drop_null().to_numpy())
            doc_lengths.append(np.diff(offsets))
            for block in np.split(ids, range(IDS_PER_BLOCK, len(ids), IDS_PER_BLOCK)):
                block_bytes.append(file.write(pack_bits(block, bit_width)))
                block_lengths.append(len(block))
            if sum(block_lengths) >= file_ids:
                break
        doc_offsets = lengths_to_offsets(np.concatenate(doc_lengths))
        non_null_ids = np.concatenate(doc_ids)
        n_documents = len(doc_offsets) - 1
        file.write(
            np.concatenate(
                [
                    lengths_to_offsets(block_bytes),
                    lengths_to_offsets(block_lengths),
                    doc_offsets,
                    non_null_ids,
                ],
                dtype=_INDEX_TYPE,
            )
        )
        file.write(
            struct.pack(
                _TRAILER_FORMAT,
                _MAGIC,
                bit_width,
                len(block_lengths),
                n_documents,
                n_documents - len(non_null_ids),
            )
        )
    return n_documents, sum(block_lengths)


def write_tokens(
    documents_df: DataFrame,
    path: str,
    tokenizer: ByteLevelTokenizer | None,
    end_id: int | None = None,
    vocabulary_size: int | None = None,
    file_ids: int = IDS_PER_FILE,
) -> None:
    """Write all documents to a new token store in ascending `doc_id` order.

    `path` must be accessible to every executor. Each document is stored as its token IDs followed by
    `end_id`, if given. Without a tokenizer, the existing `token_ids` column is used and `vocabulary_size`
    is required. Null or empty text produces only `end_id`. Documents are never split across files.

    Null `doc_id` values sort first. Rows with duplicate `doc_id` values are all kept, ordered by content
    hash. Empty input produces an empty manifest. A token ID that exceeds the vocabulary's bit width
    raises an error.
    """
    spark = documents_df.sparkSession
    bit_width = bits_per_id(vocabulary_size or tokenizer.vocabulary_size)
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{path} already holds a token store")
    folder.make("")
    root_uri = folder.uri()
    broadcast_tokenizer = broadcast(spark, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch["doc_id"][row_slice], *append_end_id(token_lists, end_id))
            for batch in batches
            for row_slice, token_lists in iter_id_chunks(
                batch["source"], broadcast_tokenizer.value
            )
        )
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.tokens"
            n_documents, n_tokens = _write_file(
                f"{root_uri}/{file_name}",
                chain([first_chunk], chunks),
                bit_width,
                file_ids,
            )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_documents": [n_documents],
                    "n_tokens": [n_tokens],
                }
            )

    # Sort before tokenizing; otherwise the range partitioner's sampling pass would tokenize the texts twice.
    source_df = documents_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        id_source_column(tokenizer).alias("source"),
    )
    sort_keys = ["doc_id", F.xxhash64("source")]
    sorted_df = source_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    files_df = sorted_df.mapInArrow(
        write_partition, "file string, n_documents long, n_tokens long"
    )
    manifest_df = files_df.withColumn(
        "start", F.expr("sum(n_tokens) OVER (ORDER BY file) - n_tokens")
    )
    manifest_df.write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read a token store as `doc_id`, `start` (the document's global token offset) and `token_ids`.

    With `as_bytes`, `token_ids` is a binary value of little-endian 32-bit integers instead of an array.
    """
    root_uri = Folder(spark, path).uri()
    manifest_df = spark.read.parquet(f"{path}/manifest")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{root_uri}/{entry['file']}") as file:
                for row_slice in slice_by_size(
                    np.diff(file.document_starts), _IDS_PER_BATCH
                ):
                    starts = file.document_starts[row_slice.start : row_slice.stop + 1]
                    ids, offsets = file.ids(starts[0], starts[-1]), starts - starts[0]
                    values = (
                        binary_array(ids.astype("<u4"), 4 * offsets)
                        if as_bytes
                        else list_array(ids, offsets)
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": file.doc_ids[row_slice],
                            "start": starts[:-1] + entry["start"],
                            "token_ids": values,
                        }
                    )

    schema = (
        f"doc_id long, start long, token_ids {'binary' if as_bytes else 'array<int>'}"
    )
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_files, schema
    )
