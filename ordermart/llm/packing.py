"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Implements the algorithm from Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than
First" (2001). Each piece is placed in the open sequence where it leaves the least free space. If it fits in
none and the limit on open sequences is reached, the fullest is closed first. Each partition is packed
independently, so there is no shuffle and a task only keeps its open sequences in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.ragged import list_array, lengths_to_offsets, offsets_to_row_indices
from ordermart.llm.tasks import broadcast
from ordermart.llm.tokenization import (
    ByteLevelTokenizer,
    append_end_id,
    iter_id_chunks,
    id_source_column,
)

ID_TYPE = np.dtype("<u4")
MAX_OPEN_SEQUENCES = 1024

_SEQUENCE_SCHEMA = "tokens binary, pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>"
_IDS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A whole document or a chunk of one; `start` is its token offset within the document."""

    doc_id: int | None
    number: int
    start: int
    length: int
    tokens: bytes


class OpenBins:
    """Open bins indexed by free space. Bit `n` of the `_spaces` bitmask is set if a bin has exactly `n` free slots."""

    def __init__(self) -> None:
        self._spaces = 0
        self._bins: dict[int, list[list[Piece]]] = defaultdict(list)
        self.count = 0

    def put(self, pieces: list[Piece], free_space: int) -> None:
        self._bins[free_space].append(pieces)
        self._spaces |= 1 << free_space
        self.count += 1

    def has_room(self, length: int) -> bool:
        return self._spaces >> length != 0

    def take_fullest(self, length: int = 0) -> tuple[list[Piece], int]:
        """Remove the fullest bin that has room for `length`, and return it with its free space."""
        fit_mask = self._spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        pieces = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._spaces ^= 1 << free_space
        self.count -= 1
        return pieces, free_space


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open_bins: int
) -> Iterator[list[Piece]]:
    """Yield packed bins in the order they are closed. A full bin is closed immediately."""
    bins = OpenBins()
    for piece in pieces:
        target_bin, free_space = (
            bins.take_fullest(piece.length)
            if bins.has_room(piece.length)
            else ([], capacity)
        )
        target_bin.append(piece)
        if free_space == piece.length:
            yield target_bin
            continue
        if bins.count == max_open_bins:
            yield bins.take_fullest()[0]
        bins.put(target_bin, free_space - piece.length)
    while bins.count:
        yield bins.take_fullest()[0]


def _split_document(
    doc_id: int | None, token_ids: np.ndarray, capacity: int
) -> Iterator[Piece]:
    start = 0
    for piece_number, stop in enumerate(
        range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity)
    ):
        yield Piece(
            doc_id, piece_number, start, stop - start, token_ids[start:stop].tobytes()
        )
        start = stop


def _to_record_batch(sequences: tuple[list[Piece], ...]) -> pa.RecordBatch:
    doc_ids, piece_numbers, starts, lengths, _ = zip(
        *(piece for pieces in sequences for piece in pieces)
    )
    sequence_offsets = lengths_to_offsets([len(pieces) for pieces in sequences])
    token_offsets = lengths_to_offsets(lengths)
    fields = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "piece": pa.array(piece_numbers, pa.int32()),
        "start": pa.array(starts),
        "length": pa.array(lengths),
        "offset": pa.array(
            token_offsets[:-1]
            - token_offsets[sequence_offsets[offsets_to_row_indices(sequence_offsets)]]
        ),
    }
    tokens = [b"".join(piece.tokens for piece in pieces) for pieces in sequences]
    return pa.record_batch(
        {
            "tokens": tokens,
            "pieces": list_array(
                pa.record_batch(fields).to_struct_array(), sequence_offsets
            ),
        }
    )


def pack(
    documents: DataFrame,
    tokenizer: ByteLevelTokenizer | None,
    capacity: int,
    end_id: int | None = None,
    open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens: `sequence_id`, `tokens` (as `ID_TYPE`) and `pieces`.

    Each document's text is tokenized, or its `token_ids` are used if there is no tokenizer, and `end_id` is
    appended. Only documents longer than `capacity` are split: the first piece holds the remainder and the rest
    are full. Null or empty text produces only the end id. Every row is packed, including those with a null or
    duplicate id. Best-fit ties go to the most recently used sequence. Empty input produces no sequences.
    """
    if capacity < 1 or open_sequences < 1:
        raise ValueError("capacity and open_sequences must be positive.")
    broadcast_tokenizer = broadcast(documents.sparkSession, tokenizer)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for rows, id_lists in iter_id_chunks(
                batch["source"], broadcast_tokenizer.value
            ):
                ids, offsets = append_end_id(id_lists, end_id)
                for doc_id, doc_tokens in zip(
                    batch["doc_id"][rows].to_pylist(),
                    np.split(ids.astype(ID_TYPE), offsets[1:-1]),
                ):
                    yield from _split_document(doc_id, doc_tokens, capacity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack_best_fit(iter_pieces(batches), capacity, open_sequences)
        return map(_to_record_batch, batched(sequences, _IDS_PER_BATCH // capacity + 1))

    sources = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        id_source_column(tokenizer).alias("source"),
    )
    sequences = sources.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "tokens", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its position in the source document, its position in the sequence and its `tokens`."""
    tokens_expr = f"substring(tokens, offset * {ID_TYPE.itemsize} + 1, length * {ID_TYPE.itemsize})"
    return sequences.selectExpr("sequence_id", "tokens", "inline(pieces)").selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "sequence_id",
        "offset",
        f"{tokens_expr} AS tokens",
    )
