import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ordermart.llm import packing, queries
from tests.comparing import sort_rows, physical_plan, collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    write_data_dir,
    make_df,
    read_stored_rows,
)


def packed_lengths(
    lengths: list[int], capacity: int, open_limit: int
) -> list[list[int]]:
    pieces = (
        packing.Piece(doc_id, 0, 0, length, b"")
        for doc_id, length in enumerate(lengths)
    )
    return [
        [piece.length for piece in packed_bin]
        for packed_bin in packing.pack_best_fit(pieces, capacity, open_limit)
    ]


def reference_bin_loads(
    lengths: list[int], capacity: int, open_limit: int
) -> list[int]:
    open_bins, closed_bins = [], []
    for length in lengths:
        load = max((load for load in open_bins if load + length <= capacity), default=0)
        if load:
            open_bins.remove(load)
        elif length < capacity and len(open_bins) == open_limit:
            closed_bins.append(open_bins.pop(open_bins.index(max(open_bins))))
        (closed_bins if load + length == capacity else open_bins).append(load + length)
    return closed_bins + sorted(open_bins, reverse=True)


def test_best_fit_selects_tightest_bin_and_closes_fullest_first():
    assert packed_lengths([5, 7, 2, 6, 4, 10, 5], capacity=10, open_limit=2) == [
        [7, 2],
        [6, 4],
        [10],
        [5, 5],
    ]


@pytest.mark.parametrize("open_limit", [1, 3, 50])
def test_bitset_bin_selection_matches_linear_scan(open_limit):
    lengths = random.Random(open_limit).choices(range(1, 101), k=3000)
    assert list(
        map(sum, packed_lengths(lengths, 100, open_limit))
    ) == reference_bin_loads(lengths, 100, open_limit)


def test_packs_every_token_exactly_once_without_gaps(
    spark, library, medium_data, tmp_path
):
    documents = read_stored_rows(medium_data, "documents") + EDGE_CASE_DOCUMENTS
    expected = []
    encodings = library.encode_batch(
        [text or "" for _, text in documents], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(documents, encodings):
        token_ids = np.array([*encoding.ids, 2], "<u4")
        starts = [0, *range(len(token_ids) - 1024, 0, -1024)[::-1]]
        pieces = enumerate(zip(starts, np.split(token_ids, starts[1:])))
        expected += [
            (doc_id, piece_index, start, len(chunk), zlib.crc32(chunk))
            for piece_index, (start, chunk) in pieces
        ]

    result_df = queries.packed_pieces(
        spark, write_data_dir(tmp_path, documents=documents)
    )
    rows = collect_records(result_df)
    sequence_lengths = Counter()
    assert sort_rows(tuple(row.values())[:5] for row in rows) == sort_rows(expected)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.97 * 1024 * len(sequence_lengths)
    assert "Exchange" not in physical_plan(result_df)


def test_packs_pretokenized_input_without_tokenizer(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, None), (3, [6, None, 7]), (4, [])]
    documents_df = spark.createDataFrame(
        rows, "doc_id int, token_ids array<long>"
    ).coalesce(1)
    sequences = collect_records(packing.pack(documents_df, None, capacity=4))
    assert [
        np.frombuffer(row["tokens"], packing.ID_TYPE).tolist() for row in sequences
    ] == [[2, 3, 4, 5], [1, 6, 7]]


def test_sequence_ids_are_unique_across_partitions_and_extra_columns_are_ignored(
    spark, automaton
):
    documents_df = with_conflicting_columns(
        make_df(spark, "documents", [(doc_id, "one two three") for doc_id in range(40)])
    )
    sequences = collect_records(
        packing.pack(documents_df, automaton, capacity=4, end_id=2)
    )
    assert len({row["sequence_id"] for row in sequences}) == len(sequences) == 40
