import zlib

import numpy as np
import pytest

from ordermart.llm import queries, token_files
from ordermart.session import applied
from tests.comparing import sort_rows, collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    write_data_dir,
    make_df,
    read_stored_rows,
)


@pytest.mark.parametrize("width", range(1, 32))
def test_bit_packing_is_little_endian_and_round_trips(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 1 << width, 36), (1 << width) - 1
    )
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-len(ids) * width // 8)
    assert int.from_bytes(packed, "little") == sum(
        token << index * width for index, token in enumerate(ids.tolist())
    )
    assert token_files.unpack_bits(packed, width, len(ids)).tolist() == ids.tolist()


def test_uses_minimum_bit_width_and_rejects_out_of_range_ids():
    assert [
        token_files.bits_per_id(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]
    for ids in ([8], [-1]):
        with pytest.raises(ValueError, match="do not fit"):
            token_files.pack_bits(np.array(ids), 3)


def test_stored_tokens_job_round_trips_tokens_in_doc_id_order(
    spark, library, small_data, tmp_path, as_if_large
):
    documents = read_stored_rows(small_data, "documents")[::-1] + EDGE_CASE_DOCUMENTS
    rows = collect_records(
        queries.stored_tokens(spark, write_data_dir(tmp_path, documents=documents))
    )
    rows.sort(key=lambda row: row["start"])
    encoded = [
        (doc_id, np.array([*library.encode(text or "").ids, 0], "<u4"))
        for doc_id, text in documents
    ]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded]
    assert sort_rows(
        (row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in rows
    ) == sort_rows(expected)
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        *sorted(key for key, _ in documents if key is not None),
    ]
    assert [row["start"] for row in rows] == [
        0,
        *np.cumsum([row["n_tokens"] for row in rows[:-1]]),
    ]


def test_supports_random_access_and_ignores_orphan_files(spark, tmp_path):
    store_dir = tmp_path / "a store"
    sequences = [
        np.random.default_rng(size).integers(0, 2000, size).tolist()
        for size in (5, 0, 70_000, 9, 3)
    ]
    documents_df = spark.createDataFrame(
        enumerate(sequences), "doc_id long, token_ids array<int>"
    )
    with applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        token_files.write_tokens(
            documents_df, str(store_dir), None, vocabulary_size=2000, file_ids=1000
        )
    first_path, _ = sorted(store_dir.glob("*.tokens"))
    (store_dir / "00000000-000000-lost.tokens").write_bytes(
        b"what an attempt on a lost executor left behind"
    )

    assert [
        row.token_ids
        for row in token_files.read_tokens(spark, str(store_dir))
        .orderBy("start")
        .collect()
    ] == sequences
    assert first_path.stat().st_size < 70_014 * 11 / 8 + 300
    with token_files.TokenFile(str(first_path)) as file:
        assert file.width == 11 and file.doc_ids.to_pylist() == [0, 1, 2, 3]
        assert [file.document(index).tolist() for index in range(4)] == sequences[:4]
        assert file.ids(32_000, 66_000).tolist() == sequences[2][31_995:65_995]
        with pytest.raises(IndexError):
            file.ids(0, 70_015)
    with pytest.raises(FileExistsError):
        token_files.write_tokens(
            documents_df, str(store_dir), None, vocabulary_size=2000
        )


def test_write_tokens_ignores_extra_columns(spark, automaton, tmp_path):
    token_files.write_tokens(
        with_conflicting_columns(make_df(spark, "documents", [(1, "a")])),
        str(tmp_path),
        automaton,
        end_id=0,
    )
    assert collect_records(token_files.read_tokens(spark, str(tmp_path))) == [
        {"doc_id": 1, "start": 0, "token_ids": [64, 0]}
    ]
