import zlib
from collections import Counter
from pathlib import Path

import numpy as np

from ordermart.llm import queries
from ordermart.llm.sharding import ShardedTable, ShardMap
from tests.comparing import sort_rows, collect_records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    make_df,
    generate_text,
    read_stored_rows,
)


def assert_contiguous_positions(positions: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_sharding_job_preserves_documents_and_balances_shard_sizes(spark, medium_data):
    rows = collect_records(queries.sharded_documents(spark, medium_data))
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_stored_rows(medium_data, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    assert_contiguous_positions([(row["shard"], row["slot"]) for row in rows])
    shard_sizes = np.bincount(
        [row["shard"] for row in rows], [row["size"] for row in rows]
    )
    assert len(shard_sizes) == 24 and shard_sizes.max() < 1.005 * shard_sizes.min()


def test_resharding_keeps_data_movement_near_minimum():
    slot_sizes = np.random.default_rng(0).lognormal(10, 1, 4096)
    initial = ShardMap.blank(4096).rebalanced(slot_sizes, 24)
    scaled_out = initial.rebalanced(slot_sizes, 25)
    scaled_in = initial.rebalanced(slot_sizes, 23)
    assert initial.rebalanced(slot_sizes, 24).moved_since(initial) == []
    assert slot_sizes[scaled_out.moved_since(initial)].sum() < 2 * slot_sizes.sum() / 25
    assert (
        slot_sizes[scaled_in.moved_since(initial)].sum() < 1.1 * slot_sizes.sum() / 24
    )
    for shard_map in (scaled_out, scaled_in):
        shard_sizes = np.bincount(shard_map.shard_of_slot, slot_sizes)
        assert (
            shard_map.version == 2
            and len(shard_sizes) == shard_map.shards
            and shard_sizes.max() < 1.002 * shard_sizes.min()
        )


def test_oversized_slot_does_not_prevent_balancing_other_shards():
    slot_sizes = np.array([1000, *[1] * 63])
    scaled_out = ShardMap.blank(64).rebalanced(slot_sizes, 2).rebalanced(slot_sizes, 4)
    assert sorted(np.bincount(scaled_out.shard_of_slot, slot_sizes)) == [
        21,
        21,
        21,
        1000,
    ]


def test_reopened_table_updates_stored_shard_map_and_distributes_duplicates(
    spark, tmp_path
):
    documents_df = make_df(
        spark,
        "documents",
        [(doc_id, generate_text(doc_id * (doc_id % 3), 20)) for doc_id in range(900)],
    )
    ShardedTable(spark, str(tmp_path), slots=512).write(
        documents_df, 4, file_bytes=10_000
    )
    table = ShardedTable(spark, str(tmp_path))
    rows_before = collect_records(table.read())
    table.write(documents_df, 5)
    shards_after = dict(collect_tuples(table.read().select("doc_id", "shard")))

    assert [
        (shard_map.version, shard_map.shards, len(shard_map.shard_of_slot))
        for shard_map in table.maps()
    ] == [
        (1, 4, 512),
        (2, 5, 512),
    ]
    assert (
        150
        < sum(shards_after[row["doc_id"]] != row["shard"] for row in rows_before)
        < 240
    )
    assert (
        max(
            Counter(
                shard for doc_id, shard in shards_after.items() if doc_id % 3 == 0
            ).values()
        )
        < 90
    )
    assert len(list(Path(tmp_path).glob("version-1-*/shard=0/*.parquet"))) == 3
    assert_contiguous_positions(
        [(row["shard"], row["position"]) for row in rows_before]
    )


def test_write_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    table = ShardedTable(spark, str(tmp_path))
    table.write(
        with_conflicting_columns(make_df(spark, "documents", EDGE_CASE_DOCUMENTS)), 3
    )
    expected = [
        (doc_id, text, len((text or "").encode()) + 8, "clutter")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert collect_tuples(
        table.read().select("doc_id", "text", "size", "file")
    ) == sort_rows(expected)
    assert_contiguous_positions(
        collect_tuples(table.read().select("shard", "position"))
    )
