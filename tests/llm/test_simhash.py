import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ordermart.llm import queries, simhash
from ordermart.llm.bit_slices import find_close_pairs
from tests.comparing import sort_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    write_data_dir,
    make_df,
    generate_text,
    read_stored_rows,
)


def reference_fingerprint(text: str | None, width: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(documents: list[tuple], radius: int = 4) -> list[list[tuple]]:
    groups = []
    for doc_id, text in documents:
        fingerprint = reference_fingerprint(text)
        matches = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= radius for _, other in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            sum(matches, [(doc_id, fingerprint)])
        ]
    return groups


def min_doc_id(group: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def make_near_duplicate_chain(count: int) -> list[tuple]:
    """Generate documents that each differ from the previous one by one word, so grouping needs transitive matches."""
    rng = random.Random(3)
    words = generate_text(3, 300).split()
    documents = []
    for doc_id in rng.sample(range(1000, 9000), count):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        documents.append((doc_id, " ".join(words)))
    return documents


@pytest.mark.parametrize("width", [1, 4, 5])
def test_fingerprints_match_reference(width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("aBÉ \t\n\x0b\x0c\r\xa0\x1c", k=rng.randrange(30)))
        for _ in range(300)
    ]
    actual = (
        simhash.SimHasher(width)
        .fingerprints(pa.array(texts))
        .to_numpy()
        .view(np.uint64)
    )
    assert actual.tolist() == [reference_fingerprint(text, width) for text in texts]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 63])
def test_find_close_pairs_returns_exactly_the_pairs_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    flips = np.packbits(rng.random((300, 64)) < 0.03, axis=1).view(np.uint64).ravel()
    fingerprints = rng.choice(rng.integers(0, 1 << 64, 3, np.uint64), 300) ^ flips
    starts, stops = rng.integers(0, 301, (2, 300))
    actual = [
        pair
        for batch in find_close_pairs(
            fingerprints.view(np.int64), starts, stops, radius
        )
        for pair in zip(*batch)
    ]
    close_pairs = zip(
        *np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius)
    )
    assert actual and sorted(actual) == [
        (left, right)
        for left, right in close_pairs
        if starts[left] <= right < stops[left]
    ]


@pytest.mark.parametrize("fingerprints, tables", [(0, 5), (10**9, 15), (10**11, 35)])
def test_any_four_bit_difference_is_ignored_by_at_least_one_bucket_mask(
    fingerprints, tables
):
    rng = random.Random(4)
    masks = simhash.bucket_masks(fingerprints, 4)
    assert len(masks) == tables
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & difference == 0 for mask in masks)


def test_near_duplicates_job_matches_brute_force(spark, small_data, tmp_path):
    documents = (
        read_stored_rows(small_data, "documents")
        + EDGE_CASE_DOCUMENTS
        + make_near_duplicate_chain(60)
    )
    groups = reference_groups(documents)
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id(group))
        for group in groups
        for doc_id, fingerprint in group
    ]
    assert collect_tuples(
        queries.near_duplicates(spark, write_data_dir(tmp_path, documents=documents))
    ) == sort_rows(expected)


def test_bucket_tiling_preserves_connected_components(spark, as_if_large):
    documents = make_near_duplicate_chain(150)
    result = simhash.near_duplicate_groups(
        with_conflicting_columns(make_df(spark, "documents", documents)),
        tile_fingerprints=3,
    )
    groups = reference_groups(documents)
    assert max(map(len, groups)) > 10
    expected = [(doc_id, min_doc_id(group)) for group in groups for doc_id, _ in group]
    assert collect_tuples(result.drop("fingerprint")) == sort_rows(expected)


def make_fingerprint_cluster(count: int, seed: int) -> np.ndarray:
    """Generate fingerprints around one centre, flipping some bits often and the rest rarely to mimic near-duplicates."""
    rng = np.random.default_rng(seed)
    flips = rng.random((count, 64)) < np.where(np.arange(64) % 6, 0.04, 0.4)
    return np.packbits(flips, axis=1).view(np.int64).ravel() ^ rng.integers(
        -(1 << 63), 1 << 63
    )


def reference_roots(fingerprints: np.ndarray) -> np.ndarray:
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 4
    )
    roots = fingerprints
    while (
        (min_roots := np.where(adjacency, roots, roots.max()).min(axis=1)) != roots
    ).any():
        roots = min_roots
    return roots


def test_grouping_matches_reference_for_dense_clusters_with_outliers(spark):
    fingerprints = np.concatenate(
        [make_fingerprint_cluster(1500, 1), make_fingerprint_cluster(500, 2)]
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*fingerprints.tolist(), None]], "fingerprint long"
    )
    roots = reference_roots(fingerprints)
    group_sizes = np.unique(roots, return_counts=True)[1]
    assert group_sizes.max() > 1000 and (group_sizes == 1).sum() > 100
    expected = [*zip(fingerprints.tolist(), roots.tolist()), (None, None)]
    assert collect_tuples(
        simhash.group_fingerprints(fingerprints_df, tile_fingerprints=16)
    ) == sort_rows(expected)


def test_skewed_bucket_tiling_skips_pairs_within_largest_component(spark):
    skewed_df = spark.range(10_000).selectExpr(
        "id AS fingerprint", "0L AS bucket", "least(id, 5) AS root"
    )
    tiled_df = simhash._tile_skewed_buckets(skewed_df, tile_fingerprints=100)
    assert tiled_df.count() == 9995 + 5 * 101
    assert simhash._tile_skewed_buckets(
        skewed_df.filter("root = 5"), tile_fingerprints=100
    ).isEmpty()


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    rows = EDGE_CASE_DOCUMENTS + make_near_duplicate_chain(20)
    documents_df = with_conflicting_columns(make_df(spark, "documents", rows))
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(min_doc_id(group), "clutter") for group in reference_groups(rows)]
    assert collect_tuples(deduplicated_df.select("doc_id", "row_key")) == sort_rows(
        expected
    )
