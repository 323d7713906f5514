"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated, then bucketed so that any two within the Hamming radius share a bucket
(Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Tasks compare them with
`bit_slices` and emit a spanning forest instead of all matching pairs. Spark then computes connected
components from those edges.

Skewed buckets are split into tiles, and tile pairs are distributed across tasks. A skewed bucket is usually
dominated by one cluster of near duplicates, so a linear pass first builds partial components, and members
of the bucket's largest component are not compared with each other again. Those pairs are already connected,
so the final components are still exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.bit_slices import BITS, find_close_pairs
from ordermart.llm.ragged import (
    flat_bytes,
    flat_values,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    slice_by_size,
)
from ordermart.llm.tasks import apply_text_model, unique_column_name
from ordermart.operators.graph import connected_components
from ordermart.operators.joins import lookup_join
from ordermart.session import stage_as_parquet

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
FINGERPRINTS_PER_TILE = 2048

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
# Approximate cost of shuffling one fingerprint, measured in fingerprint comparisons.
_COMPARISONS_PER_SHUFFLE = 1024
_FINGERPRINTS_PER_BATCH = 1 << 14
_ROTATIONS = [0, 16, 32, 48]
_SORTED_WINDOW_SIZE = 64
_EDGE_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class SimHasher:
    """Computes SimHash fingerprints from word shingles.

    A fingerprint bit is 1 if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    Text is split on ASCII whitespace, A to Z are lowercased, and each shingle's words are joined with spaces.
    A text with fewer than `shingle_words` words forms one shingle. A text with no words has fingerprint 0.
    """

    shingle_words: int = SHINGLE_WORDS
    seed: int = 42

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = self._shingle_hashes(texts)
        bin_offsets = offsets_to_row_indices(offsets) * 256
        hash_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        histograms = (
            np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            for byte_values in hash_bytes.T
        )
        bit_counts = np.hstack([histogram @ _BITS_OF_BYTES for histogram in histograms])
        majority_bits = np.packbits(
            2 * bit_counts > np.diff(offsets)[:, None], axis=1, bitorder="little"
        )
        return pa.array(majority_bits.view("<i8").ravel())

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and their per-text offsets.

        Whitespace is normalised to one space after each word, so every shingle is a slice of one byte string.
        """
        data, offsets = flat_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = np.frombuffer(
            data.tobytes().lower().translate(_WHITESPACE_TO_SPACE), np.uint8
        )
        in_word = data != _SPACE
        is_word_end = ~in_word & np.roll(in_word, 1)
        normalised = data[in_word | is_word_end]
        word_starts = np.append(0, np.flatnonzero(normalised == _SPACE) + 1)
        word_offsets = np.searchsorted(np.flatnonzero(is_word_end), offsets)

        shingle_widths = np.minimum(np.diff(word_offsets), self.shingle_words)
        shingle_counts = np.diff(word_offsets) - shingle_widths + (shingle_widths > 0)
        first_words = concat_ranges(word_offsets[:-1], shingle_counts)
        starts = word_starts[first_words]
        stops = word_starts[first_words + np.repeat(shingle_widths, shingle_counts)] - 1
        shingles = map(
            normalised.tobytes().__getitem__, map(slice, starts.data, stops.data)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)),
            np.uint64,
            len(first_words),
        )
        return hashes, lengths_to_offsets(shingle_counts)


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one mask.

    The bits are split into blocks, of which at most `radius` can differ, and one mask is built for each way
    of excluding `radius` blocks. More blocks mean more masks but smaller buckets, so the block count with
    the lowest estimated cost is used.
    """

    def estimate_cost(num_blocks: int) -> float:
        bucket_size = num_fingerprints / 2 ** (
            BITS * (num_blocks - radius) / num_blocks
        )
        return comb(num_blocks, radius) * (_COMPARISONS_PER_SHUFFLE + bucket_size)

    num_blocks = min(range(radius + 1, BITS + 1), key=estimate_cost)
    block_masks = [
        (1 << BITS * (block + 1) // num_blocks) - (1 << BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _spanning_forest(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Reduce the `find_close_pairs` matches to at most one edge per fingerprint, preserving connectivity."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(fingerprints, starts, stops, radius):
        left = node_indices[left]
        right = node_indices[right]
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _find_sorted_window_edges(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Find edges within a sliding window over the sorted fingerprints, for several bit rotations."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.arange(len(batch)) + 1
            stops = np.minimum(starts + _SORTED_WINDOW_SIZE, len(batch))
            yield _spanning_forest(
                batch["fingerprint"].to_numpy(), starts, stops, radius
            )

    rotations_df = distinct_df.withColumn("turn", F.explode(F.lit(_ROTATIONS)))
    sort_keys = [
        "turn",
        F.expr(
            f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn)"
        ),
    ]
    return (
        rotations_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("turn")
        .mapInArrow(find_edges, _EDGE_SCHEMA)
    )


def _tile_skewed_buckets(skewed_df: DataFrame, tile_fingerprints: int) -> DataFrame:
    """Assign each (`fingerprint`, `bucket`, `root`) row a `tile` and emit it once per `partner` tile to compare.

    Tiles are assigned by hash and average `tile_fingerprints` entries, so list sizes do not grow with bucket
    size. Tiles of a bucket's largest component are numbered last and paired only with tiles of the
    remaining fingerprints.
    """
    component_sizes_df = skewed_df.groupBy("bucket", "root").agg(
        F.expr("count(*) AS members")
    )
    layouts_df = component_sizes_df.groupBy("bucket").agg(
        F.expr("max(struct(members, root)).root AS main"),
        F.expr(f"ceil(max(members) / {tile_fingerprints:d}) AS main_tiles"),
        F.expr(
            f"ceil((sum(members) - max(members)) / {tile_fingerprints:d}) AS loose_tiles"
        ),
    )
    return lookup_join(
        skewed_df, layouts_df.filter("loose_tiles > 0"), ["bucket"], "inner"
    ).selectExpr(
        "fingerprint",
        "bucket",
        """if(root = main, loose_tiles + pmod(xxhash64(fingerprint), main_tiles),
                           pmod(xxhash64(fingerprint), loose_tiles)) AS tile""",
        "explode(sequence(0L, loose_tiles + if(root = main, 0, main_tiles) - 1)) AS partner",
    )


def _find_tile_edges(tiled_df: DataFrame, radius: int) -> DataFrame:
    """Find edges within each self-paired tile and between the two tiles of every other pair."""

    def compare_tiles(tile_pairs: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints, offsets = flat_values(tile_pairs["members"])
        pair_indices = offsets_to_row_indices(offsets)
        positions = np.arange(len(fingerprints))
        splits = (offsets[:-1] + tile_pairs["own"].to_numpy())[pair_indices]
        stops = offsets[1:][pair_indices]
        # Compare a single tile with itself; otherwise compare the first tile with the second.
        starts = np.where(
            splits == stops, positions + 1, np.where(positions < splits, splits, stops)
        )
        return _spanning_forest(fingerprints, starts, stops, radius)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch["members"]).to_numpy(),
                _FINGERPRINTS_PER_BATCH,
            ):
                yield compare_tiles(batch[row_slice])

    tile_pairs_df = tiled_df.groupBy(
        "bucket", F.least("tile", "partner"), F.greatest("tile", "partner")
    ).agg(
        F.expr("collect_list(if(tile <= partner, fingerprint, NULL)) AS ours"),
        F.expr("collect_list(if(tile > partner, fingerprint, NULL)) AS theirs"),
    )
    members_df = tile_pairs_df.selectExpr(
        "concat(sort_array(ours), sort_array(theirs)) AS members", "size(ours) AS own"
    )
    return members_df.filter("size(members) > 1").mapInArrow(find_edges, _EDGE_SCHEMA)


def _with_roots(df: DataFrame, components_df: DataFrame) -> DataFrame:
    roots_df = components_df.withColumnRenamed("node", "fingerprint")
    return lookup_join(df, roots_df, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def group_fingerprints(
    df: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_fingerprints: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Add `root`, the minimum 64-bit `fingerprint` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`. The input is read twice.
    A null fingerprint matches nothing and has a null root.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must lie between 0 and {BITS - 1}.")
    distinct_df = stage_as_parquet(
        df.select("fingerprint").dropna().distinct(), "distinct-fingerprints"
    )
    masks = F.lit(bucket_masks(distinct_df.count(), radius)).cast("array<long>")
    entries_df = distinct_df.select(
        "fingerprint", F.posexplode(masks).alias("table", "mask")
    )
    entries_df = entries_df.selectExpr(
        "fingerprint", "xxhash64(table, fingerprint & mask) AS bucket"
    )
    bucket_sizes_df = entries_df.groupBy("bucket").agg(F.expr("count(*) AS crowd"))
    skewed_buckets_df = stage_as_parquet(
        bucket_sizes_df.filter(F.col("crowd") > tile_fingerprints), "crowds"
    )

    non_skewed_df = lookup_join(entries_df, skewed_buckets_df, ["bucket"]).filter(
        "crowd IS NULL"
    )
    edges_df = _find_tile_edges(
        non_skewed_df.selectExpr(
            "fingerprint", "bucket", "0L AS tile", "0L AS partner"
        ),
        radius,
    )
    if not skewed_buckets_df.isEmpty():
        skewed_df = stage_as_parquet(
            lookup_join(entries_df, skewed_buckets_df, ["bucket"], "inner").drop(
                "crowd"
            ),
            "crowded",
        )
        partial_components_df = connected_components(
            _find_sorted_window_edges(
                skewed_df.select("fingerprint").distinct(), radius
            )
        )
        tiled_df = _tile_skewed_buckets(
            stage_as_parquet(
                _with_roots(skewed_df, partial_components_df), "crowded-groups"
            ),
            tile_fingerprints,
        )
        edges_df = edges_df.union(partial_components_df).union(
            _find_tile_edges(tiled_df, radius)
        )
    return _with_roots(df.drop("root"), connected_components(edges_df))


def _group_documents(
    documents_df: DataFrame, hasher: SimHasher, radius: int, tile_fingerprints: int
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `fingerprint` and `root` (the minimum fingerprint in its group)."""
    fingerprint = apply_text_model(
        documents_df.sparkSession, hasher, SimHasher.fingerprints, "long"
    )
    fingerprints_df = documents_df.select(
        "doc_id", _row_key().alias("row_key"), fingerprint.alias("fingerprint")
    )
    return group_fingerprints(
        stage_as_parquet(fingerprints_df, "fingerprints"), radius, tile_fingerprints
    )


def _row_key() -> Column:
    """Build a composite key from the ID and text hash that sorts by ID with nulls last."""
    # Match the type of the stored keys; a cast inside the join would shuffle the texts again.
    key = F.expr("struct(doc_id IS NULL, coalesce(doc_id, 0), xxhash64(text))")
    return key.cast("struct<unnamed: boolean, id: long, text: long>")


def near_duplicate_groups(
    documents_df: DataFrame,
    hasher: SimHasher = SimHasher(),
    radius: int = HAMMING_RADIUS,
    tile_fingerprints: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum `doc_id` in its component).

    Fingerprints are connected if their Hamming distance is at most `radius`. Texts are hashed without
    truncation. Null, empty and blank texts all have fingerprint 0, which is matched like any other. Rows
    with null or duplicate IDs are also grouped by text; a group with only null IDs has a null `component_id`.
    """
    grouped_df = _group_documents(documents_df, hasher, radius, tile_fingerprints)
    component_ids_df = grouped_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(grouped_df, component_ids_df, ["root"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    hasher: SimHasher = SimHasher(),
    radius: int = HAMMING_RADIUS,
    tile_fingerprints: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum `doc_id`, from each of the `near_duplicate_groups`.

    Exact duplicates of that row are also dropped. A row with a null ID is kept only if all IDs in its
    group are null.
    """
    key_col = unique_column_name(documents_df, "row_key")
    row_number_col = unique_column_name(documents_df, "turn")
    canonical_keys_df = (
        _group_documents(documents_df, hasher, radius, tile_fingerprints)
        .groupBy("root")
        .agg(F.min("row_key").alias(key_col))
    )
    # Duplicate rows are pruned map-side; the join then reuses the window's shuffle, so texts are shuffled once.
    numbered_df = documents_df.withColumn(key_col, _row_key()).withColumn(
        row_number_col,
        F.expr(f"row_number() OVER (PARTITION BY {key_col} ORDER BY doc_id)"),
    )
    return (
        numbered_df.filter(f"{row_number_col} = 1")
        .join(canonical_keys_df.select(key_col), key_col)
        .drop(key_col, row_number_col)
    )
