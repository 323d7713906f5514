"""Approximate k-nearest-neighbour graph construction by inner product, using NN-descent.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li,
"Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures", 2011). Neighbour lists are
initialised from random buckets of nodes (leaves). Each iteration joins every node's forward and reverse
neighbours to their vectors, scores them pairwise (the local join), and merges the resulting candidates into
the lists. Compute and shuffle volume per iteration are linear in the number of nodes.

To avoid skew, identical vectors are deduplicated into one node and neighbourhood size is capped, even for hubs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import ranked_lists
from ordermart.llm.ragged import flat_values
from ordermart.llm.ranked_lists import IterationCheckpoints, Links
from ordermart.llm.tasks import block_count, hash_to_block, group_by_cell
from ordermart.llm.vectors import to_matrix, deduplicate_by_id
from ordermart.operators.joins import lookup_join
from ordermart.session import stage_as_parquet

DEGREE = 40
NODES_PER_BLOCK = 10_000
CONVERGENCE_THRESHOLD = 0.15

_NODES_PER_LEAF = 512
_LEAF_DRAWS = 2
_LOCAL_JOIN_CANDIDATES = 3
_NEIGHBOURHOODS_PER_BATCH = 32


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph stored as three materialised tables. A node's id is the smallest `vec_id` with that vector."""

    nodes: DataFrame
    """`node`, `embedding`: one row per distinct vector"""
    links: DataFrame
    """`node`, `neighbours`: each node's top forward and reverse neighbours"""
    copies: DataFrame
    """`node`, `vec_id`: maps each vector id to its deduplicated node"""


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one finite, non-zero vector per id."""
    return deduplicate_by_id(embeddings.where("exists(embedding, x -> x <> 0)"))


def build_graph(
    embeddings: DataFrame,
    degree: int = DEGREE,
    convergence_threshold: float = CONVERGENCE_THRESHOLD,
    block_size: int = NODES_PER_BLOCK,
) -> NeighbourGraph:
    """Build the graph, iterating until the fraction of new neighbour list entries is at most `convergence_threshold`.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. A task
    holds the vectors for `block_size` neighbourhoods of at most `2 * degree` nodes each.
    """
    spark = embeddings.sparkSession
    vectors = select_valid_vectors(embeddings)
    nodes = stage_as_parquet(
        vectors.groupBy("embedding").agg(F.min("vec_id").alias("node")), "nodes"
    )
    copies = stage_as_parquet(
        lookup_join(vectors, nodes, ["embedding"], "inner").select("node", "vec_id"),
        "copies",
    )
    node_count = nodes.count()
    checkpoints = IterationCheckpoints(spark, "descent", kept=2)
    num_blocks = block_count(spark, node_count, block_size)

    candidates = _generate_leaf_candidates(
        nodes, max(node_count // _NODES_PER_LEAF, 1), degree, num_blocks
    )
    while True:
        knn = checkpoints.store(
            ranked_lists.merge_top_k(candidates, degree, num_blocks)
        )
        neighbourhoods = checkpoints.store(
            _build_neighbourhoods(knn, degree, num_blocks)
        )
        if ranked_lists.unvisited_fraction(knn) <= convergence_threshold:
            return NeighbourGraph(
                nodes,
                neighbourhoods.selectExpr("owner AS node", "members AS neighbours"),
                copies,
            )
        candidates = ranked_lists.mark_visited(knn).union(
            _generate_neighbour_candidates(
                neighbourhoods, knn, nodes, degree, num_blocks
            )
        )


def _generate_leaf_candidates(
    nodes: DataFrame, num_leaves: int, degree: int, num_blocks: int
) -> DataFrame:
    """Find each node's top neighbours within its random leaves. Leaves from different draws overlap, connecting the graph."""

    def score_leaf(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("node")
        ids = leaf["node"].to_numpy()
        vectors = to_matrix(leaf["embedding"]).astype(float)
        scores = vectors @ vectors.T
        k = min(degree + 1, len(ids))
        sources = np.repeat(np.arange(len(ids)), k)
        targets = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
        sources, targets = sources[sources != targets], targets[sources != targets]
        return Links.offers(
            ids[sources], ids[targets], scores[sources, targets]
        ).table()

    replicated = nodes.withColumn("draw", F.explode(F.lit(list(range(_LEAF_DRAWS)))))
    leaf_id = F.expr(f"draw * {num_leaves}L + pmod(xxhash64(node, draw), {num_leaves})")
    return group_by_cell(replicated, leaf_id, num_blocks).applyInArrow(
        score_leaf, ranked_lists.RANKED_LIST_SCHEMA
    )


def _build_neighbourhoods(knn: DataFrame, degree: int, num_blocks: int) -> DataFrame:
    """Extend each node's neighbour list with its top reverse neighbours, up to `2 * degree` entries in total."""

    def add_reverse_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for links in map(Links.of, batches):
            forward = links._replace(scores=np.full(len(links.scores), np.inf))
            reverse = links._replace(owners=links.members, members=links.owners)
            yield from Links.joined([forward, reverse]).best(
                2 * degree
            ).table().to_batches()

    return ranked_lists.merge_top_k(
        knn.mapInArrow(add_reverse_links, ranked_lists.RANKED_LIST_SCHEMA),
        2 * degree,
        num_blocks,
    ).drop("scores")


def _generate_neighbour_candidates(
    neighbourhoods: DataFrame,
    knn: DataFrame,
    nodes: DataFrame,
    degree: int,
    num_blocks: int,
) -> DataFrame:
    """Generate candidates from two-hop neighbours. Each vector is shuffled only once to each block that needs it."""
    block = hash_to_block("owner", num_blocks)
    required_nodes = neighbourhoods.select(
        block.alias("block"), F.explode("members").alias("node")
    ).distinct()
    thresholds = knn.select(
        F.col("owner").alias("node"), ranked_lists.score_threshold(degree)
    )
    node_data = required_nodes.join(nodes, "node").join(thresholds, "node")
    cells = group_by_cell(neighbourhoods, block, num_blocks).cogroup(
        group_by_cell(node_data, F.col("block"), num_blocks)
    )
    return cells.applyInArrow(
        lambda left, right: _local_join(left, right).best(degree).table(),
        ranked_lists.RANKED_LIST_SCHEMA,
    )


def _local_join(neighbourhoods: pa.Table, node_data: pa.Table) -> Links:
    """Return each member's top candidates within its neighbourhood that exceed its score threshold.

    Only pairs with at least one new member are considered, since the rest have already been compared.
    """
    ids = node_data["node"].to_numpy()
    thresholds = node_data["floor"].to_numpy()
    vectors = to_matrix(node_data["embedding"])
    members, offsets = flat_values(neighbourhoods["members"])
    sizes = np.diff(offsets)
    new_mask = to_matrix(neighbourhoods["fresh"])
    member_indices = np.full(new_mask.shape, -1)
    member_indices[np.arange(new_mask.shape[1]) < sizes[:, None]] = pd.Index(
        ids
    ).get_indexer(members)

    candidates = []
    for batch in np.array_split(
        np.argsort(sizes), len(sizes) // _NEIGHBOURHOODS_PER_BATCH + 1
    ):
        width = sizes[batch].max()
        indices = member_indices[batch, :width]
        is_new = new_mask[batch, :width]
        member_vectors = vectors[indices].astype(float)
        scores = member_vectors @ member_vectors.transpose(0, 2, 1)
        pair_mask = (
            (is_new[:, :, None] | is_new[:, None, :])
            & (indices >= 0)[:, None, :]
            & ~np.eye(width, dtype=bool)
        )
        scores = np.where(pair_mask, scores, -np.inf).reshape(-1, width)
        rows = np.flatnonzero(indices >= 0)
        for _ in range(_LOCAL_JOIN_CANDIDATES):
            columns = scores[rows].argmax(axis=1)
            above_threshold = scores[rows, columns] > thresholds[indices.flat[rows]]
            rows = rows[above_threshold]
            columns = columns[above_threshold]
            source_ids = ids[indices.flat[rows]]
            target_ids = ids[indices[rows // width, columns]]
            candidates.append(
                Links.offers(source_ids, target_ids, scores[rows, columns])
            )
            scores[rows, columns] = -np.inf
    return Links.joined(candidates)
