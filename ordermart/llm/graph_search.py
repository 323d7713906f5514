"""Batched greedy beam search over a `NeighbourGraph`.

Each query keeps a beam of its highest-scoring nodes so far. Each iteration joins the beam's unvisited nodes
to their neighbours, routes the query to the blocks containing those neighbours, and merges candidates that
meet the score threshold into the beam. The graph is never collected or broadcast.

Recall at a fixed beam width drops as the graph grows. To compensate, exact results are computed for a sample
of the queries, and the beam width is doubled for all queries until the sample reaches the target recall.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import ranked_lists
from ordermart.llm.neighbour_graph import (
    NODES_PER_BLOCK,
    NeighbourGraph,
    select_valid_vectors,
)
from ordermart.llm.ragged import (
    run_head_indices,
    flat_values,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from ordermart.llm.ranked_lists import IterationCheckpoints, Links
from ordermart.llm.tasks import block_count, hash_to_block, group_by_cell
from ordermart.llm.vectors import to_matrix, rank_top_k
from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import top_per_key
from ordermart.session import stage_as_parquet

BEAM_WIDTH = 256
# Set above the overall recall goal of 0.9 to allow for sampling error.
TARGET_RECALL = 0.95
PROBE_QUERIES = 512
ENTRY_NODES = 64
CONVERGENCE_THRESHOLD = 0.02
QUERIES_PER_BLOCK = 512
VALUES_PER_LANE = 1 << 23

# Node ids are hashed modulo this prime before block assignment, so strided ids are distributed evenly.
_SCATTER_PRIME = (1 << 31) - 1
_SCATTER_FACTOR = 1_327_217_885
_VISITS_SCHEMA = (
    "owner long, floor double, visits array<struct<block: long, members: array<long>>>"
)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = BEAM_WIDTH,
    convergence_threshold: float = CONVERGENCE_THRESHOLD,
    lane_numbers: int = VALUES_PER_LANE,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each query's approximate top `k` by inner product: `query_id`, `rank`, `vec_id` and `score`.

    A query starts from a fixed set of entry nodes, plus its own node if its id is in the graph. Its own id
    is excluded from the results. A search pass ends when the fraction of unvisited beam entries is at most
    `convergence_threshold`. The beam width starts at `beam` and doubles until recall on a sample of
    `PROBE_QUERIES` queries reaches `target_recall`. If doubling does not improve recall, the missing
    neighbours are assumed unreachable and all queries fall back to brute-force search.

    Scores are exact, in double precision, and ties go to the smaller `vec_id`. Queries are validated and
    deduplicated as in `build_graph`. Returns no rows if the graph or the query set is empty.
    """
    spark = queries.sparkSession
    beam = max(beam, k + 1)
    valid_queries = stage_as_parquet(
        select_valid_vectors(queries).selectExpr(
            "vec_id AS owner", "embedding AS query"
        ),
        "queries",
    )
    query_count = valid_queries.count()
    node_blocks = block_count(spark, graph.nodes.count(), NODES_PER_BLOCK)
    checkpoints = IterationCheckpoints(spark, "search", kept=2)

    def score_visits(visits: DataFrame, width: int) -> DataFrame:
        return _score_candidates(
            checkpoints.store(visits.join(valid_queries, "owner")),
            graph,
            width,
            node_blocks,
            lane_numbers,
        )

    def run_beam_search(initial_candidates: DataFrame, width: int) -> DataFrame:
        # Use fewer queries per block for wider beams, so memory per task does not grow.
        query_blocks = block_count(
            spark, query_count * max(width, BEAM_WIDTH), QUERIES_PER_BLOCK * BEAM_WIDTH
        )
        beams = checkpoints.store(
            ranked_lists.merge_top_k(initial_candidates, width, query_blocks)
        )
        while ranked_lists.unvisited_fraction(beams) > convergence_threshold:
            scored = score_visits(
                _plan_next_visits(graph, beams, width, query_blocks, node_blocks), width
            )
            beams = checkpoints.store(
                ranked_lists.merge_top_k(
                    ranked_lists.mark_visited(beams).union(scored), width, query_blocks
                )
            )
        return beams

    def run_exact_search(query_df: DataFrame) -> DataFrame:
        return _rank_results(
            graph, _brute_force_search(graph, query_df, k + 1, node_blocks), k
        )

    # Salt the hash so the sample is independent of the entry nodes, which are also selected by hash.
    probe = stage_as_parquet(
        valid_queries.orderBy(F.xxhash64("owner", F.lit("probe"))).limit(PROBE_QUERIES),
        "probe",
    )
    ground_truth = stage_as_parquet(run_exact_search(probe), "truth")
    previous_recall = -1.0
    beams = run_beam_search(
        score_visits(_plan_initial_visits(graph, valid_queries, node_blocks), beam),
        beam,
    )
    while (
        recall := _recall(
            _rank_results(graph, beams.join(probe, "owner", "semi"), k), ground_truth
        )
    ) < target_recall:
        if recall <= previous_recall:
            return run_exact_search(valid_queries)
        beam, previous_recall = 2 * beam, recall
        # Revisit every beam entry, since neighbours pruned from the narrower beam may now fit.
        beams = run_beam_search(ranked_lists.mark_unvisited(beams), beam)
    return _rank_results(graph, beams, k)


def _recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall against the ground truth, matching on score so that tied vectors are interchangeable."""
    hits = ground_truth.select("query_id", "score").intersectAll(
        results.select("query_id", "score")
    )
    return (
        hits.count() / expected_count
        if (expected_count := ground_truth.count())
        else 1.0
    )


def _rank_results(graph: NeighbourGraph, beams: DataFrame, k: int) -> DataFrame:
    # Take `k + 1`, since one result may be the query itself.
    top_nodes = beams.selectExpr(
        "owner AS query_id", f"inline(slice(arrays_zip(members, scores), 1, {k + 1}))"
    )
    copies = top_per_key(graph.copies, ["node"], ["vec_id"], k + 1).drop("position")
    results = lookup_join(
        top_nodes.toDF("query_id", "node", "score"), copies, ["node"], "inner"
    )
    return rank_top_k(results.where("vec_id <> query_id"), k)


def _block_sql(node_col: str, num_blocks: int) -> str:
    return f"pmod({node_col}, {_SCATTER_PRIME}) * {_SCATTER_FACTOR} % {_SCATTER_PRIME} * {num_blocks} div {_SCATTER_PRIME}"


def _compute_block_ids(nodes: np.ndarray, num_blocks: int) -> np.ndarray:
    """Compute the same block ids as `_block_sql` in NumPy, for use inside a task."""
    return (
        nodes
        % _SCATTER_PRIME
        * _SCATTER_FACTOR
        % _SCATTER_PRIME
        * num_blocks
        // _SCATTER_PRIME
    )


def _plan_initial_visits(
    graph: NeighbourGraph, queries: DataFrame, node_blocks: int
) -> DataFrame:
    entry_nodes = [
        row.node
        for row in graph.nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .limit(ENTRY_NODES)
        .collect()
    ]
    query_nodes = lookup_join(
        queries.select("owner"),
        graph.copies.selectExpr("vec_id AS owner", "node AS own"),
        ["owner"],
    )
    start_nodes = F.array_union(
        F.lit(entry_nodes).cast("array<long>"), F.array_compact(F.array("own"))
    )
    return (
        query_nodes.select("owner", F.explode(start_nodes).alias("node"))
        .groupBy("owner", F.expr(f"{_block_sql('node', node_blocks)} AS block"))
        .agg(F.collect_list("node").alias("members"))
        .selectExpr(
            "owner",
            "double('-infinity') AS floor",
            "array(struct(block, members)) AS visits",
        )
    )


def _plan_next_visits(
    graph: NeighbourGraph,
    beams: DataFrame,
    beam: int,
    query_blocks: int,
    node_blocks: int,
) -> DataFrame:
    """Return the neighbours of each query's unvisited nodes, grouped by block, excluding nodes already in its beam."""

    def expand_frontier(beam_table: pa.Table, links: pa.Table) -> pa.Table:
        node_index, (neighbours, starts) = pd.Index(
            links["node"].to_numpy()
        ), flat_values(links["neighbours"])
        codes, nodes = pd.factorize(neighbours)
        # Number the nodes in block order, so one sort both deduplicates a query's candidates and groups them by block.
        order = np.argsort(_compute_block_ids(nodes, node_blocks))
        codes = np.argsort(order).astype(np.int32)[codes]
        nodes = nodes[order]
        block_ids = _compute_block_ids(nodes, node_blocks)
        beam_links = Links.of(beam_table)
        frontier_rows = np.where(
            beam_links.fresh, node_index.get_indexer(beam_links.members), -1
        )
        beam_codes = pd.Index(nodes).get_indexer(beam_links.members)
        split_points = run_offsets(beam_links.owners)[1:-1]
        visits = []
        for rows, existing_codes in zip(
            np.split(frontier_rows, split_points), np.split(beam_codes, split_points)
        ):
            rows = rows[rows >= 0]
            candidates = np.sort(
                codes[concat_ranges(starts[rows], starts[rows + 1] - starts[rows])]
            )
            candidates = np.setdiff1d(
                candidates[run_head_indices(candidates, 1)],
                existing_codes,
                assume_unique=True,
            )
            offsets = run_offsets(block_ids[candidates])
            fields = [
                block_ids[candidates[offsets[:-1]]],
                list_array(nodes[candidates], offsets),
            ]
            visits.append(pa.StructArray.from_arrays(fields, ["block", "members"]))
        visits_per_query = list_array(
            pa.concat_arrays(visits),
            lengths_to_offsets([len(visit) for visit in visits]),
        )
        return beam_table.select(["owner", "floor"]).append_column(
            "visits", visits_per_query
        )

    block = hash_to_block("owner", query_blocks)
    frontier = beams.select(
        block.alias("block"), F.expr("inline(arrays_zip(members, fresh))")
    ).where("fresh")
    links = (
        frontier.selectExpr("block", "members AS node")
        .distinct()
        .join(graph.links, "node")
    )
    cells = group_by_cell(
        beams.select("*", ranked_lists.score_threshold(beam)), block, query_blocks
    )
    return cells.cogroup(
        group_by_cell(links, F.col("block"), query_blocks)
    ).applyInArrow(expand_frontier, _VISITS_SCHEMA)


def _select_top_candidates(
    query_id: int,
    query: np.ndarray,
    nodes: np.ndarray,
    vectors: np.ndarray,
    k: int,
    threshold: float = -np.inf,
) -> Links:
    """Return the top `k` nodes scoring at least `threshold`, including ties with the k-th score."""
    scores = np.einsum("ij,j->i", vectors, query)
    if len(scores) > k:
        threshold = max(threshold, np.partition(scores, -k)[-k])
    selected = np.flatnonzero(scores >= threshold)
    return Links.offers(
        np.full(len(selected), query_id), nodes[selected], scores[selected]
    )


def _score_candidates(
    visits: DataFrame,
    graph: NeighbourGraph,
    beam: int,
    num_blocks: int,
    lane_numbers: int,
) -> DataFrame:
    """Score candidate nodes within their blocks. Hot blocks are replicated across lanes (salt buckets) to limit skew."""

    def score_cell(requests: pa.Table, nodes: pa.Table) -> pa.Table:
        node_index = pd.Index(nodes["node"].to_numpy())
        vectors = to_matrix(nodes["embedding"]).astype(float)
        queries = to_matrix(requests["query"], vectors.shape[1]).astype(float)
        (members, offsets), candidates = flat_values(requests["members"]), []
        query_ids = requests["owner"].to_numpy()
        thresholds = requests["floor"].to_numpy()
        for query_id, threshold, query, node_ids in zip(
            query_ids, thresholds, queries, np.split(members, offsets[1:-1])
        ):
            node_vectors = vectors.take(node_index.get_indexer(node_ids), axis=0)
            candidates.append(
                _select_top_candidates(
                    query_id, query, node_ids, node_vectors, beam, threshold
                )
            )
        return Links.joined(candidates).table()

    requests = visits.selectExpr("owner", "floor", "query", "inline(visits)")
    num_lanes = F.expr(
        f"ceil(sum(size(members) + size(query)) / {lane_numbers:d}) AS lanes"
    )
    # Safe to broadcast: one row per block, so at most `MAX_BLOCKS` rows.
    lane_counts = F.broadcast(requests.groupBy("block").agg(num_lanes))
    requests = requests.join(lane_counts, "block").withColumn(
        "lane", F.expr("pmod(xxhash64(owner), lanes)")
    )
    nodes = graph.nodes.withColumn(
        "block", F.expr(_block_sql("node", num_blocks))
    ).join(lane_counts, "block")
    nodes = nodes.selectExpr(
        "node", "embedding", "block", "explode(sequence(0, lanes - 1)) AS lane"
    )
    cell = F.col("lane") * (num_blocks + 1) + F.col("block")
    cells = group_by_cell(requests.drop("lanes"), cell, num_blocks).cogroup(
        group_by_cell(nodes, cell, num_blocks)
    )
    return cells.applyInArrow(score_cell, ranked_lists.RANKED_LIST_SCHEMA)


def _brute_force_search(
    graph: NeighbourGraph, queries: DataFrame, k: int, node_blocks: int
) -> DataFrame:
    """Return each query's exact top `k` nodes. A task scores one lane of queries against one block of nodes at a time."""

    def score_cell(requests: pa.Table, nodes: pa.Table) -> pa.Table:
        ids = nodes["node"].to_numpy()
        vectors = to_matrix(nodes["embedding"]).astype(float)
        query_rows = zip(
            requests["owner"].to_numpy(),
            to_matrix(requests["query"], vectors.shape[1]).astype(float),
        )
        candidates = [
            _select_top_candidates(query_id, query, ids, vectors, k).best(k)
            for query_id, query in query_rows
        ]
        return Links.joined(candidates).table()

    query_count = queries.count()
    num_lanes = query_count // NODES_PER_BLOCK + 1
    requests = queries.selectExpr(
        "*", f"explode(sequence(0, {node_blocks - 1})) AS block"
    )
    requests = requests.withColumn("lane", hash_to_block("owner", num_lanes))
    nodes = graph.nodes.selectExpr(
        "*", f"explode(sequence(0, {num_lanes - 1})) AS lane"
    )
    nodes = nodes.withColumn("block", F.expr(_block_sql("node", node_blocks)))
    cell = F.col("lane").cast("long") * (node_blocks + 1) + F.col("block")
    cells = group_by_cell(requests, cell, node_blocks).cogroup(
        group_by_cell(nodes, cell, node_blocks)
    )
    query_blocks = block_count(
        queries.sparkSession,
        query_count * node_blocks * k,
        QUERIES_PER_BLOCK * BEAM_WIDTH,
    )
    return ranked_lists.merge_top_k(
        cells.applyInArrow(score_cell, ranked_lists.RANKED_LIST_SCHEMA), k, query_blocks
    )
