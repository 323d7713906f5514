"""Connected components and PageRank implemented as iterative joins.

Each iteration is written to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup_join
from ordermart.session import (
    SHUFFLE_PARTITIONS_CONF_KEY,
    checkpoint_with_metric,
    new_work_dir,
)
from ordermart.sources.files import Folder
from ordermart.sources.parquet import read_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given undirected edges (`a`, `b`).

    Roots themselves have no row. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): the number of iterations grows
    logarithmically with path length, and a node's neighbours are never collected into a list.
    """
    work_dir = Folder(
        edges.sparkSession, new_work_dir(edges.sparkSession, "components")
    )
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links = _store_iteration(links.distinct(), work_dir)
    while not _has_converged(links):
        links = _store_iteration(_small_star(_large_star(links)), work_dir)
    return links


def _store_iteration(links: DataFrame, work_dir: Folder) -> DataFrame:
    """Write the links to Parquet, delete the previous iteration's output, and read them back.

    A checkpoint would propagate its size estimate, which the joins raise to the fourth power in
    each iteration until query planning stalls. Reading from Parquet resets the estimate.
    """
    subfolder = work_dir.new_subfolder("links")
    links.write.parquet(f"{work_dir.path}/{subfolder}")
    work_dir.remove_own(keep=[subfolder])
    return read_table(links.sparkSession, f"{work_dir.path}/{subfolder}", links.schema)


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.expr("min(root) AS lowest"))
        .withColumnRenamed("node", "root")
    )
    return (
        lookup_join(links, min_neighbours, ["root"])
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.expr("min(root) AS lowest"))
    joined = lookup_join(links, min_neighbours, ["node"], "inner")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (node, roots)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(roots) AS roots"), F.expr("count(*) AS links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    lane_edges: int = 10_000,
) -> DataFrame:
    """Compute PageRank (`node`, `score`) for the distinct `nodes` over edges (`source`, `target`, `weight`).

    Scores start uniform. A node distributes its score over its outgoing edges by weight, or evenly to
    all nodes if it has none. Since scores sum to 1, any mass not propagated along an edge is spread
    evenly, so one scalar per iteration covers both teleportation and dangling nodes.

    The edges are partitioned once and cached, so each iteration shuffles only scores. A high-degree node's
    edges are salted into buckets (`lane`) of about `lane_edges`, and its score is replicated to each bucket.
    """
    nodes, node_count = checkpoint_with_metric(nodes, "count(*)")
    transitions, edge_count = checkpoint_with_metric(
        _build_salted_transitions(edges, damping, lane_edges), "count(*)"
    )
    num_partitions = min(
        (edge_count or 0) // (10 * lane_edges) + 1,
        int(edges.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)),
    )
    transitions = (
        transitions.repartition(num_partitions, "node", "lane")
        .sortWithinPartitions("node", "lane")
        .persist()
    )

    def build_score_expr(propagated_mass: float) -> str:
        return f"(coalesce(received, 0) + double({(1 - propagated_mass) / (node_count or 1)!r}))"

    contribs, propagated_mass = (
        nodes.selectExpr("node", "1L AS lanes", "0D AS received").filter("false"),
        0.0,
    )
    try:
        for _ in range(iterations if edge_count else 0):
            replicated = contribs.selectExpr(
                "node", "received", "explode(sequence(0L, lanes - 1)) AS lane"
            )
            next_contribs = (
                transitions.join(replicated.hint("merge"), ["node", "lane"], "left")
                .groupBy(F.expr("target AS node"), F.expr("target_lanes AS lanes"))
                .agg(
                    F.expr(
                        f"sum(share * {build_score_expr(propagated_mass)}) AS received"
                    )
                )
            )
            contribs, propagated_mass = checkpoint_with_metric(
                next_contribs, "sum(received)"
            )
    finally:
        transitions.unpersist()
    return nodes.join(contribs, "node", "left").selectExpr(
        "node", f"{build_score_expr(propagated_mass)} AS score"
    )


def _build_salted_transitions(
    edges: DataFrame, damping: float, lane_edges: int
) -> DataFrame:
    """Return each edge with its damped transition probability, its salt (`lane`) and its target's salt count."""
    sources = edges.groupBy("source").agg(
        F.expr("sum(weight) AS outgoing"),
        F.expr(f"ceil(count(*) / {lane_edges:d}) AS lanes"),
    )
    targets = sources.selectExpr("source AS target", "lanes AS target_lanes")
    return lookup_join(
        lookup_join(edges, sources, ["source"], "inner"), targets, ["target"]
    ).selectExpr(
        "source AS node",
        "pmod(xxhash64(target), lanes) AS lane",
        "target",
        "coalesce(target_lanes, 1) AS target_lanes",
        f"double({damping!r}) * weight / outgoing AS share",
    )
