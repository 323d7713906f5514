import duckdb
import numpy as np
import pytest

from ordermart.llm import graph_search, impact_search, queries
from ordermart.llm.neighbour_graph import NeighbourGraph, build_graph
from tests.comparing import assert_same_rows, sort_rows, collect_tuples
from tests.llm.corpus import (
    with_conflicting_columns,
    write_data_dir,
    make_df,
    read_stored_rows,
)

INTEGER_VECTORS = "vec_id long, embedding array<long>"
INVALID_VECTORS = [
    (9000, None),
    (9020, [1.0, None]),
    (9040, [float("nan"), 1.0]),
    (9060, [1.0, float("-inf")]),
]


def brute_force_top_k(
    vectors: list[tuple], query_vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors:
        scores = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sort_rows(results)


def test_exact_neighbours_job_matches_reference_sql(spark, large_data, tmp_path):
    vectors = read_stored_rows(large_data, "embeddings")
    tied_vectors = [(5000 + index, vectors[0][1]) for index in range(50)] + [
        (6000, [0.0] * 64)
    ]
    data_dir = write_data_dir(
        tmp_path, embeddings=vectors + tied_vectors + INVALID_VECTORS
    )
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    result = queries.exact_neighbours(spark, data_dir)
    assert collect_tuples(result) == sort_rows(
        connection.sql(queries.EXACT_NEIGHBOURS_SQL).fetchall()
    )


@pytest.mark.parametrize("largest", [2, 10**8])
def test_exact_search_handles_multiple_blocks_ties_and_mixed_dimensions(spark, largest):
    rng = np.random.default_rng(largest)
    vectors = [
        (index - 50, rng.integers(-largest, largest, rng.integers(9)).tolist())
        for index in range(400)
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            [*vectors, *vectors[:9], (None, [1]), (900, None)], INTEGER_VECTORS
        )
    )
    search_index = impact_search.build_index(vectors_df, block_vectors=70)
    result = impact_search.search(
        search_index,
        vectors_df.filter("vec_id % 7 = 0"),
        5,
        task_blocks=2,
        task_queries=20,
    )
    assert collect_tuples(result) == brute_force_top_k(
        vectors, [row for row in vectors if row[0] % 7 == 0], 5
    )


def test_candidate_pruning_is_selective_without_false_negatives():
    vectors = np.floor(np.random.default_rng(1).normal(0, 8, (3000, 64))).astype(
        np.int64
    )
    block = impact_search.ImpactBlock.of(np.arange(3000), vectors)
    candidate_indices, query_indices = block.possible_members(
        vectors[:40], np.full(40, -np.inf), 10
    )
    scores = vectors @ vectors[:40].T
    assert set(zip(*np.nonzero(scores >= np.sort(scores, axis=0)[-10]))) <= set(
        zip(candidate_indices, query_indices)
    )
    assert 11 * 40 < len(candidate_indices) < 0.05 * scores.size
    assert (np.diff(np.abs(block.impacts)) <= 0).all()


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2**62]), (2, [2**62]), (3, [1]), (4, [-(2**63)])], INTEGER_VECTORS
    )
    result = impact_search.search(
        impact_search.build_index(vectors_df), vectors_df.filter("vec_id = 1"), 5
    )
    assert collect_tuples(result) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 2**62),
        (1, 3, 4, -(2**63)),
    ]


def test_approximate_neighbours_job_has_high_recall_and_exact_scores(spark, large_data):
    vectors = read_stored_rows(large_data, "embeddings")
    expected = {
        (row[0], row[2]): row[3]
        for row in brute_force_top_k(vectors, vectors[::20], 20)
    }
    actual = {
        (row[0], row[2]): row[3]
        for row in collect_tuples(queries.approximate_neighbours(spark, large_data))
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) > 0.98 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )


def test_nn_descent_maintains_recall_with_hubs_and_many_duplicates(spark):
    rng = np.random.default_rng(2)
    points = (
        (rng.normal(size=(2100, 8)) * rng.lognormal(0, 0.2, (2100, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors = list(enumerate([*points.tolist(), *[points[0].tolist()] * 1000]))
    vectors_df = with_conflicting_columns(make_df(spark, "embeddings", vectors))
    graph = build_graph(vectors_df, degree=12)
    dot_products = points @ points.T
    np.fill_diagonal(dot_products, -np.inf)
    assert (
        np.mean(
            [
                dot_products[node].argmax() in neighbours
                for node, neighbours in graph.links.collect()
            ]
        )
        > 0.9
    )

    result = graph_search.search(
        graph, vectors_df.filter("vec_id % 50 = 0"), 10, beam=40, lane_numbers=1000
    )
    expected = brute_force_top_k(vectors, vectors[::50], 10)
    assert len(
        {row[::2] for row in collect_tuples(result)} & {row[::2] for row in expected}
    ) > 0.95 * len(expected)


def test_graph_search_increases_insufficient_beam_width(spark):
    points = (
        np.random.default_rng(3)
        .normal(size=(3000, 32))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = make_df(spark, "embeddings", enumerate(points.tolist()))
    actual = collect_tuples(
        graph_search.search(
            build_graph(vectors_df, degree=8),
            vectors_df.filter("vec_id % 4 = 0"),
            10,
            beam=12,
        )
    )
    dot_products = points @ points.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 4)
        for vec_id in np.argsort(-dot_products[query_id])[:10]
    }
    # Recall below 1 confirms that the results came from graph search rather than the brute-force fallback.
    assert (
        len(actual) == len(expected)
        and 0.9 < len({row[::2] for row in actual} & expected) / len(expected) < 1
    )


def test_graph_search_finds_neighbours_in_disconnected_graph(spark):
    vectors = list(
        enumerate(
            np.random.default_rng(4).integers(-9, 10, (500, 6)).astype(float).tolist()
        )
    )
    vectors_df = make_df(spark, "embeddings", vectors)
    nodes_df = vectors_df.selectExpr("vec_id AS node", "embedding")
    adjacency_df = nodes_df.selectExpr("node", "array(node ^ 1) AS neighbours")
    graph = NeighbourGraph(
        nodes_df, adjacency_df, nodes_df.selectExpr("node", "node AS vec_id")
    )
    result = graph_search.search(graph, vectors_df.filter("vec_id % 25 = 0"), 5)
    assert collect_tuples(result) == brute_force_top_k(vectors, vectors[::25], 5)


def test_small_edge_case_input_returns_all_valid_candidates_ranked(spark, tmp_path):
    valid_vectors = [
        (0, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (2, [1.0, 5.0]),
        (20, [-1.0]),
        (-40, [0.5, 0.25, 2.0]),
    ]
    ignored_vectors = [
        valid_vectors[1],
        (40, [0.0, -0.0]),
        (60, []),
        (None, [1.0]),
        *INVALID_VECTORS,
    ]
    data_dir = write_data_dir(tmp_path, embeddings=valid_vectors + ignored_vectors)
    expected = brute_force_top_k(
        valid_vectors, [valid_vectors[0], *valid_vectors[3:]], 20
    )
    assert_same_rows(
        collect_tuples(queries.approximate_neighbours(spark, data_dir)), expected
    )
