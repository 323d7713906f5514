"""Tests comparing operators with brute-force results on small, skewed datasets partitioned as on a cluster."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermart.operators import quantiles
from ordermart.operators.graph import connected_components, page_rank
from ordermart.operators.joins import as_of_join, lookup_join
from ordermart.operators.keyed import greatest_per_key, net_per_key, union_by_name
from ordermart.operators.ordered import add_window_columns
from ordermart.operators.overlap import overlapping_pairs
from ordermart.operators.sampling import stratified_sample
from ordermart.operators.sessions import fuse_sessions
from tests import brute_force
from tests.comparing import assert_same_rows, collect_tuples
from tests.made_up import create_df_from_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def generate_skewed_key(rng: random.Random, keys: int = 20) -> str | None:
    return (
        "hot"
        if rng.random() < 0.45
        else rng.choice([None, "", *(f"k{n}" for n in range(keys))])
    )


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def test_greatest_per_key_ranks_nulls_lowest_and_keeps_null_key(spark):
    df = create_df_from_tuples(
        spark,
        "k string, a int, b int",
        [("x", None, 9), ("x", 1, None), ("x", 1, 0), (None, None, None)],
    )
    assert_same_rows(
        collect_tuples(greatest_per_key(df, ["k"], ["a", "b"])),
        [("x", 1, 0), (None, None, None)],
    )


def test_net_per_key_drops_only_keys_whose_sums_are_all_zero(spark):
    rows = [
        ("gone", 1, 2),
        ("gone", -1, -2),
        ("kept", 1, 2),
        ("kept", -1, None),
        ("blank", None, None),
    ]
    assert collect_tuples(
        net_per_key(create_df_from_tuples(spark, "k string, a int, b int", rows), ["k"])
    ) == [("kept", 0, 2)]


def test_union_by_name_aligns_columns_and_widens_types(spark):
    union_df = union_by_name(
        [
            create_df_from_tuples(spark, "a int, b string", [(1, "x")]),
            create_df_from_tuples(spark, "c string, a long", [("y", 2**40)]),
        ]
    )
    assert_same_rows(collect_tuples(union_df), [(1, "x", None), (2**40, None, "y")])


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("filled", [0.9, 0.02])
def test_add_window_columns_carries_values_across_partitions(spark, rng, keys, filled):
    rows = [
        (
            generate_skewed_key(rng),
            position,
            rng.randint(-5, 9) if rng.random() < filled else None,
        )
        for position in range(400)
    ]
    expected = []
    for key, position, value in rows:
        group = [(p, v) for k, p, v in rows if (k == key or not keys) and v is not None]
        running_values = [v for p, v in group if p <= position]
        preceding_values = [v for p, v in group if p < position]
        group_total = sum(v for _, v in group) if group else None
        expected.append(
            (
                key,
                position,
                value,
                sum(running_values) if running_values else None,
                group_total,
                preceding_values[-1] if preceding_values else None,
            )
        )

    df = create_df_from_tuples(
        spark, "k string, place int, v int", rng.sample(rows, len(rows))
    )
    windowed_df = add_window_columns(
        df, keys, ["place"], running={"r": "v"}, total={"t": "v"}, previous={"p": "v"}
    )
    assert_same_rows(collect_tuples(windowed_df), expected)


def test_quantiles_are_exact(spark, rng):
    rows = [
        (generate_skewed_key(rng), rng.choice([None, 3.0, float(rng.randint(-50, 50))]))
        for _ in range(500)
    ]
    rows.append(("no values", None))
    expected = []
    for key, group_rows in group_by_key(rows).items():
        values = sorted(value for (value,) in group_rows if value is not None)
        expected_quantiles = (
            (statistics.median(values), values[math.ceil(len(values) * 99 / 100) - 1])
            if values
            else (None, None)
        )
        expected.append((key, *expected_quantiles))

    cumulative_df = quantiles.cumulative_counts(
        create_df_from_tuples(spark, "k string, v double", rows), ["k"], "v"
    )
    assert_same_rows(
        collect_tuples(
            cumulative_df.groupBy("k").agg(quantiles.median(), quantiles.percentile(99))
        ),
        expected,
    )


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = create_df_from_tuples(spark, "k string", [(None,), ("",), ("missing",)])
    lookup_df = create_df_from_tuples(spark, "k string, v int", [(None, 1), ("", 2)])
    assert_same_rows(
        collect_tuples(lookup_join(df, lookup_df, ["k"])),
        [(None, None), ("", 2), ("missing", None)],
    )
    assert_same_rows(
        collect_tuples(lookup_join(df, lookup_df, ["k"], "inner", nulls_match=True)),
        [(None, 1), ("", 2)],
    )


def test_as_of_join_selects_version_effective_at_event_time(spark, rng):
    rows = [
        (
            generate_skewed_key(rng, 5),
            rng.choice([None, 20, 20, rng.randint(0, 40)]),
            n % 250,
        )
        for n in range(300)
    ]
    history = [
        (
            generate_skewed_key(rng, 4),
            rng.choice([None, 20, rng.randint(5, 40)]),
            n,
            rng.choice([None, n]),
        )
        for n in range(60)
    ]
    versions_by_key = group_by_key(
        version for version in history if None not in version[:2]
    )
    expected = []
    for key, event_time, row_id in rows:
        eligible_versions = [
            version
            for version in versions_by_key[key]
            if event_time is not None and version[0] <= event_time
        ]
        expected.append(
            (
                key,
                event_time,
                row_id,
                *max(eligible_versions, default=(None, None, None))[1:],
            )
        )

    joined_df = as_of_join(
        create_df_from_tuples(spark, "k string, t int, row int", rows),
        create_df_from_tuples(
            spark, "k string, since int, load int, price int", history
        ),
        "k",
        time="t",
        since="since",
        tie_break="load",
    )
    assert_same_rows(collect_tuples(joined_df), expected)


def test_batch_and_incremental_sessionization_match(spark, rng):
    start = datetime(1969, 12, 31, 12)
    gap = timedelta(minutes=30)
    events = [
        (
            generate_skewed_key(rng, 3),
            start + timedelta(minutes=10 * rng.randint(0, 150)),
        )
        for _ in range(200)
    ]
    events += [
        ("edge", start),
        ("edge", start + gap),
        ("edge", start + 2 * gap + timedelta(microseconds=1)),
    ]
    expected = []
    for key, group_rows in group_by_key(events).items():
        for position, (event_time,) in enumerate(sorted(group_rows)):
            if position and event_time - expected[-1][2] <= gap:
                expected[-1] = (key, expected[-1][1], event_time, expected[-1][3] + 1)
            else:
                expected.append((key, event_time, event_time, 1))

    def create_intervals_df(event_rows):
        schema = "k string, first_at timestamp, last_at timestamp, n long"
        return create_df_from_tuples(
            spark,
            schema,
            [(key, event_time, event_time, 1) for key, event_time in event_rows],
        )

    assert_same_rows(
        collect_tuples(fuse_sessions(create_intervals_df(events), "k", "n", gap)),
        expected,
    )
    existing_sessions_df = fuse_sessions(
        create_intervals_df(events[:100]), "k", "n", gap
    )
    assert_same_rows(
        collect_tuples(
            fuse_sessions(
                existing_sessions_df.union(create_intervals_df(events[100:])),
                "k",
                "n",
                gap,
            )
        ),
        expected,
    )


def test_connected_components_handles_long_chains_and_hubs(spark, rng):
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((900, spoke) for spoke in range(800, 890)),
        (950, 950),
        (951, None),
    ]
    edges += [(rng.randint(400, 500), rng.randint(400, 500)) for _ in range(60)]
    component_by_node = brute_force.components(
        range(1000), (edge for edge in edges if None not in edge)
    )

    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_same_rows(
        collect_tuples(
            connected_components(create_df_from_tuples(spark, "a int, b int", edges))
        ),
        expected,
    )


def test_connected_components_converges_on_very_long_chain(spark):
    edges_df = spark.range(10_000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_tuples(connected_components(edges_df).groupBy("root").count()) == [
        (0, 10_000)
    ]


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_handles_hub_dangling_and_isolated_nodes(spark, rng, iterations):
    nodes = range(30)
    weights = Counter(
        (rng.choice([0, rng.randint(0, 19)]), rng.choice([1, rng.randint(1, 25)]))
        for _ in range(90)
    )
    edges_df = create_df_from_tuples(
        spark,
        "source int, target int, weight long",
        [(*edge, weights[edge]) for edge in weights],
    )
    scores_df = page_rank(
        create_df_from_tuples(spark, "node int", [(node,) for node in nodes]),
        edges_df,
        iterations,
        lane_edges=2,
    )
    assert_same_rows(
        collect_tuples(scores_df),
        list(brute_force.page_rank(nodes, weights, iterations).items()),
    )


@pytest.mark.parametrize("at_least", [2, 3])
def test_overlapping_pairs_are_exact_with_skewed_owners(spark, rng, at_least):
    owner_items = {
        (rng.randint(2, 25), rng.choice([0, rng.randint(0, 39)])) for _ in range(260)
    }
    owner_items |= {(0, item) for item in range(40)} | {
        (1, item) for item in range(0, 40, 2)
    }
    owners_by_item = {
        item: {owner for owner, owned_item in owner_items if owned_item == item}
        for item in range(40)
    }
    expected = [
        (
            a,
            b,
            len(owners_by_item[a]),
            len(owners_by_item[b]),
            len(owners_by_item[a] & owners_by_item[b]),
        )
        for a, b in combinations(range(40), 2)
        if len(owners_by_item[a] & owners_by_item[b]) >= at_least
    ]
    pairs_df = overlapping_pairs(
        create_df_from_tuples(spark, "owner int, item int", owner_items),
        at_least,
        tile_size=4,
    )
    assert_same_rows(
        collect_tuples(
            pairs_df.select("item_a", "item_b", "owners_a", "owners_b", "common_owners")
        ),
        expected,
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    df = spark.range(300_000).selectExpr(
        "id", "CASE WHEN id < 21 THEN NULL WHEN id = 21 THEN '' ELSE 'hot' END k"
    )
    sample_df = stratified_sample(df.repartition(5), ["k"], "id", one_in=20, seed=3)
    ranked_df = df.withColumns(
        {
            "place": F.expr(
                "row_number() OVER (PARTITION BY k ORDER BY xxhash64(3, id))"
            ),
            "size": F.expr("count(*) OVER (PARTITION BY k)"),
        }
    )
    expected_df = ranked_df.filter("place <= ceil(size / 20)").selectExpr(
        "id", "k", "size / ceil(size / 20)"
    )
    assert_same_rows(collect_tuples(sample_df), collect_tuples(expected_df))
