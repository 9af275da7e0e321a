"""Test the graph and pair operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from hitledger.operators import graphs
from hitledger.operators.pairs import find_frequent_pairs, count_large_basket_pairs
from hitledger.plans import pages
from hitledger.session import session_settings
from tests.support import sort_rows, rows, run_duckdb


def reference_page_rank(edges, damping=0.85):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * weights / weights.sum(0).clip(1),
        np.ones(len(nodes)),
    )
    return dict(zip(nodes, scores / scores.sum()))


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, 1000 + n) for n in range(1, 100)]
    edges_df = spark.createDataFrame(
        chain + star + [(2000, 2000), (3001, 3000)] * 2, "source long, target long"
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    with session_settings(spark, shuffle_conf):
        components = rows(graphs.connected_components(edges_df))
    assert sorted(node for node, _ in components) == [
        *range(301),
        *range(1000, 1100),
        2000,
        3000,
        3001,
    ]
    assert len({component for _, component in components}) == 4
    assert all(node // 1000 == component // 1000 for node, component in components)


@pytest.mark.parametrize(
    "edges",
    [
        [("hub", f"dead end {n}", n + 1) for n in range(20)],
        [
            ("", "a", 1),
            ("a", "b", 5),
            ("b", "a", 1),
            ("c", "d", 1),
            ("d", "c", 2),
            ("d", "", 1),
        ],
    ],
    ids=["star", "cycles"],
)
def test_page_rank_matches_exact_solution_with_sharded_nodes(spark, edges, monkeypatch):
    monkeypatch.setattr(graphs, "_HOPS_PER_SHARD", 3)
    ranks_df = graphs.page_rank(
        spark.createDataFrame(edges, "source string, target string, weight long")
    )
    assert dict(rows(ranks_df)) == pytest.approx(reference_page_rank(edges), rel=1e-8)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_page_rank_matches_exact_solution(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    transitions = rows(
        run_duckdb(data_dir, pages.PAGE_TRANSITIONS_SQL),
        "from_path",
        "to_path",
        "moves",
    )
    expected = reference_page_rank([edge for edge in transitions if edge[0] != edge[1]])
    assert dict(rows(pages.page_rank(spark, data_dir))) == pytest.approx(
        expected, rel=1e-8
    )


def test_hop_distances_respect_edge_direction_and_have_no_depth_limit(spark):
    edges = [(n, n + 1) for n in range(36)] + [(0, 3), (20, 1), (99, 0)]
    distances_df = graphs.hop_distances(
        spark.createDataFrame(edges, "source long, target long"),
        spark.createDataFrame([(0,)], "node long"),
    )
    assert dict(rows(distances_df)) == {0: 0, 1: 1, 2: 2} | {
        n: n - 2 for n in range(3, 37)
    }


@pytest.mark.parametrize("min_baskets", [1, 3, 9])
def test_pair_counts_are_exact_when_baskets_are_deferred_and_split_into_blocks(
    spark, min_baskets
):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(60), rng.choice([1, 2, 3, 4, 9, 9, 30])))
        for _ in range(200)
    ]
    baskets.append(list(range(70)))
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    pairs_df = find_frequent_pairs(
        spark.createDataFrame(basket_items, "basket long, item long"),
        min_baskets,
        block_size=4,
    )
    assert rows(pairs_df, "a", "b", "baskets", "a_baskets", "b_baskets") == sort_rows(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_two_huge_baskets_are_never_expanded(spark):
    # Expanding both baskets would generate ten billion pairs.
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, -2, item div 2)) AS basket", "item"
    )
    assert rows(find_frequent_pairs(basket_items_df, 3).groupBy("baskets").count()) == [
        (3, 50_000)
    ]


def test_daily_crawler_baskets_emit_only_frequent_pairs(spark):
    incidence_matrix = np.random.default_rng(0).random((3000, 28)) < 0.13
    item_baskets = [
        (item, np.flatnonzero(basket_mask).tolist())
        for item, basket_mask in enumerate(incidence_matrix)
    ]
    pairs_df = count_large_basket_pairs(
        spark.createDataFrame(item_baskets, "item long, large array<long>"),
        3,
        tile_side=1024,
    )
    pair_counts = np.triu(incidence_matrix.astype(float) @ incidence_matrix.T, 1)
    assert rows(pairs_df.selectExpr("count(*)", "sum(baskets)")) == [
        ((pair_counts >= 3).sum(), pair_counts[pair_counts >= 3].sum())
    ]
