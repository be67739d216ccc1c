"""Tests for the graph and market basket algorithms on worst-case inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from shoptrail.operators import flow, graph
from shoptrail.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    build_item_edges,
)
from tests.builders import df_from_tuples
from tests.compare import assert_rows_equal


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(1000, 1300), 300)
    star = [(50, leaf) for leaf in range(10, 100)]
    edges = [*pairwise(chain), *star, *star, (7, 7)]
    expected = [(node, 1000) for node in chain] + [
        (node, 10) for node in range(10, 100)
    ]
    assert_rows_equal(
        graph.connected_components(df_from_tuples(spark, edges, ("a", "b"))), expected
    )


def test_shortest_paths_follow_directed_edges_and_prefer_smallest_predecessor(spark):
    edges = df_from_tuples(
        spark,
        [(1, 3), (1, 2), (3, 4), (2, 4), (4, 1), (4, 5), (6, 1)],
        ("source", "target"),
    )
    paths = graph.find_shortest_paths(edges, df_from_tuples(spark, [(1,)], ("node",)))
    assert_rows_equal(paths, [(1, 0, None), (2, 1, 1), (3, 1, 1), (4, 2, 2), (5, 3, 4)])


def totals(spark, edges, inflow, **kwargs) -> dict:
    totals_df = flow.accumulate_flow(
        df_from_tuples(spark, edges, ("source", "target", "weight")),
        df_from_tuples(spark, list(inflow.items()), ("node", "amount")),
        1e-3,
        **kwargs,
    )
    return dict(totals_df.collect())


def test_flow_converges_on_periodic_cycle(spark):
    edges = [(1, 2, 0.5), (2, 3, 0.5), (3, 1, 0.5), (4, 1, 1.0)]
    actual = totals(spark, edges, {1: 7.0, 2: 0.0, 3: 0.0, 4: 0.0})
    assert actual == pytest.approx({1: 8, 2: 4, 3: 2, 4: 0}, rel=1e-3)
    assert actual[4] == 0


def test_flow_converges_quickly_on_slowly_decaying_self_loop(spark):
    assert totals(spark, [(1, 1, 0.999999)], {1: 1.0}, max_steps=10) == pytest.approx(
        {1: 1e6}, rel=1e-3
    )


def test_flow_converges_quickly_on_cycles_with_different_decay_rates(spark):
    edges = [(1, 2, 1.0), (2, 1, 0.999), (3, 3, 0.5)]
    actual = totals(spark, edges, {1: 1.0, 2: 0.0, 3: 1.0}, max_steps=10)
    assert actual == pytest.approx({1: 1000, 2: 1000, 3: 2}, rel=1e-3)


def test_flow_matches_exact_solution_on_large_graph_with_long_slowly_decaying_cycle(
    spark,
):
    rng = random.Random(3)
    num_nodes = 1000
    cycle_length = 20
    edges = [
        (rng.randrange(num_nodes), page, 0.15)
        for page in range(cycle_length, num_nodes)
        for _ in range(5)
    ]
    edges += [
        ((page + 1) % cycle_length, page, 1.0 - 1e-6 * (page == 0))
        for page in range(cycle_length)
    ] + [(num_nodes - 1, 0, 1e-6)]
    coefficients = np.eye(num_nodes)
    inflow = np.eye(num_nodes)[-1]
    for source, target, weight in edges:
        coefficients[target, source] -= weight
    actual = totals(spark, edges, dict(enumerate(inflow.tolist())), max_steps=200)
    assert actual == pytest.approx(
        dict(enumerate(np.linalg.solve(coefficients, inflow))), rel=1e-3, abs=0
    )


def test_flow_meets_relative_tolerance_for_tiny_values_at_end_of_chain(spark):
    edges = [(node, node + 1, 0.01) for node in range(12)]
    inflow = {node: float(node == 0) for node in range(13)}
    assert totals(spark, edges, inflow) == pytest.approx(
        {node: 0.01**node for node in inflow}, rel=1e-3, abs=0
    )
    with pytest.raises(flow.NoConvergenceError):
        totals(spark, edges, inflow, max_steps=10)


def random_baskets() -> list[list[str]]:
    rng = random.Random(2)
    sizes = [rng.randint(1, 5) for _ in range(200)]
    baskets = [rng.sample(range(25), size) for size in sizes] + [
        range(300),
        range(150, 400),
        range(390, 420),
    ]
    return [
        sorted(map(str, basket)) for basket in baskets + baskets[:20] + baskets[-1:]
    ]


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets):
    baskets = random_baskets()
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    actual = find_frequent_pairs(
        df_from_tuples(spark, [(basket,) for basket in baskets], ("items",)),
        min_baskets,
    )
    assert actual.basket_count == len(baskets)
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert_rows_equal(actual.rows, expected)


def test_frequent_pairs_count_large_basket_without_pair_explosion(spark):
    all_items = sorted(map(str, range(100_000)))
    baskets = [all_items, *([item] for item in all_items), ["1", "2"]]
    actual = find_frequent_pairs(
        df_from_tuples(spark, [(basket,) for basket in baskets], ("items",))
    )
    assert_rows_equal(actual.rows, [("1", "2", 2, 3, 3)])


def test_item_edges_avoid_pair_explosion_for_duplicate_large_baskets(spark):
    all_items = sorted(map(str, range(50_000)))
    baskets = [all_items, all_items, ["7", "x"], ["7", "x", "y"]]
    edges = build_item_edges(
        df_from_tuples(spark, [(basket,) for basket in baskets], ("items",))
    )
    assert_rows_equal(edges, [("7", "x"), *(("0", item) for item in all_items[1:])])


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_item_edge_count_is_linear_for_near_duplicate_large_baskets(spark, min_baskets):
    all_items = sorted(map(str, range(50_000)))
    baskets = [([*all_items, f"extra {i}"],) for i in range(min_baskets)]
    assert_rows_equal(
        build_item_edges(df_from_tuples(spark, baskets, ("items",)), min_baskets),
        [("0", item) for item in all_items[1:]],
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_item_edges_yield_same_components_as_frequent_pairs(spark, min_baskets):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(
            f"{group}-{item}"
            for item in rng.sample(range(9), rng.choice([1, 2, 2, 3, 6]))
        )
        for group in range(60)
        for _ in range(rng.randint(2, 10))
    ]
    baskets += baskets[::9]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    def find_components(edges) -> set[frozenset]:
        component_by_item = {}
        for a, b in edges:
            merged = component_by_item.get(a, frozenset([a])) | component_by_item.get(
                b, frozenset([b])
            )
            component_by_item |= dict.fromkeys(merged, merged)
        return {members for members in component_by_item.values() if len(members) > 1}

    actual = build_item_edges(
        df_from_tuples(spark, [(basket,) for basket in baskets], ("items",)),
        min_baskets,
    ).collect()
    assert find_components(actual) == find_components(
        pair for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_itemset_exactly_at_min_support_is_frequent(spark):
    baskets = [["a", "b", "c"]] * 7 + [["a", "d"]] * 6 + [["e"]] * 87
    actual = find_frequent_itemsets(
        df_from_tuples(spark, [(basket,) for basket in baskets], ("items",)), 0.07, 5
    )
    expected = [(list(items), 7) for items in ("b", "c", "ab", "ac", "bc", "abc")]
    assert_rows_equal(actual.rows, [(["a"], 13), (["e"], 87), *expected])
