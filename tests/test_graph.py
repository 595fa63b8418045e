from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from starmart.operators.cooccurrence import find_frequent_pairs
from starmart.operators.graph import connected_components, trace_to_roots
from tests.support import make_df, sort_rows, collect_sorted


def test_trace_to_roots_matches_parent_traversal(spark):
    rng = Random(3)
    parents = {n: n - 1 for n in range(1, 300)}
    parents |= {1000 + n: 1000 + (n + 1) % 8 for n in range(8)} | {
        1008: 1003,
        1009: 1009,
    }
    parents |= {n: rng.randrange(1990, 2100) for n in range(2000, 2100)}

    def find_root(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots = trace_to_roots(
        make_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert collect_sorted(roots) == sort_rows(
        (node, *find_root(node)) for node in parents
    )


def test_connected_components_match_disjoint_set_union(spark):
    rng = Random(5)
    chain = list(pairwise(range(150)))
    star = [(500, n) for n in range(501, 700)]
    random_edges = [(rng.randrange(-99, -50), rng.randrange(-50, 0)) for _ in range(50)]
    edges = [*chain, *star, *star, (900, 900), *random_edges]
    expected = []
    for edge in (set(edge) for edge in edges if len(set(edge)) == 2):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    actual = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect():
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force_counts(strained, min_baskets):
    rng = Random(min_baskets)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 4, 4, 5, 9, 25])) for _ in range(40)
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    actual = find_frequent_pairs(
        make_df(strained, "basket bigint, item bigint", rows),
        min_baskets,
        chunk_items=4,
    )
    assert collect_sorted(actual) == sort_rows(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    # Enumerating all item pairs in these two baskets would produce ten billion rows.
    large_baskets = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    basket_items = large_baskets.union(
        make_df(spark, "basket bigint, item bigint", [(2, 7), (2, 9)])
    )
    single_item_baskets = spark.range(100_000).selectExpr(
        "id + 3 AS basket", "id AS item"
    )
    assert collect_sorted(
        find_frequent_pairs(basket_items.union(single_item_baskets), 3)
    ) == [(7, 9, 3)]
