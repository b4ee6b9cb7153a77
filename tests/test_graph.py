"""Test hierarchy operators and connected components against Python reference implementations."""

from __future__ import annotations

from random import Random

import pytest

from starmill.operators.graph import connected_components, find_roots, roll_up
from tests.support.rows import make_df, listed


def _random_parents(seed):
    rng = Random(seed)
    return {node: rng.choice([None, *range(65)]) for node in range(60)}


HIERARCHIES = {
    "nobody": {},
    "own manager": {1: 1, 2: 1, 3: None, 4: 99},
    "long chain": {node: node + 1 if node < 140 else None for node in range(141)},
    "long cycle with a tail": {node: (node + 1) % 37 for node in range(37)}
    | {n: n - 1 for n in range(37, 110)},
    "one manager of all": {0: None} | {node: 0 for node in range(1, 200)},
    "random": _random_parents(1),
    "another random": _random_parents(5),
}


def _get_ancestor_chain(parents, node):
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_find_roots(spark, parents):
    def compute_expected(node):
        *descendants, root = _get_ancestor_chain(parents, node)
        if parents[root] in parents:
            return node, None, None, None
        return node, root, len(descendants), parents[root] is not None

    nodes_df = make_df(spark, "node bigint, parent bigint", parents.items())
    assert listed(find_roots(nodes_df)) == [
        compute_expected(node) for node in sorted(parents)
    ]


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_roll_up_counts_each_node_once(spark, parents):
    weights = {node: node * node - 50 for node in parents}
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in _get_ancestor_chain(parents, node):
            totals[ancestor] += weights[node]

    nodes_df = make_df(
        spark,
        "node bigint, parent bigint, w bigint",
        [(n, parents[n], weights[n]) for n in parents],
    )
    assert listed(roll_up(nodes_df, ["w"]), "node", "total_w") == sorted(totals.items())


def _shuffled_path(length):
    nodes = Random(3).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


GRAPHS = {
    "no links": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "long path": _shuffled_path(150),
    "hub with the largest id": [(500, node) for node in range(100)],
    "sparse random": [tuple(Random(seed).sample(range(120), 2)) for seed in range(80)],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(spark, links):
    components = {node: {node} for edge in links for node in edge}
    for a, b in links:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        listed(connected_components(make_df(spark, "a int, b int", links))) == expected
    )
