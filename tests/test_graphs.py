"""Test hierarchy traversal and connected components against plain Python on chains and cycles."""

import random
from itertools import pairwise

from aulastat.operators.components import connected_components, link_by_key
from aulastat.operators.hierarchies import ancestor_paths, find_roots
from tests.comparing import sorted_rows
from tests.tables import create_df


def build_cyclic_parent_map() -> dict[int, int]:
    rng = random.Random(4)
    nodes = rng.sample(range(100, 2000), 420)
    chain = nodes[:150]
    cycle = nodes[150:190]
    tail = nodes[190:220]
    remaining = nodes[220:]
    parents = dict(
        [*pairwise(chain), *pairwise([*cycle, cycle[0]]), *pairwise([*tail, cycle[7]])]
    )
    parents |= {node: rng.choice([chain[90], rng.choice(nodes)]) for node in remaining}
    # Add a path of low IDs leading into a short cycle, and a self-loop.
    return parents | {1: 2, 2: 3, 3: 51, 51: 50, 50: 51, 60: 60, 4: 60}


def traverse_ancestors(parents, node):
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents.get(node)
    return path, node


def test_find_roots_returns_root_and_depth(spark, at_either_size):
    parents, expected = build_cyclic_parent_map(), []
    for node in parents:
        path, cycle_start = traverse_ancestors(parents, node)
        root = path[-1] if cycle_start is None else min(path[path.index(cycle_start) :])
        if root != node:
            expected.append((node, root, path.index(root)))
    roots_df = find_roots(
        create_df(spark, "node long, parent long", list(parents.items()))
    )
    assert sorted_rows(roots_df) == sorted(expected)


def test_ancestor_paths(spark, at_either_size):
    parents = build_cyclic_parent_map() | {70: None}
    expected = []
    for node in parents:
        path, cycle_start = traverse_ancestors(parents, node)
        expected.append(
            (
                node,
                [ancestor for ancestor in path if ancestor in parents],
                cycle_start is None,
            )
        )
    paths_df = ancestor_paths(
        create_df(spark, "node long, parent long", list(parents.items()))
    )
    assert sorted_rows(paths_df) == sorted(expected)


def test_connected_components_with_long_chains_and_hot_key(spark, at_either_size):
    nodes = random.Random(5).sample(range(1000, 9000), 400)
    chains = [nodes[:120], sorted(nodes[120:240]), nodes[240:242]]
    node_keys = [
        (node, f"{a}-{b}")
        for chain in chains
        for a, b in pairwise(chain)
        for node in (a, b)
    ]
    node_keys += [(node, "shared") for node in nodes[242:]] + [
        (1, None),
        (2, None),
        (3, "x"),
        (3, "x"),
    ]
    edges_df = link_by_key(create_df(spark, "node long, key string", node_keys))
    components = [*chains, nodes[242:]]
    assert edges_df.count() == len(nodes) - len(components)
    assert sorted_rows(connected_components(edges_df)) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
