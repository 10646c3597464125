"""Tests for root resolution and connected components, compared with brute-force results."""

import random

import numpy as np

from pricepanel.operators.graphs import (
    connected_components,
    resolve_roots,
    local_connected_components,
)
from tests.support import assert_same_rows


def test_resolve_roots_follows_long_chains_and_excludes_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101), (105, 104)]
    result = resolve_roots(
        spark.createDataFrame(chain + cycles + [(200, 35)], "node int, target int")
    )
    assert_same_rows(result, [(n, 70, 70 - n) for n in range(70)] + [(200, 70, 36)])


def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = list(zip(path, path[1:])) + [
        tuple(rng.randrange(60, 200) for _ in "ab") for _ in range(90)
    ]
    components = {node: {node} for node in range(200)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected_labels = [min(components[node]) for node in range(200)]

    assert (
        local_connected_components(200, *np.array(edges).T).tolist() == expected_labels
    )
    expected = [
        (node, label) for node, label in enumerate(expected_labels) if label != node
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )
