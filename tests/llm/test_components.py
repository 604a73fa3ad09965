"""Tests for distributed connected components on various graph topologies."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import find_components
from tests.tables import frame
from txrisk.llm.components import connected_components, find_component_roots


def test_paths_stars_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 200), 100)),
        *((2**62, leaf) for leaf in range(1_000, 1_400)),
        *((-rng.randrange(1, 300), -rng.randrange(1, 300)) for _ in range(200)),
        (500, 500),
    ]
    edges_df = frame(
        spark, [*edges, *edges[:50], (None, 3), (600, None)], "a bigint, b bigint"
    ).repartition(5)
    expected = find_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(edges_df, edges_per_task=100).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_merges_stars_spanning_many_partitions(spark, many_tasks):
    edges = [
        *pairwise(random.Random(0).sample(range(24), 24)),
        *((99, leaf) for leaf in range(30, 99)),
    ]
    edges_df = frame(spark, edges, "a bigint, b bigint").repartition(8)
    actual = dict(connected_components(edges_df, edges_per_task=5).collect())
    assert actual == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(range(31, 100), 30)


def test_no_edges(spark):
    assert connected_components(frame(spark, [], "a int, b int")).collect() == []


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_component_roots_match_reference_on_small_graphs(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(find_component_roots(20, src, dst))) == find_components(
        range(20), edges
    )
