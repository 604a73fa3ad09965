"""Tests that locality-sensitive hashing finds the same near-duplicate links as brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.execution import assert_scalable_plan, simulate_shuffle_loss
from tests.llm.corpus import find_components
from tests.tables import frame
from txrisk.llm import embedding_dedup
from txrisk.llm.embedding_dedup import SignHashes, find_near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate random vectors, clusters straddling the cosine threshold, a chain and exact duplicates.

    One cluster holds a third of the vectors.
    """
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((300, 32))
    members = centres[[*np.repeat(np.arange(1, 40), 5), *[0] * 280]]
    chain = [
        math.cos(angle) * centres[50] + math.sin(angle) * centres[51]
        for angle in np.arange(0.1, 3, 0.12)
    ]
    vectors = np.vstack(
        [
            centres,
            members + 0.13 * rng.standard_normal(members.shape),
            chain,
            centres[[0, 0, 1, 60]],
        ]
    )
    labels = rng.choice([1, 1, 1, 1, 2], len(vectors))
    ids = rng.permutation(len(vectors)) - 99
    return list(zip(ids.tolist(), vectors.astype(np.float32).tolist(), labels.tolist()))


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    link_counts = dict(zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist()))
    return sorted(
        (vec_id, link_counts[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    )


def test_links_are_counted_once_across_hash_tables_and_tiles(spark, rows, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 40)
    result_df = find_near_duplicate_vectors(
        frame(spark, rows, SCHEMA), within="label", miss_rate=1e-8
    )
    assert_scalable_plan(result_df)
    simulate_shuffle_loss(spark)
    assert sorted(map(tuple, result_df.collect())) == deduplicate_brute_force(rows)


def test_recall_at_default_miss_rate(spark, rows):
    result_df = find_near_duplicate_vectors(frame(spark, rows, SCHEMA), within="label")
    actual = dict(result_df.select("vec_id", "n_links").collect())
    expected = {
        vec_id: n_links for vec_id, n_links, _, _ in deduplicate_brute_force(rows)
    }
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.995 * sum(expected.values())


def test_noisy_cluster_links_are_counted_once_across_cliques_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 60)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal(32) + 0.12 * rng.standard_normal((2, 32))
    vectors = centres[rng.integers(2, size=500)] + rng.uniform(
        0, 0.2, (500, 1)
    ) * rng.normal(size=(500, 32))
    vectors = np.vstack([vectors, vectors[:20]]) * rng.choice(
        [1, 1, 1e-3, 1e30], (520, 1)
    )
    rows = list(
        zip(
            range(520),
            vectors.astype(np.float32).tolist(),
            rng.choice([1, 1, 2], 520).tolist(),
        )
    )
    result_df = find_near_duplicate_vectors(
        frame(spark, rows, SCHEMA), within="label", miss_rate=1e-8
    )
    assert sorted(map(tuple, result_df.collect())) == deduplicate_brute_force(rows)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    captured_tiles = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *dfs: captured_tiles.append(original_tiles(*dfs)) or captured_tiles[-1],
    )
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal(32) + 0.001 * rng.standard_normal((5_000, 32))
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicate_vectors(frame(spark, rows, SCHEMA))
    assert sorted(map(tuple, result_df.collect())) == [
        (vec_id, 4_999, 0, vec_id == 0) for vec_id in range(5_000)
    ]
    assert captured_tiles[0].isEmpty()


@pytest.mark.parametrize("vectors", [0, 10**3, 10**11])
def test_hash_sizing_meets_target_miss_rate(vectors):
    hashes = SignHashes.sized_for(vectors, 0.98, 0.001)
    assert 2**hashes.bits > 8 * vectors
    assert (
        1 - (1 - math.acos(0.98) / math.pi) ** hashes.bits
    ) ** hashes.tables <= 0.001


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (100 + 10 * copy_index + case_index, vector, 1)
        for case_index, vector in enumerate(invalid_vectors)
        for copy_index in range(2)
    ]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
        (24, [-1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (4, [3e38, -0.0], 1),
        (5, [1e-44, 0.0], 1),
    ]
    conflicting_columns = dict.fromkeys(
        ["group", "vector", "digest", "n_links", "count"], lit("mine")
    )
    actual = find_near_duplicate_vectors(
        frame(spark, rows, SCHEMA).withColumns(conflicting_columns), within="label"
    ).collect()
    expected = [
        *singletons,
        (None, 0, None, True),
        (3, 3, 3, True),
        (3, 3, 3, True),
        (4, 3, 3, False),
        (5, 3, 3, False),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(frame(spark, [], SCHEMA)).collect() == []
