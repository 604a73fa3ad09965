"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from txrisk.llm.stages import join_totals, checkpoint_and_release_shuffles

_STARS_SCHEMA = "node bigint, root bigint"
_MAX_BUFFERED_EDGES = 2**20


def connected_components(
    edges: DataFrame, edges_per_task: int = _MAX_BUFFERED_EDGES
) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest id in its component. Root nodes are omitted from the result.

    ``edges`` has two integer columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.

    Each task first contracts about ``edges_per_task`` edges into stars. Merging stars across tasks takes a number of
    iterations logarithmic in the component size. Each iteration is checkpointed, and no task collects all neighbours
    of a node, so a single component may contain any fraction of the rows.
    """
    edges = checkpoint_and_release_shuffles(
        edges.toDF("node", "root").dropna().selectExpr("bigint(node)", "bigint(root)")
    )
    stars = _contract_partitions(edges.coalesce(1 + edges.count() // edges_per_task))
    while _has_overlapping_stars(stars):
        stars = _contract_partitions(
            _small_star(_contract_partitions(_large_star(stars)))
        )
    return stars


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition into stars pointing to smaller nodes, preserving components without adding edges."""
    return checkpoint_and_release_shuffles(
        edges.mapInArrow(_contract_edge_batches, _STARS_SCHEMA)
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += len(batch)
        if n_edges >= _MAX_BUFFERED_EDGES:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _has_overlapping_stars(stars: DataFrame) -> bool:
    """Return whether any node has multiple roots, or is both a leaf and a root."""
    endpoints = stars.select(posexplode(array("node", "root")).alias("side", "id"))
    occurrences = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("count")
    )
    return occurrences.filter("side = 0 AND count > 1").count() > 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    endpoints = edges.selectExpr(
        "stack(2, root, root, 1, node, root, 0) AS (root, lowest, edges)"
    )
    min_neighbours = endpoints.groupBy("root").agg(
        F.min("lowest").alias("lowest"), F.sum("edges").alias("count")
    )
    joined = join_totals(
        edges,
        checkpoint_and_release_shuffles(min_neighbours.filter("count > 0")),
        ["root"],
        spread_by="node",
    )
    return joined.select("node", col("lowest").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = checkpoint_and_release_shuffles(
        edges.groupBy("node").agg(
            F.min("root").alias("lowest"), count("*").alias("count")
        )
    )
    joined = join_totals(edges, min_neighbours, ["node"], spread_by="root")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
