"""Near-duplicate embedding detection using random-hyperplane locality-sensitive hashing (Charikar, STOC 2002).

Each LSH table buckets a vector by the signs of its random projections. Only vectors that share a bucket are shuffled
and compared by exact cosine similarity. Large buckets are split into tiles for separate tasks, and each tile returns
a link count and one edge per vector instead of all matching pairs. Very similar vectors in these buckets are first
grouped into :mod:`~txrisk.llm.cliques`, which are processed in linear time.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from txrisk.llm.batches import (
    apply_in_slices,
    lengths_to_offsets,
    make_list_array,
    concat_ranges,
    make_struct_array,
    unpack_list_array,
)
from txrisk.llm.cliques import find_cliques, count_clique_links
from txrisk.llm.components import connected_components, find_component_roots
from txrisk.llm.stages import join_totals, checkpoint_and_release_shuffles

# Approximate number of vectors along each side of a tile of a bucket's similarity matrix.
TILE_VECTORS = 256

_BUCKET_KEY = ["group", "width", "table", "code"]
_LINKS_SCHEMA = "array<struct<node: bigint, root: bigint, links: bigint>>"


@dataclass(frozen=True)
class SignHashes:
    """``tables`` LSH functions of ``bits`` random hyperplanes each, regenerated from ``seed`` in every task."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> "SignHashes":
        """Choose enough bits that unrelated vectors rarely collide, and enough tables to stay within ``miss_rate``."""
        bits = min(vectors.bit_length() + 4, 62)
        p_collision = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            (
                1
                if p_collision == 1
                else math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
            ),
            seed,
        )

    def codes(self, offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Hash the vectors delimited by ``offsets``, returning a row per vector with one code per table."""
        dims = np.diff(offsets)
        codes = np.empty((len(dims), self.tables), np.int64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            vectors = _normalize_rows(
                values[concat_ranges(offsets[rows], dims[rows])].reshape(-1, dim)
            )
            planes = np.random.default_rng(self.seed).standard_normal(
                (dim, self.tables * self.bits)
            )
            codes[rows] = (vectors @ planes > 0).reshape(-1, self.tables, self.bits) @ (
                1 << np.arange(self.bits)
            )
        return codes


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    miss_rate: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``threshold``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether the two ids are equal). There are no false positives.
    A pair exactly at the threshold is missed with probability ``miss_rate`` regardless of input size, and more similar
    pairs far less often.

    With ``within``, only rows with the same non-null value in that column are compared. Vectors of different dimensions
    are never compared. A vector that is null, empty or zero, or contains a null or non-finite value, has no links. A
    row with a null id also has no links, gets a null component and is kept. Duplicate rows link to each other and are
    counted individually. Other columns are ignored, and empty input yields empty output.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the miss rate between 0 and 1."
        )
    group = col(within) if within else lit(0)
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        group.alias("group"),
        col("embedding").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & col("group").isNotNull()
        & is_finite
        & exists("vector", lambda x: x != 0)
    )
    digest = struct(
        xxhash64("group", "vector").alias("high"),
        xxhash64("vector", "group").alias("low"),
    )
    rows = rows.withColumn("digest", when(is_valid, digest))

    # Deduplicate identical vectors so that each is hashed and compared only once.
    deduped = rows.filter("digest IS NOT NULL").groupBy("digest", "group", "vector")
    deduped = deduped.agg(F.min("vec_id").alias("first_id"), count("*").alias("count"))
    deduped = checkpoint_and_release_shuffles(
        deduped.withColumn("node", monotonically_increasing_id())
    )
    hashes = SignHashes.sized_for(deduped.count(), threshold, miss_rate, seed)
    links = _find_links(deduped, hashes, threshold)

    nodes = deduped.select("node", "digest", "first_id", "count")
    edges = (
        links.select("node", "root")
        .distinct()
        .join(nodes, "node")
        .select("first_id", "root")
    )
    components = connected_components(edges)
    totals = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    totals = checkpoint_and_release_shuffles(
        totals.join(
            components.withColumnRenamed("node", "first_id"), "first_id", "left"
        )
    )

    ids = rows.select("vec_id", "digest")
    joined = join_totals(
        ids.filter("digest IS NOT NULL"), totals, ["digest"], spread_by="vec_id"
    )
    results = joined.unionByName(
        ids.filter("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(count - 1, 0) AS n_links",
        "coalesce(root, first_id, vec_id) AS component_id",
    )
    return results.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _find_links(deduped: DataFrame, hashes: SignHashes, threshold: float) -> DataFrame:
    """Return rows of ``node``, a reachable id as ``root``, and a partial ``links`` count that can be summed safely."""
    vectors = deduped.select("node", "first_id", col("count").alias("copies"), "vector")
    entries = _find_shared_buckets(deduped, hashes)
    candidates = (
        entries.filter("leader IS NOT NULL")
        .groupBy("node")
        .agg(_pick_leader("leader").alias("clique"))
    )
    cliques = find_cliques(candidates.join(vectors, "node"), threshold)
    compare = partial(_compare_tiles, hashes=hashes, threshold=threshold)
    tile_links = _tiles(entries, cliques, vectors).select(
        inline(apply_in_slices(compare, "tile", _LINKS_SCHEMA))
    )
    return checkpoint_and_release_shuffles(
        tile_links.unionByName(count_clique_links(cliques))
    )


def _find_shared_buckets(deduped: DataFrame, hashes: SignHashes) -> DataFrame:
    """Return one row per ``node`` and shared bucket. Buckets larger than a tile get a random node as ``leader``."""

    def compute_codes(vectors: pa.Array) -> pa.Array:
        offsets, values = unpack_list_array(vectors)
        return make_list_array(
            hashes.tables * np.arange(len(offsets)),
            hashes.codes(offsets, values.to_numpy()).ravel(),
        )

    exploded_codes = posexplode(
        apply_in_slices(compute_codes, "vector", "array<bigint>")
    ).alias("table", "code")
    entries = deduped.select(
        "node", "group", F.size("vector").alias("width"), exploded_codes
    )
    leader = when(count("*") > TILE_VECTORS, _pick_leader("node"))
    buckets = entries.groupBy(*_BUCKET_KEY).agg(
        count("*").alias("count"), leader.alias("leader")
    )
    return checkpoint_and_release_shuffles(
        join_totals(
            entries,
            checkpoint_and_release_shuffles(buckets.filter("count > 1")),
            _BUCKET_KEY,
            spread_by="node",
        ).drop("count")
    )


def _pick_leader(node_col: str) -> Column:
    """Pick the node with the minimum hash, so that heavily overlapping groups tend to pick the same leader."""
    return min_by(node_col, xxhash64(node_col))


def _tiles(entries: DataFrame, cliques: DataFrame, vectors: DataFrame) -> DataFrame:
    """Split each bucket into blocks and build a ``tile`` for each pair of blocks that must be compared.

    A bucket's largest clique forms its inner blocks, which need no comparison with each other. The remaining vectors
    form its outer blocks.
    """
    entries = entries.drop("leader").join(
        cliques.select("node", "clique"), "node", "left"
    )
    clique_sizes = entries.groupBy(*_BUCKET_KEY, "clique").agg(
        count("*").alias("count"), count("clique").alias("size")
    )
    buckets = clique_sizes.groupBy(*_BUCKET_KEY).agg(
        expr("sum(count) AS count"), expr("max(struct(size, clique)) AS largest")
    )
    entries = join_totals(
        entries,
        checkpoint_and_release_shuffles(buckets.filter("count > largest.size")),
        _BUCKET_KEY,
        spread_by="node",
    )

    in_largest = col("clique") == col("largest.clique")
    node_hash = xxhash64("node")
    n_inner, n_outer = (
        ceil(expr(size) / TILE_VECTORS)
        for size in ("largest.size", "count - largest.size")
    )
    assignments = entries.select(
        "node",
        *_BUCKET_KEY,
        expr("coalesce(clique, -1 - node) AS clique"),
        when(in_largest, n_outer + pmod(node_hash, n_inner))
        .otherwise(pmod(node_hash, n_outer))
        .alias("block"),
        when(in_largest, n_outer).otherwise(n_outer + n_inner).alias("partners"),
    )
    members = assignments.join(vectors, "node").withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    member = struct(
        "node",
        "first_id",
        "copies",
        "clique",
        "vector",
        expr("block > partner").alias("upper"),
    )
    tile_key = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    tiles = members.groupBy(*_BUCKET_KEY, *tile_key).agg(
        collect_list(member).alias("members")
    )
    return tiles.select(
        struct("table", expr("low = high").alias("diagonal"), "members").alias("tile")
    )


def _compare_tiles(
    tiles: pa.StructArray, hashes: SignHashes, threshold: float
) -> pa.Array:
    """Return each tile's linked vectors, with their linked row count and smallest reachable id within the tile.

    To avoid double counting, a pair counts only in the first table in which it collides, and never within a clique.
    """
    offsets, members = unpack_list_array(tiles.field("members"))
    nodes, ids, copies, cliques, is_upper = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "first_id", "copies", "clique", "upper")
    )
    value_offsets, values = unpack_list_array(members.field("vector"))
    values = values.to_numpy()
    codes = hashes.codes(value_offsets, values)
    links = np.zeros(len(nodes), np.int64)
    roots = ids.copy()
    tile_specs = zip(
        tiles.field("table").to_pylist(),
        tiles.field("diagonal").to_pylist(),
        pairwise(offsets.tolist()),
    )
    for table, is_diagonal, (start, end) in tile_specs:
        tile, size = slice(start, end), end - start
        vectors = _normalize_rows(
            values[value_offsets[start] : value_offsets[end]].reshape(size, -1)
        )
        lower_indices = np.flatnonzero(~is_upper[tile])
        upper_indices = lower_indices if is_diagonal else np.flatnonzero(is_upper[tile])
        is_match = vectors[lower_indices] @ vectors[upper_indices].T >= threshold
        is_match &= cliques[tile][lower_indices, None] != cliques[tile][upper_indices]
        left, right = np.nonzero(np.triu(is_match, 1) if is_diagonal else is_match)
        left = lower_indices[left]
        right = upper_indices[right]
        for earlier_codes in codes[tile, :table].T:
            codes_differ = earlier_codes[left] != earlier_codes[right]
            left = left[codes_differ]
            right = right[codes_differ]
        np.add.at(links[tile], left, copies[tile][right])
        np.add.at(links[tile], right, copies[tile][left])
        components = find_component_roots(size, left, right)
        np.minimum.at(roots[tile], components, ids[tile])
        roots[tile] = roots[tile][components]
    linked = links > 0
    return make_list_array(
        lengths_to_offsets(linked)[offsets],
        make_struct_array(node=nodes[linked], root=roots[linked], links=links[linked]),
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, scaling first to avoid overflow or underflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
