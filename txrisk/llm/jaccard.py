"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao et al., WWW 2008).

Each set is sorted by ascending shingle frequency. Two sets can reach the threshold only if their prefixes share a
shingle, so prefix shingles are the join key. The length and positional filters run in that join; the suffix filter and
the exact overlap count run once per remaining candidate pair. Shingles are compared by hash.

Two steps shrink the join without losing matches. Documents with identical sets are deduplicated to one representative.
Documents with too many unique shingles to reach the threshold, which is most of them, are pruned before sorting.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from txrisk.llm.batches import (
    apply_in_slices,
    make_list_array,
    make_struct_array,
    unpack_list_array,
)
from txrisk.llm.components import connected_components
from txrisk.llm.stages import join_totals, checkpoint_and_release_shuffles
from txrisk.llm.words import compute_shingle_sets
from txrisk.operators.lookups import Lookup
from txrisk.operators.skew import busy_keys, salted_join

# Sets that share a prefix shingle are compared in tiles with roughly this many sets per side.
TILE_SETS = 256

_SUFFIX_FILTER_DEPTH = 2
_LINKABLE_PREDICATE = "doc_id IS NOT NULL AND n_shingles > 0"


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, without enumerating pairs of documents that have identical sets."""

    pairs: DataFrame
    """``left_id`` < ``right_id``, both representatives, with their ``overlap`` and ``similarity``."""
    members: DataFrame
    """``doc_id``, ``n_shingles`` and ``representative_id``, the smallest id with the same set."""

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows with an identical or similar set.

        The count is 0 for rows with a null id or no words.
        """
        join_keys = ["representative_id"]
        group_sizes = checkpoint_and_release_shuffles(
            self.members.filter(_LINKABLE_PREDICATE).groupBy(join_keys).count()
        )
        directed_edges = checkpoint_and_release_shuffles(
            self.pairs.selectExpr(
                "stack(2, left_id, right_id, right_id, left_id)"
            ).toDF(*join_keys, "partner")
        )
        degrees = checkpoint_and_release_shuffles(
            directed_edges.groupBy(join_keys)
            .count()
            .join(group_sizes.withColumnRenamed("count", "copies"), join_keys)
        )
        neighbour_counts = (
            join_totals(directed_edges, degrees, join_keys, spread_by="partner")
            .groupBy("partner")
            .sum("copies")
        )
        totals = checkpoint_and_release_shuffles(
            group_sizes.join(
                neighbour_counts.toDF(*join_keys, "others"), join_keys, "left"
            )
        )
        link_count = expr(
            f"if({_LINKABLE_PREDICATE}, count - 1 + coalesce(others, 0), 0) AS n_links"
        )
        return join_totals(self.members, totals, join_keys, "doc_id", "left").select(
            *self.members.columns, link_count
        )


def cluster_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``representative_id`` (the smallest id with the same set) and ``kept`` (whether the id equals ``component_id``).

    Texts are shingled by :func:`~txrisk.llm.words.compute_shingle_sets`. Null or blank text has no shingles and matches
    nothing. A row with a null id also matches nothing, has a null component and is kept. The threshold is inclusive.
    Duplicate rows get identical results. If several texts share an id, each gets its own row and their components may
    be merged through that id. Other columns are ignored, and empty input gives empty output.

    Runtime is linear in the size of a near-duplicate cluster. Each set is first compared with the hub (the most central
    set) of each of its prefix shingles. After that, only sets still in different components need to be paired.
    """
    prefix_join = _PrefixJoin(documents, threshold, shingle_words)
    hub_pairs = checkpoint_and_release_shuffles(prefix_join.pairs_with_hubs())
    components = connected_components(
        prefix_join.verify(hub_pairs).select("left_id", "right_id")
    )
    remaining_pairs = checkpoint_and_release_shuffles(
        prefix_join.pairs_across(components).join(
            hub_pairs, ["left", "right"], "left_anti"
        )
    )
    cross_component_edges = checkpoint_and_release_shuffles(
        prefix_join.verify(remaining_pairs).select("left_id", "right_id")
    )
    if cross_component_edges.count():
        components = connected_components(components.union(cross_component_edges))
    clusters = prefix_join.members(components).select(
        "doc_id", "n_shingles", "component_id", "representative_id"
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. Edge cases are handled as in :func:`cluster_near_duplicates`.

    The number of pairs is quadratic in cluster size, so prefer that function if you only need the clusters.
    """
    prefix_join = _PrefixJoin(documents, threshold, shingle_words)
    empty_components = documents.sparkSession.range(0).selectExpr(
        "id AS node", "id AS root"
    )
    pairs = prefix_join.verify(
        checkpoint_and_release_shuffles(prefix_join.pairs_across(empty_components))
    )
    return SimilarPairs(
        pairs,
        prefix_join.members(empty_components).select(
            "doc_id", "n_shingles", "representative_id"
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the rows of one id per cluster, as chosen by :func:`cluster_near_duplicates`, preserving all columns."""
    duplicates = cluster_near_duplicates(documents, threshold, shingle_words).filter(
        "NOT kept"
    )
    return _filter_by_ids(
        documents, duplicates.select("doc_id").distinct(), "left_anti"
    )


def _filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``. Counts the ids and broadcasts them if they fit, to avoid shuffling the texts."""
    id_lookup = Lookup.of(ids, "doc_id")
    hinted_ids = id_lookup.table.hint(
        "broadcast" if id_lookup.fits_in_memory() else "shuffle_hash"
    ).alias("listed")
    return documents.alias("documents").join(
        hinted_ids, col("documents.doc_id") == col("listed.doc_id"), how
    )


class _PrefixJoin:
    """Generates and verifies candidate pairs from a corpus's distinct shingle sets, each sorted rarest first."""

    def __init__(self, documents: DataFrame, threshold: float, shingle_words: int):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle must have a word."
            )
        # Use integer arithmetic so that a similarity exactly at the threshold is never rounded below it.
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._shingle_words = shingle_words
        texts = documents.select(col("doc_id").cast("bigint"), "text")
        summary = apply_in_slices(
            partial(_summarise_shingle_sets, shingle_words=shingle_words),
            "text",
            "struct<n_shingles: bigint, digest: binary>",
        )
        self._documents = checkpoint_and_release_shuffles(
            texts.select("doc_id", summary.alias("set")).select("doc_id", "set.*")
        )
        self._distinct = checkpoint_and_release_shuffles(
            self._documents.filter(_LINKABLE_PREDICATE)
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("representative_id"), count("*").alias("count"))
        )
        self._sets = self._in_rare_first_order(
            _filter_by_ids(texts, self._contenders(texts), "left_semi")
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each set with the hub of each prefix shingle: the set with the smallest fraction of rarer shingles."""
        postings = self._postings(self._sets)
        centrality = struct(
            (col("rest") / col("size")).alias("share"), "set_no", "size", "rest"
        )
        hubs = postings.groupBy("shingle").agg(
            F.max(centrality).alias("hub"), count("*").alias("count")
        )
        joined = join_totals(
            postings,
            checkpoint_and_release_shuffles(hubs.filter("count > 1")),
            ["shingle"],
            spread_by="set_no",
        )
        candidates = joined.select(
            struct("set_no", "size", "rest").alias("one"), col("hub").alias("other")
        )
        return _distinct_pairs(candidates.filter(self._may_link()))

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Pair all sets that share a prefix shingle, pass the filters and belong to different ``components``.

        In a matching pair, the first shared shingle falls in an even shorter prefix of the smaller set, so only those
        postings are *indexed*, while all postings probe. Sets within a shingle's largest component need no comparison.
        That leaves two blocks: indexed sets outside it against all sets, and those ``inside`` it against sets outside.
        """
        labelled = self._sets.join(
            components.hint("shuffle_hash"), col("doc_id") == col("node"), "left"
        )
        postings = self._postings(
            labelled.withColumn("component", coalesce("root", "doc_id")), "component"
        )
        postings = postings.withColumn(
            "indexed", col("rest") >= self._overlap_needed(2 * col("size"))
        )
        component_counts = postings.groupBy("shingle", "component").agg(
            expr("count(*) AS count"), expr("count_if(indexed) AS n_indexed")
        )
        shingle_totals = component_counts.groupBy("shingle").agg(
            expr("sum(count) AS count"),
            expr("sum(n_indexed) AS n_indexed"),
            expr("max(struct(count, n_indexed, component)) AS largest"),
        )
        cross_component_shingles = checkpoint_and_release_shuffles(
            shingle_totals.filter("n_indexed > 0 AND count > largest.count")
        )
        blocks_expr = """stack(2,
            false, n_indexed - largest.n_indexed, count,
            true, largest.n_indexed, count - largest.count) AS (inside, height, width)"""
        postings = checkpoint_and_release_shuffles(
            join_totals(
                postings, cross_component_shingles, ["shingle"], spread_by="set_no"
            )
        )
        postings = postings.selectExpr("*", blocks_expr).filter("height > 0")

        def assign_tile(count_column: str) -> Column:
            return pmod(xxhash64("set_no"), ceil(col(count_column) / TILE_SETS))

        def explode_tiles(count_column: str) -> Column:
            return explode(sequence(lit(0), ceil(col(count_column) / TILE_SETS) - 1))

        posting_struct = struct("size", "set_no", "rest", "component")
        index_side = postings.filter(
            "indexed AND inside = (component = largest.component)"
        ).select(
            "shingle",
            "inside",
            assign_tile("height").alias("y"),
            explode_tiles("width").alias("x"),
            posting_struct.alias("one"),
        )
        probe_side = postings.filter(
            "NOT inside OR component != largest.component"
        ).select(
            "shingle",
            "inside",
            explode_tiles("height").alias("y"),
            assign_tile("width").alias("x"),
            posting_struct.alias("other"),
        )
        is_candidate = (
            expr("one.component != other.component AND one < other") & self._may_link()
        )
        return _distinct_pairs(
            index_side.join(probe_side, ["shingle", "inside", "y", "x"]).filter(
                is_candidate
            )
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the checkpointed candidate pairs that meet the threshold.

        Returns ``left_id``, ``right_id``, ``overlap`` and ``similarity``.
        """
        pairs_with_sets = pairs
        for side, other_side in (("left", "right"), ("right", "left")):
            set_struct = struct("doc_id", "size", "shingles").alias(f"{side}_set")
            sets = self._sets.select(col("set_no").alias(side), set_struct)
            hot_keys = busy_keys(pairs.groupBy(side).count(), [side])
            pairs_with_sets = salted_join(
                pairs_with_sets, sets, [side], hot_keys, spread=xxhash64(other_side)
            )
        combined_size = col("left_set.size") + col("right_set.size")
        min_overlap = self._overlap_needed(combined_size)
        verification_input = struct(
            col("left_set.shingles").alias("left"),
            col("right_set.shingles").alias("right"),
            min_overlap.alias("needed"),
        )
        matches = pairs_with_sets.select(
            least("left_set.doc_id", "right_set.doc_id").alias("left_id"),
            greatest("left_set.doc_id", "right_set.doc_id").alias("right_id"),
            explode(
                apply_in_slices(_verify_overlaps, verification_input, "array<bigint>")
            ).alias("overlap"),
            combined_size.alias("sizes"),
        )
        return matches.withColumn(
            "similarity", expr("overlap / (sizes - overlap)")
        ).drop("sizes")

    def members(self, components: DataFrame) -> DataFrame:
        """Return every input row with its ``representative_id`` and its ``component_id`` from ``components``."""
        is_linkable = expr(_LINKABLE_PREDICATE)
        representatives = self._distinct.join(
            components, col("representative_id") == col("node"), "left"
        )
        join_keys = ["digest", "n_shingles"]
        hot_keys = busy_keys(self._distinct, join_keys)
        joined = salted_join(
            self._documents.filter(is_linkable),
            representatives,
            join_keys,
            hot_keys,
            spread=xxhash64("doc_id"),
        )
        return joined.unionByName(
            self._documents.filter(~is_linkable), allowMissingColumns=True
        ).withColumns(
            {
                "component_id": coalesce("root", "representative_id", "doc_id"),
                "representative_id": coalesce("representative_id", "doc_id"),
            }
        )

    def _shingles(self, fraction: float = 1.0) -> Column:
        """Return the text's shingle hashes that fall in the lowest ``fraction`` of the hash range."""
        max_hash = int(min(fraction, 1.0) * 2**63) - 1
        compute_hashes = partial(
            _shingles_up_to, shingle_words=self._shingle_words, highest=max_hash
        )
        return apply_in_slices(compute_hashes, "text", "array<bigint>")

    def _contenders(self, texts: DataFrame) -> DataFrame:
        """Return the representative ids left after pruning sets with too many unique shingles to reach the threshold.

        At most ``1 - threshold`` of a matching set's shingles can be unique to it. Counting shingles across all
        documents in a slightly larger fraction of the hash range is enough to show that a set exceeds this limit.
        Sets for which the sample is inconclusive are kept.
        """
        sampled_shingles = texts.select(
            "doc_id",
            explode(self._shingles(1.1 - self._part / self._whole)).alias("shingle"),
        )
        shingle_counts = sampled_shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("count")
        )
        unique_counts = (
            shingle_counts.filter("count = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("private"))
        )
        unique_limits = self._distinct.groupBy(
            col("representative_id").alias("doc_id")
        ).agg(
            (F.sum("n_shingles") - self._share_of(F.min("n_shingles"))).alias("spare")
        )
        return (
            unique_limits.join(unique_counts, "doc_id", "left")
            .filter("coalesce(private, 0) <= spare")
            .select("doc_id")
        )

    def _in_rare_first_order(self, texts: DataFrame) -> DataFrame:
        """Return ``set_no``, ``doc_id``, ``size`` and the sorted ``shingles`` that each set shares with any other.

        The top bits of each hash are replaced by its log frequency in these texts, so ascending order is rarest first.
        Shingles unique to a set would sort before all others, but they cannot match and only count towards its size.
        """
        sets = texts.dropDuplicates().select("doc_id", self._shingles().alias("hashes"))
        sets = checkpoint_and_release_shuffles(
            sets.withColumn("set_no", monotonically_increasing_id())
        )
        occurrences = sets.select("set_no", explode("hashes").alias("hash"))
        frequencies = checkpoint_and_release_shuffles(
            occurrences.groupBy("hash").count().filter("count > 1")
        )
        shingle_key = expr(
            "shiftleft(bigint(3 * log2(count)), 56) | shiftright(hash, 7)"
        )
        shared_shingles = join_totals(
            occurrences, frequencies, ["hash"], spread_by="set_no"
        ).select("set_no", shingle_key.alias("shingle"))
        sorted_sets = (
            shared_shingles.repartition("set_no")
            .groupBy("set_no")
            .agg(sort_array(collect_list("shingle")).alias("shingles"))
        )
        sizes = sets.select(
            "set_no", "doc_id", F.size("hashes").cast("bigint").alias("size")
        )
        sorted_sets = sorted_sets.join(sizes.hint("shuffle_hash"), "set_no")
        return checkpoint_and_release_shuffles(
            sorted_sets.filter(F.size("shingles") >= self._share_of(col("size")))
        )

    def _postings(self, sets: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one row per set and prefix ``shingle``; ``rest`` counts the shingles from that position onwards."""
        prefix = F.slice(
            "shingles",
            1,
            (F.size("shingles") - self._share_of(col("size")) + 1).cast("int"),
        )
        prefixes = sets.select(
            "set_no",
            "size",
            *extra_columns,
            F.size("shingles").alias("shared"),
            prefix.alias("prefix"),
        )
        postings = prefixes.select(
            "set_no",
            "size",
            *extra_columns,
            "shared",
            posexplode("prefix").alias("place", "shingle"),
        )
        return postings.select(
            "shingle",
            "set_no",
            "size",
            expr("bigint(shared - place)").alias("rest"),
            *extra_columns,
        )

    def _may_link(self) -> Column:
        """Build the length and positional filter predicate for postings ``one`` and ``other``.

        A matching pair passes both filters at its first shared shingle, since none of its overlap comes earlier.
        """
        sizes = col("one.size"), col("other.size")
        passes_length_filter = least(*sizes) >= self._share_of(greatest(*sizes))
        return passes_length_filter & (
            least("one.rest", "other.rest") >= self._overlap_needed(sizes[0] + sizes[1])
        )

    def _share_of(self, size: Column) -> Column:
        """Return the minimum overlap that a set of this size needs to match any other set."""
        return _ceil_div(size * self._part, self._whole)

    def _overlap_needed(self, combined_size: Column) -> Column:
        """Return the minimum overlap for two sets with this combined size to meet the threshold."""
        return _ceil_div(combined_size * self._part, self._part + self._whole)


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    set_no_columns = "one.set_no", "other.set_no"
    pairs = candidates.select(
        least(*set_no_columns).alias("left"), greatest(*set_no_columns).alias("right")
    )
    return pairs.filter(col("left") != col("right")).distinct()


def _summarise_shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    offsets, hashes = compute_shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return make_struct_array(
        n_shingles=np.diff(offsets), digest=pa.array(digests, pa.binary())
    )


def _shingles_up_to(texts: pa.Array, shingle_words: int, highest: int) -> pa.Array:
    offsets, hashes = compute_shingle_sets(texts, shingle_words)
    selected_indices = np.flatnonzero(hashes <= highest)
    return make_list_array(
        np.searchsorted(selected_indices, offsets), hashes[selected_indices]
    )


def _verify_overlaps(pairs: pa.StructArray) -> pa.Array:
    """For each pair of sorted sets, return ``[overlap]`` if it is at least ``needed``, otherwise an empty list."""

    def unpack_sets(side: str) -> list[np.ndarray]:
        offsets, values = unpack_list_array(pairs.field(side))
        return np.split(values.to_numpy(), offsets[1:-1])

    results = []
    for left, right, min_overlap in zip(
        unpack_sets("left"), unpack_sets("right"), pairs.field("needed").to_pylist()
    ):
        overlap = 0
        if overlap_upper_bound(left, right, _SUFFIX_FILTER_DEPTH) >= min_overlap:
            overlap = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
        results.append([overlap] if overlap >= min_overlap else [])
    return pa.array(results, pa.list_(pa.int64()))


def overlap_upper_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Compute the suffix filter's upper bound on the overlap of two ascending arrays using a few binary searches.

    Both arrays are split at the middle value of ``left``, which lies beyond its prefix. Values can match only on the
    same side of this pivot, and the overlap on each side is at most the length of the shorter part.
    """
    if not depth or not len(left) or not len(right):
        return min(len(left), len(right))
    middle = len(left) // 2
    split = int(right.searchsorted(left[middle]))
    pivot_match = int(split < len(right) and right[split] == left[middle])
    bound_below = overlap_upper_bound(left[:middle], right[:split], depth - 1)
    return (
        bound_below
        + pivot_match
        + overlap_upper_bound(
            left[middle + 1 :], right[split + pivot_match :], depth - 1
        )
    )
