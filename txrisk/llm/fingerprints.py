"""Bottom-k sketches of documents: the ``k`` smallest hashes of their word shingles (Broder 1997).

A sketch is an ``array<bigint>`` sorted in ascending order. If a set has fewer than ``k`` shingles, its sketch holds all
of them and estimates are exact. Building, merging and comparing sketches are column expressions and need no shuffle.
Use the same ``k`` for all functions; estimation error scales as ``1 / sqrt(k)``. A null sketch gives a null result.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    from_json,
    get,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from txrisk.llm.batches import (
    apply_in_slices,
    lengths_to_offsets,
    make_list_array,
    concat_ranges,
    unpack_list_array,
)
from txrisk.llm.words import compute_shingle_sets

DEFAULT_K = 128

_MAX_HASH = 2**63 - 1


def sketch_text(
    text: Column | str, k: int = DEFAULT_K, shingle_words: int = 5
) -> Column:
    """Compute the sketch of a full text, shingled by :func:`~txrisk.llm.words.compute_shingle_sets`.

    Identical texts have identical sketches, duplicate shingles count once, and null or blank text has an empty sketch.
    """
    return sketch_texts(array(text), k, shingle_words)[0]


def sketch_texts(
    texts: Column | str, k: int = DEFAULT_K, shingle_words: int = 5
) -> Column:
    """Compute :func:`sketch_text` for each text in an array. A null array is treated as empty.

    Each sketch column uses one Python worker per task, so prefer this when sketching several texts in the same row.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("A sketch needs at least two hashes, and a shingle a word.")
    return apply_in_slices(
        partial(_compute_bottom_k, k=k, shingle_words=shingle_words),
        texts,
        "array<array<bigint>>",
    )


def merge(left: Column | str, right: Column | str, k: int = DEFAULT_K) -> Column:
    """Merge two sketches into the sketch of the union of their sets.

    Merging the chunks of a text gives exactly its full sketch if the chunks overlap by ``shingle_words - 1`` words.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_key(
    rows: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = DEFAULT_K
) -> DataFrame:
    """Merge the sketches in each group, such as a source or book. Null keys form a group; null sketches are ignored.

    Each task emits at most ``k`` hashes per group, so skewed groups are safe.
    """
    hashes = rows.select(
        struct(*keys).alias("group"), explode_outer(column).alias("hash")
    ).distinct()
    hash_rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", hash_rank).filter(col("place") <= k)
    merged = bottom_k.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("merged")
    )
    return merged.select("group.*", col("merged").alias(column))


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = DEFAULT_K
) -> Column:
    """Estimate the Jaccard similarity of two sets, from 0 to 1. Two empty sets have a similarity of 1."""
    hash_threshold = _common_hash_threshold(left, right, k)
    intersection_size = size(array_intersect(left, right))
    union_size = (
        _count_up_to(left, hash_threshold)
        + _count_up_to(right, hash_threshold)
        - intersection_size
    )
    return when(size(left) + size(right) == 0, 1.0).otherwise(
        intersection_size / union_size
    )


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = DEFAULT_K
) -> Column:
    """Estimate the fraction of the set ``query`` that is contained in ``reference``.

    Returns null if ``query`` is empty, or so much smaller that it has no hash in the range ``reference`` covers.
    """
    return try_divide(
        size(array_intersect(query, reference)),
        _count_up_to(query, _common_hash_threshold(query, reference, k)),
    )


def estimate_cardinality(hashes: Column | str, k: int = DEFAULT_K) -> Column:
    """Compute an unbiased estimate of the set's cardinality from its k-th smallest hash."""
    estimate = (k - 1) * float(_MAX_HASH) / get(hashes, k - 1)
    return coalesce(estimate, array_size(hashes).cast("double"))


def serialize_sketch(hashes: Column | str) -> Column:
    """Serialize a sketch as a JSON list of hashes, for stores that do not support arrays."""
    return to_json(hashes)


def deserialize_sketch(sketch_json: Column | str) -> Column:
    """Parse a sketch written by :func:`serialize_sketch`."""
    return from_json(sketch_json, "array<bigint>")


def _common_hash_threshold(left: Column | str, right: Column | str, k: int) -> Column:
    """Return the hash value up to which both sketches contain every member of their sets."""
    return least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))


def _count_up_to(hashes: Column | str, hash_threshold: Column) -> Column:
    return array_size(F.filter(hashes, lambda value: value <= hash_threshold))


def _compute_bottom_k(rows: pa.ListArray, k: int, shingle_words: int) -> pa.Array:
    row_offsets, texts = unpack_list_array(rows)
    hash_offsets, hashes = compute_shingle_sets(texts, shingle_words)
    sketch_sizes = np.minimum(np.diff(hash_offsets), k)
    return make_list_array(
        row_offsets,
        make_list_array(
            lengths_to_offsets(sketch_sizes),
            hashes[concat_ranges(hash_offsets[:-1], sketch_sizes)],
        ),
    )
