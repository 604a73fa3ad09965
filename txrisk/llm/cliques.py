"""Detect cliques of similar vectors without pairwise comparison.

Angular distance satisfies the triangle inequality, so vectors within half the threshold angle of a centroid form a
*clique*: every pair is linked, and each member's link count follows from the clique size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    collect_list,
    count,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from txrisk.llm.stages import join_totals, checkpoint_and_release_shuffles

# Much larger than the rounding error of a cosine, so no pair in a clique can fall below the threshold.
_SAFETY_MARGIN = 1e-9


def find_cliques(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the candidates that are close enough to the centroid of their proposed ``clique`` to be members.

    ``candidates`` has one row per ``node``. Each ``vector`` must be finite, non-zero and of the same dimension as the
    rest of its clique. All other columns are preserved. A poor proposal causes false negatives, never false positives.
    """
    max_abs = greatest(array_max("vector"), -array_min("vector")).cast("double")
    scaled = zip_with(
        "vector",
        array_repeat(max_abs, size("vector")),
        lambda value, scale: value / scale,
    )
    candidates = checkpoint_and_release_shuffles(
        candidates.withColumn("vector", scaled)
    )

    coordinates = candidates.select(
        "clique", posexplode("vector").alias("axis", "value")
    )
    sums = coordinates.groupBy("clique", "axis").agg(
        F.sum("value").alias("value"), count("*").alias("count")
    )
    centroid = sort_array(collect_list(struct("axis", "value")))["value"]
    centroids = checkpoint_and_release_shuffles(
        sums.groupBy("clique").agg(
            centroid.alias("centre"), F.max("count").alias("count")
        )
    )

    norm_product = sqrt(_dot("vector", "vector") * _dot("centre", "centre"))
    is_member = (
        _dot("vector", "centre")
        > (math.cos(math.acos(threshold) / 2) + _SAFETY_MARGIN) * norm_product
    )
    members = join_totals(candidates, centroids, ["clique"], spread_by="node").filter(
        is_member
    )
    return checkpoint_and_release_shuffles(members.drop("vector", "centre", "count"))


def count_clique_links(members: DataFrame) -> DataFrame:
    """Count the links of each ``node`` within its clique.

    ``root`` is the clique's minimum ``first_id``, and ``links`` is the sum of the other members' ``copies``.
    """
    totals = members.groupBy("clique").agg(
        F.min("first_id").alias("root"),
        F.sum("copies").alias("all_copies"),
        count("*").alias("count"),
    )
    joined = join_totals(
        members, checkpoint_and_release_shuffles(totals), ["clique"], spread_by="node"
    )
    return joined.selectExpr("node", "root", "all_copies - copies AS links")


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda left, right: left * right)
    return aggregate(products, lit(0.0), lambda total, product: total + product)
