"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.tables import frame

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words. Different seeds are very unlikely to share a sequence of consecutive words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    """Generate ``count`` random words joined by spaces."""
    return " ".join(generate_words(count, seed))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), n_edits),
        generate_words(n_edits, -seed - 10**6),
    ):
        words[index] = word
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with ``n_partitions`` partitions."""
    return frame(spark, rows, "doc_id bigint, text string").repartition(n_partitions)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER_CASE)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    """Return the distinct ``width``-word shingles. A shorter, non-blank text yields one shingle of all its words."""
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_links_brute_force(
    texts: dict[int, str | None], threshold_pct: int = 80, width: int = 5
) -> set[tuple[int, int]]:
    """Return all id pairs, smaller id first, with a shingle Jaccard similarity of ``threshold_pct`` percent or more."""
    shingles_by_id = {
        doc_id: doc_shingles
        for doc_id, text in texts.items()
        if (doc_shingles := shingles(text, width))
    }
    pairs = combinations(sorted(shingles_by_id), 2)
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(shingles_by_id[a] & shingles_by_id[b])
        >= threshold_pct * len(shingles_by_id[a] | shingles_by_id[b])
    }


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
