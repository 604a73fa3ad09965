"""The prefix-filtered similarity join finds exactly the same pairs as a brute-force comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.execution import assert_scalable_plan, simulate_shuffle_loss
from tests.llm.corpus import (
    find_components,
    make_documents_df,
    replace_random_words,
    find_links_brute_force,
    generate_text,
    shingles,
    generate_words,
)
from txrisk.llm import jaccard


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Near-duplicate clusters around the threshold, a transitive chain, boundary pairs, and unmatched texts."""
    rng, corpus = random.Random(0), []
    for cluster in range(8):
        base = generate_text(rng.randint(30, 200), cluster)
        corpus += [
            replace_random_words(base, rng.randint(0, 5), 100 * cluster + i)
            for i in range(rng.randint(2, 25))
        ]
    chain_words = generate_words(400, 20)
    corpus += [
        " ".join(chain_words[start : start + 104]) for start in range(0, 200, 10)
    ]
    corpus += [
        generate_text(104, 30),
        generate_text(84, 30),
        generate_text(104, 31),
        generate_text(83, 31),
        generate_text(9, 32),
        generate_text(8, 32),
    ]
    corpus += [
        f"{generate_text(60, 40)} {generate_text(rng.randint(0, 15), 41 + i)}"
        for i in range(20)
    ]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(20, 90))) for _ in range(30)]
    corpus += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "two one",
        "É",
        "é",
        generate_text(300, 99),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (55, 2)])
def test_clusters_match_brute_force_connected_components(spark, texts, percent, width):
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents_df(spark, texts.items()), percent / 100, width
    )
    assert_scalable_plan(clusters_df)
    simulate_shuffle_loss(spark)
    roots = find_components(texts, find_links_brute_force(texts, percent, width))
    expected = [
        (doc_id, len(shingles(text, width)), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, text in texts.items()
    ]
    assert sorted(
        map(tuple, clusters_df.drop("representative_id").collect())
    ) == sorted(expected)


def test_pairs_and_members_cover_each_link_exactly_once(
    spark, texts, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    result = jaccard.find_similar_pairs(make_documents_df(spark, texts.items()))
    representatives = {
        row.doc_id: row.representative_id for row in result.members.collect()
    }
    assert all(
        shingles(texts[doc_id]) == shingles(texts[rep_id])
        for doc_id, rep_id in representatives.items()
    )
    links = {
        tuple(sorted((representatives[left], representatives[right])))
        for left, right in find_links_brute_force(texts)
    }
    pairs = result.pairs.collect()
    assert sorted((row.left_id, row.right_id) for row in pairs) == sorted(
        (a, b) for a, b in links if a != b
    )
    for row in pairs:
        left, right = shingles(texts[row.left_id]), shingles(texts[row.right_id])
        assert (row.overlap, row.similarity) == (
            len(left & right),
            len(left & right) / len(left | right),
        )


def test_link_counts_include_duplicate_rows(spark, texts):
    rows = [*texts.items(), *list(texts.items())[:30], (None, generate_text(300, 99))]
    texts_by_index = {
        i: text for i, (doc_id, text) in enumerate(rows) if doc_id is not None
    }
    link_counts = Counter(
        i for pair in find_links_brute_force(texts_by_index) for i in pair
    )
    actual = (
        jaccard.find_similar_pairs(make_documents_df(spark, rows))
        .link_counts()
        .select("doc_id", "n_links")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, link_counts[i]) for i, (doc_id, _) in enumerate(rows)
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    compared_pairs = []
    original_verify = jaccard._PrefixJoin.verify
    monkeypatch.setattr(
        jaccard._PrefixJoin,
        "verify",
        lambda join, pairs: compared_pairs.extend(pairs.collect())
        or original_verify(join, pairs),
    )
    base = generate_text(150, 1)
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents_df(
            spark, [(i, replace_random_words(base, 1, i)) for i in range(1_000)]
        )
    )
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert len(set(compared_pairs)) == len(compared_pairs) < 15_000


def test_documents_sharing_only_boilerplate_are_not_paired(spark, monkeypatch):
    row_counts = []
    original_join_totals = jaccard.join_totals

    def spy_join_totals(rows, totals, key, **kwargs):
        row_counts.append(totals.count())
        return original_join_totals(rows, totals, key, **kwargs)

    monkeypatch.setattr(jaccard, "join_totals", spy_join_totals)
    documents = [
        (doc_id, f"{generate_text(104, 0)} {generate_text(18, 1 + doc_id)}")
        for doc_id in range(500)
    ]
    assert all(
        row.kept
        for row in jaccard.cluster_near_duplicates(
            make_documents_df(spark, documents)
        ).collect()
    )
    assert row_counts[-2] > row_counts[-1] == 0


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text(50, 1)
    long_text = generate_text(100_000, 2)
    rows = [
        (4, text),
        (4, text),
        (9, text),
        (9, text),
        (None, text),
        (5, None),
        (6, None),
    ]
    rows += [(7, long_text), (8, replace_random_words(long_text, 900, 1))]
    colliding_columns = dict.fromkeys(
        ["kept", "component_id", "set", "digest", "listed"], lit("mine")
    )
    deduped_df = jaccard.drop_near_duplicates(
        make_documents_df(spark, rows).withColumns(colliding_columns)
    )
    assert deduped_df.columns == ["doc_id", "text", *colliding_columns]
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        4,
        4,
        5,
        6,
        7,
        None,
    ]


def test_doc_id_with_two_texts_gets_links_from_both(spark):
    first_text = generate_text(100, 1)
    second_text = generate_text(300, 2)
    rows = [
        (1, first_text),
        (1, second_text),
        (2, replace_random_words(first_text, 1, 1)),
        (3, generate_text(80, 3)),
    ]
    clusters = jaccard.cluster_near_duplicates(make_documents_df(spark, rows)).collect()
    assert sorted((row.doc_id, row.component_id) for row in clusters) == [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_empty_input(spark):
    assert jaccard.cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 7))
def test_suffix_filter_never_underestimates_overlap(left, right, depth):
    bound = jaccard.overlap_upper_bound(
        np.array(sorted(left)), np.array(sorted(right)), depth
    )
    assert len(left & right) <= bound <= min(len(left), len(right)) and (
        depth < 7 or bound == len(left & right)
    )
