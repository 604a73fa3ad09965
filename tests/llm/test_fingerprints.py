"""Tests that sketches merge exactly and that their estimates approximate the metrics of the full shingle sets."""

import pytest
from pyspark.sql.functions import array, lit

from tests.llm.corpus import make_documents_df, shingles, generate_words
from tests.tables import frame
from txrisk.llm import fingerprints as fp


def compare_sketches(spark, pairs: list[tuple], k: int = fp.DEFAULT_K) -> list:
    texts_df = frame(spark, pairs, "one string, other string")
    sketch_pairs_df = texts_df.select(
        fp.sketch_texts(array("one", "other"), k).alias("both")
    )
    sketches_df = sketch_pairs_df.selectExpr("both[0] AS one", "both[1] AS other")
    return sketches_df.select(
        fp.estimate_jaccard("one", "other", k),
        fp.estimate_containment("one", "other", k),
        fp.estimate_cardinality("one", k),
    ).collect()


@pytest.mark.parametrize(("size", "tolerance"), [(100, 1e-12), (100_000, 0.08)])
def test_estimates_are_exact_for_small_sets_and_close_for_large_sets(
    spark, size, tolerance
):
    words = generate_words(2 * size, 1)
    spans = [
        (0, size),
        (0, size // 2),
        (size // 3, size + size // 3),
        (size, 2 * size),
        (0, 2 * size),
    ]
    pairs = [
        (" ".join(words[:size]), " ".join(words[start:end])) for start, end in spans
    ]
    for texts, (jaccard, containment, cardinality) in zip(
        pairs, compare_sketches(spark, pairs, k=1_024)
    ):
        left, right = map(shingles, texts)
        assert jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=tolerance
        )
        assert containment == pytest.approx(
            len(left & right) / len(left), abs=tolerance
        )
        assert cardinality == pytest.approx(len(left), rel=tolerance)


def test_edge_case_texts(spark):
    pairs = [
        (None, ""),
        (" ", "a b"),
        ("a b", None),
        ("A\tb", "a b"),
        ("la " * 1_000, "la " * 5),
    ]
    assert compare_sketches(spark, pairs) == [
        (1, None, 0),
        (0, None, 0),
        (0, 0, 1),
        (1, 1, 1),
        (1, 1, 1),
    ]
    assert compare_sketches(spark, []) == []


def test_null_sketch_propagates_null(spark):
    sketches_df = frame(spark, [(None, [1, 2])], "a array<bigint>, b array<bigint>")
    result_columns = (
        fp.estimate_jaccard("a", "b"),
        fp.estimate_containment("b", "a"),
        fp.estimate_cardinality("a"),
        fp.merge("a", "b"),
    )
    assert sketches_df.select(*result_columns).first() == (None,) * 4


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_words(3_000, 1)
    full_text_and_chunks = tuple(map(" ".join, (words, words[:1_004], words[1_000:])))
    texts_df = frame(spark, [full_text_and_chunks], "a string, b string, c string")
    sketches_df = texts_df.select(*(fp.sketch_text(name).alias(name) for name in "abc"))
    full_sketch, merged, deserialized = sketches_df.select(
        "a", fp.merge("b", "c"), fp.deserialize_sketch(fp.serialize_sketch("a"))
    ).first()
    assert len(full_sketch) == fp.DEFAULT_K and full_sketch == merged == deserialized

    chunks = [(1, " ".join(words[start : start + 54])) for start in range(0, 2_996, 50)]
    docs_df = make_documents_df(
        spark, [*chunks, *chunks, (None, None), (2, "a b")]
    ).withColumn("hash", fp.sketch_text("text"))
    sketches_by_id = dict(
        fp.merge_sketches_by_key(
            docs_df.withColumn("group", lit("clash")), ["doc_id"], "hash"
        ).collect()
    )
    assert (sketches_by_id[1], sketches_by_id[None], len(sketches_by_id[2])) == (
        full_sketch,
        [],
        1,
    )
