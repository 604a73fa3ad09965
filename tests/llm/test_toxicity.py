"""The model learns to detect toxic sentences from document-level labels. All texts and toxic words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents_df, generate_words
from tests.tables import frame
from txrisk.llm import toxicity
from txrisk.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = generate_words(400, 0)
TOXIC_WORDS = ["zwonk", "jyx", *(f"qüzzl{suffix}" for suffix in generate_words(200, 1))]


def generate_sentences(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    terminators = [". ", "! ", "? ", ".\n", "\n"]
    return [
        " ".join(rng.choices(LEXICON, k=rng.randint(3, 12))) + rng.choice(terminators)
        for _ in range(count)
    ]


def example(number: int) -> tuple[str, list[str]]:
    """Return a synthetic text and its toxic sentences. Every fourth text has one or two; the rest have none."""
    rng = random.Random(number)
    sentences = generate_sentences(rng.randint(3, 30), number)
    toxic_indices = (
        sorted(rng.sample(range(len(sentences)), rng.randint(1, 2)))
        if number % 4 == 0
        else []
    )
    for i in toxic_indices:
        sentences[i] = (
            f"{rng.choice([*TOXIC_WORDS[:2], rng.choice(TOXIC_WORDS)]).capitalize()} {sentences[i]}"
        )
    return "".join(sentences), [sentences[i] for i in toxic_indices]


@pytest.fixture(scope="module")
def training(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, example(doc_id)[0]) for doc_id in range(600)]
    )
    return documents_df, frame(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training) -> ToxicityModel:
    return fit_toxicity(*training)


def collect_assessments(spark, model: ToxicityModel, texts: list) -> list:
    assessments_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.assess("text")
    )
    return [assessment for _, assessment in sorted(assessments_df.collect())]


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    texts, toxic_sentences = zip(*map(example, range(1_000, 1_300)))
    for text, expected, assessment in zip(
        texts, toxic_sentences, collect_assessments(spark, model, list(texts))
    ):
        assert (assessment.score >= 0.5) == bool(expected)
        assert [
            text[span.start : span.start + span.length] for span in assessment.offending
        ] == expected


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = generate_sentences(12, 5_000)
    doc_result, *sentence_results = collect_assessments(
        spark, model, ["".join(sentences), *sentences]
    )
    assert doc_result.n_sentences == 12 and doc_result.score == pytest.approx(
        1 - np.prod([1 - result.score for result in sentence_results])
    )


def test_scores_edge_case_texts(spark, model):
    long_text = "".join(generate_sentences(3_000, 6_000))
    texts = [
        None,
        "",
        "...\n\n",
        long_text,
        f"{long_text}zwonk",
        "“Zwonk”",
        "x" * 1_000_000,
    ]
    scores = [
        assessment.score for assessment in collect_assessments(spark, model, texts)
    ]
    assert scores[:3] == [0, 0, 0] and [score >= 0.5 for score in scores[3:]] == [
        False,
        True,
        True,
        False,
    ]
    assert collect_assessments(spark, model, []) == []


def test_drop_toxic_leaves_remaining_rows_unchanged(spark, model):
    documents_df = make_documents_df(
        spark,
        [(1, "zwonk"), (2, None), (None, LEXICON[0]), (3, LEXICON[1]), (3, LEXICON[1])],
    )
    non_toxic_rows = drop_toxic(
        documents_df.withColumn("score", lit("mine")), model
    ).collect()
    assert sorted((str(row.doc_id), row.score) for row in non_toxic_rows) == [
        (doc_id, "mine") for doc_id in ("2", "3", "3", "None")
    ]


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(spark, training, model):
    documents_df, labels_df = training
    edge_case_documents_df = make_documents_df(
        spark, [(None, "zwonk"), (700, None), (701, ""), (702, "jyx")]
    )
    edge_case_labels_df = frame(
        spark,
        [(None, 0), (700, 1), (701, 1), (702, None), (702, 7), (0, 0), (999, 1)],
        LABELS_SCHEMA,
    )
    dirty_documents_df = (
        documents_df.union(documents_df)
        .union(edge_case_documents_df)
        .withColumns({"toxic": lit(1), "draw": lit(0)})
    )
    dirty_labels_df = (
        labels_df.union(labels_df)
        .union(edge_case_labels_df)
        .withColumn("text", lit(""))
    )
    refit_model = fit_toxicity(dirty_documents_df.repartition(7), dirty_labels_df)
    assert np.array_equal(refit_model.features, model.features) and np.array_equal(
        refit_model.weights, model.weights
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (4, 1)], [(1, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, training, labels):
    empty_model = fit_toxicity(training[0], frame(spark, labels, LABELS_SCHEMA))
    assert [
        assessment.score
        for assessment in collect_assessments(spark, empty_model, ["zwonk", None])
    ] == [0, 0]


@pytest.mark.parametrize(("max_documents", "max_bytes"), [(50, 10**9), (10**6, 40_000)])
def test_sample_respects_document_and_byte_limits(training, max_documents, max_bytes):
    sample = toxicity._sample_labelled_texts(
        *training, max_documents, max_bytes, seed=0
    ).collect()
    assert (
        30 < len(sample) <= max_documents
        and sum(len(row.text.encode()) for row in sample) <= max_bytes
    )


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    texts = [example(seed)[0] for seed in range(2_000, 2_008)]
    assert collect_assessments(
        spark, ToxicityModel.load(spark, str(tmp_path / "model")), texts
    ) == collect_assessments(spark, model, texts)
