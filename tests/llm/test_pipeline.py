"""The packed sequences reflect the output of every pipeline stage. All texts and toxic words are synthetic."""

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import replace_random_words, generate_text
from tests.llm.test_packing import assert_packed
from tests.llm.test_toxicity import example
from tests.tables import frame, write_parquet_file
from txrisk.llm.queries import TABLE_SCHEMAS

PASSAGE = generate_text(70, 9_000)
ORIGINAL = f"{generate_text(200, 9_001)} {PASSAGE}"
PLANTED_DOCUMENTS = {
    1_000: ORIGINAL,
    1_001: ORIGINAL,
    1_002: replace_random_words(ORIGINAL, 2, 1),
    1_003: f"{PASSAGE} {generate_text(100, 9_002)}",
    1_004: PASSAGE,
    1_005: f"{generate_text(300, 9_003)}. Zwonk.",
    1_006: f"{generate_text(300, 9_003)}. Fine.",
    1_007: None,
    1_008: "",
}


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", None, None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: example(doc_id)[0] for doc_id in range(400)} | PLANTED_DOCUMENTS
    tables = {
        "documents": [make_document(*row) for row in texts.items()],
        "labels": [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(400)],
    }
    for table, rows in tables.items():
        write_parquet_file(
            path / f"{table}.parquet", rows, StructType.fromDDL(TABLE_SCHEMAS[table])
        )
    return str(path)


def test_pipeline_packs_filtered_and_deduplicated_documents(spark, folder, tokenizer):
    non_toxic_texts = {
        doc_id: example(doc_id)[0] for doc_id in range(400) if doc_id % 4
    }
    retained_texts = {
        doc_id: PLANTED_DOCUMENTS[doc_id] for doc_id in (1_000, 1_006, 1_007, 1_008)
    } | {1_003: generate_text(100, 9_002)}
    assert_packed(
        corpus_pipeline.run(spark, folder).collect(),
        non_toxic_texts | retained_texts,
        tokenizer,
        2_048,
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_leaves_clean_edge_case_rows_unchanged(spark, folder, stage):
    texts = [
        (1, None),
        (2, ""),
        (None, PASSAGE),
        (3, PASSAGE),
        (3, PASSAGE),
        (4, generate_text(50_000, 1)),
        (None, None),
    ]
    documents_df = frame(
        spark, [make_document(*row) for row in texts], TABLE_SCHEMAS["documents"]
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(["score", "kept", "row", "removed_chars", "cut"], lit("mine"))
    )
    result_df = stage(spark, documents_df, folder)
    assert result_df.dtypes == documents_df.dtypes and sorted(
        result_df.collect(), key=repr
    ) == sorted(documents_df.collect(), key=repr)


def test_lengths_are_updated_after_passage_removal(spark, folder):
    documents_df = frame(
        spark,
        [
            make_document(doc_id, PLANTED_DOCUMENTS[doc_id])
            for doc_id in (1_000, 1_003, 1_004)
        ],
        TABLE_SCHEMAS["documents"],
    )
    deduped_df = corpus_pipeline.without_repeated_passages(spark, documents_df, folder)
    assert sorted(map(tuple, deduped_df.collect())) == [
        make_document(1_000, ORIGINAL),
        make_document(1_003, generate_text(100, 9_002)),
    ]


def test_empty_corpus(spark, tmp_path):
    for table in ("documents", "labels"):
        write_parquet_file(
            tmp_path / f"{table}.parquet", [], StructType.fromDDL(TABLE_SCHEMAS[table])
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
