"""Tests for the predefined queries against the sample tables."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import ascii_lower
from tests.llm.test_embedding_dedup import deduplicate_brute_force
from tests.llm.test_licenses import WORD_PATTERN, find_license_name_positions
from tests.llm.test_repeats import remove_passages_brute_force
from txrisk.llm import queries
from txrisk.llm.queries_sql import SIMILARITY_CLASSES


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def ids(texts, tokenizer) -> dict[int, list[int]]:
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def test_token_digests(spark, sample_dir, ids, tokenizer):
    def compute_digests(token_ids: list[int]) -> list[str]:
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        return [
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), decoded)
        ]

    expected = sorted(
        (doc_id, len(token_ids), *compute_digests(token_ids))
        for doc_id, token_ids in ids.items()
    )
    assert (
        sorted(map(tuple, queries.token_digests(spark, sample_dir).collect()))
        == expected
    )


def test_packed_pieces(spark, sample_dir, ids):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(
                [*ids[piece.doc_id], 1][piece.start : piece.start + piece.length]
            )
        )
    total_tokens = sum(len(token_ids) + 1 for token_ids in ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.985 * 2_048 * len({piece.sequence_id for piece in pieces})


def test_without_repeated_passages(spark, sample_dir, texts):
    actual = {
        row.doc_id: row.text or ""
        for row in queries.without_repeated_passages(spark, sample_dir).collect()
    }
    assert actual == remove_passages_brute_force(texts, 50)


def test_chunk_dedup_detects_cross_document_duplicates_without_false_positives(
    spark, sample_dir, texts
):
    modified_ids = {
        row.doc_id
        for row in queries.without_repeated_chunks(spark, sample_dir).collect()
        if row.removed_chars
    }
    first_seen, required_ids = {}, set()
    for doc_id, words in sorted(
        (doc_id, text.split()) for doc_id, text in texts.items()
    ):
        passage_hashes = (
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        )
        if {
            first_seen.setdefault(passage_hash, doc_id)
            for passage_hash in passage_hashes
        } - {doc_id}:
            required_ids.add(doc_id)
    allowed_ids = {
        doc_id
        for doc_id, text in remove_passages_brute_force(texts, 8).items()
        if text != texts[doc_id]
    }
    assert required_ids and required_ids <= modified_ids <= allowed_ids


def test_toxicity_scores_predict_held_out_labels(spark, sample_dir, texts):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and labels.get(row.doc_id) in (0, 1)
    ]
    assert (
        sum(predicted != label for predicted, label in held_out_pairs)
        <= sum(label for _, label in held_out_pairs) / 2
    )


def test_license_findings(spark, sample_dir, texts):
    rows = queries.license_findings(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        words = re.findall(WORD_PATTERN, ascii_lower(texts[row.doc_id]))
        matches = dict(find_license_name_positions(words))
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == expected
        assert row.base_labels == ",".join(sorted(set(matches.values())))
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )


def test_similar_documents_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(SIMILARITY_CLASSES).fetchall()
    assert sorted(
        map(tuple, queries.similar_documents(spark, sample_dir).collect())
    ) == sorted(expected)


def test_similar_embeddings(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows if None in row]
    expected = sorted(
        [
            *deduplicate_brute_force([row for row in rows if None not in row]),
            *singletons,
        ]
    )
    assert (
        sorted(map(tuple, queries.similar_embeddings(spark, sample_dir).collect()))
        == expected
    )
