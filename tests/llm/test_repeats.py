"""Chunk-based and suffix-array substring deduplication both remove only occurrences after the first."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, size

from tests.execution import simulate_shuffle_loss
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    generate_words,
)
from tests.tables import frame
from txrisk.llm.chunk_dedup import (
    GEAR_TABLE,
    chunk_text,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from txrisk.llm.repeats import find_duplicate_digests
from txrisk.llm.suffix_dedup import remove_repeated_passages, sparse_suffixes

parametrize_dedup_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_chunks, remove_repeated_passages]
)


@pytest.fixture
def small_batches(spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 7)
    yield
    spark.conf.unset(conf_key)


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def delete_spans(text: str, spans) -> str:
    removed_indices = {
        i for span in spans for i in range(span.start, span.start + span.length)
    }
    return "".join(char for i, char in enumerate(text) if i not in removed_indices)


def remove_passages_brute_force(
    texts: dict[int, str], min_words: int
) -> dict[int, str]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens, duplicate_indices = re.findall(r"(\S+)(\s*)", text), set()
        for start in range(len(tokens) - min_words + 1):
            passage = tuple(word for word, _ in tokens[start : start + min_words])
            if passage in seen:
                duplicate_indices.update(range(start, start + min_words))
            seen.add(passage)
        retained_tokens = (
            word + space
            for i, (word, space) in enumerate(tokens)
            if i not in duplicate_indices
        )
        results[doc_id] = re.match(r"\s*", text)[0] + "".join(retained_tokens)
    return results


@pytest.mark.parametrize("min_words", [1, 7, 50])
def test_suffix_array_dedup_matches_brute_force(
    spark, many_tasks, small_batches, min_words
):
    rng = random.Random(min_words)
    shared_words = generate_words(150, 0)

    def generate_overlapping_text(seed: int) -> str:
        words = []
        for segment in range(3):
            start = rng.randrange(100)
            words += [
                *generate_words(rng.randrange(9), 10 * seed + segment),
                *shared_words[start : start + rng.randint(15, 70)],
            ]
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    texts = {doc_id: generate_overlapping_text(doc_id) for doc_id in range(1, 40)}
    texts |= {
        -5: " " + "la " * 200,
        50: " ".join(rng.choices("ab", k=600)),
        51: generate_text(49, 1),
        52: generate_text(49, 1),
    }
    results = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, texts.items()), min_words)
    )
    assert {
        doc_id: row.text for doc_id, row in results.items()
    } == remove_passages_brute_force(texts, min_words)


def test_suffix_sampling_is_sparse(spark):
    (num_suffixes,) = (
        make_documents_df(spark, [(1, generate_text(20_000, 1))])
        .select(size(sparse_suffixes("text")))
        .first()
    )
    assert 20_000 / 20 < num_suffixes < 20_000 / 12


def test_adjacent_rows_are_compared_across_tasks_and_batches(
    spark, many_tasks, small_batches
):
    rng = random.Random(0)
    keys = [(1, 1)] * 150 + [(1, 2)] + [(2, 5)] * 90
    keys += [(rng.randrange(3, 90), rng.randrange(3)) for _ in range(150)]
    rng.shuffle(keys)
    rows = [(*key, doc_id, 0, 0, 1) for doc_id, key in enumerate(keys)]
    schema = (
        "head bigint, flanks bigint, doc_id bigint, variant int, start int, length int"
    )
    actual = (
        find_duplicate_digests(frame(spark, rows, schema), ["head", "flanks"])
        .select("doc_id", "repeat")
        .collect()
    )
    shared_prefix_keys = {
        key for key in keys for other in keys if other[0] == key[0] and other != key
    }
    duplicate_flags = [key in keys[:doc_id] for doc_id, key in enumerate(keys)]
    expected = [
        (doc_id, is_duplicate)
        for doc_id, is_duplicate in enumerate(duplicate_flags)
        if is_duplicate or keys[doc_id] in shared_prefix_keys
    ]
    assert sorted(map(tuple, actual)) == expected


def test_gear_hashes_match_reference_rolling_hash():
    data = generate_text(200, 1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_cover_text_and_are_stable_after_insertion(spark):
    text = generate_text(3_000, 1)
    texts = [
        text,
        f"{text[:5_000]}an insertion{text[5_000:]}",
        "x",
        "",
        None,
        "a" * 1_000,
        text,
    ]
    results = (
        frame(spark, [(text,) for text in texts], "text string")
        .coalesce(1)
        .select(chunk_text("text"))
        .collect()
    )
    for text, (chunks,) in zip(texts, results):
        offsets = np.cumsum([0, *(chunk.length for chunk in chunks)])
        assert [chunk.start for chunk in chunks] == offsets[:-1].tolist() and offsets[
            -1
        ] == len((text or "").encode())
        assert all(0 < chunk.length <= 256 for chunk in chunks)
    digests_before, digests_after = (
        {chunk.digest for chunk in chunks} for (chunks,) in results[:2]
    )
    assert (
        len(digests_before) > 400
        and 0 < len(digests_before - digests_after) <= 3
        and results[0] == results[-1]
    )


@parametrize_dedup_methods
def test_keeps_only_first_occurrence_of_passage(spark, remove):
    passages = [generate_text(51, 1_000 + i) for i in range(30)]
    texts = {
        i: f"{generate_text(i % 7 * 9, i)} {passages[i % 30]} {generate_text(40, 500 + i)}"
        for i in range(90)
    }
    texts |= {
        100 + i: f"{generate_text(300, 100 + i)} a short line that all of them end on"
        for i in range(20)
    }
    for doc_id, row in collect_by_doc_id(
        remove(make_documents_df(spark, texts.items()))
    ).items():
        original = texts[doc_id]
        assert row.text == delete_spans(original, row.removed_spans)
        assert row.removed_chars == len(original) - len(row.text)
        if 30 <= doc_id < 90:
            prefix, suffix = original.split(passages[doc_id % 30])
            assert (
                row.text.startswith(prefix)
                and row.text.endswith(suffix.lstrip())
                and row.removed_chars > 100
            )
            assert set(row.text.split()) <= set(original.split())
        else:
            assert row.text == original


@parametrize_dedup_methods
def test_collapses_consecutive_repeats(spark, remove):
    patterns = ["la ", "spam ", "buy now ", "ñandú ", "click right here "]
    parts = {
        i: (generate_text(60, i), pattern * 120, generate_text(60, 50 + i))
        for i, pattern in enumerate(patterns)
    }
    results = collect_by_doc_id(
        remove(
            make_documents_df(
                spark,
                [
                    (i, f"{prefix} {repeats}{suffix}")
                    for i, (prefix, repeats, suffix) in parts.items()
                ],
            )
        )
    )
    for doc_id, (prefix, _, suffix) in parts.items():
        text = results[doc_id].text
        assert text.startswith(f"{prefix} {patterns[doc_id]}") and text.endswith(suffix)
        assert len(text) < len(prefix) + len(suffix) + 130


def test_chunk_dedup_respects_character_boundaries_in_text_without_spaces(spark):
    text = "".join(
        chr(code_point)
        for code_point in random.Random(0).choices(range(0x4E00, 0x9000), k=900)
    )
    rows = [(1, text[:600]), (2, text[700:] + text[100:500] + text[600:700])]
    results = collect_by_doc_id(remove_repeated_chunks(make_documents_df(spark, rows)))
    assert (
        350 < results[2].removed_chars <= 400
        and set(results[2].text) <= set(text)
        and results[1].text == text[:600]
    )


@parametrize_dedup_methods
def test_handles_edge_case_rows_and_column_name_collisions(spark, remove):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    long_text = generate_text(120_000, 3)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (None, text),
        (3, None),
        (4, ""),
    ]
    rows += [(5, long_text), (6, f"{long_text} {long_text}")]
    column_names = [
        "removed_chars",
        "spans",
        "variant",
        "start",
        "cut",
        "row",
        "found",
        "a.b",
    ]
    colliding_columns = dict.fromkeys(column_names, lit("mine"))
    deduped_df = remove(make_documents_df(spark, rows).withColumns(colliding_columns))
    assert deduped_df.columns == ["doc_id", "text", *colliding_columns, "removed_spans"]
    results = deduped_df.collect()
    assert all(row[name] == "mine" for row in results for name in column_names[1:])
    expected = [
        (1, text),
        (1, text),
        (2, ""),
        (2, other_text),
        (None, text),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    assert Counter(
        (row.doc_id, row.text) for row in results if row.doc_id != 6
    ) == Counter(expected)
    assert [len(row.text) < 200 for row in results if row.doc_id == 6] == [True]


@parametrize_dedup_methods
def test_empty_input(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


@parametrize_dedup_methods
def test_deduplicates_large_cluster_and_recovers_from_shuffle_loss(
    spark, many_tasks, remove
):
    text = generate_text(150, 1)
    deduped_df = remove(
        make_documents_df(
            spark,
            [
                (doc_id, replace_random_words(text, doc_id % 2, doc_id))
                for doc_id in range(600)
            ],
        )
    )
    results = collect_by_doc_id(deduped_df)
    assert results[0].text == text and all(
        results[doc_id].text == "" for doc_id in range(2, 600, 2)
    )
    assert all(
        results[doc_id].removed_chars > len(text) / 2 for doc_id in range(1, 600, 2)
    )
    simulate_shuffle_loss(spark)
    assert collect_by_doc_id(deduped_df) == results
