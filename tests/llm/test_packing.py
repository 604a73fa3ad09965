"""Sequence packing includes every token exactly once and leaves little padding."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.execution import get_physical_plan, with_failing_tasks
from tests.llm.corpus import make_documents_df, generate_text
from tests.tables import frame
from txrisk.llm.batches import lengths_to_offsets
from txrisk.llm.packing import (
    assemble_sequences,
    partition_karmarkar_karp,
    pack_documents,
    plan_packing,
)

END_TOKEN_ID = 1


def assert_packed(pieces, texts: dict, tokenizer, capacity: int) -> float:
    """Assert that the pieces reconstruct the documents and fit their sequences without gaps. Return the padding fraction."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert by_document.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_TOKEN_ID,
        ]
        token_ids = []
        for piece in sorted(by_document[doc_id], key=lambda piece: piece.start):
            assert (piece.start, 4 * piece.length, piece.doc_tokens) == (
                len(token_ids),
                len(piece.ids),
                len(expected),
            )
            token_ids += np.frombuffer(piece.ids, "<u4").tolist()
        assert token_ids == expected
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= capacity
            and min(lengths) > 0
        )
    return 1 - sum(piece.length for piece in pieces) / (capacity * len(by_sequence))


def test_packs_all_tokens_with_low_padding(spark, vocabulary, tokenizer):
    rng = random.Random(0)
    texts = {
        doc_id: generate_text(int(rng.lognormvariate(3, 1)), doc_id)
        for doc_id in range(1_500)
    }
    texts |= {-1: None, -2: "", None: "no id", 2**62: generate_text(20_000, -3)}
    documents_df = make_documents_df(spark, texts.items()).withColumns(
        {"ids": lit("clash"), "length": lit(None)}
    )
    assert (
        assert_packed(
            pack_documents(documents_df, vocabulary, END_TOKEN_ID, 256).collect(),
            texts,
            tokenizer,
            256,
        )
        < 0.01
    )


def test_duplicate_rows_are_each_packed(spark, vocabulary):
    pieces = pack_documents(
        make_documents_df(spark, [(7, "the same")] * 3, 1), vocabulary, END_TOKEN_ID
    ).collect()
    assert sorted((piece.doc_id, piece.offset, piece.length) for piece in pieces) == [
        (7, 0, 3),
        (7, 3, 3),
        (7, 6, 3),
    ]


def test_sequences_are_assembled_from_pieces_and_padded(spark, vocabulary):
    pieces_df = pack_documents(
        make_documents_df(spark, [(i, generate_text(3 * i, i)) for i in range(20)], 1),
        vocabulary,
        END_TOKEN_ID,
        64,
    )
    ids_by_piece = {
        (piece.doc_id, piece.start): bytes(piece.ids) for piece in pieces_df.collect()
    }
    for sequence in assemble_sequences(pieces_df, 64, pad_id=7).collect():
        content = b"".join(
            ids_by_piece.pop((piece.doc_id, piece.start)) for piece in sequence.pieces
        )
        assert sequence.ids == (content + b"\7\0\0\0" * 64)[: 4 * 64]
    assert not ids_by_piece


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, vocabulary):
    pieces_df = pack_documents(
        frame(spark, [], "doc_id bigint, text string"), vocabulary, END_TOKEN_ID
    )
    assert pieces_df.collect() == [] and "Exchange" not in get_physical_plan(pieces_df)


def test_packing_is_deterministic_across_task_retries(spark, vocabulary, tmp_path):
    documents_df = frame(
        spark,
        [(doc_id, generate_text(30 + doc_id, doc_id)) for doc_id in range(60)],
        "doc_id bigint, text string",
    )
    retried_pieces = pack_documents(
        with_failing_tasks(documents_df, tmp_path / "failed"),
        vocabulary,
        END_TOKEN_ID,
        128,
    ).collect()
    assert (tmp_path / "failed").exists() and retried_pieces == pack_documents(
        documents_df, vocabulary, END_TOKEN_ID, 128
    ).collect()


def reference_karmarkar_karp(sizes: list[int], num_bins: int) -> list[int]:
    partials = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda loads: loads[-1] - loads[0])
        partials.append(
            sorted(a + b for a, b in zip(partials.pop(), reversed(partials.pop())))
        )
    return [load for load in partials[0] if load]


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 40, 200])
def test_karmarkar_karp_loads_match_reference(windows):
    sizes = random.Random(windows).sample(range(1, 10**12), 90)
    loads = np.bincount(partition_karmarkar_karp(sizes, windows), sizes)
    assert sorted(loads.astype(int).tolist()) == reference_karmarkar_karp(
        sizes, windows
    )


def test_sequence_count_increases_until_none_exceeds_capacity():
    piece_offsets, sequence_ids = plan_packing(
        lengths_to_offsets([60] * 10), capacity=100, max_padding=1
    )
    assert np.diff(piece_offsets).tolist() == [60] * 10 and sorted(
        sequence_ids
    ) == list(range(10))


def test_documents_that_do_not_fit_together_are_split_to_reduce_padding():
    doc_offsets = lengths_to_offsets([1_100] * 1_000)
    _, sequence_ids = plan_packing(doc_offsets, capacity=2_048, max_padding=0.01)
    assert doc_offsets[-1] / (2_048 * (sequence_ids.max() + 1)) > 0.98


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 300), min_size=1, max_size=40),
    st.integers(1, 130),
    st.sampled_from([0, 0.05, 1]),
)
def test_packing_plan_never_exceeds_capacity(lengths, capacity, max_padding):
    doc_offsets = lengths_to_offsets(lengths)
    piece_offsets, sequence_ids = plan_packing(doc_offsets, capacity, max_padding)
    loads = np.bincount(sequence_ids, np.diff(piece_offsets))
    assert (
        set(doc_offsets) <= set(piece_offsets)
        and np.diff(piece_offsets).min() > 0
        and 0 < loads.min()
        and loads.max() <= capacity
    )
