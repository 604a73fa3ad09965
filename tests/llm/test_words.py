"""Vectorized word splitting and hashing match their pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import shingles
from txrisk.llm.batches import split_batch
from txrisk.llm.words import (
    compute_shingle_sets,
    sliding_minimum,
    hash_spans,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text("abAé\x00\x1c  \t\n", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    spans = split_words(pa.array(["not this one", *texts], pa.string()).slice(1))
    words = [spans.data[start:end] for start, end in zip(spans.starts, spans.ends)]
    words_by_text = [
        words[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])
    ]
    assert words_by_text == [(text or "").encode().split() for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_preserve_set_overlap(texts, width):
    offsets, hashes = compute_shingle_sets(pa.array(texts, pa.string()), width)
    hashes_by_text = [
        hashes[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ]
    assert all(
        text_hashes == sorted(set(text_hashes)) for text_hashes in hashes_by_text
    )
    expected = [shingles(text, width) for text in texts]
    assert [len(set(a) & set(b)) for a in hashes_by_text for b in hashes_by_text] == [
        len(a & b) for a in expected for b in expected
    ]


def test_span_hash_depends_on_length_and_every_byte():
    spans = [bytes(size) for size in range(140)]
    spans += [
        bytes(i) + b"x" + bytes(size - i - 1)
        for size in (1, 8, 9, 128, 129)
        for i in range(size)
    ]
    lengths = np.array([len(span) for span in spans * 2])
    hashes = hash_spans(
        b"".join(spans * 2), np.cumsum(lengths) - lengths, lengths
    ).tolist()
    assert (
        len(set(hashes)) == len(spans) and hashes[: len(spans)] == hashes[len(spans) :]
    )


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_minimum(np.array(values), width).tolist() == expected


def test_split_batch_respects_byte_limit_except_for_single_rows():
    texts = pa.array(["x" * size for size in (5, 500, 5, 5, 40, 40, 40, 0)])
    batches = list(split_batch(texts, 100))
    assert pa.concat_arrays(batches) == texts and all(
        batch.nbytes <= 100 or len(batch) == 1 for batch in batches
    )
