"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima. A boundary depends
only on the few bytes around it, so an insertion changes the chunks that it touches and only shifts the others.
Unlike a bit mask, this rule is stateless and keeps chunk size variance low, so short passages are detected reliably.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from txrisk.llm.batches import (
    apply_in_slices,
    make_list_array,
    concat_ranges,
    make_struct_array,
)
from txrisk.llm.repeats import (
    TEXT_KEY,
    find_duplicate_digests,
    remove_spans,
    select_keyed_texts,
)
from txrisk.llm.words import mix64, sliding_minimum, hash_spans, texts_to_buffer

# The hash shifts by one bit per byte, so its width in bits is also its window size in bytes.
GEAR_WINDOW_BYTES = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_CHUNKS_SCHEMA = "array<struct<digest: bigint, start: int, length: int>>"
_MAX_CHUNK_RADII = 16
_MAX_WORD_BYTES = 32
_WORD_TAIL_PATTERN = re.compile(rb"\S{0,%d}(?=\s|\Z)" % _MAX_WORD_BYTES)
_UTF8_CONTINUATION_PATTERN = re.compile(rb"[\x80-\xbf]*")


def chunk_text(text: Column | str, radius: int = 16) -> Column:
    """Split text into ordered chunks, each with a 64-bit ``digest`` and its ``start`` and ``length`` in UTF-8 bytes.

    A boundary has the minimum hash within ``radius`` bytes on both sides, so chunks average about ``2 * radius`` bytes
    and never exceed ``16 * radius``. A short repeating pattern yields identical chunks. Null or empty text yields none.
    """
    if radius < 1:
        raise ValueError("The radius must be at least one byte.")
    return apply_in_slices(partial(_chunk_batch, radius=radius), text, _CHUNKS_SCHEMA)


def remove_repeated_chunks(
    documents: DataFrame, min_bytes: int = 128, radius: int = 16
) -> DataFrame:
    """Remove every run of at least ``min_bytes`` whose chunks all occur earlier in the corpus.

    Chunks are ordered by ``doc_id`` and then by offset, so the first occurrence is kept. Removal never splits a
    character or a word of ordinary length. The chunks at both ends of a duplicate passage also contain other text
    and are kept, about 40 bytes each at the default radius. Only digests are shuffled to find the runs.

    Returns all rows and columns, with ``text`` deduplicated. ``removed_chars`` and ``removed_spans`` are measured in
    code points of the original text and overwrite columns of those names. Rows with a null id or a null or empty text
    are unchanged. Rows with the same id and text are treated as one document and get the same result.
    """
    chunks = select_keyed_texts(documents).select(
        *TEXT_KEY, inline(chunk_text("text", radius))
    )
    return remove_spans(
        documents,
        find_duplicate_digests(chunks, ["digest"]),
        partial(_align_and_filter_runs, min_bytes=min_bytes),
    )


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the window size on each pass."""
    hashes = GEAR_TABLE[np.frombuffer(data, np.uint8)]
    window_size = 1
    while window_size < GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _chunk_batch(texts: pa.Array, radius: int) -> pa.Array:
    data, offsets = texts_to_buffer(texts)
    hashes = compute_gear_hashes(data)
    centres = hashes[radius:-radius]
    minima = sliding_minimum(hashes, radius)
    cuts = (
        np.flatnonzero(
            (centres <= minima[: len(centres)]) & (centres <= minima[radius + 1 :])
        )
        + radius
        + 1
    )

    # The texts share one buffer, so drop cut points that depend on bytes from an adjacent text.
    rows = np.searchsorted(offsets, cuts, side="right") - 1
    cuts = cuts[
        (cuts - offsets[rows] >= radius + GEAR_WINDOW_BYTES)
        & (offsets[rows + 1] - cuts >= radius)
    ]
    cuts = np.sort(np.concatenate((_prune_tied_boundaries(cuts, radius), offsets)))

    max_chunk_bytes = _MAX_CHUNK_RADII * radius
    counts = -(-np.diff(cuts) // max_chunk_bytes)
    starts = np.repeat(cuts[:-1], counts) + max_chunk_bytes * concat_ranges(
        np.zeros_like(counts), counts
    )
    lengths = np.diff(starts, append=len(data))
    digests = hash_spans(data, starts, lengths).view(np.int64)
    list_offsets = np.searchsorted(starts, offsets)
    starts -= np.repeat(offsets[:-1], np.diff(list_offsets))
    return make_list_array(
        list_offsets,
        make_struct_array(
            digest=digests,
            start=starts.astype(np.int32),
            length=lengths.astype(np.int32),
        ),
    )


def _prune_tied_boundaries(cuts: np.ndarray, radius: int) -> np.ndarray:
    """In each run of tied minima, keep the first and then one about every two radii, at a multiple of the period."""
    gaps = np.diff(cuts, prepend=-radius - 1)
    indices = np.arange(len(cuts))
    indices_in_run = indices - np.maximum.accumulate(
        np.where(gaps > radius, indices, 0)
    )
    return cuts[indices_in_run % -(-2 * radius // gaps) == 0]


def _align_and_filter_runs(
    data: bytes, runs: list[tuple[int, int]], min_bytes: int
) -> list[tuple[int, int]]:
    """Keep runs of at least ``min_bytes`` and trim them to word boundaries, or character boundaries in long words."""
    aligned_runs = []
    for start, end in (run for run in runs if run[1] - run[0] >= min_bytes):
        if start and not data[start - 1 : start].isspace():
            # Keep the word's trailing space so that it is not joined to the word after the removed span.
            word_suffix = _WORD_TAIL_PATTERN.match(data, start)
            start = (
                word_suffix.end() + 1
                if word_suffix
                else _UTF8_CONTINUATION_PATTERN.match(data, start).end()
            )
        while start < end < len(data) and 0x80 <= data[end] < 0xC0:
            end -= 1
        if start < end < len(data) and not data[end : end + 1].isspace():
            word_prefix = _WORD_TAIL_PATTERN.match(
                data[max(0, end - _MAX_WORD_BYTES - 1) : end][::-1]
            )
            end -= word_prefix.end() if word_prefix else 0
        if start < end:
            aligned_runs.append((start, end))
    return aligned_runs
