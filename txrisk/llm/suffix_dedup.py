"""Exact passage deduplication using a word-level sparse suffix array.

1. **Select.** The *head* of a suffix is its first few words. Of the suffixes whose heads fall within a passage of
   ``min_words``, only the minimiser is kept: the one with the lowest head hash. Identical passages select the same
   suffix, so no duplicate is missed, and about one suffix in 16 remains.
2. **Sort and compare.** The selected suffixes of the whole corpus are sorted by head and then by *flanks*, the words
   on both sides that their passages cover. Both are represented by Karp-Rabin fingerprints, so this step shuffles no
   text. A suffix that equals its neighbour in both is a match over its whole span.
3. **Extend.** If neighbours share only the head, the match ends somewhere in the flanks. The head is then extended
   word by word to the left and, for the rest of ``min_words``, to the right, and these extensions are sorted and
   compared in turn. This finds matches with any suffix that has the same head, not just the adjacent one.

Overlapping matches are then merged into maximal passages and removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, lit, struct

from txrisk.llm.batches import (
    apply_in_slices,
    lengths_to_offsets,
    make_list_array,
    concat_ranges,
    make_struct_array,
    unpack_list_array,
)
from txrisk.llm.repeats import (
    TEXT_KEY,
    find_duplicate_digests,
    remove_spans,
    select_keyed_texts,
    group_spans_by_text,
)
from txrisk.llm.words import PhraseHasher, sliding_minimum, split_words, find_word_spans

_SUFFIXES_SCHEMA = (
    "array<struct<head: bigint, flanks: bigint, start: int, length: int>>"
)
_EXTENSIONS_SCHEMA = "array<struct<passage: bigint, start: int>>"
_POSITION_MASK = 2**31 - 1


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every word that is part of a passage of ``min_words`` words that also occurs earlier in the corpus.

    Earlier means in a document with a lower ``doc_id`` or at a lower offset in the same one, so the first occurrence
    is kept. Words are split on ASCII whitespace; matching is case-sensitive and ignores whitespace differences.
    Passages are considered equal if their 63-bit fingerprints match.

    Returns every input row and column. ``text`` holds the remaining text; ``removed_chars`` and ``removed_spans`` are
    measured in code points of the original and overwrite existing columns with those names. Rows with a null id, null
    text or too few words are unchanged. Rows with the same id and text count as one document and get the same result.
    """
    texts_df = select_keyed_texts(documents)
    suffixes_df = texts_df.select(*TEXT_KEY, inline(sparse_suffixes("text", min_words)))
    matches_df = find_duplicate_digests(suffixes_df, ["head", "flanks"])

    partial_matches_df = texts_df.join(
        group_spans_by_text(matches_df.filter("NOT repeat")).hint("shuffle_hash"),
        TEXT_KEY,
    )
    extensions = apply_in_slices(
        partial(_extend_suffixes, min_words=min_words),
        struct("text", "spans"),
        _EXTENSIONS_SCHEMA,
    )
    extensions_df = partial_matches_df.select(
        *TEXT_KEY, inline(extensions), lit(min_words).alias("length")
    )

    duplicates_df = matches_df.filter("repeat").unionByName(
        find_duplicate_digests(extensions_df, ["passage"])
    )
    return remove_spans(documents, duplicates_df, _word_runs_to_byte_spans)


def sparse_suffixes(text: Column | str, min_words: int = 50) -> Column:
    """Return the text's minimiser suffixes: ``head``, ``flanks``, and their span's ``start`` and ``length`` in words."""
    if min_words < 1:
        raise ValueError("A passage must have at least one word.")
    return apply_in_slices(
        partial(_select_minimiser_suffixes, min_words=min_words), text, _SUFFIXES_SCHEMA
    )


def _select_minimiser_suffixes(texts: pa.Array, min_words: int) -> pa.Array:
    words = split_words(texts)
    hasher = PhraseHasher(words.hashes())
    # Longer heads match by chance less often, but leave fewer candidates per passage, so more suffixes are kept.
    head_words = max(1, 2 * min_words // 5)
    positions = np.arange(len(words.starts) - head_words + 1)
    head_hashes = hasher.hashes(positions, positions + head_words)
    window_minima = sliding_minimum(
        head_hashes & ~_POSITION_MASK | positions, min_words - head_words + 1
    )

    passage_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - min_words + 1, 0)
    )
    minimisers = window_minima[passage_starts] & _POSITION_MASK
    change_indices = np.flatnonzero(np.diff(minimisers, prepend=-1))
    starts = passage_starts[change_indices]
    lengths = np.diff(change_indices, append=len(passage_starts)) + min_words - 1
    offsets = np.searchsorted(starts, words.bounds)
    suffixes = make_struct_array(
        head=head_hashes[minimisers[change_indices]],
        flanks=hasher.hashes(starts, starts + lengths),
        start=(starts - np.repeat(words.bounds[:-1], np.diff(offsets))).astype(
            np.int32
        ),
        length=lengths.astype(np.int32),
    )
    return make_list_array(offsets, suffixes)


def _extend_suffixes(rows: pa.StructArray, min_words: int) -> pa.Array:
    """Return the hash and start of every passage of ``min_words`` words within each text's suffix spans."""
    words = split_words(rows.field("text"))
    offsets, spans = unpack_list_array(rows.field("spans"))
    passage_counts = spans.field("length").to_numpy() - min_words + 1
    starts = concat_ranges(spans.field("start").to_numpy(), passage_counts)
    offsets = lengths_to_offsets(passage_counts)[offsets]
    positions = starts + np.repeat(words.bounds[:-1], np.diff(offsets))
    passage_hashes = PhraseHasher(words.hashes()).hashes(
        positions, positions + min_words
    )
    return make_list_array(
        offsets,
        make_struct_array(passage=passage_hashes, start=starts.astype(np.int32)),
    )


def _word_runs_to_byte_spans(
    data: bytes, runs: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert word ranges to byte ranges, including trailing whitespace."""
    word_starts = np.append(find_word_spans(data)[0], len(data))
    return [(word_starts[start], word_starts[end]) for start, end in runs]
