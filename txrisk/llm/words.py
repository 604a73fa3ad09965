"""Vectorised word splitting and hashing on UTF-8 bytes, without creating a Python object per word."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txrisk.llm.batches import lengths_to_offsets, concat_ranges

# Lookup table for bytes.translate: 1 for word bytes, 0 for ASCII whitespace.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_SHORT_SPAN_BYTES = 128

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


class TokenizedTexts(NamedTuple):
    """Words of a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has word range ``bounds[t:t + 2]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)


class PhraseHasher:
    """Karp-Rabin fingerprints over a sequence of word hashes: any run of words is hashed in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), base, np.uint64))

        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(word_hashes * compute_powers(_GOLDEN)))
        )
        self._shifts = compute_powers(pow(_GOLDEN, -1, 2**64))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash between 0 and 2^63 for each word range ``[start, end)``."""
        return (
            mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts]) >> 1
        ).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def texts_to_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def buffer_to_array(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a buffer and its offsets. Inverse of :func:`texts_to_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def find_word_spans(
    data: bytes, word_byte_table: bytes = NON_WHITESPACE_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of bytes that ``word_byte_table`` maps to 1."""
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(data.translate(word_byte_table), bool),
            prepend=False,
            append=False,
        )
    )
    return boundaries[::2], boundaries[1::2]


def split_words(
    texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE_TABLE
) -> TokenizedTexts:
    """Split each text into words. Null texts produce no words."""
    data, offsets = texts_to_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    starts, ends = find_word_spans(data, word_byte_table)
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each ``data[start:start + length]``, reading eight bytes of all spans per step."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        (lengths.astype(np.uint64) * _GOLDEN)
        ^ (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending_indices = np.flatnonzero((lengths > 8) & (lengths <= _MAX_SHORT_SPAN_BYTES))
    offset = 8
    while len(pending_indices):
        remaining_bytes = lengths[pending_indices] - offset
        block = (
            blocks[starts[pending_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = mix64(hashes[pending_indices] ^ block)
        pending_indices = pending_indices[remaining_bytes > 8]
        offset = offset + 8
    for i in np.flatnonzero(lengths > _MAX_SHORT_SPAN_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every full window ``values[i:i + width]``, using a logarithmic number of passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as offsets and values.

    A-Z is lower-cased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    produces a single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    hashes = PhraseHasher(words.hashes()).hashes(
        starts, starts + np.repeat(widths, n_shingles)
    )
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.diff(hashes, prepend=-1) != 0
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return (
        np.searchsorted(np.flatnonzero(is_first_occurrence), offsets),
        hashes[is_first_occurrence],
    )
