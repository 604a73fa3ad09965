"""Byte-pair encoding (BPE) and decoding for ``tokenizers`` JSON vocabularies that use an end-of-word suffix.

Each short word is stored as a row of token ids and a contiguous row of merge ranks, one per adjacent pair. Each step
merges the lowest-ranked pair and recomputes the two neighbouring ranks. Steps are vectorised over the distinct words
in a slice of texts, so a frequent word is merged only once. No shuffle is required.

Token ids are stored as ``binary``: little-endian unsigned 32-bit integers, the layout that training loaders memory-map.
"""

import heapq
import json
import os
import unicodedata
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers import Regex, normalizers, pre_tokenizers

from txrisk.llm.batches import (
    apply_in_slices,
    lengths_to_offsets,
    make_list_array,
    concat_ranges,
    make_struct_array,
    unpack_list_array,
)
from txrisk.llm.words import buffer_to_array, texts_to_buffer

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Larger slices contain more repeated words, so deduplication saves more work.
ENCODING_SLICE_BYTES = 8 * 2**20

ID_TYPE = np.dtype("<u4")

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NO_MERGE = np.iinfo(np.uint32).max
_MAX_SHORT_WORD_LENGTH = 256


class Vocabulary:
    """Lookup tables for a lower-casing, byte-level BPE tokenizer with an end-of-word suffix (about 2 MB per task)."""

    def __init__(self, path: str | None = None):
        """Load the vocabulary from ``path``, which defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix")
        if (
            not word_suffix
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends."
            )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, self._specials)) or '(?!)'})"
        )
        self._word_pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]
        self._word_or_gap = regex.compile(f" |{self._word_pattern}")
        self._word_end = word_suffix

        all_ids = ids | self._specials
        self._tokens = pa.array(sorted(all_ids, key=all_ids.get))
        self._inner_ids = np.array(
            [ids[char] for char in _build_byte_alphabet()], np.int32
        )
        self._final_ids = np.array(
            [ids[char + word_suffix] for char in _build_byte_alphabet()], np.int32
        )
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in model["merges"]]
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in model["merges"]], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null texts yield empty lists, and special tokens map to their own ids."""
        # Whitespace is dropped and no token spans it, so each distinct whitespace-delimited segment is split once.
        segment_offsets, segments = unpack_list_array(
            pc.ascii_split_whitespace(texts.cast(pa.string()))
        )
        segments = segments.dictionary_encode()
        delimited, _ = texts_to_buffer(
            pc.binary_join_element_wise(segments.dictionary, "", " ")
        )
        words = pa.array(self._split(delimited.decode()), pa.string())
        word_offsets = np.concatenate(
            ([0], np.flatnonzero(pc.equal(words, " ").to_numpy(zero_copy_only=False)))
        )
        words = words.dictionary_encode()
        segment_token_ids = _concat_selected_lists(
            self._word_ids(words.dictionary), words.indices, word_offsets
        )
        return _concat_selected_lists(
            segment_token_ids, segments.indices, segment_offsets
        )

    def decode(self, ids: pa.ListArray, readable: bool = False) -> pa.Array:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids.

        By default, returns the raw vocabulary tokens joined by spaces, matching the ``tokenizers`` library.
        With ``readable``, returns the lower-cased words instead.
        """
        offsets, values = unpack_list_array(ids)
        in_vocab = values.to_numpy().astype(np.uint32) < len(self._tokens)
        tokens = make_list_array(
            lengths_to_offsets(in_vocab)[offsets],
            self._tokens.take(values.filter(in_vocab)),
        )
        if not readable:
            return pc.binary_join(tokens, " ")
        byte_decoder = {
            ord(char): byte for byte, char in enumerate(_build_byte_alphabet())
        }
        joined_texts = pc.replace_substring(
            pc.binary_join(tokens, ""), self._word_end, " "
        ).to_pylist()
        raw_texts = (
            text.rstrip(" ").translate(byte_decoder).encode("latin-1")
            for text in joined_texts
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _split(self, text: str) -> list[str]:
        """Normalise and split text into words. Spaces become separate items, and special tokens get a space prefix."""
        # Unicode tables differ between releases for characters added after version 3.2. Segments that contain one
        # are split by the tokenizers library, so that its own tables apply.
        newer_chars = {
            char for char in set(text) if unicodedata.ucd_3_2_0.category(char) == "Cn"
        }
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(
            Regex(self._word_pattern), "removed", invert=True
        )
        words = []
        for index, fragment in enumerate(self._special_pattern.split(text)):
            if index % 2:
                words.append(f" {fragment}")
                continue
            for segment in regex.split("( )", fragment) if newer_chars else [fragment]:
                if newer_chars and not newer_chars.isdisjoint(segment):
                    words += [
                        word
                        for word, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(segment)
                        )
                    ]
                else:
                    # Match per-character lower-casing, which never turns a capital sigma into a final sigma.
                    words += self._word_or_gap.findall(
                        unicodedata.normalize("NFC", segment).replace("Σ", "σ").lower()
                    )
        return words

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each distinct word produced by :meth:`_split`."""
        data, offsets = texts_to_buffer(words)
        byte_values = np.frombuffer(data, np.uint8)
        starts = offsets[:-1]
        last_indices = offsets[1:] - 1
        byte_ids = self._inner_ids[byte_values]
        byte_ids[last_indices] = self._final_ids[byte_values[last_indices]]
        lengths = np.where(byte_values[starts] == ord(" "), 0, np.diff(offsets))

        groups = self._merge_short_words(
            byte_ids, starts, np.where(lengths > _MAX_SHORT_WORD_LENGTH, 0, lengths)
        )
        for index in np.flatnonzero(lengths > _MAX_SHORT_WORD_LENGTH):
            groups.append(
                (
                    [index],
                    np.array(
                        [
                            self._merge_long_word(
                                byte_ids[offsets[index] : offsets[index + 1]]
                            )
                        ]
                    ),
                )
            )
        for index in np.flatnonzero((lengths == 0) & (last_indices > starts)):
            groups.append(
                ([index], np.array([[self._specials[words[index].as_py()[1:]]]]))
            )

        counts = np.zeros(len(words), np.int64)
        for word_indices, tokens in groups:
            counts[word_indices] = tokens.shape[1]
        id_offsets = lengths_to_offsets(counts)
        ids = np.empty(id_offsets[-1], np.int32)
        for word_indices, tokens in groups:
            ids[concat_ranges(id_offsets[word_indices], counts[word_indices])] = (
                tokens.ravel()
            )
        return make_list_array(id_offsets, ids)

    def _merge_short_words(
        self, byte_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[tuple]:
        """Apply BPE merges to all words of non-zero length. Returns (word indices, token id matrix) groups.

        Words with the same token count form the rows of one matrix. Each step shortens them by one token and
        batches them with the words of that initial length, so the step count is the longest word's length in bytes.
        """
        max_length = int(lengths.max(initial=1))
        word_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.uint32)
        groups = []
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = byte_ids[starts[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate((word_indices, new_indices))
            tokens = np.concatenate((tokens, new_tokens))
            ranks = np.concatenate(
                (ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:]))
            )
            if width == 1:
                break
            best_positions = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(word_indices)), best_positions] != _NO_MERGE
            groups.append((word_indices[~can_merge], tokens[~can_merge]))
            word_indices = word_indices[can_merge]
            tokens, ranks = self._delete_boundaries(
                tokens[can_merge], ranks[can_merge], best_positions[can_merge]
            )
        return [*groups, (word_indices, tokens)]

    def _delete_boundaries(
        self, ids: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token pair at ``pos`` in each row and recompute the ranks of the adjacent pairs."""
        (n_rows, width), rows = ranks.shape, np.arange(len(ids))
        ids[rows, pos] = self._merged_ids[ranks[rows, pos]]
        ids = np.delete(ids, rows * (width + 1) + pos + 1).reshape(n_rows, width)
        ranks = np.delete(ranks, rows * width + pos).reshape(n_rows, width - 1)
        for adjacent_pos in (pos - 1, pos):
            in_bounds = (adjacent_pos >= 0) & (adjacent_pos < width - 1)
            row = rows[in_bounds]
            boundary = adjacent_pos[in_bounds]
            ranks[row, boundary] = self._ranks(
                ids[row, boundary], ids[row, boundary + 1]
            )
        return ids, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each id pair. Missing pairs get index -1, which wraps to ``_NO_MERGE``."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_long_word(self, byte_ids: np.ndarray) -> list[int]:
        """Apply BPE merges in the same order as for short words, using a heap to avoid quadratic rescanning."""
        tokens, end = byte_ids.tolist(), len(byte_ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), _NO_MERGE]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged_ids[rank]), None
            ranks[pos] = ranks[right] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as packed token ids. Null or blank text yields no ids; invalid UTF-8 is read as U+FFFD."""
    valid_text = make_valid_utf8(text)
    return apply_in_slices(
        lambda texts: pack_ids(vocabulary.encode(texts)),
        valid_text,
        "binary",
        ENCODING_SLICE_BYTES,
    )


def decode(ids: Column | str, vocabulary: Vocabulary, readable: bool = False) -> Column:
    """Decode packed token ids with :meth:`Vocabulary.decode`. Null input yields an empty string."""
    return apply_in_slices(
        lambda packed: vocabulary.decode(unpack_ids(packed), readable), ids, "string"
    )


def round_trip(
    text: Column | str, vocabulary: Vocabulary, readable: bool = False
) -> Column:
    """Run :func:`encode` and :func:`decode` in one pass, returning a struct of ``ids`` and ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return make_struct_array(
            ids=pack_ids(ids), decoded=vocabulary.decode(ids, readable)
        )

    result_type = "struct<ids: binary, decoded: string>"
    return apply_in_slices(
        encode_and_decode, make_valid_utf8(text), result_type, ENCODING_SLICE_BYTES
    )


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in each packed value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


def unpack_token_ids(ids: Column | str) -> Column:
    """Unpack token ids into an ``array<int>``. Null input yields an empty array."""
    return apply_in_slices(unpack_ids, ids, "array<int>")


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list of token ids into a binary value."""
    offsets, values = unpack_list_array(ids)
    return buffer_to_array(
        values.to_numpy().astype(ID_TYPE), offsets * ID_TYPE.itemsize, pa.binary()
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack each binary value into a list of token ids."""
    data, offsets = texts_to_buffer(packed)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("Packed ids must take four bytes each.")
    return make_list_array(
        offsets // ID_TYPE.itemsize, np.frombuffer(data, ID_TYPE).astype(np.int32)
    )


def _concat_selected_lists(
    ids: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Select the lists at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    selected_offsets, values = unpack_list_array(ids.take(indices))
    return make_list_array(selected_offsets[offsets], values)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
