"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing.

Each task tokenises its own documents and packs them in batches of about a thousand sequences. Batches of this size
pack as tightly as the whole corpus would, so no shuffle is needed and task memory does not grow with input size.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)

from txrisk.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    make_list_array,
    concat_ranges,
    iter_batch_slices,
    unpack_list_array,
)
from txrisk.llm.bpe import ENCODING_SLICE_BYTES, ID_TYPE, Vocabulary, pack_ids

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

_SEQUENCES_PER_PARTITION = 2**33


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = 2048,
    max_padding: float = 0.005,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``eos_id``, and each token belongs to exactly one piece.
    Returns one row per piece: ``doc_id``, the ``start`` and ``length`` of its packed ``ids`` within the document's
    ``doc_tokens``, its ``sequence_id`` and its ``offset`` in that sequence. Sequences are filled contiguously from 0.
    Sequence ids are unique but not consecutive, and the output is deterministic for the same input partitions.

    Documents longer than ``capacity`` are always split. Others are split only if a batch's padding fraction would
    exceed ``max_padding``; pass 1 to keep them all intact.

    Null or empty text is encoded as just ``eos_id``. Every row is packed, including duplicates and rows with a null id.
    Pieces of equal length are processed in input order. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for batch in iter_batch_slices(batches, ENCODING_SLICE_BYTES):
            doc_offsets, token_ids = unpack_list_array(vocabulary.encode(batch["text"]))
            token_ids = np.insert(token_ids.to_numpy(), doc_offsets[1:], eos_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            split_points, sequence_ids = plan_packing(
                doc_offsets, capacity, max_padding
            )
            doc_indices = (
                np.searchsorted(doc_offsets, split_points[:-1], side="right") - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": split_points[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(split_points),
                    "ids": pack_ids(make_list_array(split_points, token_ids)),
                    "doc_tokens": np.diff(doc_offsets)[doc_indices],
                    "sequence_id": next_sequence_id + sequence_ids,
                    "offset": _compute_piece_offsets(
                        sequence_ids, np.diff(split_points)
                    ),
                }
            )
            next_sequence_id += int(sequence_ids.max()) + 1

    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(pack_partition, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one training row per ``sequence_id``, with its packed ``ids`` padded to ``capacity``.

    The ``pieces`` column lists each piece's ``offset``, ``length``, ``doc_id`` and ``start`` in order, so a data loader
    can derive attention masks.
    """
    piece_struct = struct(
        struct("offset", "length", "doc_id", "start").alias("piece"), "ids"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("placed")
    )
    token_ids = aggregate(
        "placed.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        token_ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("placed.piece").alias("pieces")
    )


def plan_packing(
    doc_offsets: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return split points for the documents delimited by ``doc_offsets``, and each piece's zero-based sequence id.

    Differencing balances bins only to within the size of the small pieces. If that leaves too much padding, the longest
    pieces are split into fillers, starting with a few short ones and adding more on each attempt.
    """
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    starts = np.repeat(doc_offsets[:-1], piece_counts) + capacity * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    required_splits = np.append(starts, doc_offsets[-1])
    min_sequences = -(-int(doc_offsets[-1]) // capacity)
    max_sequences = (
        np.inf
        if max_padding >= 1
        else max(min_sequences, doc_offsets[-1] // (capacity * (1 - max_padding)))
    )
    filler_sizes = [
        size for size in (capacity >> shift for shift in range(8, 0, -1)) if size
    ]

    best_plan = None
    for sizes in (
        [],
        *(
            filler_sizes[:count]
            for count in range(min(4, len(filler_sizes)), len(filler_sizes) + 1)
        ),
    ):
        split_points = _add_filler_cuts(required_splits, capacity, sizes)
        sequence_ids = _assign_windows(np.diff(split_points), capacity)
        if best_plan is None or sequence_ids.max() < best_plan[1].max():
            best_plan = split_points, sequence_ids
        if sequence_ids.max() < max_sequences:
            break
    return best_plan


def partition_karmarkar_karp(sizes: Sequence[int], n_bins: int) -> np.ndarray:
    """Partition items into at most ``n_bins`` bins of near-equal load. Returns each item's zero-based bin index.

    Each item starts as its own partial partition. The two with the largest gap between maximum and minimum load are
    merged, pairing the heaviest bins of one with the lightest of the other, until one remains. A partial partition is a
    heap of its non-empty bins, each identified by one of its items, so merge cost scales with the smaller side.
    """
    partition_heap = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partition_heap)
    merges = []
    while len(partition_heap) > 1:
        _, partition_id, max_load, loads = heapq.heappop(partition_heap)
        _, _, other_max_load, other_loads = heapq.heappop(partition_heap)
        max_load = max(max_load, other_max_load)
        if len(loads) < len(other_loads):
            loads, other_loads = other_loads, loads
        other_loads.sort()
        # Pair the heaviest bins on each side with empty bins. Loads are summed only when the empty bins run out.
        for i in reversed(range(len(loads) + len(other_loads) - n_bins)):
            (load, bin_id), (other_load, other_bin_id) = (
                heapq.heappop(loads),
                other_loads[i],
            )
            other_loads[i] = (load + other_load, bin_id)
            max_load = max(max_load, load + other_load)
            merges.append((other_bin_id, bin_id))
        for entry in other_loads:
            heapq.heappush(loads, entry)
        min_load = loads[0][0] if len(loads) == n_bins else 0
        heapq.heappush(
            partition_heap, (min_load - max_load, partition_id, max_load, loads)
        )
    assignments = list(range(len(sizes)))
    for merged_bin_id, bin_id in reversed(merges):
        assignments[merged_bin_id] = assignments[bin_id]
    return np.unique(np.array(assignments, np.int64), return_inverse=True)[1]


def _assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece to a bin, starting with the minimum bin count and adding bins until none exceeds capacity."""
    is_full = lengths == capacity
    sizes = lengths[~is_full]
    n_bins, step = -(-int(sizes.sum()) // capacity), 0
    while True:
        assignments = partition_karmarkar_karp(sizes.tolist(), n_bins)
        excess = int(np.maximum(np.bincount(assignments, sizes) - capacity, 0).sum())
        if not excess:
            break
        step = max(step + 1, excess // capacity)
        n_bins += step
    sequence_ids = np.cumsum(is_full) - 1
    sequence_ids[~is_full] = is_full.sum() + assignments
    return sequence_ids


def _add_filler_cuts(
    split_points: np.ndarray, capacity: int, filler_sizes: Sequence[int]
) -> np.ndarray:
    """Add split points that divide the longest pieces below ``capacity`` into one filler of each size per two bins."""
    lengths = np.diff(split_points)
    splittable_pieces = np.flatnonzero(lengths < capacity)
    splittable_pieces = splittable_pieces[
        np.argsort(-lengths[splittable_pieces], kind="stable")
    ]
    piece_offsets = lengths_to_offsets(lengths[splittable_pieces])
    filler_offsets = lengths_to_offsets(
        np.repeat(
            np.array(filler_sizes, np.int64), -(-piece_offsets[-1] // (2 * capacity))
        )
    )
    filler_offsets = filler_offsets[filler_offsets < piece_offsets[-1]]
    source_indices = np.searchsorted(piece_offsets, filler_offsets, side="right") - 1
    return np.union1d(
        split_points,
        split_points[splittable_pieces[source_indices]]
        + filler_offsets
        - piece_offsets[source_indices],
    )


def _compute_piece_offsets(sequence_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each piece's token offset within its sequence."""
    order = np.argsort(sequence_ids, kind="stable")
    cumulative_lengths = lengths_to_offsets(lengths[order])
    offsets = np.empty_like(lengths)
    offsets[order] = (
        cumulative_lengths[:-1]
        - cumulative_lengths[np.searchsorted(sequence_ids[order], sequence_ids[order])]
    )
    return offsets
