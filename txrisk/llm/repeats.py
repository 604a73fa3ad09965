"""Helpers shared by both substring deduplication methods: sort-based duplicate detection and span removal."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct, when

from txrisk.llm.batches import apply_in_slices, unpack_list_array
from txrisk.llm.stages import checkpoint_and_release_shuffles

# Texts are keyed by id and text hash, so spans are never applied to a different text that has the same id.
TEXT_KEY = ["doc_id", "variant"]

_POSITION_KEY = [*TEXT_KEY, "start"]
_REMOVAL_SCHEMA = "struct<text: string, removed_chars: bigint, removed_spans: array<struct<start: bigint, length: bigint>>>"
_SPAN_ARROW_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64())])
_REMOVAL_ARROW_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("removed_chars", pa.int64()),
        ("removed_spans", pa.list_(_SPAN_ARROW_TYPE)),
    ]
)

SpanLocator = Callable[[bytes, list[tuple[int, int]]], list[tuple[int, int]]]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``TEXT_KEY`` and ``text``, dropping documents with a null id or text."""
    return documents.select(*_text_key(), "text").dropna()


def find_duplicate_digests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sort rows by the digest columns ``keys`` and then by position, and keep those that match an adjacent row.

    ``rows`` must have ``keys``, ``TEXT_KEY``, ``start`` and ``length``. The result drops ``keys`` and adds ``repeat``:
    true if an earlier position has the same keys, false for the first occurrence of keys that partially match other
    rows, i.e. on the first key only.

    The sort is range-partitioned, so even a single digest's rows can be spread across tasks. Each task resolves all
    its runs of equal keys except the first and last, which may continue in an adjacent partition. Those two boundary
    rows per task are compared in a second pass.
    """
    sort_columns = [*keys, *_POSITION_KEY]
    sorted_df = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    with_flags_df = sorted_df.withColumns(
        {flag: lit(False) for flag in ("repeat", "partial", "edge")}
    )
    flagged_df = checkpoint_and_release_shuffles(
        with_flags_df.mapInArrow(
            partial(_flag_partition_duplicates, keys=keys), with_flags_df.schema
        )
    )

    position = struct(*_POSITION_KEY)
    first_key_window = Window.partitionBy(keys[0])
    last_key_differs = F.min(keys[-1]).over(first_key_window) != F.max(keys[-1]).over(
        first_key_window
    )
    boundary_df = flagged_df.filter("edge").withColumns(
        {
            "repeat": position > F.min(position).over(Window.partitionBy(*keys)),
            "partial": F.max("partial").over(first_key_window) | last_key_differs,
        }
    )
    return (
        flagged_df.filter("NOT edge")
        .unionByName(boundary_df)
        .filter("repeat OR partial")
        .select(*_POSITION_KEY, "length", "repeat")
    )


def group_spans_by_text(spans: DataFrame) -> DataFrame:
    """Collect ``spans`` into one row per ``TEXT_KEY``. The collected spans are smaller than their source text."""
    return spans.groupBy(*TEXT_KEY).agg(
        collect_list(struct("start", "length")).alias("spans")
    )


def remove_spans(
    documents: DataFrame, spans: DataFrame, locate: SpanLocator
) -> DataFrame:
    """Remove ``spans`` from the documents' ``text`` and set ``removed_chars`` and ``removed_spans``.

    Overlapping or adjacent spans are merged into runs, which ``locate`` converts to UTF-8 byte ranges of the text.
    """
    spans_by_text_df = group_spans_by_text(spans).hint("shuffle_hash").alias("found")
    join_conditions = [
        value == col(f"found.{name}")
        for name, value in zip(TEXT_KEY, _text_key("documents."))
    ]
    text = col("documents.text")
    removal_input = struct(
        when(col("found.spans").isNotNull(), text).alias("text"), "found.spans"
    )
    joined_df = documents.alias("documents").join(
        spans_by_text_df, join_conditions, "left"
    )
    removal_df = joined_df.select(
        struct("documents.*").alias("row"),
        apply_in_slices(
            partial(_remove_spans_batch, locate=locate), removal_input, _REMOVAL_SCHEMA
        ).alias("cut"),
    )
    result_columns = {
        "text": coalesce("cut.text", "row.text"),
        "removed_chars": col("cut.removed_chars"),
        "removed_spans": col("cut.removed_spans"),
    }
    columns = [
        result_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in documents.columns
    ]
    return removal_df.select(
        *columns, *(value.alias(name) for name, value in result_columns.items())
    )


def _text_key(prefix: str = "") -> list[Column]:
    return [
        col(f"{prefix}doc_id").cast("bigint").alias("doc_id"),
        F.hash(f"{prefix}text").alias("variant"),
    ]


def _flag_partition_duplicates(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates in one sorted partition, carrying the current run's first row over to the next batch."""
    carryover = None
    for batch in filter(len, batches):
        if carryover is not None:
            batch = pa.concat_batches([carryover, batch])
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False, writable=True)
            for name in batch.schema.names
        }
        columns["edge"][0] |= carryover is None
        is_run_start = np.concatenate(
            (
                [True],
                np.any([columns[key][1:] != columns[key][:-1] for key in keys], axis=0),
            )
        )
        run_starts = np.flatnonzero(is_run_start)
        run_start_by_row = run_starts[np.cumsum(is_run_start) - 1]
        columns["repeat"] = np.any(
            [
                columns[name] != columns[name][run_start_by_row]
                for name in _POSITION_KEY
            ],
            axis=0,
        )
        same_first_key = (
            columns[keys[0]][run_starts[1:]] == columns[keys[0]][run_starts[:-1]]
        )
        columns["partial"][run_starts[1:][same_first_key]] = columns["partial"][
            run_starts[:-1][same_first_key]
        ] = True
        output_mask = columns["repeat"] | columns["partial"] | columns["edge"]
        output_mask[run_starts[-1]] = False
        batch = pa.record_batch(columns, batch.schema)
        carryover = batch.take(run_starts[-1:])
        yield batch.filter(output_mask)
    if carryover is not None:
        yield pa.record_batch(
            carryover.to_pydict() | {"edge": [True]}, carryover.schema
        )


def _remove_spans_batch(rows: pa.StructArray, locate: SpanLocator) -> pa.Array:
    """Return each row's remaining text and removed spans, in code points. The text is null for rows without spans."""
    offsets, spans = unpack_list_array(rows.field("spans"))
    starts = spans.field("start").to_numpy()
    lengths = spans.field("length").to_numpy()
    results = []
    for data, lo, hi in zip(
        rows.field("text").cast(pa.binary()).to_pylist(), offsets, offsets[1:]
    ):
        segments, removed_spans, byte_offset, char_offset = [], [], 0, 0
        for start, end in (
            locate(data, _runs(starts[lo:hi], lengths[lo:hi])) if data else ()
        ):
            segments.append(data[byte_offset:start].decode(errors="replace"))
            removed_spans.append(
                {
                    "start": char_offset + len(segments[-1]),
                    "length": len(data[start:end].decode(errors="replace")),
                }
            )
            byte_offset = end
            char_offset = removed_spans[-1]["start"] + removed_spans[-1]["length"]
        text = (
            "".join(segments) + data[byte_offset:].decode(errors="replace")
            if removed_spans
            else None
        )
        results.append(
            (text, sum(span["length"] for span in removed_spans), removed_spans)
        )
    return pa.array(results, _REMOVAL_ARROW_TYPE)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into maximal ``(start, end)`` intervals."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    has_gap = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            max_ends[np.append(has_gap, True)].tolist(),
        )
    )
