"""Format conversations for fine-tuning and parse them back, using only native Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from txrisk.operators.lookups import TRAFFIC_COL, Lookup, join_lookups
from txrisk.operators.ordering import add_row_numbers

_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, ``body``, the turn texts joined by ``separator``, then ``end``.

    These markers and the ``reserved`` strings (control strings of other common templates) are always escaped inside
    a role or text. Escaping inserts a backslash after their first character, even if backslashes are already there,
    so it is reversible and leaves all other text unchanged.
    """

    start: str = "<|start|>"
    body: str = "<|message|>"
    separator: str = "<|continue|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        markers = self._controls()[:4]
        controls = self._controls()
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        if any(control[0] in other[1:] for control in controls for other in controls):
            raise ValueError(
                "A character that begins a control string may not occur later in any."
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("No marker may begin with another.")

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._inside_controls(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, self._inside_controls(r"\\"), "$1")

    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.separator, self.end, *self.reserved)

    def _inside_controls(self, suffix: str) -> str:
        """Build a regex matching the first character of a control string, escaped or not, followed by ``suffix``."""
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self._controls()})
        )
        tails = "|".join(
            rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
            for control in self._controls()
        )
        return f"([{first_chars}])(?={tails}){suffix}"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 512,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts with a loss mask.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text``, ``n_turns``, ``n_messages`` and ``loss_spans``. Each span has
    the zero-based ``start`` and the ``length``, in code points, of the text of a turn by one of the ``trained_roles``.
    Consecutive turns with the same role are merged into one message. :func:`parse_turns` recovers the turns.

    A conversation normally yields one row. One with more than ``turns_per_part`` turns is split across tasks and never
    collected in full; its parts are numbered from 0 and concatenate, in order, to a valid formatted conversation.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are kept. A null role or
    text is treated as empty, and rows with a null id form one conversation. Other columns are ignored, and empty input
    yields empty output.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn.")
    turn = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    parts = _assign_parts(turns, turns_per_part).groupBy(
        "conversation.conv_id", "part", "n_parts"
    )
    parts = parts.agg(sort_array(collect_list(turn)).alias("turns"))
    parts = parts.withColumn("messages", _merge_consecutive_turns(col("turns")))
    parts = parts.withColumn(
        "segments", _build_segments(col("messages"), template, trained_roles)
    )
    return parts.select(
        "conv_id",
        "part",
        "n_parts",
        array_join("segments.text", "").alias("text"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.size("messages").cast("bigint").alias("n_messages"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into individual turns, each with its unescaped ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        escaped_role = substring_index(
            substring_index(message, template.body, 1), template.start, -1
        )
        texts = split(
            substring_index(message, template.body, -1), re.escape(template.separator)
        )
        role = template.unescape(escaped_role).alias("role")
        return transform(
            texts,
            lambda turn_text: struct(role, template.unescape(turn_text).alias("text")),
        )

    messages = F.filter(
        split(text, re.escape(template.end)), lambda message: message != ""
    )
    return flatten(transform(messages, parse_message))


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: template.unescape(
            substring(text, span["start"] + 1, span["length"])
        ),
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` to each turn. Only conversations that need multiple parts are sorted."""
    text_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    # Wrap the id in a struct to make the join key null-safe.
    rows = turns.select(struct("conv_id").alias("conversation"), "turn", *text_cols)
    size = count("*").alias(TRAFFIC_COL)
    sizes = (
        rows.groupBy("conversation")
        .agg(size)
        .withColumn("n_parts", ceil(col(TRAFFIC_COL) / turns_per_part))
    )
    multipart_lookup = Lookup.of(sizes.filter("n_parts > 1"), "conversation")
    joined = join_lookups(rows, multipart_lookup)
    single_part = joined.filter("n_parts IS NULL").withColumns(
        {"part": expr("0L"), "n_parts": expr("1L")}
    )
    if not multipart_lookup.rows:
        return single_part
    numbered = add_row_numbers(
        joined.filter("n_parts IS NOT NULL"), rows.columns, "place"
    ).frame
    offsets = Lookup.of(
        numbered.groupBy("conversation").agg(F.min("place").alias("first"), size),
        "conversation",
    )
    multipart = join_lookups(numbered, offsets).withColumn(
        "part", expr(f"(place - first) DIV {turns_per_part:d}")
    )
    return single_part.unionByName(multipart.select(single_part.columns))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of ``role`` and ``texts``. Turns must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def make_message(texts: Column) -> Column:
            return struct(turn["role"].alias("role"), texts.alias("texts"))

        last_message = try_element_at(messages, lit(-1))
        merged_message = make_message(array_append(last_message["texts"], turn["text"]))
        with_merged_message = array_append(
            F.slice(messages, 1, F.size(messages) - 1), merged_message
        )
        with_new_message = array_append(messages, make_message(array(turn["text"])))
        return when(
            last_message["role"] == turn["role"], with_merged_message
        ).otherwise(with_new_message)

    return aggregate(turns, array().cast(_MESSAGES_SCHEMA), append_turn)


def _build_segments(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Build the ordered segments of the formatted text, each with a ``trained`` flag for the loss mask."""

    def make_segment(text: Column, trained: Column = lit(False)) -> Column:
        return struct(text.alias("text"), trained.alias("trained"))

    def format_message(message: Column) -> Column:
        header = concat(
            lit(template.start), template.escape(message["role"]), lit(template.body)
        )

        def format_turn(text: Column, index: Column) -> Column:
            prefix = when(index == 0, header).otherwise(template.separator)
            return array(
                make_segment(prefix),
                make_segment(
                    template.escape(text), message["role"].isin(list(trained_roles))
                ),
            )

        return array_append(
            flatten(transform(message["texts"], format_turn)),
            make_segment(lit(template.end)),
        )

    return flatten(transform(messages, format_message))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(state: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        with_new_span = array_append(
            state["spans"], struct(state["at"].alias("start"), length.alias("length"))
        )
        spans = when(segment["trained"], with_new_span).otherwise(state["spans"])
        return struct((state["at"] + length).alias("at"), spans.alias("spans"))

    initial_state = struct(
        lit(0).alias("at"), array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return aggregate(
        segments, initial_state, accumulate_spans, lambda state: state["spans"]
    )
