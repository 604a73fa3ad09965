"""Tests that conversation formatting is reversible. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.execution import get_max_partition_fraction, get_physical_plan
from tests.tables import frame
from txrisk.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_turns_are_sorted_merged_and_masked(spark):
    turns = [
        (1, 3, "assistant", "Two."),
        (1, 0, "user", "Hé <s>"),
        (1, 2, "assistant", "One."),
        (1, 4, "user", None),
    ]
    formatted_df = format_conversations(frame(spark, turns, SCHEMA))
    (row,) = formatted_df.collect()
    assert row.text == (
        "<|start|>user<|message|>Hé <\\s><|end|>"
        "<|start|>assistant<|message|>One.<|continue|>Two.<|end|>"
        "<|start|>user<|message|><|end|>"
    )
    assert (row.conv_id, row.part, row.n_turns, row.n_messages) == (1, 0, 4, 3)
    assert [
        row.text[span.start : span.start + span.length] for span in row.loss_spans
    ] == ["One.", "Two."]
    assert not any(
        operator in get_physical_plan(formatted_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "$:", "^+", "</s>\n", reserved=())],
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    markers = [template.start, template.body, template.separator, template.end]
    fragments = [
        *markers,
        *template.reserved,
        *"<|>\\[$^ \n😀é",
        "s>",
        "/s>",
        "INST]",
        "end|>",
        "\\\\",
    ]

    def random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(12)))] * 9]
        )

    def random_role() -> str | None:
        return rng.choice(["user", "assistant", "assistant", random_text()])

    conv_ids = [None, *range(60)]
    turn_numbers = [None, *range(-2, 9)]
    turns = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), random_role(), random_text())
        for _ in range(900)
    ]
    turns += [*turns[:50], (99, 0, "assistant", "long <| " * 200_000)]
    turns_df = frame(spark, turns, SCHEMA).withColumns(
        dict.fromkeys(["part", "turns", "messages"], lit("clash"))
    )
    formatted_df = format_conversations(
        turns_df.repartition(3), template, turns_per_part=12
    )
    parsed_columns = {
        "turns": parse_turns(col("text"), template),
        "loss": extract_loss_texts(col("text"), col("loss_spans"), template),
    }
    parts = formatted_df.withColumns(parsed_columns).orderBy("part").collect()

    for conv_id in {turn[0] for turn in turns}:
        expected_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for turn_conv_id, n, role, text in turns
            if turn_conv_id == conv_id
        )
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [(part.part, part.n_parts) for part in conv_parts] == [
            (i, len(conv_parts)) for i in range(len(conv_parts))
        ]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == [
            turn[2:] for turn in expected_turns
        ]
        assert [text for part in conv_parts for text in part.loss] == [
            text for *_, role, text in expected_turns if role == "assistant"
        ]
    for part in parts:
        marker_counts = [part.text.count(marker) for marker in markers]
        assert marker_counts == [
            part.n_messages,
            part.n_messages,
            part.n_turns - part.n_messages,
            part.n_messages,
        ]
        assert not any(token in part.text for token in template.reserved[1:])


@pytest.mark.parametrize(
    ("conv_id", "turn"), [("1L", "id * 1000"), ("bigint(NULL)", "0L")]
)
def test_long_conversation_is_split_across_partitions(
    spark, many_tasks, no_broadcasts, conv_id, turn
):
    range_df = spark.range(0, 100_000, numPartitions=16)
    turns_df = range_df.selectExpr(
        f"{conv_id} AS conv_id",
        f"{turn} AS turn",
        "string(id % 2) AS role",
        "'hello' AS text",
    )
    formatted_df = format_conversations(turns_df)
    assert get_max_partition_fraction(formatted_df) < 0.2
    assert formatted_df.agg(F.sum("n_turns"), F.max("n_turns")).first() == (
        100_000,
        512,
    )


def test_empty_input(spark):
    assert format_conversations(frame(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "change",
    [{"end": "#"}, {"end": "<<end>>"}, {"end": "<|start|>!"}, {"reserved": ("a\\b",)}],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
