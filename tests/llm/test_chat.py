"""Tests for conversation formatting and parsing. All turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from plumeline.llm import queries
from plumeline.llm.chat import (
    ChatTemplate,
    conversation_digests,
    format_conversations,
    parse_conversations,
)
from plumeline.operators.relational import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.builders import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    def sha256_hex(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    normalized = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    digests = []
    for conv_id, turns in groupby(
        sorted(normalized, key=lambda t: (str(t[0]), t[1:])), lambda t: t[0]
    ):
        messages = [turn[3:] for turn in turns]
        loss_texts = [text for role, text in messages if role == "assistant"]
        lines = [f"{role}\n{text}\n" for role, text in messages]
        digests.append(
            (
                conv_id,
                len(messages),
                sha256_hex(lines),
                sum(map(len, loss_texts)),
                sha256_hex(loss_texts),
            )
        )
    return digests


def make_adversarial_turns():
    fragments = [*ChatTemplate().controls, "\\", "<", "[", "/s>", "INST]", "|im_end|>"]
    fragments += ["\n", "é😀", "%s", "$1"]
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = [rng.choice(["user", "assistant", random_text()]) for _ in range(1000)]
    return [(i // 5, i % 5, role, random_text()) for i, role in enumerate(roles)]


def test_formats_text_and_loss_mask(spark):
    rows = [
        (1, 1, "assistant", "😀 </s>"),
        (1, 0, "user", "a\\b"),
        (1, 2, "assistant", None),
    ]
    (row,) = format_conversations(create_local_df(spark, rows, TURNS_SCHEMA)).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>a\\b<|im_end|>"
        "<|im_start|>assistant<|im_sep|>😀 <\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|><|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 <\\/s>", ""]


def test_escaping_prevents_control_token_injection_and_round_trips(spark):
    rows = make_adversarial_turns()
    template = ChatTemplate()
    parts = parse_conversations(
        format_conversations(create_local_df(spark, rows, TURNS_SCHEMA))
    ).collect()
    assert len(parts) == 200
    for part in parts:
        assert [part.text.count(control) for control in template.controls] == [
            5
        ] * 3 + [0] * 5
        assert list(map(tuple, part.turns)) == [
            row[2:] for row in rows if row[0] == part.conv_id
        ]


def test_provided_conversations_round_trip(spark, given_dir):
    path = f"{given_dir}/conversations.parquet"
    digests_df = conversation_digests(spark.read.parquet(path))
    expected = expected_digests(collect_rows(pq.read_table(path)))
    assert_same_rows(digests_df.drop("formatted_chars"), expected)
    formatted_df = queries.formatted_conversations(spark, given_dir)
    lengths_df = formatted_df.selectExpr("conv_id", "length(text)")
    assert_same_rows(
        digests_df.select("conv_id", "formatted_chars"), collect_rows(lengths_df)
    )


def test_handles_long_conversations_and_edge_cases_across_small_arrow_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rows = [
        (0, turn, ["user", "assistant"][turn % 2], f"line {turn}")
        for turn in range(-5, 200)
    ]
    rows += [(1, 0, "user", "again")] * 20 + [
        (1, 0, "assistant", "b"),
        (1, 0, "assistant", "a"),
    ]
    rows += [(2, None, "user", "last"), (2, 3, None, None), (None, 0, "user", "no id")]
    rows += [(None, None, None, None), (3, 0, "assistant", "é" * 2_000_000)]
    turns_df = with_conflicting_columns(create_local_df(spark, rows, TURNS_SCHEMA))
    digests_df = conversation_digests(turns_df, part_turns=8)
    assert_same_rows(digests_df.drop("formatted_chars"), expected_digests(rows))
    parts_df = parse_conversations(format_conversations(turns_df, part_turns=8))
    assert parts_df.selectExpr("max(size(turns))").first()[0] == 8


def test_empty_input_returns_no_conversations(spark):
    assert (
        conversation_digests(create_local_df(spark, [], TURNS_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("control", ["\n", "<<SYS>>", "<|im_end|>x", "a\\b"])
def test_rejects_control_tokens_that_could_overlap(control):
    with pytest.raises(ValueError, match="escaped"):
        ChatTemplate(reserved=(control,))
