"""Tests for quote parsing and reply threading. All messages are synthetic."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.quotations import (
    build_dialogues,
    link_replies,
    normalise,
    parse_message,
)
from tests.llm.support import random_words, table

SCHEMA = "conv_id long, turn long, role string, text string"

THREAD = [
    ("user", "Which ferry leaves first? I have a bike to carry."),
    (
        "assistant",
        "On Monday, user wrote:\n> Which ferry\n> leaves first?\n\nThe red one, at six.",
    ),
    ("assistant", "> i have a BIKE to carry\nBikes go free."),
    (
        "user",
        "> user wrote:\n> > Which ferry leaves first?\n> The red one, at six.\nToo early!",
    ),
    ("assistant", "Then take the blue one."),
    ("user", "> A message that was lost.\n>> Bikes go free.\nGood to know."),
]


@pytest.mark.parametrize(
    ("text", "own"),
    [
        ("plain\n\n  indented", "plain\n\n  indented"),
        ("Ann schrieb am Montag:\r\n\r\n> a\r\nyes\r\n> b\r\nno", "yes\n\nno"),
        ("This is what I wrote:\nnothing", "This is what I wrote:\nnothing"),
        ("```\n>>> 1 > 0\n```\n> gone", "```\n>>> 1 > 0\n```"),
        (">\n> > only quotes", ""),
    ],
)
def test_removes_quotes_and_attribution_lines(text, own):
    assert parse_message(text)["text"] == own


@settings(max_examples=300)
@given(st.text(st.characters(codec="ascii")) | st.text())
def test_normalise_extracts_casefolded_unicode_words(passage):
    assert normalise(passage) == " ".join(re.findall(r"\w+", passage.casefold()))


@pytest.mark.parametrize("sentences", [1, 2000])
def test_quote_hashes_match_original_regardless_of_length(sentences):
    text = " ".join(f"Café number {n} is open." for n in range(sentences))
    quoted = parse_message(f"> > {text.upper()}")["quoted"]
    assert [passage[:2] for passage in quoted] == [
        (h, 2) for h in parse_message(text)["written"]
    ]


def test_links_replies_to_quoted_messages(spark):
    rows = [(1, turn, *message) for turn, message in enumerate(THREAD)]
    replies_df = link_replies(
        table(spark, [*rows, (2, 0, "user", "> Too early!\nHello.")], SCHEMA)
    )
    assert replies_df.orderBy("message_id").select(
        "parent_turn", "quote_level"
    ).collect() == [
        (None, None),
        (0, 1),
        (0, 1),
        (1, 1),
        (3, None),
        (2, 2),
        (None, None),
    ]
    dialogues = build_dialogues(replies_df).orderBy("dialogue_id").collect()
    assert [[(m.turn, m.is_context) for m in row.messages] for row in dialogues] == [
        [(0, False), (1, False), (3, False), (4, False)],
        [(0, True), (2, False), (5, False)],
        [(0, False)],
    ]
    assert dialogues[1].text == (
        f"<|im_start|>user\n{THREAD[0][1]}<|im_end|>\n"
        "<|im_start|>assistant\nBikes go free.<|im_end|>\n"
        "<|im_start|>user\nGood to know.<|im_end|>\n"
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = ".\n".join(random_words(1, 50_000))
    rows = [
        (None, None, None, None),
        (None, 1, "a", "same"),
        (None, 1, "a", "same"),
        (None, 1, "b", "same"),
        (None, 2, "a", "next\n> later"),
        (None, 3, "a", "later"),
        (None, 4, "a", "> same\n\n> next"),
        (None, 5, "a", "> same"),
        (7, 0, "a", long_text),
        (7, 1, "a", "between"),
        (7, 2, "a", "> " + long_text.replace("\n", "\n> ")),
    ]
    replies_df = link_replies(
        table(spark, rows, SCHEMA).selectExpr("*", "0 AS message_id")
    )
    assert [row.parent_id for row in replies_df.orderBy("message_id").collect()] == [
        None,
        1,
        2,
        3,
        4,
        4,
        2,
        None,
        8,
        8,
    ]
    assert (
        build_dialogues(replies_df)
        .filter("dialogue_id = 1")
        .first()
        .text.startswith("<|im_start|>unknown\n<|im_end|>\n")
    )


def test_splits_long_thread_into_parts(spark):
    rows = [(1, turn, "user", f"> note {turn - 1}\nnote {turn}") for turn in range(100)]
    parts_df = build_dialogues(
        link_replies(table(spark, rows, SCHEMA)), part_messages=30
    )
    assert [
        [m.turn for m in row.messages] for row in parts_df.orderBy("part").collect()
    ] == [list(range(start, min(start + 30, 100))) for start in range(0, 100, 30)]


def test_empty_input_produces_no_dialogues(spark):
    assert build_dialogues(link_replies(table(spark, [], SCHEMA))).collect() == []


def test_conversations_without_quotes_preserve_order_and_text(spark, data_dir):
    expected_df = queries.read_table(spark, data_dir, "conversations").orderBy(
        "conv_id", "turn"
    )
    dialogues = (
        queries.query_chat_dialogues(spark, data_dir).orderBy("conv_id").collect()
    )
    assert [
        (row.conv_id, *m[:3]) for row in dialogues for m in row.messages
    ] == expected_df.collect()
