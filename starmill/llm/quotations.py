"""Convert threads with quoted replies, such as email and forum threads, into clean dialogues.

Quoted passages are hashed and joined to their source messages to identify each reply's parent.
No step collects a whole thread: each passage has one source however often it occurs, and reply
chains are resolved by pointer jumping, so heavily skewed thread sizes are supported.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from starmill.llm.frames import settle, materialize_and_clean_up, with_struct_fields
from starmill.llm.workers import make_text_udf
from starmill.operators.graph import find_roots
from starmill.operators.joins import lookup
from starmill.operators.numbering import assign_keys

_QUOTE_MARKS = re.compile(r" {0,3}>[ \t>]*")
_CODE_FENCE = re.compile(r" {0,3}(?:```[^`]*|~~~.*)$")
# Matches the attribution line before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"(?:\b(?:wrote|writes|a écrit|escribió) ?|\bschrieb\b.{0,200}):\s*$"
)
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]")
_WORD = re.compile(r"\w+")
# ASCII fast path: lowercase word characters and replace all others with a space.
_ASCII_NORMALIZATION_TABLE = bytes(
    ord(c.lower() if _WORD.match(c) else " ") for c in map(chr, range(256))
)

# LRU cache limits. Messages are parsed in thread order, so most quotes hit a recent paragraph.
_REMEMBERED_PARAGRAPHS = 512
_REMEMBERED_CHARS = 8192

_PARSED_MESSAGE_SCHEMA = "text string, written array<long>, quoted array<struct<passage: long, level: int, chars: int>>"


def link_replies(
    messages: DataFrame,
    *,
    thread_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Strip quotes from each message and link it to its parent.

    Returns one row per message with `conv_id`, `turn`, `role`, the unquoted `text`, and:

    - `message_id`: a sequential id, ordered by thread and turn
    - `parent_id` and `parent_turn`: the parent message, null for the first message of a thread
    - `quote_level`: the `>` nesting depth at which the parent is quoted, null if it is not quoted

    A passage is attributed to the earliest message in the thread that contains it unquoted. The
    parent is chosen from the earlier messages a reply quotes, by lowest quote level, then most
    quoted characters, then recency. If there are none, the parent is the previous message.

    Duplicate rows are dropped. Ties on turn are broken by role and text hash, and null turns sort
    first. Messages with a null thread id form one thread. Null and quote-only texts become empty
    strings. All other columns are dropped.
    """
    normalized = messages.select(
        col(thread_col).alias("conv_id"),
        col(turn_col).alias("turn"),
        col(role_col).cast("string").alias("role"),
        coalesce(col(text_col).cast("string"), lit("")).alias("text"),
    )
    parsed = materialize_and_clean_up(
        messages.sparkSession, lambda: _parse_messages(normalized)
    )
    links = settle(_resolve_reply_links(parsed)).hint("merge")
    return parsed.join(links, "message_id").select(
        "conv_id",
        "turn",
        "role",
        "text",
        "message_id",
        "parent_id",
        "parent_turn",
        "quote_level",
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    sort_keys = ["conv_id", "turn", "role", xxhash64("text")]
    numbered = assign_keys(messages.distinct(), "message_id", order=sort_keys)
    parse_udf = make_text_udf(
        messages.sparkSession, parse_message, _PARSED_MESSAGE_SCHEMA
    )
    return with_struct_fields(numbered, parse_udf(col("text")))


def _resolve_reply_links(parsed: DataFrame) -> DataFrame:
    """Resolve each message's parent using only ids and hashes, without shuffling message text."""
    # Wrap the thread id in a struct to make the join key null-safe.
    threaded = parsed.withColumn("thread", struct("conv_id"))
    replies = threaded.join(
        _find_quoted_parents(threaded), "message_id", "left"
    ).withColumn("answered", expr("coalesce(original, message_id - 1)"))
    parents = threaded.selectExpr(
        "thread",
        "message_id AS answered",
        "message_id AS parent_id",
        "turn AS parent_turn",
    )
    return lookup(replies, parents, ["answered", "thread"], "left").select(
        "message_id", "parent_id", "parent_turn", "quote_level"
    )


def _find_quoted_parents(messages: DataFrame) -> DataFrame:
    join_keys = ["passage", "thread"]
    passage_sources = (
        messages.select("thread", "message_id", explode("written").alias("passage"))
        .groupBy(*join_keys)
        .agg(F.min("message_id").alias("original"))
    )
    quotes = messages.select("thread", "message_id", inline("quoted"))
    return (
        lookup(quotes, passage_sources, join_keys)
        .filter("original < message_id")
        .groupBy("message_id", "level", "original")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message_id")
        .agg(expr("max(struct(-level AS height, chars, original)) AS best"))
        .selectExpr("message_id", "best.original", "-best.height AS quote_level")
    )


def build_dialogues(replies: DataFrame, part_messages: int = 256) -> DataFrame:
    """Split the reply trees from `link_replies` into linear dialogues.

    The first reply to a message continues its dialogue. Each later reply starts a new dialogue,
    prefixed with a copy of its parent. Dialogues are identified by their root `message_id` and
    split into numbered parts of `part_messages` messages. Each part has `messages` (`turn`, `role`,
    `text`, and `is_context` to flag the copied parent) and their ChatML `text`, where a null role
    is rendered as `unknown`.
    """
    replies = settle(replies)
    positions = materialize_and_clean_up(
        replies.sparkSession, lambda: _compute_dialogue_positions(replies)
    )
    entry = expr(
        "struct(depth, struct(turn, role, text, depth < 0 AS is_context) AS message)"
    )
    parts = (
        lookup(positions, replies, {"node": "message_id"})
        .groupBy(
            "conv_id",
            col("root").alias("dialogue_id"),
            expr(f"int(greatest(depth, 0) div {part_messages}) AS part"),
        )
        .agg(sort_array(collect_list(entry))["message"].alias("messages"))
    )
    chatml_messages = transform(
        "messages",
        lambda message: concat(
            lit("<|im_start|>"),
            coalesce(message["role"], lit("unknown")),
            lit("\n"),
            message["text"],
            lit("<|im_end|>\n"),
        ),
    )
    return parts.withColumn("text", array_join(chatml_messages, ""))


def _compute_dialogue_positions(replies: DataFrame) -> DataFrame:
    """Return each `node` with the `root` of its dialogue and its `depth` from that root."""
    first_replies = (
        replies.filter("parent_id IS NOT NULL")
        .groupBy(col("parent_id").alias("parent"))
        .agg(F.min("message_id").alias("node"))
    )
    messages = replies.selectExpr("message_id AS node", "parent_id")
    nodes = settle(messages.join(first_replies, "node", "left"))
    branches = nodes.filter("parent IS NULL AND parent_id IS NOT NULL")
    positions = find_roots(nodes).selectExpr("node", "root", "depth")
    return positions.union(branches.selectExpr("parent_id", "node", "-1"))


def parse_message(text: str) -> dict[str, Any]:
    """Return a message's unquoted `text` and the hashes of its `written` and `quoted` passages."""
    lines = _parse_quote_levels(text)
    written, quoted = set(), set()
    for (level, is_blank), paragraph_lines in groupby(
        lines, lambda line: (line[0], not line[1].strip())
    ):
        if not is_blank:
            paragraph = "\n".join(line for _, line in paragraph_lines)
            passages = (
                _hash_passages_cached
                if len(paragraph) <= _REMEMBERED_CHARS
                else _hash_passages
            )(paragraph)
            if level:
                quoted.update(
                    (passage_hash, level, n_chars) for passage_hash, n_chars in passages
                )
            else:
                written.update(passage_hash for passage_hash, _ in passages)
    unquoted_blocks = (
        "\n".join(line for _, line in block).strip("\n")
        for is_quote, block in groupby(lines, lambda line: line[0] > 0)
        if not is_quote
    )
    unquoted_text = "\n\n".join(block for block in unquoted_blocks if block.strip())
    return {"text": unquoted_text, "written": sorted(written), "quoted": sorted(quoted)}


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return (quote level, content) per line, blanking attributions. Fenced code is never a quote."""
    lines: list[tuple[int, str]] = []
    in_code, last_nonblank_idx = False, None
    for line in text.replace("\r\n", "\n").split("\n"):
        in_code ^= bool(_CODE_FENCE.match(line))
        prefix = None if in_code else _QUOTE_MARKS.match(line)
        level, content = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        if content.strip():
            if last_nonblank_idx is not None:
                prev_level, prev_content = lines[last_nonblank_idx]
                if level > prev_level and _ATTRIBUTION.search(prev_content):
                    lines[last_nonblank_idx] = (level, "")
            last_nonblank_idx = len(lines)
        lines.append((level, content))
    return lines


def _hash_passages(paragraph: str) -> tuple[tuple[int, int], ...]:
    """Return the hash and length of each distinct normalized line and sentence in a paragraph.

    Line hashes match truncated quotes, and sentence hashes match rewrapped quotes.
    """
    parts = {*paragraph.split("\n"), *_SENTENCE_END.split(paragraph.replace("\n", " "))}
    passages = set(map(normalise, parts)) - {""}
    return tuple(
        (xxh3_64_intdigest(passage.encode()) - 2**63, len(passage))
        for passage in passages
    )


_hash_passages_cached = lru_cache(_REMEMBERED_PARAGRAPHS)(_hash_passages)


def normalise(passage: str) -> str:
    """Case-fold a passage and join its words with single spaces."""
    if passage.isascii():
        return b" ".join(
            passage.encode().translate(_ASCII_NORMALIZATION_TABLE).split()
        ).decode()
    return " ".join(_WORD.findall(passage.casefold()))
