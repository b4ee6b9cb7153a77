"""Byte-level BPE encoding that produces the same token ids as the tokenizers library."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmill.llm.segments import SegmentEncoder, flatten_ids, split_ids

_SEGMENTS_PER_CALL = 200


@lru_cache(maxsize=1)
def byte_pair_encoder(tokenizer_json: str) -> SegmentEncoder:
    """Build an encoder from the contents of a `tokenizer.json`. It does not add special tokens."""
    validate_tokenizer_definition(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each character of a regular token represents one byte.
    byte_lengths = np.zeros(get_vocab_size(tokenizer_json), np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        byte_lengths[token_id] = len(token)
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())

    def encode(new_segments: pa.Array) -> pa.ListArray:
        segments = new_segments.to_pylist()
        batches = (
            [segments[start : start + _SEGMENTS_PER_CALL]]
            for start in range(0, len(segments), _SEGMENTS_PER_CALL)
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        ids = flatten_ids(
            [tokenizer.encode_batch_fast(batch, **options)[0].ids for batch in batches]
        )
        ends = np.searchsorted(
            np.cumsum(byte_lengths[ids]),
            np.cumsum(pc.binary_length(new_segments)),
            "right",
        )
        return split_ids(ids, np.diff(ends, prepend=0))

    return SegmentEncoder(_find_segment_starts, encode)


def get_vocab_size(tokenizer_json: str) -> int:
    return max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1


def validate_tokenizer_definition(tokenizer_json: str) -> None:
    """Raise ValueError if the tokenizer could produce tokens that cross segment boundaries."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(_crosses_segment_boundary, config["added_tokens"]))
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern is supported"
        )


def _crosses_segment_boundary(token: dict) -> bool:
    data = np.frombuffer(token["content"].encode(), np.uint8)
    return token["lstrip"] or token["rstrip"] or _find_segment_starts(data).any()


def _find_segment_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where the standard pattern splits regardless of context.

    These are: before whitespace that follows a visible character, between an ASCII letter and a
    comma or period, and after a single newline between visible characters.
    """
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    ends_visible_char = is_visible_ascii.copy()
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercased = data | 0x20
    is_newline = data == ord("\n")
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))

    starts = np.zeros(len(data), bool)
    starts[1:] = ends_visible_char[:-1] & ((data[1:] == ord(" ")) | is_newline[1:])
    starts[1:] |= is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    starts[2:] |= ends_visible_char[:-2] & is_newline[1:-1] & is_visible_ascii[2:]
    return starts
