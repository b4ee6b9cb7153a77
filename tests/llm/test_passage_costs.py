"""Tests that batched passage hashing and comparison match the unbatched results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_digest

from starmill.llm import words
from starmill.llm.passages import (
    PassageMatchConfig,
    build_compact_windows,
    compare_aligned_passages,
)

RULE = PassageMatchConfig(passage_words=6, shingle_words=2, similarity=0.6)


def test_hashes_each_distinct_word_once(monkeypatch):
    hashed_words = []

    def digest_spy(word):
        hashed_words.append(word)
        return xxh3_64_digest(word)

    monkeypatch.setattr(words, "xxh3_64_digest", digest_spy)
    list(build_compact_windows(["red green blue " * 40, "green red " * 40], RULE))
    assert sorted(filter(None, hashed_words)) == [b"blue", b"green", b"red"]


@settings(max_examples=200)
@given(st.lists(st.text(f"ab\xe9\0\x1c\x85\xa0\u2003{words.WHITE_SPACE}"), min_size=1))
def test_batched_shingles_match_per_text_shingles(texts):
    batched = [shingles.tolist() for shingles in RULE.shingles_of_each(pa.array(texts))]
    assert batched == [RULE.shingles(text).tolist() for text in texts]


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.none() | st.integers(0, 12)),
        min_size=RULE.span,
    )
)
def test_near_duplicates_match_set_based_jaccard(pairs):
    left = [a for a, _ in pairs]
    right = [a if b is None else b for a, b in pairs]
    shingle_sets = [
        (set(left[i : i + RULE.span]), set(right[i : i + RULE.span]))
        for i in range(len(pairs) - RULE.span + 1)
    ]
    similar_starts, _, _ = compare_aligned_passages(
        np.array(left, np.uint64), np.array(right, np.uint64), RULE
    )
    assert similar_starts.tolist() == [
        i
        for i, (a, b) in enumerate(shingle_sets)
        if len(a & b) / len(a | b) >= RULE.similarity
    ]
