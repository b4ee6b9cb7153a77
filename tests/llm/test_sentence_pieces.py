from __future__ import annotations

from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starmill.llm import queries, segments
from starmill.llm.merge_agenda import MergeQueue
from starmill.llm.sentence_pieces import (
    TokenizerMismatchError,
    SentencePieceCodec,
    decode_ids,
    encode_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    random_words,
    table,
)

MODEL_PATH = segments.get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@cache
def codec() -> SentencePieceCodec:
    return SentencePieceCodec(Path(MODEL_PATH).read_bytes())


@settings(max_examples=300)
@given(
    st.lists(st.text() | st.text("the ▁\n.é🙂1", max_size=200), min_size=1, max_size=4)
)
def test_round_trip_matches_reference_tokenizer(texts):
    ids = codec().encode(texts)
    assert ids.to_pylist() == REFERENCE_TOKENIZER.encode(
        texts, add_eos=True, num_threads=1
    )
    assert codec().decode(ids) == [
        REFERENCE_TOKENIZER.decode(sequence) for sequence in ids.to_pylist()
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(3, 400) | st.sampled_from([0, 28705, 31999]), max_size=12))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(ids):
    sequences = pa.array([[2], [1, *ids, 2]], pa.list_(pa.int32()))
    assert codec().decode(sequences) == ["", REFERENCE_TOKENIZER.decode([1, *ids, 2])]


@settings(max_examples=200)
@given(st.lists(st.text("abcx", min_size=1, max_size=12), min_size=1, max_size=5))
def test_short_and_long_merges_pick_highest_score_then_leftmost_pair(words):
    scores = {
        "a": 0,
        "b": 0,
        "c": 0,
        "aa": -3,
        "ab": -3,
        "bc": -2,
        "aab": -1,
        "xa": -4,
        "abc": -5,
    }
    vocab = {piece: token_id for token_id, piece in enumerate(scores)}
    queue = MergeQueue(vocab, np.array(list(scores.values())))
    symbols, word_indices = queue.merge_short(words)
    for word_index, word in enumerate(words):
        parts = list(word)
        while pairs := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in vocab
        ]:
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        expected = [
            vocab[part] if part in vocab else queue.size + ord(part) for part in parts
        ]
        assert (
            symbols[word_indices == word_index].tolist()
            == queue.merge_long(word)
            == expected
        )


def test_cache_overflow_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(segments, "REMEMBERED_SEGMENTS", 5)
    small_cache_codec = SentencePieceCodec(Path(MODEL_PATH).read_bytes())
    for seed in (1, 2, 1):
        text = " ".join(random_words(seed, 20))
        assert small_cache_codec.encode([text], add_end=False).to_pylist() == [
            REFERENCE_TOKENIZER.encode(text)
        ]


def test_raises_on_mismatch_with_reference_tokenizer():
    broken_codec = SentencePieceCodec(Path(MODEL_PATH).read_bytes())
    broken_codec._agenda = MergeQueue(
        {}, np.zeros(REFERENCE_TOKENIZER.get_piece_size())
    )
    with pytest.raises(TokenizerMismatchError):
        broken_codec.encode(["", "the"])


def test_handles_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 100_000)),
        "ab" * 100_000,
        " " * 20_000,
    ]
    for row in decode_ids(
        encode_texts(make_documents(spark, texts), MODEL_PATH), MODEL_PATH
    ).collect():
        assert row.ids == REFERENCE_TOKENIZER.encode(row.text or "", add_eos=True)
        assert row.decoded == REFERENCE_TOKENIZER.decode(row.ids)


def test_handles_null_and_unknown_ids(spark):
    token_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    ids_df = table(
        spark,
        [[None], [[]], [[None, token_id, token_id]], [[-1]], [[10**6]]],
        "ids array<int>",
    )
    unknown_text = REFERENCE_TOKENIZER.decode([0])
    decoded = [row.decoded for row in decode_ids(ids_df, MODEL_PATH).collect()]
    assert decoded == ["", "", "the the", unknown_text, unknown_text]


def test_query_digests_match_reference_tokenizer(spark, data_dir):
    expected = []
    for row in queries.read_table(spark, data_dir, "documents").collect():
        ids = REFERENCE_TOKENIZER.encode(row.text, add_eos=True)
        texts = " ".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        expected.append(
            (row.doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    digests_df = queries.query_sentencepiece_round_trip(spark, data_dir)
    assert (
        "Exchange" not in get_physical_plan(digests_df)
        and get_physical_plan(digests_df).count("encode(") == 1
    )
    assert sorted(digests_df.collect()) == sorted(expected)
