from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm import packing, queries, stages
from starmill.llm.byte_pairs import byte_pair_encoder
from starmill.llm.packing import (
    assemble_sequences,
    balance_steps,
    pack_documents,
    plan_windows,
)
from starmill.llm.segments import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_words, table

TOKENIZER_PATH = get_tokenizer_path(stages.TOKENIZER)
TOKENIZER_JSON = Path(TOKENIZER_PATH).read_text("utf-8")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
EDGE_CASE_FRAGMENTS = [
    *"a'sZé1.,! \n\t\r\x1c\x85\xa0\u2029\u3000🙂",
    "  ",
    "\n\n",
    "'re",
    "<|endoftext|>",
]


def ids_of(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def group_rows(rows, key_col, order_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_col]):
        groups[row[key_col]].append(row)
    return groups


def assert_contiguous(pieces, offset_col):
    lengths = [piece.length for piece in pieces]
    assert min(lengths) > 0
    assert [piece[offset_col] for piece in pieces] == [0, *np.cumsum(lengths)[:-1]]


@settings(max_examples=500)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_segmented_encoding_matches_reference_tokenizer(texts):
    encoded = byte_pair_encoder(TOKENIZER_JSON).encode(pa.array(texts), end_id=1)
    assert encoded.to_pylist() == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 1
        )


@settings(max_examples=500)
@given(
    st.lists(st.integers(1, 32), max_size=60),
    st.sampled_from([[32], [4, 32], [8, 16, 32]]),
)
def test_places_each_token_once_and_pads_at_most_one_window(lengths, context_sizes):
    windows = plan_windows(lengths, context_sizes)
    placed = [
        (p.row, p.skip + i) for w in windows for p in w.pieces for i in range(p.length)
    ]
    assert sorted(placed) == [
        (row, i) for row, size in enumerate(lengths) for i in range(size)
    ]
    assert all(window.size in context_sizes and window.gap >= 0 for window in windows)
    assert all(piece.length > 0 for window in windows for piece in window.pieces)
    assert sum(window.gap > 0 for window in windows) <= 1


def test_fills_long_windows_with_whole_pieces_before_splitting():
    windows = plan_windows([13, 11, 3, 4, 4, 2, 2, 2], [4, 16])
    assert [(w.size, [piece.length for piece in w.pieces]) for w in windows] == [
        (16, [13, 3]),
        (16, [11, 4, 1]),
        (4, [2, 2]),
        (4, [3, 1]),
        (4, [1]),
    ]


def test_steps_group_sequences_by_size_and_attention_cost():
    costs_by_step = defaultdict(list)
    for step, window in balance_steps(
        plan_windows([8, 5, 3, 8, 5, 3, 4, 4, 4], [4, 8]), 16
    ):
        costs_by_step[step].append(window.attention_cost)
    assert list(costs_by_step.values()) == [[16, 16, 16], [34, 34], [64, 64]]


def test_packing_is_lossless_and_independent_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(0, 30_000)),
        *(" ".join(random_words(n, n)) for n in range(40)),
    ]

    def pack(docs_df):
        return pack_documents(docs_df, TOKENIZER_PATH, 1, (16, 64), pool_bytes=50_000)

    packed_df = pack(make_documents(spark, texts))
    rows = packed_df.collect()
    assert sorted(
        pack(make_documents(spark, texts).repartition(5)).collect()
    ) == sorted(rows)
    by_document = group_rows(rows, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        assert_contiguous(by_document[doc_id], "start")
        token_bytes = b"".join(piece.ids for piece in by_document[doc_id])
        assert np.frombuffer(token_bytes, "<u4").tolist() == ids_of(text)

    by_sequence = group_rows(rows, "sequence_id", "offset")
    sequences = assemble_sequences(packed_df, pad_id=7).collect()
    assert len(sequences) == len(by_sequence)
    for sequence in sequences:
        pieces = by_sequence[sequence.sequence_id]
        padding = b"\7\0\0\0" * (sequence.context_size - sum(sequence.lengths))
        assert sequence.lengths == [piece.length for piece in pieces]
        assert sequence.ids == b"".join(piece.ids for piece in pieces) + padding


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_do_not_skew_pools(spark, doc_id):
    text = " ".join(random_words(0, 20))
    duplicates_df = table(spark, [(doc_id, text)] * 3000, "doc_id long, text string")
    pieces = pack_documents(
        duplicates_df, TOKENIZER_PATH, 1, pool_bytes=50_000
    ).collect()
    pool_sizes = Counter()
    for piece in pieces:
        pool_sizes[piece.sequence_id >> 32] += piece.length
    assert pool_sizes.total() == 3000 * len(ids_of(text))
    assert len(pool_sizes) >= 9 and max(pool_sizes.values()) < 1.5 * min(
        pool_sizes.values()
    )


def test_query_packs_all_tokens_and_pads_at_most_one_sequence(spark, data_dir):
    rows = queries.query_packed_pieces(spark, data_dir).collect()
    by_document = group_rows(rows, "doc_id", "start")
    for document in queries.read_table(spark, data_dir, "documents").collect():
        ids, pieces = (
            np.array(ids_of(document.text), "<u4"),
            by_document[document.doc_id],
        )
        assert_contiguous(pieces, "start")
        assert sum(piece.length for piece in pieces) == len(ids)
        for piece in pieces:
            assert piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == crc32(
                ids[piece.start : piece.start + piece.length]
            )
    sizes = []
    for pieces in group_rows(rows, "sequence_id", "offset").values():
        assert_contiguous(pieces, "offset")
        sizes.append(sum(piece.length for piece in pieces))
    assert (
        max(sizes) == 2048 and sum(size not in (512, 1024, 2048) for size in sizes) <= 1
    )


def test_worker_releases_unused_arrow_memory_after_last_batch(monkeypatch):
    pools = {"default_memory_pool": Mock(), "system_memory_pool": Mock()}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    monkeypatch.setattr(packing.TaskContext, "get", Mock())
    batch = pa.record_batch({"doc_id": [1], "text": ["one two"], "row_hash": [7]})
    tokenizer = SimpleNamespace(value=TOKENIZER_JSON)
    pieces = packing._tokenize(iter([batch]), tokenizer, 1, 2048, np.dtype("<u2"))

    assert np.frombuffer(next(pieces)["ids"][0].as_py(), "<u2").tolist() == ids_of(
        "one two"
    )
    assert list(pieces) == []
    assert all(pool.release_unused.called for pool in pools.values())
