"""Encode and decode Arrow batches with a SentencePiece BPE model.

The sentencepiece library loads the model and normalizes the text. `MergeQueue` applies the BPE
merges once per distinct word. Results are validated against the library at runtime: every word
when it is first merged, and one full text per batch. A mismatch fails the job. No shuffle is
needed, and only the model file is broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from starmill.llm.frames import with_struct_fields
from starmill.llm.merge_agenda import MergeQueue
from starmill.llm.segments import (
    SegmentEncoder,
    texts_to_buffers,
    flatten_ids,
    split_ids,
)
from starmill.llm.workers import chunk_by_size, ship_library, chunk_texts, sanitize_text

SPACE_MARKER = "▁"
_SHORT_SEGMENT_LENGTH = 64
_ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_IDS = 1 << 20
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class TokenizerMismatchError(RuntimeError):
    """Raised when output differs from sentencepiece, as with unigram models or user-defined symbols."""


def encode_texts(
    df: DataFrame,
    model_file: str,
    *,
    add_end: bool = True,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add the token ids of each full text, without sampling, appending the EOS id if `add_end`.

    Null text is treated as empty. Rows are encoded independently, so duplicates need no special
    handling.
    """
    model = _broadcast_model(df.sparkSession, model_file)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, _get_codec(model.value), add_end)

    return df.withColumn(ids_col, encode(sanitize_text(col(text_col))))


def decode_ids(
    df: DataFrame, model_file: str, *, ids_col: str = "ids", text_col: str = "decoded"
) -> DataFrame:
    """Add the decoded text for each list of token ids.

    A null list is treated as empty, and null ids and control ids are skipped. Each invalid UTF-8
    byte is replaced with U+FFFD. Out-of-vocabulary ids decode as the unknown piece.
    """
    model = _broadcast_model(df.sparkSession, model_file)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_codec(model.value)
        for id_lists in batches:
            for chunk in chunk_by_size(id_lists.value_lengths(), _DECODE_BATCH_IDS):
                yield pa.array(codec.decode(id_lists[chunk]), pa.string())

    return df.withColumn(text_col, decode(col(ids_col).cast("array<int>")))


def round_trip(df: DataFrame, model_file: str, *, text_col: str = "text") -> DataFrame:
    """Add token `ids`, as in `encode_texts`, and their `decoded` text in a single UDF pass."""
    model = _broadcast_model(df.sparkSession, model_file)

    @arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_codec(model.value)
        for ids in _encode_batches(batches, codec, add_end=True):
            decoded = pa.array(codec.decode(ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return with_struct_fields(df, encode(sanitize_text(col(text_col))))


def _encode_batches(
    batches: Iterator[pa.Array], codec: SentencePieceCodec, add_end: bool
) -> Iterator[pa.Array]:
    for texts in batches:
        for chunk in chunk_texts(texts, _ENCODE_BATCH_BYTES):
            yield codec.encode(texts[chunk].to_pylist(), add_end)


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast[bytes]:
    ship_library(spark)
    return spark.sparkContext.broadcast(Path(model_file).read_bytes())


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(model)


class SentencePieceCodec:
    """Per-worker encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        token_ids = range(processor.get_piece_size())
        pieces = [processor.id_to_piece(token_id) for token_id in token_ids]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_pieces = {
            pieces[i]: i
            for i in token_ids
            if not any(check(i) for check in special_checks)
        }
        self._agenda = MergeQueue(
            normal_pieces, np.array([processor.get_score(i) for i in token_ids])
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._prefix = (
            SPACE_MARKER if processor.normalize("a").startswith(SPACE_MARKER) else ""
        )

        spans_words = any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
            for piece in normal_pieces
        )
        self._segments = SegmentEncoder(
            _no_segment_starts if spans_words else _find_word_starts, self._merge
        )

        self._surfaces = pa.array(
            [self._surface(i, pieces[i]) for i in token_ids], pa.large_binary()
        )
        self._is_prefixed = [
            bool(self._prefix) and piece[0] == SPACE_MARKER for piece in pieces
        ]

    def encode(self, texts: list[str], add_end: bool = True) -> pa.ListArray:
        normalized = pa.array(map(self._library.normalize, texts), pa.large_string())
        ids = self._segments.encode(
            normalized, self._library.eos_id() if add_end else None
        )
        if ids[0].values.to_numpy().tolist() != self._library.encode(
            texts[0], add_eos=add_end
        ):
            raise TokenizerMismatchError("a text is encoded differently by the library")
        return ids

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        rows = [self._known_ids(ids) for ids in id_lists]
        texts = [self._spell(ids) for ids in rows]
        if texts[0] != self._library.decode(self._without_controls(rows[0])):
            raise TokenizerMismatchError("ids are decoded differently by the library")
        return texts

    def _merge(self, uncached_segments: pa.Array) -> pa.ListArray:
        segments = uncached_segments.to_pylist()
        is_short = np.fromiter(map(len, segments), np.int64) <= _SHORT_SEGMENT_LENGTH
        short_indices = np.flatnonzero(is_short)
        long_indices = np.flatnonzero(~is_short)
        symbols, segment_indices = self._agenda.merge_short(
            [segments[i] for i in short_indices.tolist()]
        )
        long_symbols = [self._agenda.merge_long(segments[i]) for i in long_indices]
        symbols = np.concatenate([symbols, flatten_ids(long_symbols)])
        segment_indices = np.concatenate(
            [
                short_indices[segment_indices],
                long_indices.repeat(list(map(len, long_symbols))),
            ]
        )

        order = np.argsort(segment_indices, kind="stable")
        ids, segment_indices = self._fall_back(symbols[order], segment_indices[order])
        if not np.array_equal(ids, self._by_library(segments)):
            raise TokenizerMismatchError("a word is encoded differently by the library")
        return split_ids(ids, np.bincount(segment_indices, minlength=len(segments)))

    def _by_library(self, segments: list[str]) -> np.ndarray:
        """Return reference ids from sentencepiece, which adds the prefix only to non-empty text."""
        unprefixed = [segment.removeprefix(self._prefix) for segment in segments]
        prefix_ids = [self._library.piece_to_id(SPACE_MARKER)]
        return flatten_ids(
            [
                ids or prefix_ids
                for ids in self._library.encode(unprefixed, num_threads=1)
            ]
        )

    def _fall_back(
        self, symbols: np.ndarray, segment_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters, or emit one UNK id per run if unsupported."""
        is_oov = symbols >= self._agenda.size
        if self._byte_ids[0] == self._library.unk_id():
            continues_run = np.append(
                False,
                is_oov[1:]
                & is_oov[:-1]
                & (segment_indices[1:] == segment_indices[:-1]),
            )
            return (
                np.where(is_oov, self._byte_ids[0], symbols)[~continues_run],
                segment_indices[~continues_run],
            )
        oov_bytes = [
            chr(code_point).encode()
            for code_point in (symbols[is_oov] - self._agenda.size).tolist()
        ]
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_oov] = list(map(len, oov_bytes))
        ids = symbols.repeat(token_counts)
        ids[is_oov.repeat(token_counts)] = self._byte_ids[
            np.frombuffer(b"".join(oov_bytes), np.uint8)
        ]
        return ids, segment_indices.repeat(token_counts)

    def _surface(self, token_id: int, piece: str) -> bytes:
        if self._library.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        if self._library.is_control(token_id) or self._library.is_unknown(token_id):
            return self._library.decode([token_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()

    def _known_ids(self, id_list: pa.ListScalar) -> np.ndarray:
        ids = (
            id_list.values.drop_null().to_numpy()
            if id_list.is_valid
            else np.empty(0, np.int32)
        )
        return np.where(
            (ids >= 0) & (ids < self._agenda.size), ids, self._library.unk_id()
        )

    def _without_controls(self, ids: np.ndarray) -> list[int]:
        return [
            token_id
            for token_id in ids.tolist()
            if not self._library.is_control(token_id)
        ]

    def _spell(self, ids: np.ndarray) -> str:
        first_id = next(
            (i for i in map(int, ids) if not self._library.is_control(i)), None
        )
        if first_id is None:
            return ""
        data = texts_to_buffers(self._surfaces.take(ids))[0][
            int(self._is_prefixed[first_id]) :
        ].tobytes()
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first byte in each run of space markers."""
    first, second, third = SPACE_MARKER.encode()
    is_start = np.zeros(len(data), bool)
    is_start[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_start[3:] &= ~is_start[:-3]
    return is_start


def _no_segment_starts(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)
