"""Pack tokenized documents into training sequences of several context sizes.

The method follows Yao et al., "Hierarchical Balance Packing" (2025). Texts are tokenized once,
map-side, and split into pieces no longer than the largest context size. A single shuffle
hash-partitions the pieces into fixed-size pools, and each pool is packed independently. This avoids
skew from long documents, dominant sources and duplicate rows, and keeps task retries deterministic.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from starmill.llm.byte_pairs import (
    byte_pair_encoder,
    validate_tokenizer_definition,
    get_vocab_size,
)
from starmill.llm.segments import CHUNK_BYTES, texts_to_buffers
from starmill.llm.workers import (
    release_memory,
    iter_with_memory_release,
    ship_library,
    chunk_texts,
    sanitize_text,
)

# Sequence and step ids hold the pool id in the high bits and a per-pool index in these low bits.
_POSITION_BITS = 32


class Piece(NamedTuple):
    """A slice of `length` token ids from a pool's `row`, starting at offset `skip`."""

    length: int
    row: int
    skip: int = 0


@dataclass
class Window:
    """A training sequence being packed."""

    size: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    @property
    def gap(self) -> int:
        return self.size - self.used

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    *,
    step_tokens: int = 16_384,
    pool_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id` and pack the tokens, returning one row per piece.

    - `doc_id`, `doc_tokens`, and the piece's `start` and `length` in the document
    - `ids`: the piece's token ids, as little-endian unsigned 32-bit integers
    - `sequence_id`, its `context_size` (one of `tiers`) and the piece's `offset` in the sequence
    - `step_id`: groups sequences of equal size and similar attention cost, up to `step_tokens`

    Each pool holds about `pool_bytes` of text, and all but one of its sequences are exactly full.
    Sequence and step ids are unique but not consecutive. Null text is treated as empty and yields
    only `end_id`. Every row is a document, even if its id is null or duplicated. Pieces of equal
    length are ordered by id and start, so the result is independent of partitioning, except that
    rows with the same id and text are salted by their partition and occurrence within it.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive context sizes")
    spark, tiers = documents_df.sparkSession, sorted(set(tiers))
    definition = Path(tokenizer_path).read_text("utf-8")
    validate_tokenizer_definition(definition)
    ship_library(spark)
    id_type = np.dtype(
        "<u2" if max(get_vocab_size(definition) - 1, end_id) < 2**16 else "<u4"
    )

    total_bytes = (
        documents_df.agg(F.sum(zeroifnull(octet_length(text_col)) + 1)).first()[0] or 1
    )
    texts_df = documents_df.select(
        col(id_col).cast("long").alias("doc_id"),
        sanitize_text(col(text_col)).alias("text"),
    ).withColumn("row_hash", xxhash64("doc_id", "text"))
    tokenizer = spark.sparkContext.broadcast(definition)
    pieces_df = texts_df.mapInArrow(
        partial(
            _tokenize,
            tokenizer=tokenizer,
            end_id=end_id,
            longest=tiers[-1],
            id_type=id_type,
        ),
        "doc_id long, doc_tokens long, start long, ids binary, salt long",
    )

    def pack_group(pool: pa.Table) -> pa.Table:
        packed = _pack_pool(pool, tiers, step_tokens, id_type)
        release_memory()
        return packed

    pool_id = pmod(
        xxhash64("doc_id", "start", "ids", "salt"),
        lit(math.ceil(total_bytes / pool_bytes)),
    )
    return (
        pieces_df.withColumn("pool", pool_id)
        .drop("salt")
        .groupBy("pool")
        .applyInArrow(
            pack_group,
            "doc_id long, doc_tokens long, start long, length long, ids binary, "
            "sequence_id long, context_size long, offset long, step_id long",
        )
    )


def assemble_sequences(pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with its piece `lengths` and `ids` padded to context size."""
    sequences_df = pieces_df.groupBy("step_id", "sequence_id", "context_size").agg(
        sort_array(collect_list(struct("offset", "length")))["length"].alias("lengths"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padding = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
    return sequences_df.withColumn(
        "ids", expr(f"rpad(ids, int(4 * context_size), {padding})")
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast[str],
    end_id: int,
    longest: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encoder = byte_pair_encoder(tokenizer.value)
    hash_counts = Counter()
    for batch in iter_with_memory_release(batches):
        salts = pa.array(
            _generate_salts(batch["row_hash"].to_pylist(), hash_counts), pa.int64()
        )
        for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
            ids = encoder.encode(batch["text"][chunk], end_id)
            token_counts = ids.value_lengths().to_numpy().astype(np.int64)
            row_indices, starts = np.array(
                [
                    (row, start)
                    for row, count in enumerate(token_counts)
                    for start in range(0, count, longest)
                ]
            ).T
            lengths = np.minimum(longest, token_counts[row_indices] - starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(row_indices),
                    "doc_tokens": token_counts[row_indices],
                    "start": starts,
                    "ids": _to_binary_array(
                        ids.values.to_numpy().astype(id_type), lengths
                    ),
                    "salt": salts[chunk].take(row_indices),
                }
            )
            release_memory()
        del batch


def _generate_salts(
    row_hashes: Sequence[int], hash_counts: Counter[int]
) -> Iterator[int | None]:
    """Yield None for a row's first occurrence in a partition and a unique salt for each duplicate.

    Duplicates are interchangeable, so a retried task assigns the same salts in any read order.
    """
    partition_id = TaskContext.get().partitionId()
    for row_hash in row_hashes:
        yield (
            partition_id << _POSITION_BITS | hash_counts[row_hash]
            if row_hash in hash_counts
            else None
        )
        hash_counts[row_hash] += 1


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    byte_offsets = (np.concatenate([[0], np.cumsum(lengths)]) * ids.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _pack_pool(
    pool: pa.Table, tiers: list[int], step_tokens: int, id_type: np.dtype
) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    lengths = pc.binary_length(pool["ids"]).to_numpy() // id_type.itemsize
    placements = []
    step_windows = balance_steps(plan_windows(lengths.tolist(), tiers), step_tokens)
    for sequence_idx, (step, window) in enumerate(step_windows):
        offset = 0
        for piece in window.pieces:
            placements.append((*piece, sequence_idx, window.size, offset, step))
            offset += piece.length
    length, row, skip, sequence_idx, context_size, offset, step = np.array(placements).T

    data, byte_offsets = texts_to_buffers(pool["ids"].combine_chunks())
    ids = data.view(id_type)
    starts = byte_offsets[row] // id_type.itemsize + skip
    packed_ids = np.concatenate(
        [ids[a:b] for a, b in zip(starts, starts + length)], dtype="<u4"
    )
    base_id = pool["pool"][0].as_py() << _POSITION_BITS
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(row),
            "doc_tokens": pool["doc_tokens"].take(row),
            "start": pool["start"].to_numpy()[row] + skip,
            "length": length,
            "ids": _to_binary_array(packed_ids, length),
            "sequence_id": base_id + sequence_idx,
            "context_size": context_size,
            "offset": offset,
            "step_id": base_id + step,
        }
    )


def plan_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Assign each piece to the smallest tier that fits it, then pack each tier into windows.

    `tiers` must be ascending. The largest tier is packed first. Its gaps are filled with whole
    pieces from smaller tiers where possible, and only then by splitting a piece.
    """
    pending = sorted(Piece(length, row) for row, length in enumerate(lengths))
    planned_windows = []
    for tier_size, lower_tier_size in reversed(list(zip(tiers, [0, *tiers]))):
        split = bisect_right(pending, (lower_tier_size, math.inf))
        windows = _pack_best_fit(pending[split:], tier_size)
        pending = pending[:split]
        for window in windows:
            _fill_with_whole_pieces(window, pending)
        planned_windows += _fill_window_gaps(windows, pending)
    for window in planned_windows:
        window.size = tiers[bisect_left(tiers, window.used)]
    return planned_windows


def _pack_best_fit(sorted_pieces: list[Piece], context_size: int) -> list[Window]:
    """Bin-pack pieces using best-fit decreasing. The input must be sorted by ascending length."""
    windows: list[Window] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(sorted_pieces):
        gap_idx = bisect_left(gaps, (piece.length, 0))
        if gap_idx == len(gaps):
            window_idx = len(windows)
            windows.append(Window(context_size))
        else:
            window_idx = gaps.pop(gap_idx)[1]
        windows[window_idx].add(piece)
        insort(gaps, (windows[window_idx].gap, window_idx))
    return windows


def _fill_with_whole_pieces(window: Window, pending: list[Piece]) -> None:
    while num_fitting := bisect_right(pending, (window.gap, math.inf)):
        window.add(pending.pop(num_fitting - 1))


def _fill_window_gaps(windows: list[Window], pending: list[Piece]) -> Iterator[Window]:
    """Fill each window to capacity, repacking the emptiest windows once `pending` is exhausted."""
    remaining = deque(sorted(windows, key=lambda window: window.gap))
    while remaining:
        window = remaining.popleft()
        _fill_with_split_piece(window, pending)
        while window.gap and remaining:
            pieces_to_repack = sorted(remaining.pop().pieces)
            _fill_with_split_piece(window, pieces_to_repack)
            remaining += _pack_best_fit(pieces_to_repack, window.size)
        yield window


def _fill_with_split_piece(window: Window, pending: list[Piece]) -> None:
    _fill_with_whole_pieces(window, pending)
    if window.gap and pending:
        length, row, skip = pending.pop()
        insort(pending, Piece(length - window.gap, row, skip + window.gap))
        window.add(Piece(window.gap, row, skip))


def balance_steps(
    windows: list[Window], step_tokens: int
) -> Iterator[tuple[int, Window]]:
    """Group windows into steps of equal context size and similar cost to balance device load."""
    step = -1
    sorted_windows = sorted(
        windows, key=lambda window: (window.size, window.attention_cost)
    )
    for context_size, tier_windows in groupby(
        sorted_windows, key=lambda window: window.size
    ):
        for window_idx, window in enumerate(tier_windows):
            step += window_idx % max(1, step_tokens // context_size) == 0
            yield step, window
