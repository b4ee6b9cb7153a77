"""Apply BPE merges to adjacent symbols, highest score first, breaking ties by leftmost position."""

from __future__ import annotations

import heapq
import sys
from collections.abc import Mapping

import numpy as np

_NO_MERGE_RANK = np.int64(2**30)


class MergeQueue:
    """Apply a vocabulary's merges in priority order.

    A symbol is a piece id, or `size` plus the code point for an out-of-vocabulary character.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        self.size = len(scores)
        self._of_character = np.arange(sys.maxunicode + 1) + self.size
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self._of_character[ord(piece)] = piece_id

        def get_symbol(part: str) -> int | None:
            return (
                int(self._of_character[ord(part)]) if len(part) == 1 else ids.get(part)
            )

        # Equal scores share a rank, so ties are broken by position.
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._merges = {2**62: (int(_NO_MERGE_RANK), 0)}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                left = get_symbol(piece[:split])
                right = get_symbol(piece[split:])
                if left is not None and right is not None:
                    self._merges[left << 32 | right] = ranks[piece_id], piece_id
        self._pairs = np.array(sorted(self._merges))
        self._ranks, self._pieces = np.array(
            [self._merges[p] for p in self._pairs.tolist()]
        ).T

    def symbols(self, text: str) -> np.ndarray:
        return self._of_character[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def merge_long(self, segment: str) -> list[int]:
        """Return the merged symbols of one segment of any length, using a heap of candidates."""
        symbols = [*self.symbols(segment).tolist(), -1]
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int]] = []

        def get_pair_key(left: int) -> int:
            return symbols[left] << 32 | symbols[next_idx[left]]

        def push_candidate(left: int) -> None:
            if left >= 0 and (pair_key := get_pair_key(left)) in self._merges:
                heapq.heappush(heap, (self._merges[pair_key][0], left, pair_key))

        for left in range(len(segment)):
            push_candidate(left)
        while heap:
            _, left, pair_key = heapq.heappop(heap)
            if get_pair_key(left) == pair_key:
                right = next_idx[left]
                symbols[left], symbols[right] = self._merges[pair_key][1], -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

    def merge_short(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbols of many short segments and each symbol's segment index.

        `merge_rows` holds the merge table row for the pair starting at each symbol. On each pass,
        every segment merges its best pair and looks up the two new adjacent pairs. Segments with
        no merges left are removed from the batch.
        """
        symbols = self.symbols("".join(segments))
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        segment_ids = np.arange(len(segments))
        merge_rows = self._entries(symbols, np.roll(symbols, -1))
        done_symbols = [symbols[:0]]
        done_segment_ids = [segment_ids[:0]]
        while len(segment_ids):
            ends = np.cumsum(lengths)
            merge_rows[ends - 1] = -1
            sort_keys = self._ranks[merge_rows] << 32 | np.arange(len(symbols))
            best_keys = np.minimum.reduceat(sort_keys, ends - lengths)
            has_merge = best_keys >> 32 < _NO_MERGE_RANK
            keep_mask = np.repeat(has_merge, lengths)
            done_symbols.append(symbols[~keep_mask])
            done_segment_ids.append(
                np.repeat(segment_ids[~has_merge], lengths[~has_merge])
            )

            pos = best_keys[has_merge] & 0xFFFFFFFF
            symbols[pos] = self._pieces[merge_rows[pos]]
            merge_rows[pos - 1] = self._entries(symbols[pos - 1], symbols[pos])
            merge_rows[pos] = self._entries(
                symbols[pos], symbols.take(pos + 2, mode="wrap")
            )
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            merge_rows = merge_rows[keep_mask]
            segment_ids = segment_ids[has_merge]
            lengths = lengths[has_merge] - 1
        return np.concatenate(done_symbols), np.concatenate(done_segment_ids)

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge table row, or -1 (the sentinel row) if it has no merge."""
        pair_keys = left << 32 | right
        rows = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[rows] == pair_keys, rows, -1)
