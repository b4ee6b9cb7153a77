"""Tokenize texts by segment: a span, usually a word, whose boundaries no token can cross.

Most segments in a corpus are duplicates, so each worker encodes a segment once and caches its ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 3 << 20
REMEMBERED_SEGMENTS = 400_000
_UNCACHED_BATCH_SIZE = 20_000


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Text encoder that caches token ids for the first `REMEMBERED_SEGMENTS` distinct segments.

    `find_starts` returns a boolean mask of the UTF-8 bytes at which a segment may start, and
    `encode_uncached` returns the token ids for each segment in a batch of cache misses.
    """

    def __init__(
        self,
        find_starts: Callable[[np.ndarray], np.ndarray],
        encode_uncached: Callable[[pa.Array], pa.ListArray],
    ) -> None:
        self._opens = find_starts
        self._encode_new = encode_uncached
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Return the token ids for each text, appending `end_id` if provided."""
        segments, segment_offsets = self._split(texts)
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        uncached_ids = (
            self._encode_new(
                dict_array.dictionary[start : start + _UNCACHED_BATCH_SIZE]
            )
            for start in range(
                len(self._known), len(dict_array.dictionary), _UNCACHED_BATCH_SIZE
            )
        )
        lookup_table = pa.concat_arrays([self._ids, *uncached_ids])
        encoded_segments = lookup_table.take(dict_array.indices[len(self._known) :])
        self._known, self._ids = (
            dict_array.dictionary[:REMEMBERED_SEGMENTS],
            lookup_table[:REMEMBERED_SEGMENTS],
        )

        ids = encoded_segments.values.to_numpy()
        offsets = encoded_segments.offsets.to_numpy()[segment_offsets]
        if end_id is None:
            return split_ids(ids, np.diff(offsets))
        return split_ids(np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of segments and each text's offset into it, plus the end offset."""
        data, offsets = texts_to_buffers(texts)
        is_boundary = np.append(self._opens(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return buffers_to_texts(data, boundaries), np.searchsorted(boundaries, offsets)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their start offsets, plus the end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `texts_to_buffers` without copying or validating the bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `ids` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32, copy=False))


def flatten_ids(id_lists: Sequence[Sequence[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(id_lists), np.int32)
