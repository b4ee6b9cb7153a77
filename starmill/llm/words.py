"""NumPy helpers for tokenizing and hashing text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_digest

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd base of the polynomial rolling hash, which is computed modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: str) -> np.ndarray:
    return _hash_byte_strings(text.encode().split())


def hash_words_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated `hash_words` output for all texts, and each text's end offset.

    Each distinct word is hashed only once.
    """
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary())
    codes = words.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0).take(codes)
    ends = pc.list_value_length(tokens).to_numpy().cumsum()
    hashes = _hash_byte_strings(vocabulary.to_numpy(zero_copy_only=False)).take(
        codes[is_word]
    )
    return hashes, ends - np.flatnonzero(~is_word).searchsorted(ends)


def _hash_byte_strings(words: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def find_word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offset of each word, in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return find_true_runs(
        (code_points != 32) & ((code_points < 9) | (code_points > 13))
    )


def compute_rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values, in about log2(width) passes."""
    if len(values) < width:
        return values[:0]
    if width == 1:
        return values
    if width % 2:
        return (
            compute_rolling_hashes(values, width - 1)[:-1] * HASH_BASE
            + values[width - 1 :]
        )
    half_width = width // 2
    half_hashes = compute_rolling_hashes(values, half_width)
    return (
        half_hashes[:-half_width] * _hash_base_power(half_width)
        + half_hashes[half_width:]
    )


@cache
def _hash_base_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(HASH_BASE), exponent, 2**64))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true flags."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    (edges,) = (padded[1:] != padded[:-1]).nonzero()
    return edges[::2], edges[1::2]


def count_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Count the half-open ranges `[start, end)` that cover each of `length` positions."""
    start_counts = np.bincount(starts, minlength=length)[:length]
    return (start_counts - np.bincount(ends, minlength=length)[:length]).cumsum()


def count_flags_per_window(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the true flags in each sliding window of size `width`."""
    prefix_sums = np.zeros(len(flags) + 1, np.int64)
    prefix_sums[1:] = flags
    prefix_sums = prefix_sums.cumsum()
    return prefix_sums[width:] - prefix_sums[:-width]
