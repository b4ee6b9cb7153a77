"""Per-document, word-level computations for substring deduplication.

A passage is `passage_words` consecutive words, identified by the position of its first word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starmill.llm.words import (
    HASH_BASE,
    count_covering_ranges,
    hash_words_batch,
    compute_rolling_hashes,
    count_flags_per_window,
    hash_words,
)

_POSITION_MASK = np.uint64(2**32 - 1)
_NON_BOUNDARY_BIT = np.uint64(2**63)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for near-duplicate passage matching.

    Two passages are a candidate pair if at least `enough_hashes` of their `hashes` MinHash values
    match. They are near duplicates if their shingle sets reach the Jaccard `similarity` threshold.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    enough_hashes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.passage_words <= 4096:
            raise ValueError("need 1 <= shingle_words <= passage_words <= 4096")
        if not (
            1 <= self.enough_hashes <= self.hashes <= 256 and 0 < self.similarity <= 1
        ):
            raise ValueError(
                "need 1 <= enough_hashes <= hashes <= 256 and 0 < similarity <= 1"
            )

    @property
    def span(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1

    def shingles(self, text: str) -> np.ndarray:
        return compute_rolling_hashes(hash_words(text), self.shingle_words)

    def shingles_of_each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the `shingles` of each text, hashing all texts in one batch."""
        word_hashes, ends = hash_words_batch(texts)
        shingles = compute_rolling_hashes(word_hashes, self.shingle_words)
        for start, end in pairwise([0, *ends.tolist()]):
            yield shingles[start : max(start, end - self.shingle_words + 1)]


class CompactWindows(NamedTuple):
    """Ranges of passages that share a MinHash value. In the text at index `owner`, passages `first`
    through `last` all take their `min_hash` from the shingle at `centre`."""

    owner: np.ndarray
    min_hash: np.ndarray
    first: np.ndarray
    centre: np.ndarray
    last: np.ndarray


def build_compact_windows(
    texts: Sequence[str] | pa.Array, rule: PassageMatchConfig
) -> Iterator[CompactWindows]:
    """For each hash function, yield compact windows that cover every passage of the texts once.

    In the Cartesian tree of the hashed shingles, a node is the minimum of every range within its
    subtree that contains it. Only about 2 in `span` subtrees are large enough to hold a passage.
    All texts share one tree: text boundaries rank lowest, so no shingle's subtree crosses one.

    A window is skipped if its words duplicate two earlier windows of the same text, so a periodic
    text costs no more than its first two repetitions.
    """
    word_hashes, boundaries = hash_words_batch(pa.array(texts, pa.large_string()))
    delimited_words = np.insert(word_hashes, boundaries, 0)
    sizes = np.diff(boundaries, prepend=0) + 1
    ends = np.cumsum(sizes)
    shingles = compute_rolling_hashes(delimited_words, rule.shingle_words)
    passage_hashes = compute_rolling_hashes(delimited_words, rule.passage_words)
    positions = np.arange(len(shingles))
    in_text = positions + rule.shingle_words < ends.repeat(sizes)[: len(shingles)]

    for seed in range(rule.hashes):
        hashes = shingles * np.uint64(xxh3_64_intdigest(b"", seed) | 1)
        ranks = (
            hashes >> 1 & ~_POSITION_MASK | _NON_BOUNDARY_BIT
        ) * in_text | positions.view(np.uint64)
        roots = _find_large_subtree_roots(ranks, rule.span)
        left, right = _find_subtree_bounds(roots, ranks[roots], len(ranks), rule.span)
        left, roots, right = (values[in_text[roots]] for values in (left, roots, right))
        first = np.maximum(left, roots - rule.span + 1)
        last = np.minimum(roots, right - rule.span + 1)

        text_idx = np.searchsorted(ends, roots, "right")
        text_width_key = (text_idx << 16 | last - first).view(np.uint64)
        prev_duplicate = find_previous_occurrences(
            (
                (passage_hashes[first] * HASH_BASE + passage_hashes[last]) * HASH_BASE
                + text_width_key
            )
            * HASH_BASE
        )
        keep_mask = (prev_duplicate < 0) | (prev_duplicate[prev_duplicate] < 0)
        text_start = (ends - sizes)[text_idx]
        columns = (
            text_idx,
            hashes[roots],
            first - text_start,
            roots - text_start,
            last - text_start,
        )
        yield CompactWindows(*(values[keep_mask] for values in columns))


def _find_large_subtree_roots(ranks: np.ndarray, span: int) -> np.ndarray:
    """Return the nodes with a subtree size of at least `span`, i.e. the sliding-window minima."""
    if len(ranks) < span:
        return np.empty(0, np.int64)
    minima, width = ranks, 1
    while width < span:
        step = min(width, span - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima[np.append(True, minima[1:] != minima[:-1])] & _POSITION_MASK).view(
        np.int64
    )


def _find_subtree_bounds(
    nodes: np.ndarray, ranks: np.ndarray, length: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's Cartesian subtree bounds, exact up to `max_distance` from the node.

    Every ancestor of a large subtree's root is also such a root, so `nodes` determines the bounds.
    """
    mirrored = _find_left_ancestors(length - 1 - nodes[::-1], ranks[::-1], max_distance)
    return (
        _find_left_ancestors(nodes, ranks, max_distance) + 1,
        length - 2 - mirrored[::-1],
    )


def _find_left_ancestors(
    nodes: np.ndarray, ranks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the position of each node's nearest left ancestor, or -1 if it has none.

    Uses vectorized pointer jumping: a node whose candidate has a higher rank takes that candidate's
    pointer. The search stops early at a candidate `max_distance` or more away and returns it.
    """
    ancestors = np.arange(len(nodes)) - 1
    active = np.arange(1, len(nodes))
    while len(active):
        candidates = ancestors[active]
        in_range = (candidates >= 0) & (
            nodes[active] - nodes[candidates] < max_distance
        )
        active = active[in_range & (ranks[candidates] > ranks[active])]
        ancestors[active] = ancestors[ancestors[active]]
    return np.append(nodes, -1)[ancestors]


def find_overlapping_ranges(
    first: np.ndarray, last: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ranges covering exactly the positions in at least `min_depth` input ranges."""
    starts = np.sort(first)[min_depth - 1 :]
    ends = np.sort(last)[: len(starts)]
    return starts[starts <= ends], ends[starts <= ends]


def compare_aligned_passages(
    left: np.ndarray, right: np.ndarray, rule: PassageMatchConfig
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Compare the passages at matching offsets in two shingle arrays of equal length.

    Returns the indices of near duplicates; their start and end word offsets, trimmed of unshared
    words at either end; and the indices of exact duplicates.
    """
    aligned_counts = count_flags_per_window(left == right, rule.span)
    (exact_idx,) = (aligned_counts == rule.span).nonzero()
    if len(exact_idx) == len(aligned_counts):
        return exact_idx, (exact_idx, exact_idx + rule.passage_words), exact_idx
    interleaved = np.empty(2 * len(left), left.dtype)
    interleaved[::2], interleaved[1::2] = left, right
    earlier, later = _find_duplicate_hash_pairs(interleaved)
    similar_idx = _flag_similar_passages(
        interleaved, earlier, later, aligned_counts, rule
    )
    if not len(similar_idx):
        return similar_idx, (similar_idx, similar_idx), exact_idx
    sorted_right = np.sort(right)
    (mismatch_idx,) = (left != right).nonzero()
    is_shared = np.ones(len(left), bool)
    mismatches = left[mismatch_idx]
    is_shared[mismatch_idx] = (
        sorted_right.take(sorted_right.searchsorted(mismatches), mode="clip")
        == mismatches
    )
    (shared_idx,) = is_shared.nonzero()
    starts = shared_idx[shared_idx.searchsorted(similar_idx)]
    ends = (
        shared_idx[shared_idx.searchsorted(similar_idx + rule.span) - 1]
        + rule.shingle_words
    )
    return similar_idx, (starts, ends), exact_idx


def _flag_similar_passages(
    interleaved: np.ndarray,
    earlier: np.ndarray,
    later: np.ndarray,
    aligned_counts: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Return the indices of aligned passages that meet the Jaccard similarity threshold.

    `earlier` and `later` are the `_find_duplicate_hash_pairs` of the `interleaved` shingle arrays.
    `aligned_counts` is the number of position-wise shingle matches per passage. It equals the
    intersection size when no other shingle occurs twice within a pair of passages.
    """
    in_range = later - earlier < 2 * rule.span
    earlier = earlier[in_range]
    later = later[in_range]
    if (earlier >> 1 == later >> 1).all():
        intersection = aligned_counts
        union = 2 * rule.span - aligned_counts
    else:
        duplicate_counts = _count_contained_pairs(
            earlier >> 1, later >> 1, len(aligned_counts), rule.span
        )
        same_side_pairs = np.concatenate(
            [
                _find_duplicate_hash_pairs(interleaved[::2]),
                _find_duplicate_hash_pairs(interleaved[1::2]),
            ],
            axis=1,
        )
        intersection = duplicate_counts - _count_contained_pairs(
            *same_side_pairs, len(aligned_counts), rule.span
        )
        union = 2 * rule.span - duplicate_counts
    return (intersection / union >= rule.similarity).nonzero()[0]


def _count_contained_pairs(
    earlier: np.ndarray, later: np.ndarray, num_passages: int, span: int
) -> np.ndarray:
    """Count the position pairs that fall entirely within each passage."""
    in_range = later - earlier < span
    return count_covering_ranges(
        np.maximum(later[in_range] - (span - 1), 0), earlier[in_range] + 1, num_passages
    )


def find_previous_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the position of each hash's previous occurrence, or -1 if there is none."""
    earlier, later = _find_duplicate_hash_pairs(hashes)
    previous = np.full(len(hashes), -1)
    previous[later] = earlier
    return previous


def _find_duplicate_hash_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (earlier, later) positions of successive occurrences of the same hash.

    Positions are packed into the low bits because sorting values is much faster than an argsort.
    """
    position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_keys = hashes * HASH_BASE & ~position_mask | np.arange(
        len(hashes), dtype=np.uint64
    )
    sort_keys.sort()
    order = (sort_keys & position_mask).view(np.int64)
    ordered_hashes = hashes[order]
    (duplicate_idx,) = (ordered_hashes[1:] == ordered_hashes[:-1]).nonzero()
    return order[duplicate_idx], order[duplicate_idx + 1]
