"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no further cost. They are then
self-joined using a binary trie, partitioned into subtries across Spark tasks. Two fingerprints that
differ in at most d bits match on at least one of any d + 1 disjoint bit blocks, so they share the
subtrie keyed by that block. Subtries too large for a task are split recursively in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    size,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from starmill.llm.frames import settle, get_unused_column_name
from starmill.llm.workers import chunk_by_size, make_text_udf, ship_library
from starmill.operators.graph import connected_components
from starmill.operators.joins import lookup

FINGERPRINT_BITS = 64
SEED = 42
MAX_SUBTRIE_ROWS = 1 << 14
_HASH_BATCH_SIZE = 1 << 16


def find_near_duplicate_groups(
    documents: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, 64-bit `fingerprint` and `component_id` of every row.

    Fingerprints are linked if they differ in at most `max_distance` bits, and each connected
    component is labeled with its smallest id. Texts that are null or have no words get fingerprint
    0 and are linked normally. Duplicate rows are preserved. Rows with a null id are also linked;
    `component_id` is null if every id in the component is null.
    """
    groups = _assign_components(
        documents, max_distance, shingle_words, id_col, text_col
    )
    return groups.select(col("doc").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`.

    All rows tied for that id are kept, as are groups in which every id is null.
    """
    groups = _assign_components(
        documents, max_distance, shingle_words, id_col, text_col
    )
    key_col = get_unused_column_name(documents)
    duplicates = settle(
        groups.filter("NOT doc <=> component_id").select("doc", "variant").distinct()
    )
    is_duplicate = col(id_col).eqNullSafe(col(key_col)["doc"]) & (
        F.hash(text_col) == col(key_col)["variant"]
    )
    return documents.join(
        duplicates.select(struct("*").alias(key_col)).hint("merge"),
        is_duplicate,
        "anti",
    )


def _assign_components(
    documents: DataFrame,
    max_distance: int,
    shingle_words: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    fingerprint_text = partial(fingerprint, shingle_words=shingle_words)
    fingerprinted = settle(
        documents.select(
            col(id_col).alias("doc"),
            F.hash(text_col).alias("variant"),
            make_text_udf(documents.sparkSession, fingerprint_text, "long")(
                col(text_col)
            ).alias("fingerprint"),
        )
    )
    components = connected_components(
        find_spanning_edges(fingerprinted.select("fingerprint"), max_distance)
    )
    members = lookup(
        fingerprinted, components, {"fingerprint": "node"}, "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    component_ids = members.groupBy("component").agg(F.min("doc").alias("component_id"))
    return lookup(members, component_ids, "component")


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. Only ASCII letters are
    lowercased, and duplicate shingles are counted. A text shorter than a shingle forms one shingle.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, subtrie_rows: int = MAX_SUBTRIE_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    Subtries are limited to `subtrie_rows` rows, and no task emits more rows than it reads.
    """
    if max_distance < 0 or subtrie_rows < 2**max_distance:
        raise ValueError("max_distance must lie between 0 and log2(subtrie_rows)")
    ship_library(fingerprints.sparkSession)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(batch["leaves"].value_lengths(), subtrie_rows):
                subtries = batch["leaves"][chunk]
                leaves = subtries.flatten().to_numpy()
                pairs = trie_self_join(
                    leaves, subtries.value_lengths().to_numpy(), max_distance
                )
                roots = leaves[_find_component_roots(*pairs, len(leaves))]
                yield pa.record_batch(
                    {"a": leaves[roots != leaves], "b": roots[roots != leaves]}
                )

    levels = _partition_into_subtries(
        settle(fingerprints.distinct()), max_distance + 1, subtrie_rows
    )
    return (
        reduce(DataFrame.unionByName, levels)
        .groupBy("mask", "path")
        .agg(sort_array(collect_list("fingerprint")).alias("leaves"))
        .filter(size("leaves") > 1)
        .select("leaves")
        .mapInArrow(emit_edges, "a long, b long")
    )


def _partition_into_subtries(
    fingerprints: DataFrame, n_blocks: int, max_rows: int
) -> Iterator[DataFrame]:
    """Assign fingerprints to subtries keyed by `mask` (bits used so far) and `path` (their values).

    Each level uses more bits, so even the densest subtrie fits after a few levels. Only masks are
    collected to the driver, and their number depends only on `n_blocks` and `max_rows`.
    """
    subtrie_keys = ["mask", "path"]
    pending, masks = fingerprints.withColumn("mask", lit(0).cast("long")), [0]
    while True:
        child_masks = create_map(
            *(
                expr
                for mask in masks
                for expr in (
                    _signed_long_literal(mask),
                    _next_level_masks(mask, n_blocks),
                )
            )
        )
        assigned = pending.select(
            "fingerprint", explode(child_masks[col("mask")]).alias("mask")
        )
        assigned = assigned.withColumn("path", F.expr("fingerprint & mask"))
        oversized = settle(
            assigned.groupBy(*subtrie_keys).count().filter(col("count") > max_rows)
        )
        if oversized.isEmpty():
            yield assigned
            return
        yield lookup(assigned, oversized, subtrie_keys, "anti")
        pending = settle(lookup(assigned, oversized, subtrie_keys, "semi"))
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]


def _next_level_masks(mask: int, n_blocks: int) -> Column:
    unused_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return array(
        *(
            _signed_long_literal(mask | sum(unused_bits[block::n_blocks]))
            for block in range(n_blocks)
        )
    )


def _signed_long_literal(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("long")


def trie_self_join(
    leaves: np.ndarray, sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs within `max_distance`, for tries stored as consecutive sorted int64 runs.

    Each node is a range of leaves. All node pairs are traversed together, one bit at a time. Taking
    different branches adds 1 to a pair's Hamming distance, and pairs over the limit are pruned.
    """
    keys = leaves.view(np.uint64) ^ np.uint64(1 << 63)
    ends = np.cumsum(sizes)
    # Each column is a node pair; rows hold the bounds of both nodes and the accumulated distance.
    pairs = np.array(
        [ends - sizes, ends, ends - sizes, ends, np.zeros_like(ends)], np.int32
    )
    matches = [np.empty((2, 0), np.int32)]
    for bit in reversed(range(FINGERPRINT_BITS)):
        if not pairs.size:
            break
        cum_ones = np.zeros(len(keys) + 1, np.int32)
        np.cumsum(keys & np.uint64(1 << bit) > 0, out=cum_ones[1:])
        a, a_end, b, b_end, distances = pairs
        a_mid = a_end - (cum_ones[a_end] - cum_ones[a])
        b_mid = b_end - (cum_ones[b_end] - cum_ones[b])
        children = (
            [a, a_mid, b, b_mid, distances],
            [a_mid, a_end, b_mid, b_end, distances],
            [a, a_mid, b_mid, b_end, distances + 1],
            [a_mid, a_end, b, b_mid, distances + 1],
        )
        pairs = np.hstack(
            [_prune_node_pairs(np.array(child), max_distance) for child in children]
        )

        # Pairs of single leaves cannot branch further, so compute their distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaf_pairs = pairs[:, is_leaf_pair][[0, 2]]
        pairs = pairs[:, ~is_leaf_pair]
        matches.append(
            leaf_pairs[
                :,
                np.bitwise_count(keys[leaf_pairs[0]] ^ keys[leaf_pairs[1]])
                <= max_distance,
            ]
        )
    left, right = np.hstack(matches)
    return left, right


def _prune_node_pairs(pairs: np.ndarray, max_distance: int) -> np.ndarray:
    """Keep node pairs within `max_distance` where a leaf of the first precedes one of the second."""
    a, a_end, b, b_end, distances = pairs
    return pairs[
        :, (a < a_end) & (b < b_end) & (a + 1 < b_end) & (distances <= max_distance)
    ]


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        edge_roots = np.array([roots[left], roots[right]])
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
