from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from starmill.llm import queries
from starmill.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_spanning_edges,
    trie_self_join,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    table,
    words_of,
)


def plain_fingerprint(text: str | None) -> int:
    words = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    bits = [
        f"{xxh64(' '.join(s).encode(), seed=42).intdigest():064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate signed fingerprints within a small Hamming distance of one of three centres."""
    rng = random.Random(seed)
    centres = [0, rng.getrandbits(64), rng.getrandbits(64)]
    masks = [1 << bit for bit in (0, 63, *rng.sample(range(1, 63), 14))]
    values = (rng.choice(centres) ^ sum(rng.sample(masks, 4)) for _ in range(count))
    return sorted({(value ^ rng.choice([0, *masks[:3]])) - 2**63 for value in values})


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "A b A b a B", " ".join(random_words(1, 70_000))],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text) % 2**64 == plain_fingerprint(text)


@settings(max_examples=60)
@given(st.integers(), st.integers(0, 4))
def test_trie_self_join_finds_each_pair_within_max_distance_once(seed, max_distance):
    tries = [
        make_clustered_fingerprints(seed, 80),
        make_clustered_fingerprints(seed, 1),
        make_clustered_fingerprints(seed, 30),
    ]
    leaves = [(trie_id, value) for trie_id, trie in enumerate(tries) for value in trie]
    matches = trie_self_join(
        np.concatenate(tries), np.array(list(map(len, tries))), max_distance
    )
    assert sorted(zip(*matches)) == [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(leaves), 2)
        if a[0] == b[0] and hamming_distance(a[1], b[1]) <= max_distance
    ]


def test_splitting_oversized_subtries_preserves_connected_components(spark):
    fingerprints = sorted({*make_clustered_fingerprints(5, 200), *range(0, 900, 7)})
    fingerprints_df = table(spark, zip(fingerprints * 2), "fingerprint long")
    edges = find_spanning_edges(fingerprints_df, 2, subtrie_rows=12).collect()
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, similar_pairs
    )


def test_transitive_near_duplicate_groups_match_brute_force(spark):
    words = random_words(1, 3100)
    texts = [" ".join(words[start : start + 3000]) for start in range(0, 100, 4)]
    hashes = dict(enumerate(map(plain_fingerprint, texts)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 2
    ]
    expected = brute_force_components(hashes, similar_pairs)
    assert any(
        hamming_distance(hashes[node], hashes[root]) > 2
        for node, root in expected.items()
    )
    groups_df = find_near_duplicate_groups(make_documents(spark, texts))
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected


def test_handles_nulls_duplicate_rows_and_duplicate_ids(spark):
    text, other_text, unique_text = (
        " ".join(random_words(seed, 50)) for seed in range(3)
    )
    rows = [
        (1, None),
        (2, " "),
        (3, text),
        (3, text),
        (4, text.replace("a", "A")),
        (4, other_text),
    ]
    docs_df = table(
        spark, [*rows, (None, text), (None, unique_text)], "doc_id long, text string"
    )
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    assert sorted(map(tuple, groups), key=str) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 3),
        (4, 4),
        (None, 3),
        (None, None),
    ]
    deduped_rows = sorted(map(tuple, drop_near_duplicates(docs_df).collect()), key=str)
    assert deduped_rows == [
        (1, None),
        (3, text),
        (3, text),
        (4, other_text),
        (None, unique_text),
    ]


def test_query_matches_brute_force(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    hashes = {row.doc_id: plain_fingerprint(row.text) for row in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 2
    ]
    components = brute_force_components(hashes, similar_pairs)
    assert sorted(queries.query_simhash_groups(spark, data_dir).collect()) == [
        (doc_id, f"{hashes[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(hashes)
    ]
