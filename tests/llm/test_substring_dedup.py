from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from starmill.llm import queries
from starmill.llm.passages import (
    PassageMatchConfig,
    build_compact_windows,
    compare_aligned_passages,
    find_overlapping_ranges,
)
from starmill.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    table,
    words_of,
)

SHORT_PASSAGE_RULE = PassageMatchConfig(
    passage_words=8, shingle_words=2, similarity=0.6
)


def find_exact_duplicate_positions(texts, passage_words):
    """Yield each text's word positions that fall in an exact duplicate of an earlier passage."""
    seen = set()
    for words in map(words_of, texts):
        duplicates = set()
        for start in range(len(words) - passage_words + 1):
            passage_hash = hash(tuple(words[start : start + passage_words]))
            if passage_hash in seen:
                duplicates.update(range(start, start + passage_words))
            seen.add(passage_hash)
        yield duplicates


def find_near_duplicate_positions(texts):
    """Yield each text's word positions to remove, comparing every passage with all earlier ones."""
    seen = []
    for doc_id, words in enumerate(map(words_of, texts)):
        shingles, duplicates = (
            list(zip(*(words[offset:] for offset in range(5)))),
            set(),
        )
        for start in range(len(words) - 49):
            current = set(shingles[start : start + 46])
            for location, earlier in seen:
                if (
                    location <= (doc_id, start - 50)
                    and len(current & earlier) / len(current | earlier) >= 0.8
                ):
                    shared = [
                        i for i in range(start, start + 46) if shingles[i] in earlier
                    ]
                    duplicates.update(range(shared[0], shared[-1] + 5))
            seen.append(((doc_id, start), current))
        full_passages = (
            range(i, i + 50)
            for i in duplicates
            if duplicates.issuperset(range(i, i + 50))
        )
        yield set().union(*full_passages)


def uppercase_word_at(words, index):
    return [*words[:index], words[index].upper(), *words[index + 1 :]]


def removed_positions(text, row) -> set[int]:
    spans = (
        (len(words_of(text[:a])), len(words_of(text[:b]))) for a, b in row.removed_spans
    )
    return {position for span in spans for position in range(*span)}


def run(spark, texts, *rule):
    return (
        remove_repeated_passages(make_documents(spark, texts), *rule)
        .orderBy("doc_id")
        .collect()
    )


@settings(max_examples=50)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=4))
def test_windows_cover_each_passage_once_with_its_min_hash(sizes):
    texts = [" ".join(random_words(seed, size)) for seed, size in enumerate(sizes)]
    for hash_index, windows in enumerate(
        build_compact_windows(texts, SHORT_PASSAGE_RULE)
    ):
        multiplier = np.uint64(xxh3_64_intdigest(b"", hash_index) | 1)
        assert [
            (doc_id, start, min_hash)
            for doc_id, min_hash, first, _, last in zip(*windows)
            for start in range(first, last + 1)
        ] == [
            (
                doc_id,
                start,
                (SHORT_PASSAGE_RULE.shingles(text) * multiplier)[
                    start : start + SHORT_PASSAGE_RULE.span
                ].min(),
            )
            for doc_id, text in enumerate(texts)
            for start in range(sizes[doc_id] - SHORT_PASSAGE_RULE.passage_words + 1)
        ]


def test_periodic_text_produces_few_windows():
    windows_per_hash = build_compact_windows(
        ["round and round " * 50_000], PassageMatchConfig()
    )
    assert sum(len(windows.owner) for windows in windows_per_hash) < 30


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(0, 6)), min_size=1),
    st.integers(1, 4),
)
def test_overlapping_ranges_match_brute_force(ranges, min_depth):
    starts, extents = np.array(ranges).T
    actual = {
        i
        for a, b in zip(*find_overlapping_ranges(starts, starts + extents, min_depth))
        for i in range(a, b + 1)
    }
    assert actual == {
        i for i in range(30) if sum(a <= i <= a + n for a, n in ranges) >= min_depth
    }


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=7, max_size=30)
)
def test_verification_uses_exact_jaccard_similarity(pairs):
    left, right = np.array(pairs, np.uint64).T
    aligned = [(left[i : i + 7], right[i : i + 7]) for i in range(len(left) - 6)]
    similar_starts, _, exact_starts = compare_aligned_passages(
        left, right, SHORT_PASSAGE_RULE
    )
    assert len(similar_starts) == sum(
        len({*a} & {*b}) / len({*a, *b}) >= 0.6 for a, b in aligned
    )
    assert exact_starts.tolist() == [
        i for i, (a, b) in enumerate(aligned) if (a == b).all()
    ]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    source = random_words(0, 700)
    edited = [*source[200:290], "changed", *source[291:380], "added", *source[380:470]]
    dissimilar = [
        f"new{i}" if i % 12 == 0 else word for i, word in enumerate(source[:150])
    ]
    inserts = [source[230:280], edited, source[600:649], dissimilar, source[::-1]]
    contexts = [
        (random_words(10 + i, 30), random_words(20 + i, 30))
        for i in range(len(inserts))
    ]
    texts = [
        source,
        *([*a, *insert, *b] for (a, b), insert in zip(contexts, inserts)),
        source,
    ]
    expected = [source, *([*a, *b] for a, b in contexts[:2]), *texts[3:6], []]
    rows = run(
        spark, [("\n " if i % 2 else " ").join(words) for i, words in enumerate(texts)]
    )
    assert [words_of(row.text) for row in rows] == expected


def test_finds_source_when_earlier_texts_contain_all_its_shingles(spark):
    passage = random_words(0, 60)
    shingle_docs = [
        [*random_words(i + 1, 50), *passage[i : i + 5], *random_words(-i - 99, 50)]
        for i in range(56)
    ]
    partial_docs = [
        [*random_words(70, 50), *passage[:40]],
        [*passage[20:], *random_words(71, 50)],
    ]
    texts = [
        " ".join(words) for words in (*shingle_docs, *partial_docs, passage, passage)
    ]
    assert [row.text for row in run(spark, texts)] == [*texts[:-1], ""]


def edit_chain(seed):
    first = random_words(seed, 60)
    second = uppercase_word_at(uppercase_word_at(first, 12), 20)
    third = uppercase_word_at(second, 40)
    return [first, second, third, uppercase_word_at(third, 30)]


def stock_lines(seed):
    lines = [random_words(seed + i, 20) for i in range(3)]
    partial_docs = [
        [*random_words(seed + 3 + i, 35), *line] for i, line in enumerate(lines)
    ]
    source = [word for line in lines for word in line]
    return [
        *partial_docs,
        source,
        uppercase_word_at(source, 30),
        uppercase_word_at(uppercase_word_at(source, 15), 45),
    ]


def edits_in_one_text(seed):
    first, second, third, _ = edit_chain(seed)
    return [first, [*second, *random_words(seed + 1, 10), *third]]


@pytest.mark.parametrize("family", [edit_chain, stock_lines, edits_in_one_text])
def test_removes_near_duplicates_when_earlier_texts_share_their_min_hashes(
    spark, family
):
    families = [
        [" ".join(words) for words in family(seed)] for seed in range(0, 400, 10)
    ]
    texts = [text for members in families for text in members]
    expected = [
        positions
        for members in families
        for positions in find_near_duplicate_positions(members)
    ]
    assert sum(map(bool, expected)) >= len(families)
    assert list(map(removed_positions, texts, run(spark, texts))) == expected


@pytest.mark.parametrize("enough_hashes", [1, 3])
def test_removes_all_exact_duplicates_with_small_vocabulary(spark, enough_hashes):
    rng = random.Random(enough_hashes)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(60)]
    rows = run(spark, texts, PassageMatchConfig(8, 3, 1.0, 3, enough_hashes))
    for text, row, duplicates in zip(
        texts, rows, find_exact_duplicate_positions(texts, 8)
    ):
        assert removed_positions(text, row) >= duplicates


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = " ".join(random_words(1, 200_000))
    short_repeat_text = " ".join(
        [*random_words(2, 60), *["ha"] * 12, *random_words(3, 60)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        short_repeat_text,
        long_text,
        f"new {long_text} end",
        "again " * 500_000,
    ]
    changed = {
        row.doc_id: row.text
        for row in run(spark, texts)
        if row.text != texts[row.doc_id]
    }
    assert changed == {9: "same", 10: "line of text", 14: "new end", 15: "again"}


def test_handles_null_and_duplicate_ids(spark):
    text = " ".join(random_words(1, 60))
    other_text = " ".join(random_words(2, 60))
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (2, other_text)]
    result_df = remove_repeated_passages(table(spark, rows, "doc_id long, text string"))
    assert sorted(
        map(tuple, result_df.select("doc_id", "text").collect()), key=str
    ) == sorted([*rows[:3], (2, ""), (2, ""), rows[5]], key=str)


def test_query_removes_all_exact_duplicates_with_few_false_positives(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    texts = [row.text for row in docs]
    rows = queries.query_passage_dedup(spark, data_dir).orderBy("doc_id").collect()
    seen_shingles = set()
    for text, row, duplicates in zip(
        texts, rows, find_exact_duplicate_positions(texts, 50), strict=True
    ):
        words, removed, matched = words_of(text), removed_positions(text, row), set()
        for i, shingle in enumerate(zip(*(words[offset:] for offset in range(5)))):
            matched.update(range(i, i + 5) if shingle in seen_shingles else ())
            seen_shingles.add(shingle)
        assert duplicates <= removed and len(removed - matched) <= 0.1 * len(removed)
        assert row.n_removed_words == len(removed)
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row.text == text
