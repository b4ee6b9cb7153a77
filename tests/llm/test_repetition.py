from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.repetition import (
    RepetitionThresholds,
    drop_repetitive,
    judge_repetition,
    measure,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    random_words,
    words_of,
)


def brute_force_repetition_metrics(text: str | None) -> dict:
    words = words_of(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))
    duplicate_lines = [
        line for i, line in enumerate(lines) if words_of(line) and line in lines[:i]
    ]

    def compute_char_share(starts, n):
        covered = {start + k for start in starts for k in range(n)}
        return sum(len(words[i]) for i in covered) / (word_chars or 1)

    expected = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len("".join(words_of(" ".join(duplicate_lines))))
        / (word_chars or 1),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        repeated = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        if n == 5:
            expected["n_repeat_words"] = len(
                {i + k for i in repeated for k in range(n)}
            )
        if n < 5:
            top_ngram = max(
                ngrams,
                key=lambda ngram: (counts[ngram], len("".join(ngram))),
                default=None,
            )
            expected[f"top_{n}gram_share"] = compute_char_share(
                [i for i in repeated if ngrams[i] == top_ngram], n
            )
        else:
            later_occurrences = [i for i in repeated if ngrams.index(ngrams[i]) < i]
            expected[f"dup_{n}gram_share"] = compute_char_share(later_occurrences, n)
    return expected


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(["a ", "bb ", "é#\n", "a\n", "\n", " \t", "🙂 "]), max_size=80
    )
)
def test_metrics_match_brute_force(fragments):
    text = "".join(fragments)
    assert measure(text, RepetitionThresholds()) == pytest.approx(
        brute_force_repetition_metrics(text)
    )


def test_edge_case_metrics_match_brute_force(spark):
    for row in judge_repetition(make_documents(spark, EDGE_CASE_TEXTS)).collect():
        expected = brute_force_repetition_metrics(row.text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_each_rule_rejects_its_repetition_pattern(spark):
    ngram, long_word = random_words(1, 5), "w" * 300
    texts = [
        " ".join(random_words(2, 10)),
        " ".join(random_words(2, 9)),
        " ".join([*ngram, *random_words(3, 40), *ngram]),
        " ".join([*ngram, *random_words(3, 39), *ngram]),
        " ".join(f"buy now {word}" for word in random_words(4, 30)),
        "\n".join([long_word, " ".join(random_words(5, 30)), long_word]),
    ]
    docs_df = make_documents(spark, texts)
    rows = judge_repetition(docs_df).orderBy("doc_id").collect()
    assert [(row.base_failed, row.kept, row.exceeded) for row in rows] == [
        (False, True, []),
        (True, False, []),
        (False, True, []),
        (True, False, ["top_4gram_share"]),
        (False, False, ["top_2gram_share"]),
        (False, False, ["dup_line_share"]),
    ]
    assert sorted(drop_repetitive(docs_df).collect()) == [(0, texts[0]), (2, texts[2])]


def test_query_matches_brute_force_in_one_pass_without_shuffle(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    result_df = queries.query_repetition_verdicts(spark, data_dir)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force_repetition_metrics(texts[row.doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
    assert sum(row.kept for row in rows) > 0.98 * sum(
        not row.base_failed for row in rows
    )
