"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.url_filter import UrlRule, UrlVocabulary, classify_urls
from tests.llm.support import get_physical_plan, table

SMALL_VOCABULARY = UrlVocabulary(strict=["ab"], soft=[("a", 1), ("bc", 1), ("cab", 1)])

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "casino.test/": ("", "", None, "block"),
    "http://a.example.net": ("a.example.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "HTTP://É.Example.NET/en/X?q=/#f": (
        "É.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.com?x=http://example.com/de/": ("example.com", "", None, "allow"),
    "http://example.com/de/\n#": ("example.com", "/de/\n", "example.com/de/", "block"),
    "http://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", "allow"),
    "http://x.test/%43asino777": ("x.test", "/%43asino777", None, "block"),
    "http://freebets.test/": ("freebets.test", "/", None, "block"),
    "http://bets.test/bets/bets": ("bets.test", "/bets/bets", None, "allow"),
    "http://free.test/track": ("free.test", "/track", None, "allow"),
    "http://essex.test/specialist/alphabet": (
        "essex.test",
        "/specialist/alphabet",
        None,
        "allow",
    ),
    "http://x.test/?" + "bet" * 200_000: ("x.test", "/", None, "allow"),
}


def test_rules_take_precedence_over_vocabulary(spark):
    results = classify_urls(
        table(spark, zip(CASES), "url string"), queries.URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == CASES


def test_rule_length_ties_are_broken_by_host_then_order(spark):
    rules = [
        UrlRule("block", "b", "/cd"),
        UrlRule("allow", "a.b"),
        UrlRule("block", "a.b"),
    ]
    row = classify_urls(table(spark, [["x://a.b/cd"]], "url string"), rules).first()
    assert (row.rule, row.verdict) == ("a.b/", "allow")


@settings(max_examples=500)
@given(st.text("abc-1", max_size=14))
def test_hits_returns_terms_from_fully_segmentable_tokens(url):
    terms_pattern = "(ab|a|bc|cab)*"
    expected = [
        term
        for term in ("a", "ab", "bc", "cab")
        if any(
            re.fullmatch(terms_pattern + term + terms_pattern, token)
            for token in re.findall("[a-z]+", url)
        )
    ]
    hits = SMALL_VOCABULARY.hits(url)
    assert sorted(hits["strict_terms"] + hits["soft_terms"]) == expected


@pytest.mark.parametrize("url", ["", "http://casino.test"])
def test_empty_vocabulary_returns_no_hits(url):
    assert not any(UrlVocabulary((), ()).hits(url).values())


def test_query_classifies_every_page_without_reading_html(spark, data_dir):
    verdicts_df = queries.query_url_verdicts(spark, data_dir)
    assert "html" not in get_physical_plan(
        verdicts_df
    ) and "Exchange" not in get_physical_plan(verdicts_df)
    rows = verdicts_df.collect()
    assert len(rows) == queries.read_table(spark, data_dir, "pages").count()
    for row in rows:
        labels = row.host.split(".")
        domains = {".".join(labels[i:]) for i in range(len(labels))}
        host_rules = [rule for rule in queries.URL_RULES if rule.host in domains]
        matching_rules = [rule for rule in host_rules if row.path.startswith(rule.path)]
        assert row.rule == max(
            (rule.host + rule.path for rule in matching_rules), key=len, default=None
        )
