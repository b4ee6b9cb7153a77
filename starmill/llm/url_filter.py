"""Allow or block pages by URL, using explicit rules first and then a weighted vocabulary.

The rules and vocabulary are passed as arguments and embedded in the query plan. Each URL is
classified within its input partition, so there is no shuffle and a dominant host causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from typing import Any, Literal
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from starmill.llm.frames import get_unused_column_name, with_struct_fields
from starmill.llm.workers import make_text_udf, sanitize_text

# Terms that are enough on their own to flag adult, gambling, pharmacy or piracy sites.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Terms that are typical of such sites and of spam, but also have legitimate uses.
SUSPECT_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "crack",
    "escort",
    "escorts",
    "gambling",
    "jackpot",
    "lottery",
    "nude",
    "payday",
    "pharmacy",
    "pills",
    "poker",
    "replica",
    "roulette",
    "sex",
    "slots",
    "spam",
    "torrent",
)
# Common words that only matter in combination with other terms.
WEAK_TERMS = (
    "bonus",
    "buy",
    "cash",
    "cheap",
    "click",
    "dating",
    "discount",
    "farm",
    "free",
    "girls",
    "hot",
    "loans",
    "prize",
    "track",
    "tracker",
    "webcam",
    "win",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least `min_soft_terms` distinct soft
    terms with a total weight of at least `min_soft_weight`.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[tuple[str, float]] = (
        *((term, 1.0) for term in SUSPECT_TERMS),
        *((term, 0.5) for term in WEAK_TERMS),
    )
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in [*self.soft, *((term, None) for term in self.strict)]:
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton

    def hits(self, url: str) -> dict[str, Any]:
        """Return the distinct terms and total soft weight of the percent-decoded, lowercased URL."""
        term_weights = (
            dict(self._whole_terms(unquote(url).lower()))
            if len(self._automaton)
            else {}
        )
        soft_terms = sorted(
            term for term, weight in term_weights.items() if weight is not None
        )
        return {
            "strict_terms": sorted(term_weights.keys() - soft_terms),
            "soft_terms": soft_terms,
            "soft_weight": float(sum(term_weights[term] for term in soft_terms)),
        }

    def _whole_terms(self, url: str) -> Iterator[tuple[str, float | None]]:
        """Yield terms that form a whole word, alone or concatenated: `freebets`, but not `essex`."""
        matches = [
            (last_index + 1 - len(hit[0]), last_index + 1, hit)
            for last_index, hit in self._automaton.iter(url)
        ]
        valid_starts = {
            start for start, _, _ in matches if not url[start - 1 : start].isalpha()
        }
        valid_ends = {end for _, end, _ in matches if not url[end : end + 1].isalpha()}
        for start, end, _ in matches:
            if start in valid_starts:
                valid_starts.add(end)
        for start, end, hit in reversed(matches):
            if end in valid_ends:
                valid_ends.add(start)
                if start in valid_starts:
                    yield hit


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
    *,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matched terms, the matching `rule` (if any), and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path continues up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    The longest matching rule takes precedence, with ties broken by longer host, then list order. If
    no rule matches, the vocabulary is applied to the full URL, so a null URL is allowed. Rows are
    classified independently, so duplicate rows and null ids need no special handling.
    """
    url = sanitize_text(col(url_col))
    temp_col = get_unused_column_name(pages)
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    url_parts = struct(
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    match_terms = make_text_udf(
        pages.sparkSession,
        vocabulary.hits,
        "strict_terms array<string>, soft_terms array<string>, soft_weight double",
    )
    annotated_pages = with_struct_fields(
        pages.withColumn(temp_col, match_terms(col(url_col))), url_parts
    )
    annotated_pages = with_struct_fields(annotated_pages, col(temp_col)).drop(temp_col)

    is_blocked = (size("strict_terms") > 0) | (
        (size("soft_terms") >= vocabulary.min_soft_terms)
        & (col("soft_weight") >= vocabulary.min_soft_weight)
    )
    vocabulary_verdict = _build_verdict_struct(
        lit(None), when(is_blocked, "block").otherwise("allow")
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    return with_struct_fields(
        annotated_pages, coalesce(*map(_apply_rule, sorted_rules), vocabulary_verdict)
    )


def _apply_rule(rule: UrlRule) -> Column:
    host = concat(lit("."), "host")
    is_match = host.endswith(f".{rule.host.lower()}") & col("path").startswith(
        rule.path
    )
    return when(
        is_match, _build_verdict_struct(lit(rule.host + rule.path), lit(rule.verdict))
    )


def _build_verdict_struct(rule: Column, verdict: Column) -> Column:
    return struct(rule.cast("string").alias("rule"), verdict.alias("verdict"))
