"""Quality filters that reject short or highly repetitive texts.

The metrics and default thresholds follow Rae et al., "Scaling Language Models" (2021). Metrics are
computed per row, so no shuffle is needed; the filter condition is a plain column expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, struct, when

from starmill.llm.frames import get_unused_column_name, with_struct_fields
from starmill.llm.words import (
    HASH_BASE,
    WHITE_SPACE,
    count_covering_ranges,
    find_word_bounds,
    hash_words,
)
from starmill.llm.workers import make_text_udf

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a text must satisfy to be kept. Shares are fractions of total word characters."""

    min_words: int = 10
    repeat_words_percent: int = 20
    duplicate_lines: float = 0.20
    # Maximum share covered by the most frequent repeated n-gram, keyed by n.
    top_ngrams: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    # Maximum share covered by duplicate n-grams, excluding first occurrences, keyed by n.
    duplicate_ngrams: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    @property
    def by_share(self) -> dict[str, float]:
        return {
            "dup_line_share": self.duplicate_lines,
            **{f"top_{n}gram_share": limit for n, limit in self.top_ngrams.items()},
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.duplicate_ngrams.items()
            },
        }


def judge_repetition(
    documents: DataFrame,
    limits: RepetitionThresholds = RepetitionThresholds(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add document-level repetition metrics and filter results.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (occurrences of `SYMBOLS`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words in repeated five-word windows, including the first occurrence
    - one column for each share in `limits`
    - `base_failed`: the text has too few words, or too many words in repeated windows
    - `exceeded`: the names of the shares strictly above their thresholds
    - `kept`: `base_failed` is false and `exceeded` is empty

    Rows are evaluated independently, so duplicates and null ids need no special handling. Null text
    is treated as empty: all metrics are 0 and it fails the minimum word count. Ties for the top
    n-gram are broken by most characters, then earliest position.
    """
    metrics_df, metrics_col = _with_repetition_metrics(documents, limits, text_col)
    evaluated_df = with_struct_fields(
        with_struct_fields(metrics_df, col(metrics_col)),
        _evaluate_thresholds(col(metrics_col), limits),
    )
    return evaluated_df.drop(metrics_col)


def drop_repetitive(
    documents: DataFrame,
    limits: RepetitionThresholds = RepetitionThresholds(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass `judge_repetition`, preserving the input schema."""
    metrics_df, metrics_col = _with_repetition_metrics(documents, limits, text_col)
    return metrics_df.filter(
        _evaluate_thresholds(col(metrics_col), limits)["kept"]
    ).drop(metrics_col)


def _with_repetition_metrics(
    documents: DataFrame, limits: RepetitionThresholds, text_col: str
) -> tuple[DataFrame, str]:
    count_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fields = [f"{name} long" for name in count_names] + [
        f"{name} double" for name in limits.by_share
    ]
    metrics_udf = make_text_udf(
        documents.sparkSession, partial(measure, limits=limits), ", ".join(fields)
    )
    metrics_col = get_unused_column_name(documents)
    return documents.withColumn(metrics_col, metrics_udf(col(text_col))), metrics_col


def _evaluate_thresholds(metrics: Column, limits: RepetitionThresholds) -> Column:
    n_words = metrics["n_words"]
    base_failed = (n_words < limits.min_words) | (
        100 * metrics["n_repeat_words"] > limits.repeat_words_percent * n_words
    )
    exceeded = array_compact(
        array(
            *(
                when(metrics[name] > limit, name)
                for name, limit in limits.by_share.items()
            )
        )
    )
    return struct(
        base_failed.alias("base_failed"),
        (~base_failed & (size(exceeded) == 0)).alias("kept"),
        exceeded.alias("exceeded"),
    )


def measure(text: str, limits: RepetitionThresholds) -> dict[str, Any]:
    """Compute the count and share metrics for a single text."""
    starts, ends = find_word_bounds(text)
    word_lengths = ends - starts
    duplicate_lines = list(_find_duplicate_lines(text))
    covered_chars = dict.fromkeys(limits.by_share, 0)
    covered_chars["dup_line_share"] = sum(
        len(line) - sum(map(line.count, WHITE_SPACE)) for line in duplicate_lines
    )

    def get_covered_lengths(positions: np.ndarray, n: int) -> np.ndarray:
        return word_lengths[
            count_covering_ranges(positions, positions + n, len(word_lengths)) > 0
        ]

    n_repeat_words = 0
    longest = max([WINDOW_WORDS, *limits.top_ngrams, *limits.duplicate_ngrams])
    for n, positions, first_positions, counts in _find_repeated_ngrams(
        hash_words(text), longest
    ):
        if n == WINDOW_WORDS:
            n_repeat_words = len(get_covered_lengths(positions, n))
        if n in limits.duplicate_ngrams:
            covered_chars[f"dup_{n}gram_share"] = get_covered_lengths(
                positions[positions != first_positions], n
            ).sum()
        if n in limits.top_ngrams:
            tied_positions = first_positions[counts == counts.max()]
            top_position = tied_positions[
                sum(
                    word_lengths[tied_positions + offset] for offset in range(n)
                ).argmax()
            ]
            covered_chars[f"top_{n}gram_share"] = get_covered_lengths(
                positions[first_positions == top_position], n
            ).sum()

    word_chars = int(word_lengths.sum())
    return {
        "n_words": len(word_lengths),
        "word_chars": word_chars,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeat_words,
        **{
            name: float(n_chars / max(word_chars, 1))
            for name, n_chars in covered_chars.items()
        },
    }


def _find_duplicate_lines(text: str) -> Iterator[str]:
    seen = set()
    for line in text.split("\n"):
        if line in seen and line.strip(WHITE_SPACE):
            yield line
        seen.add(line)


def _find_repeated_ngrams(
    word_hashes: np.ndarray, longest: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (n, positions, first-occurrence positions, counts) of repeated n-grams, from n = 2.

    An n-gram can repeat only if its first n - 1 words do, so only those rolling hashes are extended.
    """
    positions = np.arange(len(word_hashes))
    hashes = word_hashes
    for n in range(2, longest + 1):
        in_bounds = positions + n <= len(word_hashes)
        positions = positions[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[positions + n - 1]
        _, first_indices, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        if len(counts) == len(hashes):
            return
        is_repeated = counts[inverse] > 1
        first_positions = positions[first_indices[inverse[is_repeated]]]
        positions = positions[is_repeated]
        hashes = hashes[is_repeated]
        yield n, positions, first_positions, counts[inverse[is_repeated]]
