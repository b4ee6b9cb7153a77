"""Exact similarity join of passages using prefix filtering (Xiao et al., 2008).

Two similar passages must share one of their rarest shingles. Only those are used as join keys, so
boilerplate lines do not generate candidate pairs. Adjacent passages with the same key are grouped
into a window. A window's `form` is a fingerprint of its shingles, with globally unique shingles
set to zero. Windows with the same fingerprint are equally similar to any other window, so each
pair of fingerprints is compared only once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    inline_outer,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from starmill.llm.frames import settle
from starmill.llm.passages import PassageMatchConfig, find_previous_occurrences
from starmill.llm.workers import make_row_udf
from starmill.operators.joins import lookup

WINDOWS_SCHEMA = (
    "array<struct<form: long, shingle: long, is_full: boolean, meets_full: boolean, "
    "start: int, at: int, length: int, seeks: boolean>>"
)
_DOCUMENT_KEY = ["doc", "variant"]
_PASSAGE_BATCH_SIZE = 1024


def build_rare_shingle_windows(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    word_offsets: np.ndarray,
    passage_starts: np.ndarray,
    is_probe: np.ndarray,
    rule: PassageMatchConfig,
) -> list[tuple]:
    """Build the `WINDOWS_SCHEMA` rows for one text. `passage_starts` indexes into `shingles`.

    For each position, `frequencies` holds the shingle's occurrence count, `word_offsets` its offset
    in the text, and `is_probe` whether to search for an earlier match of the passage there.

    The overlap of two passages is bounded by the suffix starting at their rarest shared shingle.
    Most passages are full (no duplicate shingles) and need a larger overlap, so they get separate
    join keys.
    """
    order = np.lexsort((shingles, frequencies))
    ranks = sliding_window_view(np.argsort(order), rule.span)
    shape = (len(shingles), 2, 2)
    first = np.full(shape, len(shingles))
    last = np.full(shape, -1)
    has_probe = np.zeros(shape, int)
    for batch_start in range(0, len(passage_starts), _PASSAGE_BATCH_SIZE):
        batch = passage_starts[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
        positions = order[np.sort(ranks[batch])]
        values = shingles[positions]
        is_key = np.diff(values, prepend=0) != 0
        suffix_size = np.cumsum((is_key | (values == 0))[:, ::-1], 1)[:, ::-1]
        rows, columns = np.nonzero(
            is_key & (suffix_size / suffix_size[:, :1] >= rule.similarity)
        )
        set_size = suffix_size[rows, 0]
        suffix_size = suffix_size[rows, columns]
        slots = positions[rows, columns] * 4 + (set_size == rule.span) * 2
        for meets_full, union in enumerate(
            (set_size, set_size + rule.span - suffix_size)
        ):
            meets_threshold = suffix_size / union >= rule.similarity
            row = rows[meets_threshold]
            slot = slots[meets_threshold] + meets_full
            np.minimum.at(first.ravel(), slot, batch[row])
            np.maximum.at(last.ravel(), slot, batch[row])
            has_probe.ravel()[slot[is_probe[batch[row]]]] = 1

    key_pos, is_full, meets_full = used_slots = np.nonzero(last >= 0)
    starts = first[used_slots]
    ends = last[used_slots] + rule.span
    buffer = shingles.tobytes()
    hashes = (
        xxh3_64_intdigest(buffer[8 * a : 8 * b])
        for a, b in zip(starts.tolist(), ends.tolist())
    )
    fingerprints = np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
    keys = (fingerprints, shingles[key_pos], is_full > 0, meets_full > 0)
    columns = (
        *keys,
        word_offsets[starts],
        starts,
        ends - starts,
        has_probe[used_slots] > 0,
    )
    return list(zip(*(values.tolist() for values in columns)))


def find_near_duplicate_ranges(
    documents_df: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return the word ranges (`start`, `end`) that probe passages share with similar earlier ones.

    `documents_df` must be a materialized table with `shingles` and `windows` columns.
    """
    windows_df = documents_df.select(*_DOCUMENT_KEY, inline("windows"))
    # Exclude overlapping passages of the same text, which are similar without being duplicates.
    latest_source_sql = f"struct(doc, variant, start + length - {rule.span + rule.passage_words} AS start)"
    fingerprints_df = settle(
        windows_df.groupBy("form", "shingle", "is_full", "meets_full").agg(
            expr("min(struct(doc, variant, start, at, length)) AS original"),
            expr(f"max(if(seeks, {latest_source_sql}, NULL)) AS latest_source"),
        )
    )
    pairs_df = settle(_pairs(fingerprints_df))
    matches_df = settle(
        _verify_candidate_pairs(
            pairs_df,
            settle(_get_candidate_shingles(documents_df, fingerprints_df, pairs_df)),
            rule,
        )
    )
    return (
        lookup(windows_df.filter("seeks"), matches_df, "form")
        .select(*_DOCUMENT_KEY, "start", inline("matches"))
        .filter(
            f"source <= struct(doc, variant, start - {rule.passage_words} AS start)"
        )
        .selectExpr(
            *_DOCUMENT_KEY, "start + opening AS start", "start + closing AS end"
        )
    )


def _pairs(fingerprints_df: DataFrame) -> DataFrame:
    """Return (`form`, `other`) candidates that share a join key, with `source <= latest_source`."""
    probes_df = fingerprints_df.filter("latest_source IS NOT NULL").selectExpr(
        "xxhash64(shingle, is_full, meets_full) AS key", "form", "latest_source"
    )
    sources_df = fingerprints_df.select(
        xxhash64("shingle", "meets_full", "is_full").alias("key"),
        col("form").alias("other"),
        col("original").dropFields("at", "length").alias("source"),
    )
    pairs_df = probes_df.join(sources_df, "key").filter("source <= latest_source")
    return pairs_df.groupBy("form", "other").agg(F.min("source").alias("source"))


def _get_candidate_shingles(
    documents_df: DataFrame, fingerprints_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    """Return the `shingles` for each fingerprint that appears in a candidate pair."""
    candidates_df = pairs_df.select(
        explode(array("form", "other")).alias("form")
    ).distinct()
    slices_df = (
        lookup(fingerprints_df, candidates_df, "form")
        .groupBy("form")
        .agg(F.min("original").alias("original"))
        .groupBy("original.doc", "original.variant")
        .agg(expr("collect_list(struct(form, original.at, original.length)) AS wanted"))
    )
    slice_sql = (
        "struct(one.form AS form, slice(shingles, one.at + 1, one.length) AS shingles)"
    )
    joined_df = lookup(documents_df, slices_df, _DOCUMENT_KEY)
    return joined_df.selectExpr(f"inline(transform(wanted, one -> {slice_sql}))")


def _verify_candidate_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return each fingerprint's verified matching word ranges and the earliest source of each."""
    joined_df = lookup(
        lookup(pairs_df, shingles_df, "form"),
        shingles_df.toDF("other", "theirs"),
        "other",
    )
    ranges = make_row_udf(
        partial(_find_shared_ranges, rule=rule),
        "array<struct<shift: int, opening: int, closing: int>>",
    )(own=col("shingles"), theirs=col("theirs"))
    shifted_source = col("source").withField("start", expr("source.start + shift"))
    return (
        joined_df.select("form", "source", ranges.alias("ranges"))
        .select("form", "source", inline_outer("ranges"))
        .filter("shift IS NOT NULL")
        .groupBy("form", "opening", "closing")
        .agg(F.min(shifted_source).alias("source"))
        .groupBy("form")
        .agg(collect_list(struct("opening", "closing", "source")).alias("matches"))
    )


def _find_shared_ranges(
    own: pa.ListScalar, theirs: pa.ListScalar, rule: PassageMatchConfig
) -> list[tuple]:
    """Compare every passage of one window with every passage of another.

    Returns (shift, start, end) tuples, each giving the duplicated word range when a source may
    start up to `shift` positions further into its window than the probe passage. Every passage
    contains the windows' join key, so the duplicated words form one contiguous range.
    """
    own = own.values.to_numpy()
    theirs = theirs.values.to_numpy()
    probe_sets = _build_membership_matrix(own, rule.span)
    source_sets = _build_membership_matrix(theirs, rule.span)
    in_source = ((own[:, None] == theirs) & (theirs != 0)).astype(
        np.float32
    ) @ source_sets.T
    intersection = (probe_sets @ in_source).astype(float)
    union = probe_sets.sum(1)[:, None] + source_sets.sum(1) - intersection
    probe_idx, source_idx = np.nonzero(intersection / union >= rule.similarity)
    if not len(probe_idx):
        return []
    order = np.argsort(source_idx - probe_idx)
    probe_idx = probe_idx[order]
    source_idx = source_idx[order]
    hits = in_source[probe_idx[:, None] + np.arange(rule.span), source_idx[:, None]]
    starts = np.minimum.accumulate(probe_idx + hits.argmax(1))
    ends = np.maximum.accumulate(
        probe_idx + rule.passage_words - hits[:, ::-1].argmax(1)
    )
    shifts = source_idx - probe_idx
    keep_idx = np.flatnonzero(np.append(np.diff(shifts), 1))
    keep_idx = keep_idx[np.diff((ends - starts)[keep_idx], prepend=0) > 0]
    return list(
        zip(
            shifts[keep_idx].tolist(),
            starts[keep_idx].tolist(),
            ends[keep_idx].tolist(),
        )
    )


def _build_membership_matrix(shingles: np.ndarray, span: int) -> np.ndarray:
    """Return a 0/1 row per passage, marking the first occurrence of each distinct shingle in it."""
    positions = np.arange(len(shingles))
    previous = np.where(
        shingles == 0, -1, find_previous_occurrences(shingles.view(np.uint64))
    )
    starts = positions[: len(shingles) - span + 1, None]
    return (
        (np.maximum(previous, positions - span) < starts) & (starts <= positions)
    ).astype(np.float32)
