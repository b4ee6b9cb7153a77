"""Remove passages that are exact or near duplicates of an earlier passage in the corpus.

Uses the index from Peng et al., "Near-Duplicate Sequence Search at Scale" (2023):

1. Group the passages of a document that share a min-hash into compact windows.
2. Match each window to the earliest window with the same min-hash. There is no all-pairs join, so
   a passage that appears in a third of all documents costs only a few rows per document.
3. Use an interval join to keep collisions that overlap, per source, under enough hash functions.
4. Verify those passages against an excerpt of the source using exact Jaccard similarity.
5. The earliest window (e.g. an older version or boilerplate) may mask the true source. That source
   and its duplicate are then both "crowded": not the first occurrence of one of their min-hashes.
   Run an exact similarity join on crowded passages, so that no earlier text can mask a source.

Data aggregated into a single row belongs to one document and is bounded by its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
)

from starmill.llm.frames import (
    get_keyed_texts,
    settle,
    materialize_and_clean_up,
    join_document_results,
)
from starmill.llm.passage_join import (
    WINDOWS_SCHEMA,
    build_rare_shingle_windows,
    find_near_duplicate_ranges,
)
from starmill.llm.passages import (
    PassageMatchConfig,
    build_compact_windows,
    compare_aligned_passages,
    find_overlapping_ranges,
    find_previous_occurrences,
)
from starmill.llm.words import (
    WORD_PATTERN,
    count_covering_ranges,
    compute_rolling_hashes,
    find_true_runs,
    find_word_bounds,
)
from starmill.llm.workers import (
    make_row_udf,
    make_batch_udf,
    iter_with_memory_release,
    ship_library,
    chunk_texts,
    sanitize_text,
)
from starmill.operators.joins import lookup

# Sources are fetched in blocks of this many words, padded by one passage length on each side.
BLOCK_WORDS = 256
_KEY = ["doc", "variant"]
_SOURCE = ["source", "source_variant"]
_RANGES_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    rule: PassageMatchConfig = PassageMatchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove spans of at least `passage_words` words that duplicate earlier passages.

    A passage is earlier if its document has a smaller integer id, or if it comes first within the
    same document. Matching is case-sensitive and ignores whitespace between words. All exact
    duplicates are removed. A near duplicate is removed if it shares `enough_hashes` min-hashes with
    a source, even if other texts also have them; increasing `hashes` improves recall. Leading and
    trailing words missing from the source are kept, and every match is verified before removal.

    Returns every row with its remaining text, `removed_spans` (zero-based, half-open code point
    ranges in the original) and `n_removed_words`. A fully duplicated text becomes empty. Rows with
    a null id or text pass through unchanged. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by their hash.
    """
    spark = documents.sparkSession
    ship_library(spark)
    texts = get_keyed_texts(documents, id_col, text_col).withColumn(
        "text", sanitize_text(col("text"))
    )
    candidate_docs = materialize_and_clean_up(
        spark, lambda: _find_candidates(settle(_build_windows(texts, rule)), rule)
    )
    verified_docs = settle(_verify_candidates(texts, candidate_docs, rule))
    verified_ranges = verified_docs.select(*_KEY, inline("repeats"))
    duplicate_ranges = (
        verified_ranges.unionByName(
            materialize_and_clean_up(
                spark, lambda: _find_remaining_duplicates(verified_docs, rule)
            )
        )
        .groupBy(*_KEY)
        .agg(collect_set(struct("start", "end")).alias("repeats"))
    )

    def build_result_struct(duplicates: Column) -> Column:
        text = col(text_col).cast("string")
        deduplicated = make_row_udf(
            partial(_remove_duplicate_spans, rule=rule),
            "text string, spans array<struct<start: long, end: long>>, words long",
        )(
            text=when(duplicates.isNotNull(), sanitize_text(text)),
            repeats=duplicates["repeats"],
        )
        return struct(
            coalesce(deduplicated["text"], text).alias(text_col),
            deduplicated["spans"].alias("removed_spans"),
            deduplicated["words"].alias("n_removed_words"),
        )

    return join_document_results(
        documents, duplicate_ranges, id_col, text_col, build_result_struct
    )


def _build_windows(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Build the compact windows for all documents.

    To keep rows small, `place` bit-packs the centre, its offsets from the first and last passage
    (12 bits each), and the hash function index (8 bits).
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            for chunk in chunk_texts(batch["text"]):
                windows_by_hash = build_compact_windows(batch["text"][chunk], rule)
                for hash_index, (doc_index, min_hash, first, centre, last) in enumerate(
                    windows_by_hash
                ):
                    packed_offsets = (centre - first) << 12 | centre - last
                    yield pa.record_batch(
                        {
                            "min_hash": min_hash.view(np.int64),
                            **{
                                name: batch[name][chunk].take(doc_index)
                                for name in _KEY
                            },
                            "place": centre << 32 | packed_offsets << 8 | hash_index,
                        }
                    )

    return texts.mapInArrow(
        index_batches, "min_hash long, doc long, variant int, place long"
    )


def _match_to_first_occurrence(
    df: DataFrame, key_col: str, position_col: str
) -> DataFrame:
    """Return the later occurrences of each key, joined to the first occurrence as `original`."""
    occurrence = struct(*_KEY, position_col)
    duplicate_keys = df.groupBy(key_col).count().filter("count > 1").select(key_col)
    duplicate_rows = settle(lookup(df, duplicate_keys, key_col))
    first_occurrences = duplicate_rows.groupBy(key_col).agg(
        F.min(occurrence).alias("original")
    )
    return lookup(duplicate_rows, first_occurrences, key_col).filter(
        occurrence > col("original")
    )


def _find_candidates(windows: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Find each document's source `candidates` and its `crowded` passage ranges."""
    collision = expr(
        "struct(place, original.doc, original.variant, original.place AS theirs)"
    )
    collisions = (
        _match_to_first_occurrence(windows, "min_hash", "place")
        .groupBy(*_KEY)
        .agg(collect_set(collision).alias("collisions"))
    )
    joined = make_row_udf(
        partial(_join_intervals, rule=rule),
        "candidates array<struct<source: long, source_variant: int, block: int, shift: int>>, "
        f"crowded {_RANGES_SCHEMA}",
    )(collisions=col("collisions"))
    return collisions.select(*_KEY, joined.alias("joined")).select(*_KEY, "joined.*")


def _join_intervals(
    collisions: pa.ListScalar, rule: PassageMatchConfig
) -> dict[str, Any]:
    """Return candidates (source block and source-to-document position shift) and crowded ranges."""
    packed_position, source, variant, source_packed_position = _struct_fields_to_numpy(
        collisions
    )
    centre = packed_position >> 32
    source_centre = source_packed_position >> 32
    first = centre - (packed_position >> 20 & 0xFFF)
    last = centre - (packed_position >> 8 & 0xFFF)

    # Offset each source into a disjoint range so that a single sweep handles all sources.
    source_indices: dict[tuple[int, int], int] = {}
    source_keys = zip(source.tolist(), variant.tolist())
    offsets = (
        np.array(
            [source_indices.setdefault(key, len(source_indices)) for key in source_keys]
        )
        << 32
    )
    overlap_starts, overlap_ends = find_overlapping_ranges(
        offsets + first, offsets + last, rule.enough_hashes
    )
    has_overlap = np.searchsorted(overlap_ends, offsets + first) < np.searchsorted(
        overlap_starts, offsets + last, "right"
    )
    columns = (source, variant, source_centre // BLOCK_WORDS, centre - source_centre)

    collision_counts = count_covering_ranges(first, last + 1, last.max() + 1)
    return {
        "candidates": sorted(
            set(_columns_to_tuples(*(values[has_overlap] for values in columns)))
        ),
        "crowded": _columns_to_tuples(*find_true_runs(collision_counts > 0)),
    }


def _verify_candidates(
    texts: DataFrame, candidate_docs: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Verify each document against its candidate sources and return the confirmed `repeats`.

    Crowded passages not confirmed as exact duplicates are returned as `unexplained`, along with
    their `shingles`. `uncut` is the subset of those not already removed as near duplicates.
    """
    block_key = [*_SOURCE, "block"]
    candidates = candidate_docs.select(*_KEY, inline("candidates"))
    comparisons = candidates.groupBy(*_KEY, *block_key).agg(
        collect_list("shift").alias("shifts")
    )
    is_same_doc = expr("source = doc AND source_variant = variant AS is_own")
    source_excerpts = (
        lookup(comparisons, _extract_source_blocks(texts, candidates, rule), block_key)
        .groupBy(*_KEY)
        .agg(
            collect_list(struct("excerpt", "start", "shifts", is_same_doc)).alias(
                "evidence"
            )
        )
    )
    crowded_ranges = candidate_docs.select(*_KEY, "crowded")
    verification = make_batch_udf(
        partial(_verify_batch, rule=rule),
        f"repeats {_RANGES_SCHEMA}, unexplained {_RANGES_SCHEMA}, uncut {_RANGES_SCHEMA}, shingles array<long>",
    )(text=col("text"), evidence=col("evidence"), crowded=col("crowded"))
    docs_to_verify = lookup(
        texts, crowded_ranges.join(source_excerpts, _KEY, "left"), _KEY
    )
    return docs_to_verify.select(*_KEY, verification.alias("verdict")).select(
        *_KEY, "verdict.*"
    )


def _extract_source_blocks(
    texts: DataFrame, candidates: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Extract one excerpt per candidate block, covering all passages with a shingle in it."""
    required_blocks = candidates.groupBy(*_SOURCE).agg(
        collect_set("block").alias("blocks")
    )
    start = f"greatest(block * {BLOCK_WORDS} - {rule.span - 1}, 0)"
    end = f"(block + 1) * {BLOCK_WORDS} + {rule.passage_words - 1}"
    excerpts = f"""transform(words, words -> transform(blocks, block -> named_struct(
        'block', block,
        'start', {start},
        'excerpt', array_join(slice(words, {start} + 1, {end} - {start}), ' ')
    )))[0]"""
    return (
        lookup(texts, required_blocks, dict(zip(_KEY, _SOURCE)))
        .withColumn("words", array(regexp_extract_all("text", lit(WORD_PATTERN), 0)))
        .selectExpr("doc AS source", "variant AS source_variant", f"inline({excerpts})")
        .distinct()
    )


def _verify_batch(
    text: pa.Array,
    evidence: pa.ListArray,
    crowded: pa.ListArray,
    rule: PassageMatchConfig,
) -> list[dict[str, Any]]:
    """Verify a batch of documents. Unpacking and hashing in bulk is much cheaper than per row."""

    def iter_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in chunk_texts(texts):
            yield from rule.shingles_of_each(texts[chunk])

    excerpts, *metadata_columns = evidence.flatten().flatten()
    sources = zip(
        iter_shingles(excerpts), *(column.to_pylist() for column in metadata_columns)
    )
    excerpt_counts = evidence.value_lengths().fill_null(0).to_pylist()
    ranges = np.array([field.to_numpy() for field in crowded.flatten().flatten()])
    bounds = pairwise([0, *crowded.value_lengths().to_numpy().cumsum().tolist()])
    return [
        _verify_document(
            doc_shingles, islice(sources, count), ranges[:, low:high], rule
        )
        for doc_shingles, count, (low, high) in zip(
            iter_shingles(text), excerpt_counts, bounds
        )
    ]


def _verify_document(
    shingles: np.ndarray,
    sources: Iterable[tuple],
    crowded: np.ndarray,
    rule: PassageMatchConfig,
) -> dict[str, Any]:
    passage_hashes = compute_rolling_hashes(shingles, rule.span)
    is_exact = find_previous_occurrences(passage_hashes) >= 0
    word_count = len(shingles) + rule.shingle_words - 1
    is_duplicate = np.zeros(word_count, bool)
    (duplicate_starts,) = is_exact.nonzero()
    if len(duplicate_starts):
        is_duplicate |= (
            count_covering_ranges(
                duplicate_starts, duplicate_starts + rule.passage_words, word_count
            )
            > 0
        )
    # For each near-duplicate passage, the index of a word in its matched span.
    matched_word_indices = np.full(len(passage_hashes), word_count)

    for source_shingles, start, shifts, is_same_doc in sources:
        for shift in shifts:
            offset = start + shift
            low = max(offset, 0)
            high = min(offset + len(source_shingles), len(shingles))
            # Overlapping passages in the same document are similar but are not duplicates.
            if high - low < rule.span or (is_same_doc and shift < rule.passage_words):
                continue
            if is_exact[low : high - rule.span + 1].all():
                continue
            aligned_shingles = source_shingles[low - offset : high - offset]
            similar_indices, (starts, ends), exact_indices = compare_aligned_passages(
                shingles[low:high], aligned_shingles, rule
            )
            if not len(similar_indices):
                continue
            matched_word_indices[low + similar_indices] = low + starts
            word_mask = is_duplicate[low : high + rule.shingle_words - 1]
            word_mask |= count_covering_ranges(starts, ends, len(word_mask)) > 0
            is_exact[low + exact_indices] = True

    duplicate_ranges = _columns_to_tuples(*find_true_runs(is_duplicate))
    is_unmatched = _ranges_to_mask(crowded.T.tolist(), len(passage_hashes)) & ~is_exact
    unmatched_ranges = retained_ranges = _columns_to_tuples(
        *find_true_runs(is_unmatched)
    )
    removed_ranges = [
        (start, end)
        for start, end in duplicate_ranges
        if end - start >= rule.passage_words
    ]
    if unmatched_ranges and removed_ranges:
        retained_ranges = _columns_to_tuples(
            *find_true_runs(
                is_unmatched
                & ~_ranges_to_mask(removed_ranges, word_count + 1)[matched_word_indices]
            )
        )
    shingle_mask = _ranges_to_mask(
        [(start, end + rule.span - 1) for start, end in unmatched_ranges], len(shingles)
    )
    return {
        "repeats": duplicate_ranges,
        "unexplained": unmatched_ranges,
        "uncut": retained_ranges,
        "shingles": shingles[shingle_mask].view(np.int64),
    }


def _ranges_to_mask(ranges: Iterable[tuple[int, int]], length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by `ranges`. Expects little overlap."""
    mask = np.zeros(length, bool)
    for start, end in ranges:
        mask[start:end] = True
    return mask


def _find_long_runs(
    is_duplicate: np.ndarray, rule: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_true_runs(is_duplicate)
    meets_min_length = ends - starts >= rule.passage_words
    return starts[meets_min_length], ends[meets_min_length]


def _get_shingle_positions(
    starts: np.ndarray, ends: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Return the positions of the shingles covered by the given passage ranges."""
    shingle_ends = ends + rule.span - 1
    return np.flatnonzero(
        count_covering_ranges(starts, shingle_ends, shingle_ends.max(initial=0))
    )


def _find_remaining_duplicates(
    verified_docs: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Find exact and near duplicates among the `unexplained` passages."""
    unmatched_docs = settle(
        verified_docs.filter("size(unexplained) > 0")
        .drop("repeats")
        .dropDuplicates(_KEY)
    )
    shingles = unmatched_docs.select(
        *_KEY, posexplode("shingles").alias("at", "shingle")
    )
    shared_shingles = (
        lookup(
            shingles, shingles.groupBy("shingle").count().filter("count > 1"), "shingle"
        )
        .groupBy(*_KEY)
        .agg(collect_list(struct("at", "count")).alias("shared"))
        .filter(size("shared") / rule.span >= rule.similarity)
    )
    passage_index = make_row_udf(
        partial(_index_unmatched_passages, rule=rule),
        f"shingles array<long>, windows {WINDOWS_SCHEMA}, "
        "familiar array<struct<words_hash: long, start: int>>",
    )(**{name: col(name) for name in ("shingles", "shared", "unexplained", "uncut")})
    documents = lookup(unmatched_docs, shared_shingles, _KEY).select(
        *_KEY, passage_index.alias("indexed")
    )
    documents = settle(documents.select(*_KEY, "indexed.*"))
    exact_duplicates = _match_to_first_occurrence(
        documents.select(*_KEY, inline("familiar")), "words_hash", "start"
    )
    return find_near_duplicate_ranges(documents, rule).unionByName(
        exact_duplicates.selectExpr(
            *_KEY, "start", f"start + {rule.passage_words} AS end"
        )
    )


def _index_unmatched_passages(
    shingles: pa.ListScalar,
    shared: pa.ListScalar,
    unexplained: pa.ListScalar,
    uncut: pa.ListScalar,
    rule: PassageMatchConfig,
) -> dict[str, Any]:
    """Zero out shingles that occur only once and index the passages with enough shared shingles.

    Only passages with no zeroed shingles, returned as `familiar`, can be exact duplicates.
    """
    shared_positions, shared_counts = _struct_fields_to_numpy(shared)
    counts = np.zeros(len(shingles), np.int64)
    counts[shared_positions] = shared_counts
    prefix_sums = np.append(0, np.cumsum(counts > 0))
    shared_ratio = (prefix_sums[rule.span :] - prefix_sums[: -rule.span]) / rule.span
    if shared_ratio.max() < rule.similarity:
        return {"shingles": [], "windows": [], "familiar": []}

    starts = _get_shingle_positions(*_struct_fields_to_numpy(unexplained), rule)[
        : len(shared_ratio)
    ]
    is_unmatched, is_retained = (
        count_covering_ranges(*_struct_fields_to_numpy(ranges), starts[-1] + 1)[starts]
        > 0
        for ranges in (unexplained, uncut)
    )
    masked_shingles = shingles.values.to_numpy() * (counts > 0)
    hashes = compute_rolling_hashes(masked_shingles.view(np.uint64), rule.span).view(
        np.int64
    )
    candidates = np.flatnonzero(is_unmatched & (shared_ratio >= rule.similarity))
    exact_candidates = candidates[shared_ratio[candidates] == 1]
    return {
        "shingles": masked_shingles,
        "windows": build_rare_shingle_windows(
            masked_shingles, counts, starts, candidates, is_retained, rule
        ),
        "familiar": _columns_to_tuples(
            hashes[exact_candidates], starts[exact_candidates]
        ),
    }


def _remove_duplicate_spans(
    text: pa.StringScalar, repeats: pa.ListScalar, rule: PassageMatchConfig
) -> dict[str, Any]:
    """Remove long duplicate spans and their trailing whitespace (leading, if they end the text)."""
    if not repeats.is_valid:
        return {"text": None, "spans": [], "words": 0}
    original_text = text.as_py()
    starts, ends = find_word_bounds(original_text)
    run_starts, run_ends = _find_long_runs(
        count_covering_ranges(*_struct_fields_to_numpy(repeats), len(starts)) > 0, rule
    )
    span_starts = np.where(
        run_ends < len(starts), starts[run_starts], np.append(0, ends)[run_starts]
    )
    span_ends = np.append(starts, len(original_text))[run_ends]
    retained_spans = zip([0, *span_ends], [*span_starts, len(original_text)])
    return {
        "text": "".join(original_text[start:end] for start, end in retained_spans),
        "spans": _columns_to_tuples(span_starts, span_ends),
        "words": int((run_ends - run_starts).sum()),
    }


def _struct_fields_to_numpy(structs: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in structs.values.flatten()]


def _columns_to_tuples(*columns: np.ndarray) -> list[tuple]:
    return list(zip(*(values.tolist() for values in columns)))
