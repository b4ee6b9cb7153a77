"""Deduplication: keep one row per key. Null is treated like any other key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starmill.operators.bitmaps import (
    MAX_BROADCAST_ID_RANGE,
    build_bitmap,
    flag_in_bitmap,
    max_bitmap_chunks,
)
from starmill.operators.joins import lookup
from starmill.runtime.staging import stage

_BITS_PER_ROW = 4


def _max_by_ranking(ranking: Sequence[str]) -> Column:
    return expr(f"max(struct({', '.join(ranking)})) AS kept")


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those whose key is definitely unique and possible duplicates.

    Only keys are shuffled. Duplicate keys are hashed into a bitmap of bounded size, so the second
    DataFrame has every row with such a key, plus a few false positives from hash collisions.
    """
    num_bits = min(_BITS_PER_ROW * row_count + 1, MAX_BROADCAST_ID_RANGE)
    candidates = rows
    if len(keys) > 1:
        _, candidates = _split_by_hash(
            rows, keys[:1], find_duplicate_candidate_groups(rows, keys), num_bits
        )
    duplicate_keys = (
        candidates.groupBy(*keys).agg(expr("count(*) AS copies")).filter("copies > 1")
    )
    return _split_by_hash(rows, keys, duplicate_keys, num_bits)


def find_duplicate_candidate_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of the first key column that have duplicate keys, plus false positives.

    Each row sets a bit by the hash of its key. A group with as many bits as rows has no duplicates.
    A group's rows, such as an order's lines, are mostly co-located and so aggregate map-side.
    """
    bit_expr = f"shiftleft(1L, int(xxhash64({', '.join(keys)}) & 63))"
    groups = rows.groupBy(keys[0]).agg(
        expr(f"count(*) > bit_count(bit_or({bit_expr})) AS _doubtful")
    )
    return groups.filter("_doubtful").drop("_doubtful")


def _split_by_hash(
    rows: DataFrame, keys: Sequence[str], key_set: DataFrame, num_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `keys` are definitely not in `key_set` and possible matches."""
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {num_bits})"
    flagged = flag_in_bitmap(
        rows,
        bit_index,
        stage(build_bitmap(key_set, bit_index)),
        max_bitmap_chunks(num_bits),
        "_suspect",
    )
    return flagged.filter("NOT _suspect").drop("_suspect"), flagged.filter(
        "_suspect"
    ).drop("_suspect")


def survivors(
    rows: DataFrame,
    keys: Sequence[str],
    ranking: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and `columns` of each key's highest row by `ranking`, with nulls lowest.

    This is an aggregate, so each task shuffles one row per key however many duplicates it reads.
    Ranking columns after the last requested one cannot change the result and are not read.
    """
    output_cols = [
        name for name in (ranking if columns is None else columns) if name not in keys
    ]
    if not output_cols:
        return rows.select(*keys).distinct()
    ranking_prefix = ranking[: max(ranking.index(name) for name in output_cols) + 1]
    top_rows = rows.groupBy(*keys).agg(_max_by_ranking(ranking_prefix))
    return top_rows.selectExpr(*keys, *(f"kept.{name}" for name in output_cols))


def mark_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    ranking: Sequence[str],
    row_id: str,
    *,
    even: bool = False,
) -> DataFrame:
    """Add `is_duplicate`, and a `kept` struct with the surviving row's values for duplicate keys.

    `row_id` must be unique and stored with the rows; it breaks ties between exact duplicates. Rows
    are matched to their survivor by a join rather than a window, to spread hot keys across tasks.
    Set `even` for keys known not to be skewed: a window then takes one shuffle instead of three.
    """
    is_duplicate = f"kept IS NOT NULL AND {row_id} != kept.{row_id} AS is_duplicate"
    if even:
        key_window = f"OVER (PARTITION BY {', '.join(keys)})"
        top_row_expr = f"max(struct({', '.join([*ranking, row_id])})) {key_window}"
        survivor_expr = f"if(count(*) {key_window} > 1, {top_row_expr}, NULL) AS kept"
        return (
            rows.repartition(*keys)
            .selectExpr("*", survivor_expr)
            .selectExpr("*", is_duplicate)
        )
    duplicate_groups = (
        rows.groupBy(*keys)
        .agg(_max_by_ranking([*ranking, row_id]), expr("count(*) AS copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return lookup(rows, duplicate_groups, keys, "left", null_safe=True).selectExpr(
        "*", is_duplicate
    )
