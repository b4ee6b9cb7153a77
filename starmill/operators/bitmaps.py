"""Bitmaps of integer ids, used to filter a large table without shuffling it.

Each bitmap row covers a chunk of consecutive ids, so even a sizeable fraction of a very large
table's ids is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

from starmill.operators.joins import lookup

_CHUNK_BITS = 9
_WORDS_PER_CHUNK = 2**_CHUNK_BITS // 64

# A chunk takes about 100 bytes, so this caps a broadcast bitmap at 64 MB.
MAX_BROADCAST_CHUNKS = 640_000

# A bitmap of ids from 0 up to this bound always fits the broadcast limit.
MAX_BROADCAST_ID_RANGE = MAX_BROADCAST_CHUNKS << _CHUNK_BITS


def build_bitmap(df: DataFrame, id_expr: str) -> DataFrame:
    """Build a bitmap of the non-null values of the integer SQL expression `id_expr`.

    Ids are shuffled before aggregation, as otherwise every task might emit a copy of every chunk.
    """
    ids_df = df.selectExpr(f"bigint({id_expr}) AS id", f"{_run(id_expr)} AS _run")
    bit_mask = "shiftleft(1L, int(id & 63))"
    words_sql = ", ".join(
        f"bit_or(if({_word_index_sql('id')} = {i}, {bit_mask}, 0L))"
        for i in range(_WORDS_PER_CHUNK)
    )
    by_chunk = ids_df.filter("id IS NOT NULL").repartition("_run").groupBy("_run")
    return by_chunk.agg(expr(f"array({words_sql}) AS _words"))


def partial_distinct_counts(
    df: DataFrame, column: str, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return partial distinct counts of an integer column as `ids`, to be summed per `by` group.

    Ids are shuffled as bits, 64 consecutive ids per row, with any `extra_aggs`. Nulls don't count.
    """
    distinct_count = expr(
        f"zeroifnull(bit_count(bit_or(shiftleft(1L, int({column} & 63))))) AS ids"
    )
    by_word = df.groupBy(*by, shiftright(column, 6).alias("_word"))
    return by_word.agg(distinct_count, *extra_aggs).drop("_word")


def max_bitmap_chunks(max_id: int) -> int:
    """Return the maximum number of chunks (rows) in a bitmap of ids from 0 to `max_id`."""
    return (max_id >> _CHUNK_BITS) + 1


def flag_in_bitmap(
    df: DataFrame, id_expr: str, bitmap_df: DataFrame, max_chunks: int, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where the value of the SQL expression `id_expr` is in the bitmap.

    `max_chunks` bounds the bitmap's row count. Above the broadcast limit, a shuffle join is used.
    """
    hinted_df = bitmap_df.hint(
        "broadcast" if max_chunks <= MAX_BROADCAST_CHUNKS else "merge"
    )
    joined_df = lookup(
        df.selectExpr("*", f"{_run(id_expr)} AS _run"), hinted_df, "_run", "left"
    )
    is_set = f"getbit(_words[{_word_index_sql(id_expr)}], int({id_expr} & 63)) <=> 1"
    return joined_df.selectExpr("*", f"{is_set} AS {flag_column}").drop(
        "_run", "_words"
    )


def _run(id_expr: str) -> str:
    return f"shiftright(bigint({id_expr}), {_CHUNK_BITS})"


def _word_index_sql(id_expr: str) -> str:
    return f"int(shiftright({id_expr}, 6) & {_WORDS_PER_CHUNK - 1})"
