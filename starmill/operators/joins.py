"""Many-to-one joins that tolerate skewed join keys on the many side."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# A row of one or two ids takes about 32 bytes, so this caps a broadcast at 64 MB.
MAX_BROADCAST_IDS = 2_000_000
_ID_ROW_BYTES = 32


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup_df` and drop the lookup side's join keys.

    `on` names the shared columns, or maps columns of `rows` to columns of `lookup_df`. Except in a
    semi or anti join, keys must be unique in `lookup_df`. With `null_safe`, null keys match.

    Spark broadcasts `lookup_df` if it is small. Otherwise adaptive query execution splits skewed
    partitions, but only if both sides are shuffled for the join itself and nothing downstream
    relies on that partitioning. Joining on an expression of the key rather than the bare column
    stops the join from sharing its partitioning with an earlier or later aggregation on that key.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_mapping = (
        dict(join_keys)
        if isinstance(join_keys, Mapping)
        else {name: name for name in join_keys}
    )
    aliases = {right_key: f"_member_{right_key}" for right_key in key_mapping.values()}
    equality_op = "<=>" if null_safe else "="
    join_condition = " AND ".join(
        f"greatest({left_key}, {left_key}) {equality_op} greatest({aliases[right_key]}, {aliases[right_key]})"
        for left_key, right_key in key_mapping.items()
    )
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(aliases), expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def broadcast_ids_if_small(ids: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of one or two id columns if `max_rows` fits the limit.

    Without it, Spark estimates size from the underlying files and needlessly shuffles the other side.
    """
    return ids.hint("broadcast") if max_rows <= MAX_BROADCAST_IDS else ids


def broadcast_labels_if_small(lookup_df: DataFrame, label: str) -> DataFrame:
    """Add a broadcast hint to a DataFrame of an id and its `label` if its measured size allows.

    Uses the limit of `broadcast_ids_if_small`, counting label bytes as equivalent extra rows.
    """
    size_expr = (
        f"count(*) + zeroifnull(sum(octet_length(string({label})))) div {_ID_ROW_BYTES}"
    )
    return broadcast_ids_if_small(lookup_df, lookup_df.selectExpr(size_expr).first()[0])


def semi_join_any(
    rows: DataFrame, values_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep rows where any of the given columns matches one of its lookup values, in a single scan.

    Each DataFrame in `values_by_column` must have a single column of distinct values.
    """
    flagged_df = rows
    for name, values_df in values_by_column.items():
        flagged_df = lookup(
            flagged_df,
            values_df.toDF(name).selectExpr("*", f"true _{name}"),
            name,
            "left",
        )
    return flagged_df.filter(
        " OR ".join(f"_{name}" for name in values_by_column)
    ).select(*rows.columns)


def prune_below_min_key(rows: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Drop rows that cannot match because `column` is below its minimum in `keys_df`.

    The filter is pushed down to the scan. For ids that increase over time, such as order ids, a
    join with one day's keys skips files containing only older ids and never shuffles those rows.
    """
    return rows.filter(col(column) >= keys_df.agg(F.min(column)).scalar())
