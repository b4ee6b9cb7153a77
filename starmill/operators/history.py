"""SCD Type 2 version history and as-of joins.

The windows here process at most one row from each input per key and day. Window partition size is
therefore bounded by the number of days, however many rows a key had before reduction to that grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, lag, last, lead, lit, struct

from starmill.functions.dates import OPEN_END_DATE
from starmill.operators.merge import differs_from


def with_previous_version(
    versions_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with the preceding version's columns, null for the first version."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return versions_df.withColumn("previous", lag(struct(*columns)).over(window))


def drop_unchanged_versions(
    versions_df: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Drop versions whose tracked columns are unchanged. Reverts to earlier values are kept."""
    is_new_or_changed = col("previous").isNull() | differs_from(
        "previous", tracked_columns
    )
    return (
        with_previous_version(versions_df, keys, tracked_columns)
        .filter(is_new_or_changed)
        .drop("previous")
    )


def with_valid_to(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Close each version the day before the next one starts, and leave the latest one open."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return versions_df.withColumns(
        {
            "valid_to": coalesce(date_sub(next_valid_from, 1), lit(OPEN_END_DATE)),
            "valid_flag": next_valid_from.isNull(),
        }
    )


def join_as_of(
    left_df: DataFrame, versions_df: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Join each row to the attributes of the latest version starting on or before `date_column`.

    Attributes are null if none matches; a null `valid_from` precedes all dates. Both sides are
    unioned and sorted per key, so the cost grows with the sum of their sizes, not the product.
    """
    attributes = [
        name for name in versions_df.columns if name not in (*keys, "valid_from")
    ]
    version_starts_df = versions_df.select(
        *keys, col("valid_from").alias(date_column), struct(*attributes).alias("_state")
    )
    timeline_df = version_starts_df.unionByName(left_df, allowMissingColumns=True)
    is_left_row = col("_state").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_column, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled_df = timeline_df.withColumn(
        "_then", last("_state", ignorenulls=True).over(window)
    )
    return forward_filled_df.filter(is_left_row).select(*left_df.columns, "_then.*")
