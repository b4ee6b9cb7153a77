"""Gapless numbers, ranks and running totals over a whole table, without a global window.

The rows are staged with their partition id. Each partition is numbered or summed independently and
offset by the total of the preceding ones. Only these per-partition totals are collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    split,
    zeroifnull,
)

from starmill.operators.joins import lookup
from starmill.runtime.staging import stage

# monotonically_increasing_id() is the partition id followed by this many bits of row position.
_POSITION_BITS = 33


def assign_keys(
    rows: DataFrame, key: str, after: int = 0, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Assign consecutive keys, starting at `after + 1`, to the rows whose `key` is null or absent.

    With a unique `order`, the keys follow it and are deterministic. Without an `order`, the rows
    are numbered in their existing partitions, with no shuffle.
    """
    if key not in rows.columns:
        rows = rows.withColumn(key, lit(None).cast("bigint"))
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    # The counter increments only when evaluated, so rows without a key get consecutive positions.
    row_id_expr = f"if({key} IS NULL, monotonically_increasing_id(), NULL) AS _slot"
    staged = stage(rows.selectExpr("*", row_id_expr), compact=True).selectExpr(
        "*", f"int(shiftright(_slot, {_POSITION_BITS})) AS _slice"
    )
    offset = _partition_offsets(staged.filter("_slot IS NOT NULL"), {key: lit(1)})[key]
    new_key = offset + expr(f"_slot % {2**_POSITION_BITS} + {after + 1}")
    return staged.withColumn(key, coalesce(key, new_key)).drop("_slot", "_slice")


def running_totals(
    rows: DataFrame, order: Sequence[Column], **amounts: Column
) -> DataFrame:
    """Add a running total per amount, including the current row. `order` must be unique."""
    staged = stage(
        rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
    )
    offsets = _partition_offsets(staged, amounts)
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return staged.withColumns(
        {
            name: offsets[name] + zeroifnull(F.sum(amount).over(window))
            for name, amount in amounts.items()
        }
    )


def rank_descending(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a greater `value_col`, which must not be null."""
    staged = stage(rows)
    value_counts = staged.groupBy(value_col).agg(count("*").alias("_ties"))
    running_counts = running_totals(
        value_counts, [desc(value_col)], _reached=col("_ties")
    )
    return lookup(
        staged,
        running_counts.selectExpr(value_col, f"_reached - _ties + 1 AS {rank_col}"),
        value_col,
    )


def _partition_offsets(
    staged: DataFrame, amounts: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an expression per amount for its sum over the partitions preceding a row's own."""
    sums = staged.groupBy("_slice").agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    sums_by_partition = {row["_slice"]: row for row in sums.collect()}
    preceding_sums = [
        sums_by_partition.get(i) for i in range(max(sums_by_partition, default=0))
    ]

    def build_offset_expr(name: str, data_type: str) -> Column:
        offsets = accumulate(
            (row[name] or 0 if row else 0 for row in preceding_sums), initial=0
        )
        offset_array = split(lit(",".join(map(str, offsets))), ",").cast(
            f"array<{data_type}>"
        )
        return offset_array[col("_slice")]

    return {
        name: build_offset_expr(name, data_type)
        for name, data_type in sums.dtypes
        if name in amounts
    }
