"""Skew-aware operators that minimize shuffles and avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

# Keys are hashed into buckets, with one row counter each. A bucket is hot if it has several times
# the average row count, and enough rows to slow a task down.
_COUNTERS_PER_PARTITION = 4
_MIN_COUNTERS = 256
_HOT_FACTOR = 4
_MIN_HOT_ROWS = 1000

# Minimum row count at which avoiding a shuffle justifies an extra pass over the keys.
MANY_ROWS = 100_000

# A task can sort this many narrow rows in a few hundred MB, without spilling.
ROWS_PER_RANGE = 500_000


def are_many(row_count: int) -> bool:
    return row_count >= MANY_ROWS


class KeyDistribution:
    """The distribution of rows over a key, measured in one pass over that column.

    The statistics only choose between equivalent plans. One count per hash bucket is collected to
    the driver, and there are a few buckets per shuffle partition.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(_MIN_COUNTERS, _COUNTERS_PER_PARTITION * num_partitions)
        self._rows, self._key = rows, key
        self._counter = f"pmod(hash({key}), {num_buckets})"

        bucket_counts = dict(rows.groupBy(expr(self._counter)).count().collect())
        self._row_count = sum(bucket_counts.values())
        self._partitions = num_partitions
        threshold = max(_MIN_HOT_ROWS, _HOT_FACTOR * self._row_count // num_buckets)
        self._pieces = {
            bucket: 1 + count // threshold
            for bucket, count in bucket_counts.items()
            if count > threshold
        }

    @property
    def is_even(self) -> bool:
        return not self._pieces

    @property
    def suits_ranges(self) -> bool:
        """Whether `range_partitioned_join` is safe for these rows and worth its sampling pass."""
        return self.is_even and are_many(self._row_count)

    @property
    def ranges(self) -> int | None:
        """The partition count for `range_partitioned_join`, or None if the session's is enough."""
        required_partitions = -(-self._row_count // ROWS_PER_RANGE)
        return required_partitions if required_partitions > self._partitions else None

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-key transformation. If `is_even`, the result is partitioned by key.

        A multi-step aggregation, say by order and product and then by order, needs a single
        shuffle if the rows are first partitioned by the key. That forgoes map-side aggregation,
        so hot keys use the default plan.
        """
        if self.is_even:
            return transform(self._rows.repartition(self._key))
        is_hot = expr(self._counter).isin(list(self._pieces))
        unskewed_rows = self._rows.filter(~is_hot).repartition(self._key)
        return transform(unskewed_rows).unionByName(
            transform(self._rows.filter(is_hot))
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join rows with this distribution to `lookup_df`, whose keys must be unique.

        Hot keys are salted into normal-sized groups, and their lookup rows are replicated per salt.
        """
        if self.is_even:
            return rows.join(lookup_df, self._key, how)
        map_entries = ", ".join(
            f"{bucket}, {num_salts}" for bucket, num_salts in self._pieces.items()
        )
        num_salts = f"coalesce(try_element_at(map({map_entries}), {self._counter}), 1)"
        salted = rows.selectExpr(
            "*", f"pmod(hash(*, spark_partition_id()), {num_salts}) AS _salt"
        )
        replicated = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
        )
        return salted.join(replicated, [self._key, "_salt"], how).drop("_salt")


def range_partitioned_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    passthrough: DataFrame | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Left or right join evenly distributed `rows` to `lookup_df`, whose keys must be unique.

    Both sides share one range-partitioning shuffle. The result is thus sorted by key, compresses
    well, and can be written to a table that is partitioned by such ranges without another shuffle.
    Any `passthrough` rows skip the join, but share its shuffle and are added to its result.
    """
    attributes = [name for name in lookup_df.columns if name != key]
    packed_lookup = lookup_df.select(key, struct(*attributes).alias("_own"))
    rows = rows.selectExpr("*", "true AS _joins")
    if passthrough is not None:
        rows = rows.unionByName(passthrough, allowMissingColumns=True)
    combined = rows.unionByName(packed_lookup, allowMissingColumns=True)
    combined = (
        combined.repartitionByRange(ranges, key)
        if ranges
        else combined.repartitionByRange(key)
    )
    joined = combined.selectExpr(
        "*",
        f"if({key} IS NULL, _own, first(_own, true) OVER (PARTITION BY {key})) AS _member",
        f"{key} IS NULL OR count(_joins) OVER (PARTITION BY {key}) = 0 AS _alone",
    )
    join_filters = {
        "left": "_own IS NULL",
        "right": "if(_own IS NULL, _joins IS NULL OR _member IS NOT NULL, _alone)",
    }
    return (
        joined.filter(join_filters[how])
        .select(*rows.columns, "_member.*")
        .drop("_joins")
    )
