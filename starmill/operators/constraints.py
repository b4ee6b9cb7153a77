"""Constraint violation metrics, each computed in a single pass over a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmill.model.table import Table
from starmill.operators.bitmaps import partial_distinct_counts

NOT_NULL = "not null"


def _aggregate_to_rows(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Aggregate in a single pass and return one row per comma-separated list of aggregates."""
    structs_sql = ", ".join(f"struct({expr})" for expr in agg_exprs)
    return df.agg(F.expr(f"array({structs_sql}) AS measures")).selectExpr(
        "inline(measures)"
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the checked row count and null count for each column."""
    return _aggregate_to_rows(
        df,
        [
            f"'{name}' AS column_name, count(*) AS checked_rows,"
            f" count_if({name} IS NULL) AS null_rows"
            for name in columns
        ],
    )


def count_length_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return the count of over-length values and the longest length for each string column."""
    return _aggregate_to_rows(
        df,
        [
            f"'{name}' AS column_name, {width} AS max_length,"
            f" count_if(length({name}) > {width}) AS too_long_rows, max(length({name})) AS longest"
            for name, width in widths.items()
        ],
    )


def get_row_constraints(table: Table) -> list[tuple[str, str, str]]:
    """Return (column, description, SQL violation predicate) for each row-level constraint."""
    not_null_constraints = [
        (name, NOT_NULL, f"{name} IS NULL") for name in table.required
    ]
    return not_null_constraints + [
        (name, f"at most {width} characters", f"length({name}) > {width}")
        for name, width in table.widths.items()
    ]


def violation_counts_sql(table: Table, row_filter: str = "true") -> str:
    """Build SQL for an array of violation counts per constraint over rows matching `row_filter`."""
    return f"array({', '.join(f'count_if({row_filter} AND {predicate})' for _, _, predicate in get_row_constraints(table))})"


def max_lengths_sql(table: Table, row_filter: str = "true") -> str:
    """Build SQL for an array of the longest length per constraint, null for not-null checks."""
    length_exprs = [
        f"max(if({row_filter}, length({name}), NULL))" for name in table.widths
    ]
    return f"array({', '.join(['int(NULL)'] * len(table.required) + length_exprs)})"


def any_violation_sql(table: Table) -> str:
    return f"coalesce({' OR '.join(predicate for _, _, predicate in get_row_constraints(table))}, false)"


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row: total and invalid row counts, plus violations and lengths per constraint."""
    return df.selectExpr(
        "count(*) AS rows",
        f"count_if({any_violation_sql(table)}) AS bad_rows",
        f"{violation_counts_sql(table)} AS breaches",
        f"{max_lengths_sql(table)} AS longest",
    )


def count_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the null and duplicate key counts and whether the key check passed."""
    key_counts_df = df.groupBy(*keys).agg(F.expr("count(*) AS copies"))
    has_null_key = " OR ".join(f"{name} IS NULL" for name in keys)
    return (
        key_counts_df.selectExpr("copies", f"{has_null_key} AS incomplete")
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(if(incomplete, copies, 0)), 0) AS null_key_rows",
            "count_if(NOT incomplete AND copies > 1) AS repeated_keys",
            "coalesce(sum(if(incomplete, 0, copies - 1)), 0) AS surplus_rows",
        )
        .selectExpr("*", "null_key_rows = 0 AND repeated_keys = 0 AS passed")
    )


def count_surrogate_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Run `count_key_violations` on an integer key, skipping the per-key shuffle if it is valid."""
    partial_counts_df = partial_distinct_counts(df, key, F.expr("count(*) AS held"))
    row_count, distinct_count = partial_counts_df.selectExpr(
        "zeroifnull(sum(held))", "zeroifnull(sum(ids))"
    ).first()
    if row_count != distinct_count:
        return count_key_violations(df, [key])
    return count_key_violations(df.limit(0), [key]).withColumn(
        "row_count", lit(row_count).cast("bigint")
    )


def count_orphans(
    child_df: DataFrame, child_column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return one row counting the non-null foreign keys and those with no matching parent row.

    Both sides are grouped by value in one shuffle, so the cost per value is the same however often
    it occurs on either side.
    """
    child_keys_df = child_df.selectExpr(
        f"{child_column} AS value", "1 AS uses", "false AS known"
    )
    parent_keys_df = parent_df.selectExpr(
        f"{parent_column} AS value", "0 AS uses", "true AS known"
    )
    key_counts_df = (
        child_keys_df.union(parent_keys_df)
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(F.expr("sum(uses) AS uses"), F.expr("max(known) AS known"))
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(uses), 0) AS checked_rows",
        "coalesce(sum(if(known, 0, uses)), 0) AS orphan_rows",
        "count_if(NOT known) AS orphan_values",
    )
