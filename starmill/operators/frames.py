"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from starmill.model.table import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def prepend_literal_columns(rows: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return rows.select(
        *(lit(value).alias(name) for name, value in literals.items()), "*"
    )


def conform_to_schema(
    rows: DataFrame, table: Table, *, fill: bool = False, extra: Iterable[str] = ()
) -> DataFrame:
    """Select the table's columns by name, cast to their declared types, then any `extra` SQL.

    A missing column raises an error, or is filled with null if `fill` is set.
    """
    missing_columns = set(table.columns) - set(rows.columns) if fill else set()
    cast_exprs = (
        f"CAST({'NULL' if field.name in missing_columns else field.name} AS {field.type}) AS {field.name}"
        for field in table.fields
    )
    return rows.selectExpr(*cast_exprs, *extra)


def create_literal_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so it needs no Python worker."""
    rows_json = json.dumps([dict(zip(table.columns, row)) for row in rows], default=str)
    parsed_rows = from_json(lit(rows_json), f"array<struct<{table.ddl}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed_rows))


def create_single_row_df(
    spark: SparkSession, table: Table, **values: object
) -> DataFrame:
    """Create a single-row DataFrame with the table's schema. Unspecified columns are null."""
    return conform_to_schema(
        prepend_literal_columns(spark.range(0, 1, 1, 1), **values), table, fill=True
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema. The optimizer prunes joins against it."""
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.sql(f"SELECT {null_columns_sql} LIMIT 0")
