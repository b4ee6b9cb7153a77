"""Tables holding the top-ranked row (survivor) per key, even with late or out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.model.entities import Entity
from starmill.model.table import Table
from starmill.operators.merge import upsert_by_rank
from starmill.operators.survivors import survivors
from starmill.sources.warehouse import Transaction


def define_survivor_table(
    name: str, entity: Entity, through: str | None = None
) -> Table:
    """Define a table of deduplicated raw rows, with ranking columns up to and including `through`.

    Later ranking columns are only tiebreakers, so they cannot affect the retained columns.
    """
    ranking_cols = entity.ranking
    retained_cols = (
        ranking_cols[: ranking_cols.index(through) + 1] if through else ranking_cols
    )
    fields = entity.source.pick(*entity.key, *retained_cols)
    return Table("live", name, fields, entity.key, slicing=entity.silver.slicing)


def merge_survivors(txn: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Deduplicate and upsert rows into a survivor table, and return the written change set."""
    ranking_cols = table.columns[len(table.key) :]
    existing_df = txn.among(table, df.select(*table.key))
    deduplicated_df = survivors(df, table.key, ranking_cols)
    txn.merge(
        table, upsert_by_rank(existing_df, deduplicated_df, table.key, ranking_cols)
    )
    return txn.written(table)
