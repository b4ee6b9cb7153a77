"""Silver layer: deduplicated, cleansed records with version history, plus rejection logs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from starmill.functions.dates import CALENDAR_START, OPEN_END_DATE
from starmill.functions.status import screening_reason
from starmill.functions.text import clean_region, normalize_phone, or_not_available
from starmill.model.entities import (
    BRONZE_ROW,
    CUSTOMERS,
    EMPLOYEES,
    ORDER_DETAILS,
    ORDERS,
    RECEIVED_DATE,
    SUPPLIERS,
    Entity,
)
from starmill.model.run import Run
from starmill.operators.merge import differs_from, upsert, merge_scd2_by_effective_date
from starmill.operators.skew import KeyDistribution, are_many
from starmill.operators.survivors import (
    mark_duplicates,
    split_duplicate_candidates,
    survivors,
)
from starmill.runtime.parallel import Step
from starmill.sources.warehouse import Transaction

# Cleansing rules by entity and column. Unlisted columns pass through unchanged.
CLEANSING_RULES: dict[Entity, dict[str, Callable[[Column], Column]]] = {
    ORDERS: {
        "shipped_date": lambda shipped_date: coalesce(shipped_date, lit(OPEN_END_DATE)),
        "ship_region": or_not_available,
    },
    ORDER_DETAILS: {"discount": lambda discount: coalesce(discount, expr("0BD"))},
    CUSTOMERS: {
        "region": clean_region,
        "postal_code": or_not_available,
        "phone": normalize_phone,
        "fax": normalize_phone,
    },
    EMPLOYEES: {"region": or_not_available},
    SUPPLIERS: {
        "region": or_not_available,
        "phone": normalize_phone,
        "fax": normalize_phone,
        "homepage": or_not_available,
    },
}


def cleanse(df: DataFrame, entity: Entity) -> DataFrame:
    """Apply the entity's cleansing rules to the columns present in `df`."""
    rules = CLEANSING_RULES.get(entity, {})
    cleansed_cols = {
        name: rule(col(name)) for name, rule in rules.items() if name in df.columns
    }
    return df.withColumns(cleansed_cols) if cleansed_cols else df


def drop_invalid_order_dates(df: DataFrame, entity: Entity, as_of: date) -> DataFrame:
    """Drop orders whose order date is null or after `as_of`. No-op for other entities."""
    return df.filter(col("order_date") <= as_of) if entity is ORDERS else df


def effective_date(entity: Entity) -> Column:
    """Return the effective date expression for the entity's source rows."""
    if entity in (ORDERS, ORDER_DETAILS):
        return col("order_date")
    return coalesce(
        "last_update", "hire_date" if entity is EMPLOYEES else lit(CALENDAR_START)
    )


def accepted_rows(
    df: DataFrame, entity: Entity, as_of: date, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by key, drop orders with invalid dates and cleanse the result.

    If a key's top-ranked row is invalid, there is no fallback to a lower-ranked duplicate.
    `columns` prunes the result, and therefore the scan, to the key and those columns.
    """
    ranking = entity.ranking + [field.name for field in entity.derived]
    return cleanse(
        drop_invalid_order_dates(
            survivors(df, entity.key, ranking, columns), entity, as_of
        ),
        entity,
    )


def rejected_rows(bronze_df: DataFrame, entity: Entity, run: Run) -> DataFrame:
    """Return an extract's rejection log entries: duplicates, and future or unshipped orders."""
    return _build_rejection_log(_mark_entity_duplicates(bronze_df, entity), entity, run)


def _mark_entity_duplicates(
    bronze_df: DataFrame, entity: Entity, is_uniform: bool = False
) -> DataFrame:
    return mark_duplicates(
        bronze_df, entity.key, entity.ranking, BRONZE_ROW.name, even=is_uniform
    )


def _build_rejection_log(marked_df: DataFrame, entity: Entity, run: Run) -> DataFrame:
    is_duplicate = col("is_duplicate")
    reason = when(is_duplicate, entity.duplicate_reason)
    if entity is ORDERS:
        reason = reason.otherwise(
            screening_reason(col("order_date"), col("shipped_date"), run.day)
        )
        rejected_df = marked_df.filter(reason.isNotNull())
    else:
        rejected_df = marked_df.filter(is_duplicate)
    compare_cols = [name for name in entity.ranking if name != RECEIVED_DATE.name]
    return with_rejection_columns(
        rejected_df, reason, is_duplicate & differs_from("kept", compare_cols), run
    )


def with_rejection_columns(
    df: DataFrame, reason: Column, has_conflict: Column, run: Run
) -> DataFrame:
    """Append the audit columns shared by all rejection logs."""
    return df.withColumns(
        {
            "rejection_reason": reason,
            "rejection_timestamp": expr(
                f"TIMESTAMP_NTZ '{run.timestamp:%Y-%m-%d %H:%M:%S.%f}'"
            ),
            "run_date": lit(run.day),
            "conflicts_with_kept": has_conflict,
        }
    )


class BronzeExtract:
    """Loads an entity's bronze table into its silver table and rejection log.

    For large extracts, deduplication shuffles only the rows that may have duplicate keys.
    """

    def __init__(self, txn: Transaction, run: Run, entity: Entity) -> None:
        self._draft = txn
        self._run = run
        self._entity = entity

    def merge_step(self) -> Step:
        return Step(self._entity.silver, self._merge, [self._entity.bronze])

    def log_step(self) -> Step:
        """Build the rejection log step. It has no dependents, so any planned merge runs first."""
        return Step(
            self._entity.rejects, self._log, [self._entity.bronze, self._entity.silver]
        )

    @cached_property
    def _split(self) -> tuple[DataFrame, DataFrame] | None:
        txn, table = self._draft, self._entity.bronze
        df = txn.read(table)
        is_appended = len(txn.locations(table)) > 1
        row_count = df.count() if is_appended else txn.added_rows(table)
        return (
            split_duplicate_candidates(df, self._entity.key, row_count)
            if are_many(row_count)
            else None
        )

    def _log(self) -> None:
        """Append the extract's rejected rows to the entity's rejection log, once per run."""
        txn = self._draft
        run = self._run
        entity = self._entity
        if self._split:
            unique_df, candidates_df = self._split
            marked_df = _mark_entity_duplicates(
                candidates_df,
                entity,
                KeyDistribution(candidates_df, entity.key[0]).is_even,
            )
            marked_unique_df = unique_df.selectExpr("*", "false AS is_duplicate")
            rejected_df = _build_rejection_log(
                marked_df.unionByName(marked_unique_df, allowMissingColumns=True),
                entity,
                run,
            )
        else:
            rejected_df = rejected_rows(txn.read(entity.bronze), entity, run)
        txn.append(entity.rejects, rejected_df, run.label)

    def _merge(self) -> None:
        """Merge the extract into the entity's silver table."""
        txn = self._draft
        entity = self._entity
        table = self._entity.silver
        bronze_df = txn.read(entity.bronze)
        if not entity.versioned:
            txn.replace(table, upsert(txn.read(table), self._accepted(), entity.key))
            return
        txn.align_slices(table, bronze_df)
        # Pre-partition only on the first load: a join with existing versions would reshuffle rows.
        is_large_initial_load = bool(self._split) and not txn.added_rows(table)
        prepartitioned = is_large_initial_load and txn.is_gathered(table, bronze_df)
        dated_df = self._accepted(prepartitioned).withColumn(
            "valid_from", effective_date(entity)
        )
        current_df = txn.among(table, bronze_df.select(*entity.key))
        updates_df = dated_df.drop("last_update", RECEIVED_DATE.name)
        changes_df = merge_scd2_by_effective_date(current_df, updates_df, entity.key)
        txn.merge(table, changes_df, gathered=prepartitioned)

    def _accepted(self, prepartitioned: bool = False) -> DataFrame:
        txn = self._draft
        run_date = self._run.day
        entity = self._entity
        if not self._split:
            return accepted_rows(txn.read(entity.bronze), entity, run_date)
        unique_df, candidates_df = self._split
        deduped_df = accepted_rows(candidates_df, entity, run_date)
        valid_unique_df = cleanse(
            drop_invalid_order_dates(unique_df, entity, run_date), entity
        ).select(*deduped_df.columns)
        return valid_unique_df.union(
            txn.gather(entity.silver, deduped_df) if prepartitioned else deduped_df
        )


def steps(txn: Transaction, run: Run, entities: Sequence[Entity]) -> list[Step]:
    """Build the silver merge and rejection log steps for each entity."""
    extracts = [BronzeExtract(txn, run, entity) for entity in entities]
    return [
        *map(BronzeExtract.merge_step, extracts),
        *map(BronzeExtract.log_step, extracts),
    ]


def build_rejection_log_steps(
    txn: Transaction, run: Run, entities: Sequence[Entity]
) -> list[Step]:
    """Build the steps that log each entity's rejected rows without merging into silver."""
    return [BronzeExtract(txn, run, entity).log_step() for entity in entities]
