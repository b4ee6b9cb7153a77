"""Data quality checks that run before a load is published.

Nulls in required columns and strings over the length limit are reported, but still loaded unless
the load is strict. A primary or foreign key violation in the star schema fails any load.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from starmill.model.entities import Entity
from starmill.model.layers import BREACHES, LAYERS
from starmill.model.run import Run
from starmill.model.star import GOLD_FOREIGN_KEYS
from starmill.model.table import Table
from starmill.operators.constraints import any_violation_sql, get_row_constraints
from starmill.operators.frames import create_literal_df, conform_to_schema, union_all
from starmill.operators.skew import are_many
from starmill.plans.bronze import ValidationResult, verdict_on, with_row_ids
from starmill.runtime.parallel import run_in_parallel
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Transaction, TablePart

log = logging.getLogger(__name__)


class BrokenKeys(RuntimeError):
    """The star schema has a null, duplicate or orphaned key, and was not published."""


class Violation(NamedTuple):
    """A row of the constraint violation report."""

    run_date: date
    layer: str
    table_name: str
    column_name: str
    rule: str
    breaching_rows: int
    longest: int | None

    def __str__(self) -> str:
        column = f"{self.layer} {self.table_name}.{self.column_name}"
        return f"{column} must be {self.rule}; rows that are not: {self.breaching_rows}"


class Breached(RuntimeError):
    """A strict load found constraint violations in a layer, and was not published."""

    def __init__(self, violations: Sequence[Violation]) -> None:
        super().__init__("\n".join(map(str, violations)))
        self.breaches = violations
        self.layer = violations[0].layer


def collect_violations(
    run: Run, results: Mapping[Table, TablePart | ValidationResult]
) -> list[Violation]:
    """Return a `Violation` for each constraint that at least one row fails."""
    return [
        Violation(run.day, table.layer, table.name, column, rule, row_count, max_length)
        for table, result in results.items()
        for (column, rule, _), row_count, max_length in zip(
            get_row_constraints(table), result.breaches, result.longest
        )
        if row_count
    ]


def report_breaches(
    txn: Transaction, run: Run, layer: str, strict: bool = False
) -> None:
    """Report constraint violations in the rows this load added to a layer, or raise if `strict`.

    Violations were counted during the write, so no table is read again.
    """
    if strict:
        refuse_breaches(txn, run, LAYERS[layer])
    store_violations(
        txn, run, layer, _collect_written_violations(txn, run, LAYERS[layer])
    )


def refuse_breaches(txn: Transaction, run: Run, tables: Sequence[Table]) -> None:
    """Raise `Breached` if this load added invalid rows to any of the tables."""
    if violations := _collect_written_violations(txn, run, tables):
        raise Breached(violations)


def validate_sources(sources: Sources, run: Run, entities: Sequence[Entity]) -> None:
    """Raise `Breached` if a full load would violate a bronze constraint.

    Each source is scanned once, with nothing shuffled or written.
    """

    def validate_entity(entity: Entity) -> ValidationResult:
        df = conform_to_schema(with_row_ids(sources[entity]), entity.bronze, fill=True)
        return verdict_on(df, entity.bronze)

    results = run_in_parallel(
        sources.spark, [partial(validate_entity, entity) for entity in entities]
    )
    if violations := collect_violations(
        run, {e.bronze: result for e, result in zip(entities, results)}
    ):
        raise Breached(violations)


def _collect_written_violations(
    txn: Transaction, run: Run, tables: Sequence[Table]
) -> list[Violation]:
    return collect_violations(
        run, {t: part for t in tables for part in txn.parts(t, txn.load - 1)}
    )


def store_violations(
    txn: Transaction, run: Run, layer: str, violations: Sequence[Violation]
) -> None:
    """Log and store the violations, once per run and layer."""
    for violation in violations:
        log.info("%s: %s", run.day, violation)
    label = f"{run.label} {layer}"
    if violations or any(part.label == label for part in txn.parts(BREACHES)):
        txn.append(BREACHES, create_literal_df(txn.spark, BREACHES, violations), label)


def filter_valid_source_rows(sources: Sources) -> Sources:
    """Drop the source rows that would fail bronze validation in a strict load."""
    return Sources(
        sources.spark, lambda e: sources[e].filter(f"NOT {any_violation_sql(e.source)}")
    )


def drop_companies_without_contact(sources: Sources) -> Sources:
    """Drop companies with a null `contact_name`, which is required in gold."""

    def read(entity: Entity) -> DataFrame:
        df = sources[entity]
        return df.dropna(subset="contact_name") if "contact_name" in df.columns else df

    return Sources(sources.spark, read)


def require_sound_keys(txn: Transaction, tables: Sequence[Table]) -> None:
    """Raise `BrokenKeys` if rows added by this load violate a primary or foreign key.

    Earlier loads passed the same check, so only new rows are validated. A new primary key must be
    unique and greater than all existing ones; a new foreign key must match a parent row.
    All keys are integers, so a single aggregation validates them all.
    """
    checks = [check for table in tables for check in _build_key_checks(txn, table)]
    if not checks:
        return
    checks_by_value = union_all(checks).groupBy("name", "value")
    results = checks_by_value.agg(
        expr("max(vouches) AND count_if(exclusive) <= 1 AS sound")
    )
    if failures := results.filter("NOT sound").groupBy("name").count().collect():
        raise BrokenKeys(
            "; ".join(
                f"{name} has {count} bad values" for name, count in sorted(failures)
            )
        )


def _build_key_checks(txn: Transaction, table: Table) -> list[DataFrame]:
    """Return the table's new key values, and the parent keys to check its foreign keys against."""
    nonempty_parts = [part for part in txn.parts(table) if part.added]
    previous_parts = [part for part in nonempty_parts if part.load < txn.load]
    if previous_parts == nonempty_parts:
        return []
    new_rows = txn.added(table, since=txn.load - 1)
    surrogate_key = table.surrogate
    is_unused = f"{surrogate_key} > {max((part.last_key for part in previous_parts), default=-1)}"
    rows_to_check = new_rows
    if are_many(nonempty_parts[-1].added) and _has_unique_valid_keys(
        new_rows, surrogate_key, is_unused
    ):
        rows_to_check = new_rows.limit(0)
    checks = [
        _key_check_rows(
            rows_to_check,
            f"{table.name}.{surrogate_key}",
            surrogate_key,
            is_unused,
            exclusive=True,
        )
    ]
    for fk in (fk for fk in GOLD_FOREIGN_KEYS if fk.child == table):
        name = f"{table.name}.{fk.column}"
        checks.append(
            _key_check_rows(new_rows.dropna(subset=fk.column), name, fk.column, "false")
        )
        checks.append(
            _key_check_rows(txn.added(fk.parent), name, fk.parent_column, "true")
        )
    return checks


def _has_unique_valid_keys(df: DataFrame, key: str, is_valid_sql: str) -> bool:
    """Return whether all keys are unique and valid. Keys are shuffled as bitmaps, 64 per row."""
    bitmap_sql = f"bit_or(if({is_valid_sql}, shiftleft(1L, int({key} & 63)), 0L))"
    buckets = df.groupBy(shiftright(key, 6)).agg(
        expr(f"count(*) - bit_count({bitmap_sql}) AS bad")
    )
    return buckets.filter("bad > 0").count() == 0


def _key_check_rows(
    df: DataFrame, name: str, column: str, is_valid_sql: str, *, exclusive: bool = False
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS name",
        f"bigint({column}) AS value",
        f"coalesce({is_valid_sql}, false) AS vouches",
        f"{exclusive} AS exclusive",
    )
