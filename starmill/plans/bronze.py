"""Bronze layer: the latest raw extract of each source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from starmill.model.entities import BRONZE_ROW, ORDER_DETAILS, ORDERS, Entity
from starmill.model.run import Run
from starmill.model.table import Table
from starmill.operators.constraints import count_violations
from starmill.operators.joins import broadcast_ids_if_small, lookup, prune_below_min_key
from starmill.operators.skew import KeyDistribution, range_partitioned_join
from starmill.runtime.parallel import Step
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Transaction


def latest_order_dates(orders: DataFrame) -> DataFrame:
    """Return the latest order date for each order id."""
    return orders.groupBy("order_id").agg(F.max("order_date").alias("order_date"))


def with_order_dates(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the latest order date, or null, to each line. Lines have no change date of their own."""
    distribution = KeyDistribution(lines, "order_id")
    if distribution.suits_ranges:
        return range_partitioned_join(
            lines,
            latest_order_dates(orders),
            "order_id",
            "left",
            ranges=distribution.ranges,
        )
    return distribution.join(lines, latest_order_dates(orders), "left")


def change_date(entity: Entity) -> Column:
    """Return the date column used for incremental extraction. Order lines use the order date."""
    date_col = "order_date" if entity is ORDER_DETAILS else entity.change_date
    return col(date_col) if date_col else lit(None).cast("date")


def extract(sources: Sources, entity: Entity, run: Run) -> DataFrame:
    """Extract all rows for a full run, or else those whose change date is in the run's window.

    A null date is in no window. Categories have no change date and are always extracted in full.
    An incremental run reads only the rows received before its run date.
    """
    if not run.is_full:
        sources = sources.received_before(run.day)
    rows = sources[entity]
    if entity is ORDER_DETAILS:
        return _extract_lines(rows, sources[ORDERS], run)
    if run.is_full or entity.change_date is None:
        return rows
    changed_on = col(entity.change_date)
    return rows.filter((changed_on >= run.since) & (changed_on < run.day))


def _extract_lines(lines: DataFrame, orders: DataFrame, run: Run) -> DataFrame:
    if run.is_full:
        return with_order_dates(lines, orders)
    # Skip order rows from before the window: they cannot supply a latest date inside it.
    order_date = col("order_date")
    recent_orders = orders.filter(order_date >= run.since)
    orders_in_window = latest_order_dates(recent_orders).filter(order_date < run.day)
    # One old id defeats min-key pruning, so broadcast to avoid shuffling all lines for few orders.
    order_dates = broadcast_ids_if_small(
        orders_in_window, recent_orders.filter(order_date < run.day).count()
    )
    return lookup(
        prune_below_min_key(lines, orders_in_window, "order_id"),
        order_dates,
        "order_id",
    )


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a row id to distinguish exact duplicates. The ids are stable only once written."""
    return rows.withColumn(BRONZE_ROW.name, monotonically_increasing_id())


def land(txn: Transaction, sources: Sources, run: Run, entity: Entity) -> None:
    """Replace an entity's bronze table with the run's extract."""
    txn.replace(entity.bronze, with_row_ids(extract(sources, entity, run)))


def build_steps(
    txn: Transaction, sources: Sources, run: Run, entities: Sequence[Entity]
) -> list[Step]:
    return [
        Step(entity.bronze, partial(land, txn, sources, run, entity))
        for entity in entities
    ]


def stream_name(entity: Entity) -> str:
    """Return the name of the stream that continuously ingests an entity."""
    return f"landing_{entity.name}"


def backfill_streamed_line_dates(txn: Transaction) -> None:
    """Backfill order dates on stored lines. The stream cannot, as an order may arrive late."""
    lines = txn.read(ORDER_DETAILS.bronze).drop("order_date")
    txn.replace(ORDER_DETAILS.bronze, with_order_dates(lines, txn.read(ORDERS.bronze)))


@dataclass(frozen=True)
class ValidationResult:
    """An extract's total and invalid row counts, plus each rule's violations and maximum length."""

    rows: int
    bad_rows: int
    breaches: list[int]
    longest: list[int | None]

    @property
    def clean(self) -> bool:
        return self.bad_rows == 0


def verdict_on(rows: DataFrame, table: Table) -> ValidationResult:
    return ValidationResult(**count_violations(rows, table).first().asDict())


def land_if_clean(
    txn: Transaction, sources: Sources, run: Run, entity: Entity
) -> ValidationResult:
    """Load an extract if it passes all not-null and length checks; else leave the table as is."""
    validation = verdict_on(extract(sources, entity, run), entity.bronze)
    if validation.clean:
        land(txn, sources, run, entity)
    return validation
