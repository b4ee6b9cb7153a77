"""Data mart tables derived from the warehouse or its sources, and the jobs that maintain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starmill.analytics import estimates, history
from starmill.analytics.sales import Sales
from starmill.functions.dates import from_date_key, month_start
from starmill.functions.money import total
from starmill.model.entities import CUSTOMERS, ORDER_DETAILS
from starmill.model.star import ORDERS_FACT
from starmill.model.table import TOTAL, ColumnSpec, Table
from starmill.operators.merge import (
    CLOSED,
    to_insert_changes,
    signed_amount,
    find_new_rows,
)
from starmill.operators.numbering import assign_keys
from starmill.runtime.staging import staging_scope
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Snapshot, Warehouse

MONTHLY_REVENUE = Table(
    "marts",
    "monthly_revenue",
    (
        ColumnSpec("run_date", "date"),
        ColumnSpec("order_month", "date"),
        ColumnSpec("revenue_added", TOTAL),
        ColumnSpec("revenue_removed", TOTAL),
        ColumnSpec("revenue", TOTAL),
    ),
)

CUSTOMER_SKETCHES = Table(
    "marts",
    "customer_sketches",
    (
        ColumnSpec("order_month", "date"),
        ColumnSpec("fact_rows", "bigint"),
        ColumnSpec("customers", "binary"),
    ),
)

CUSTOMER_HISTORY = Table("marts", "customer_history", CUSTOMERS.silver.fields)

LINE_KEYS = Table(
    "marts",
    "line_keys",
    (
        *ORDER_DETAILS.source.pick(*ORDER_DETAILS.key),
        ColumnSpec("batch", "int"),
        ColumnSpec("line_key", "bigint"),
    ),
    key=("line_key",),
    surrogate="line_key",
)


def refresh_monthly_revenue(warehouse: Warehouse) -> Snapshot:
    """Update the monthly summary from the fact versions added and closed since its last refresh.

    Only those change sets are read, never the full fact table. `revenue_added` and
    `revenue_removed` are the deltas for the latest run date. If the fact table has been rebuilt
    since the last refresh, the summary is rebuilt too.
    """
    txn = warehouse.begin()
    txn.create([MONTHLY_REVENUE])
    if all(
        part.load > txn.last_load(MONTHLY_REVENUE) for part in txn.parts(ORDERS_FACT)
    ):
        txn.reset([MONTHLY_REVENUE])

    revenue = col("revenue")
    is_same_run = col("run_date") == txn.run_date
    existing_totals = txn.read(MONTHLY_REVENUE).select(
        "order_month",
        when(is_same_run, col("revenue_added")).otherwise(0).alias("revenue_added"),
        when(is_same_run, col("revenue_removed")).otherwise(0).alias("revenue_removed"),
        revenue,
    )
    deltas = txn.changes(ORDERS_FACT, since=txn.last_load(MONTHLY_REVENUE)).select(
        month_start(from_date_key(col("order_date"))),
        when(col(CLOSED), 0).otherwise(revenue),
        when(col(CLOSED), revenue).otherwise(0),
        signed_amount(revenue),
    )
    sums = (total(name).alias(name) for name in existing_totals.columns[1:])
    summary = existing_totals.union(deltas).groupBy("order_month").agg(*sums)
    txn.replace(MONTHLY_REVENUE, summary.withColumn("run_date", lit(txn.run_date)))
    return txn.publish()


def store_customer_sketches(sales: Sales, warehouse: Warehouse) -> Snapshot:
    """Store monthly sketches for estimating distinct customers over any range of months."""
    txn = warehouse.begin()
    txn.replace(CUSTOMER_SKETCHES, estimates.build_customer_sketches(sales))
    return txn.publish()


def rebuild_customer_history(sources: Sources, warehouse: Warehouse) -> Snapshot:
    """Rebuild the full customer history and overwrite the stored table."""
    txn = warehouse.begin()
    txn.replace(CUSTOMER_HISTORY, history.build_customer_history(sources[CUSTOMERS]))
    return txn.publish()


def assign_line_keys(lines: DataFrame, warehouse: Warehouse, batch: int) -> Snapshot:
    """Assign sequential surrogate keys to new order lines, sorted by order and product."""
    natural_key = ORDER_DETAILS.key
    surrogate_key = LINE_KEYS.surrogate
    txn = warehouse.begin()
    txn.create([LINE_KEYS])
    incoming = lines.select(*natural_key).distinct()
    new_lines = find_new_rows(
        txn.added(LINE_KEYS), incoming, [col(name) for name in natural_key]
    )
    with staging_scope(warehouse.spark):
        keyed_lines = assign_keys(
            new_lines, surrogate_key, txn.last_key(LINE_KEYS), order=natural_key
        )
        txn.merge(
            LINE_KEYS, to_insert_changes(keyed_lines.withColumn("batch", lit(batch)))
        )
    return txn.publish()
