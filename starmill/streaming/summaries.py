"""Streaming aggregates. A correction retracts the row's contribution from its previous group."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from starmill.functions.money import line_revenue, total_or_zero
from starmill.functions.status import churn_label
from starmill.model.entities import ORDER_DETAILS, ORDERS
from starmill.model.table import (
    ORDER_ID_PARTITIONING,
    TOTAL,
    ColumnSpec,
    PartitionSpec,
    Table,
)
from starmill.operators.joins import lookup
from starmill.operators.merge import (
    to_insert_changes,
    compute_change_set,
    signed_amount,
)
from starmill.operators.totals import update_totals
from starmill.plans.silver import cleanse
from starmill.sources.warehouse import Transaction, Snapshot, Warehouse
from starmill.streaming.job import MicroBatch, StreamJob
from starmill.streaming.latest import merge_survivors, define_survivor_table

_LINE_TOTAL_FIELDS = (ColumnSpec("line_count", "bigint"), ColumnSpec("revenue", TOTAL))

LINE_SURVIVORS = define_survivor_table("line_survivors", ORDER_DETAILS)
ORDER_TOTALS = Table(
    "live",
    "order_totals",
    (*ORDERS.source.pick("order_id", "order_date"), *_LINE_TOTAL_FIELDS),
    key=ORDERS.key,
    slicing=ORDER_ID_PARTITIONING,
)
DAILY_REVENUE = Table(
    "live",
    "daily_revenue",
    (
        ColumnSpec("order_date", "date"),
        ColumnSpec("order_count", "bigint"),
        *_LINE_TOTAL_FIELDS,
    ),
)

ORDER_OWNERS = define_survivor_table("order_owners", ORDERS, through="customer_id")
CUSTOMER_ACTIVITY = Table(
    "live",
    "customer_activity",
    (
        ColumnSpec("customer_id"),
        ColumnSpec("company_name"),
        ColumnSpec("order_count", "bigint"),
        ColumnSpec("last_order", "date"),
        ColumnSpec("churn_status"),
    ),
    key=("customer_id",),
    slicing=PartitionSpec("string(pmod(hash(customer_id), 32))"),
)


class DailyRevenue(StreamJob):
    """Maintains order count, line count and revenue per order date from the order and line streams.

    Lines are aggregated per order even if the order has not arrived yet. The totals are attributed
    to a day once the order has a date, and are reassigned in full if that date is corrected.
    """

    name = "daily_revenue"
    reads = {ORDERS: ["order_id", "order_date"], ORDER_DETAILS: LINE_SURVIVORS.columns}
    tables = (LINE_SURVIVORS, ORDER_TOTALS, DAILY_REVENUE)

    def update(self, txn: Transaction, batch: MicroBatch) -> None:
        line_changes_df = cleanse(
            merge_survivors(txn, LINE_SURVIVORS, batch[ORDER_DETAILS]), ORDER_DETAILS
        )
        revenue = line_revenue(col("unit_price"), col("quantity"), col("discount"))
        updates_df = line_changes_df.select(
            "order_id",
            signed_amount(lit(1)).alias("line_count"),
            signed_amount(revenue).alias("revenue"),
        ).unionByName(
            batch[ORDERS].select("order_id", "order_date"), allowMissingColumns=True
        )

        # An order's top-ranked row has the latest order date, so max(order_date) is sufficient.
        existing_df = txn.among(ORDER_TOTALS, updates_df.select("order_id"))
        totals_df = (
            existing_df.unionByName(updates_df)
            .groupBy("order_id")
            .agg(F.max("order_date").alias("order_date"), *_line_total_aggregates())
        )
        txn.merge(ORDER_TOTALS, compute_change_set(existing_df, totals_df))

        order_changes_df = txn.written(ORDER_TOTALS)
        deltas_df = order_changes_df.filter(
            "order_date IS NOT NULL AND line_count > 0"
        ).select(
            "order_date",
            signed_amount(lit(1)),
            signed_amount(col("line_count")),
            signed_amount(col("revenue")),
        )
        grouped_by_date = txn.read(DAILY_REVENUE).union(deltas_df).groupBy("order_date")
        summary_df = grouped_by_date.agg(
            F.sum("order_count").alias("order_count"), *_line_total_aggregates()
        )
        txn.replace(DAILY_REVENUE, summary_df.filter("order_count > 0"))


def _line_total_aggregates() -> list[Column]:
    return [
        zeroifnull(F.sum("line_count")).alias("line_count"),
        total_or_zero("revenue").alias("revenue"),
    ]


def read_daily_revenue(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Return the stored daily revenue for dates on or before `as_of`."""
    return snapshot.read(DAILY_REVENUE).filter(col("order_date") <= as_of)


class CustomerActivity(StreamJob):
    """Maintains each known customer's order count, last order date and churn status.

    `customers` has one row per `customer_id`, with `company_name`. Aggregates are updated
    incrementally as a batch adds or retracts orders. Only the first batch of each day does a full
    recompute, because any customer may have churned, a future-dated order may have become due, or
    a new customer may have been added.
    """

    name = "customer_activity"
    reads = {ORDERS: ORDER_OWNERS.columns}
    tables = (ORDER_OWNERS, CUSTOMER_ACTIVITY)

    def __init__(
        self, warehouse: Warehouse, today: Callable[[], date], customers: DataFrame
    ) -> None:
        super().__init__(warehouse, today)
        self.customers = customers

    def update(self, txn: Transaction, batch: MicroBatch) -> None:
        def filter_due_orders(df: DataFrame) -> DataFrame:
            renamed_df = df.withColumnRenamed("order_date", "last_order")
            return renamed_df.filter(col("last_order") <= batch.day)

        def read_due_orders() -> DataFrame:
            return filter_due_orders(txn.live(ORDER_OWNERS))

        changes_df = filter_due_orders(
            merge_survivors(txn, ORDER_OWNERS, batch[ORDERS])
        )
        if batch.day == batch.previous_day:
            baseline_df = existing_df = txn.among(
                CUSTOMER_ACTIVITY, changes_df.select("customer_id")
            )
        else:
            existing_df = txn.live(CUSTOMER_ACTIVITY)
            baseline_df = existing_df.limit(0)
            changes_df = to_insert_changes(read_due_orders())
        matched_df = lookup(changes_df, self.customers, "customer_id", "semi")
        totals_df = update_totals(
            baseline_df,
            matched_df,
            read_due_orders,
            key="customer_id",
            latest="last_order",
            count="order_count",
        )
        activity_df = totals_df.join(self.customers, "customer_id").withColumn(
            "churn_status", churn_label(col("last_order"), batch.day)
        )
        txn.merge(CUSTOMER_ACTIVITY, compute_change_set(existing_df, activity_df))
