"""Streaming jobs that validate orders and maintain their current state."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from starmill.functions.status import UNCOMPLETED_ORDER, screening_reason
from starmill.model.entities import BRONZE_ROW, ORDERS, RECEIVED_DATE
from starmill.model.run import Run
from starmill.model.table import ORDER_ID_PARTITIONING, ColumnSpec, Table
from starmill.operators.joins import lookup
from starmill.operators.survivors import mark_duplicates
from starmill.plans import silver
from starmill.runtime.parallel import run_in_parallel
from starmill.sources.warehouse import Transaction, Snapshot
from starmill.streaming.job import MicroBatch, StreamJob
from starmill.streaming.latest import merge_survivors, define_survivor_table

# Validation outcomes that are not logged as rejections.
ACCEPTED = "Accepted"
UNDATED = "Undated"

_CONTENT_JSON_SQL = f"to_json(struct({', '.join([*ORDERS.key, *ORDERS.attributes])}))"

SCREENED_ORDERS = Table(
    "live",
    "screened_orders",
    (*ORDERS.source.fields, ColumnSpec("fingerprint", "binary"), ColumnSpec("outcome")),
    slicing=ORDER_ID_PARTITIONING,
)
PASSED_ORDERS = Table(
    "live", "passed_orders", ORDERS.source.fields, slicing=ORDER_ID_PARTITIONING
)
REJECTED_ORDERS = Table(
    "live", "rejected_orders", ORDERS.rejects.fields, slicing=ORDER_ID_PARTITIONING
)

ORDER_SURVIVORS = define_survivor_table("order_survivors", ORDERS)


class OrderScreening(StreamJob):
    """Deduplicates orders, logs future-dated and unshipped ones, and passes those with valid dates.

    Rows that differ only in when they were received are duplicates, however far apart they arrive.
    They are matched by SHA-256 fingerprint, so the content of earlier rows is never read again.
    """

    name = "order_screening"
    reads = {
        ORDERS: [
            *ORDERS.source.columns,
            f"unhex(sha2({_CONTENT_JSON_SQL}, 256)) AS fingerprint",
        ]
    }
    tables = (SCREENED_ORDERS, PASSED_ORDERS, REJECTED_ORDERS)

    def update(self, txn: Transaction, batch: MicroBatch) -> None:
        orders_df = batch[ORDERS]
        outcome = col("outcome")
        order_date = col("order_date")

        existing_df = txn.among(SCREENED_ORDERS, orders_df.select("order_id"))
        seen_df = existing_df.filter(outcome != ORDERS.duplicate_reason)
        flagged_df = lookup(
            mark_duplicates(
                orders_df, ["fingerprint"], [RECEIVED_DATE.name], BRONZE_ROW.name
            ),
            seen_df.selectExpr("fingerprint", "true AS seen_before"),
            "fingerprint",
            "left",
        )
        outcome_expr = coalesce(
            when(expr("is_duplicate OR seen_before"), ORDERS.duplicate_reason),
            screening_reason(order_date, col("shipped_date"), batch.day),
            when(order_date.isNull(), UNDATED).otherwise(ACCEPTED),
        )
        txn.append(SCREENED_ORDERS, flagged_df.withColumn("outcome", outcome_expr))

        validated_df = txn.written(SCREENED_ORDERS)
        passed_df = validated_df.filter(
            outcome.isin(ACCEPTED, UNCOMPLETED_ORDER) & order_date.isNotNull()
        )
        rejected_df = validated_df.filter(~outcome.isin(ACCEPTED, UNDATED))
        rejection_log_df = silver.with_rejection_columns(
            rejected_df, outcome, lit(False), Run(batch.day)
        )
        outputs = {PASSED_ORDERS: passed_df, REJECTED_ORDERS: rejection_log_df}
        run_in_parallel(
            txn.spark, [partial(txn.append, *output) for output in outputs.items()]
        )


class CurrentOrders(StreamJob):
    """Upserts the top-ranked row per order. `read_current_orders` validates and cleanses on read.

    Rows are stored raw because later rows must be compared with the original values, and because a
    row that fails validation must still supersede older rows for the same order.
    """

    name = "current_orders"
    reads = {ORDERS: ORDERS.source.columns}
    tables = (ORDER_SURVIVORS,)

    def update(self, txn: Transaction, batch: MicroBatch) -> None:
        merge_survivors(txn, ORDER_SURVIVORS, batch[ORDERS])


def read_current_orders(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Return the cleansed current state of each order dated on or before `as_of`."""
    valid_df = silver.drop_invalid_order_dates(
        snapshot.read(ORDER_SURVIVORS), ORDERS, as_of
    )
    return silver.cleanse(valid_df, ORDERS).select(*ORDERS.key, *ORDERS.attributes)
