"""Queries that replay the source history through the streaming jobs.

Rows are delivered in three batches, ordered by received date. The stream stops after each batch
and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from starmill.audits.counts import monthly_counts
from starmill.functions.dates import month_start
from starmill.model.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    RECEIVED_DATE,
)
from starmill.model.run import Run
from starmill.plans.jobs import load_from_bronze
from starmill.queries.scenario import MONTH_START, TODAY, YEAR_AGO, create_warehouse
from starmill.runtime.parallel import run_in_parallel
from starmill.runtime.staging import new_staging_path, stage
from starmill.sources.raw import Sources
from starmill.streaming import orders, products, summaries
from starmill.streaming.inbox import Inbox
from starmill.streaming.job import StreamJob
from starmill.streaming.landing import BronzeIngestion


def _replay(sources: Sources, job: StreamJob, *, at_once: bool = False) -> None:
    spark = sources.spark
    received_date = col(RECEIVED_DATE.name)
    inbox = Inbox(spark, new_staging_path(spark, "inbox"))
    is_old = received_date < YEAR_AGO
    is_recent = received_date >= MONTH_START
    for batch_filter in (
        [lit(True)] if at_once else [is_old, ~is_old & ~is_recent, is_recent]
    ):
        write_tasks = [
            partial(inbox.deliver, e, sources[e].filter(batch_filter))
            for e in job.entities
        ]
        run_in_parallel(spark, write_tasks)
        job.start(inbox).awaitTermination()


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sources into bronze, load the warehouse from it and return counts by order month.

    Orders and order lines arrive in multiple batches, and each small master table in one.
    """
    sources = Sources.from_folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    for entity in ENTITIES:
        _replay(
            sources,
            BronzeIngestion(warehouse, entity),
            at_once=entity not in (ORDERS, ORDER_DETAILS),
        )
    return monthly_counts(load_from_bronze(warehouse, Run(TODAY)))


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order lines into bronze exactly once and summarize the table by received date."""
    job = BronzeIngestion(create_warehouse(spark), ORDER_DETAILS)
    _replay(Sources.from_folder(spark, data_dir), job)
    return (
        job.warehouse.latest()
        .read(ORDER_DETAILS.bronze)
        .groupBy("received_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            count_if(col("discount").isNull()).alias("null_discounts"),
            F.sum("quantity").alias("quantity"),
        )
    )


def stream_order_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming orders and count each outcome per order month."""
    job = orders.OrderScreening(create_warehouse(spark), lambda: TODAY)
    _replay(Sources.from_folder(spark, data_dir), job)
    validation_results = job.warehouse.latest().read(orders.SCREENED_ORDERS)
    grouped = validation_results.groupBy(
        month_start("order_date").alias("order_month"), "outcome"
    )
    return grouped.agg(count("*").alias("row_count"))


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current cleansed state after new, corrected and late-arriving rows."""
    job = orders.CurrentOrders(create_warehouse(spark), lambda: TODAY)
    _replay(Sources.from_folder(spark, data_dir), job)
    return orders.read_current_orders(job.warehouse.latest(), TODAY)


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versioned product history, with late-arriving changes applied retroactively."""
    job = products.ProductHistory(create_warehouse(spark), lambda: TODAY)
    _replay(Sources.from_folder(spark, data_dir), job)
    return (
        job.warehouse.latest()
        .read(products.PRODUCT_HISTORY)
        .select(*PRODUCTS.silver.columns)
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, maintained by joining streamed order lines with streamed orders."""
    job = summaries.DailyRevenue(create_warehouse(spark), lambda: TODAY)
    _replay(Sources.from_folder(spark, data_dir), job)
    return summaries.read_daily_revenue(job.warehouse.latest(), TODAY)


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last order and churn status, maintained from the order stream."""
    sources = Sources.from_folder(spark, data_dir)
    customers = stage(sources.survivors(CUSTOMERS, "company_name"))
    job = summaries.CustomerActivity(create_warehouse(spark), lambda: TODAY, customers)
    _replay(sources, job)
    return job.warehouse.latest().read(summaries.CUSTOMER_ACTIVITY)
