"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest

from starmill.model.entities import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS
from starmill.model.run import Run
from starmill.plans import jobs
from starmill.queries import sql
from starmill.queries.scenario import TODAY, run_full_load
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Transaction
from starmill.streaming import orders, products, summaries
from starmill.streaming.inbox import Inbox
from starmill.streaming.landing import BronzeIngestion
from tests.support.comparison import assert_same_rows, connect
from tests.support.messy import make_messy_rows
from tests.support.rows import (
    make_customer,
    make_df,
    line,
    listed,
    order,
    make_sources,
    write_sources,
)

ROWS = make_messy_rows(seed=7)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("messy"), **ROWS)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"), files_per_batch=1)


def deliver(inbox, entity, rows):
    inbox.deliver(entity, make_df(inbox.spark, entity.source.ddl, rows).coalesce(1))


def run_shuffled(job, inbox):
    """Run the job on three micro-batches of randomly ordered rows, restarting before the last."""
    for batch_index in range(3):
        for entity in job.entities:
            rows = ROWS[entity.name]
            deliver(inbox, entity, Random(1).sample(rows, len(rows))[batch_index::3])
        if batch_index:
            job.start(inbox).awaitTermination()
    state = job.warehouse.latest()
    assert state.batches == {job.name: 2}
    return state


def assert_matches_reference(result_df, folder, query_name):
    assert_same_rows(
        connect(folder), result_df.toArrow(), sql.build_statement(query_name)
    )


def test_order_validation(warehouse, inbox, folder):
    state = run_shuffled(orders.OrderScreening(warehouse, lambda: TODAY), inbox)
    validated_df = state.read(orders.SCREENED_ORDERS)
    outcomes_df = validated_df.selectExpr(
        "trunc(order_date, 'month') AS order_month", "outcome"
    )
    counts_df = (
        outcomes_df.groupBy(*outcomes_df.columns)
        .count()
        .withColumnRenamed("count", "row_count")
    )
    assert_matches_reference(counts_df, folder, "stream_order_screening")

    rejected_df = validated_df.filter("outcome NOT IN ('Accepted', 'Undated')")
    passed_df = validated_df.filter(
        "outcome IN ('Accepted', 'Uncompleted Order') AND order_date IS NOT NULL"
    )
    assert listed(
        state.read(orders.REJECTED_ORDERS), "order_id", "rejection_reason"
    ) == listed(rejected_df, "order_id", "outcome")
    assert listed(state.read(orders.PASSED_ORDERS)) == listed(
        passed_df, *ORDERS.source.columns
    )


def test_current_orders(warehouse, inbox, folder):
    state = run_shuffled(orders.CurrentOrders(warehouse, lambda: TODAY), inbox)
    assert_matches_reference(
        orders.read_current_orders(state, TODAY), folder, "stream_current_orders"
    )


def test_product_history(warehouse, inbox, folder):
    state = run_shuffled(products.ProductHistory(warehouse, lambda: TODAY), inbox)
    history_df = state.read(products.PRODUCT_HISTORY).select(*PRODUCTS.silver.columns)
    assert_matches_reference(history_df, folder, "stream_product_history")


def test_daily_revenue(warehouse, inbox, folder):
    state = run_shuffled(summaries.DailyRevenue(warehouse, lambda: TODAY), inbox)
    assert_matches_reference(
        summaries.read_daily_revenue(state, TODAY), folder, "stream_daily_revenue"
    )


def test_customer_activity(spark, warehouse, inbox, folder):
    customers_df = Sources.from_folder(spark, folder).survivors(
        CUSTOMERS, "company_name"
    )
    state = run_shuffled(
        summaries.CustomerActivity(warehouse, lambda: TODAY, customers_df), inbox
    )
    assert_matches_reference(
        state.read(summaries.CUSTOMER_ACTIVITY), folder, "stream_customer_activity"
    )


def test_inactive_customer_churns_as_clock_advances(spark, warehouse, inbox):
    customers_df = make_df(
        spark,
        "customer_id string, company_name string",
        [make_customer("C1"), make_customer("C2")],
    )
    clock = iter([date(2024, 3, 2), date(2025, 3, 2)])
    job = summaries.CustomerActivity(warehouse, clock.__next__, customers_df)
    for new_order in (order(1), order(2, customer_id="C2", order_date="2025-03-01")):
        deliver(inbox, ORDERS, [new_order])
        job.start(inbox).awaitTermination()
    activity_df = warehouse.latest().read(summaries.CUSTOMER_ACTIVITY)
    assert listed(activity_df, "customer_id", "churn_status") == [
        ("C1", "Churned"),
        ("C2", "Active"),
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    warehouse, inbox, monkeypatch, published
):
    def simulate_crash(txn):
        if published:
            original_publish(txn)
        raise OSError("power cut")

    original_publish = Transaction.publish
    job = orders.OrderScreening(warehouse, lambda: TODAY)
    deliver(inbox, ORDERS, [order(1)])
    job.start(inbox).awaitTermination()
    deliver(inbox, ORDERS, [order(1, received_date="2025-01-01"), order(2)])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Transaction, "publish", simulate_crash)
        job.start(inbox).awaitTermination()

    job.start(inbox).awaitTermination()
    assert listed(
        warehouse.latest().read(orders.SCREENED_ORDERS), "order_id", "outcome"
    ) == [
        (1, "Accepted"),
        (1, "Duplicated Order"),
        (2, "Accepted"),
    ]


def test_streaming_ingestion_matches_batch_and_restarts_are_idempotent(
    spark, warehouse, inbox
):
    micro_batches = [
        (ORDER_DETAILS, [line(1), line(1)]),
        (ORDERS, [order(1), order(1, order_date="2024-03-05")]),
        (ORDER_DETAILS, [line(1), line(2)]),
        (ORDER_DETAILS, []),
    ]
    for entity, new_rows in micro_batches:
        if new_rows:
            deliver(inbox, entity, new_rows)
        BronzeIngestion(warehouse, entity).start(inbox).awaitTermination()
    entities = [ORDERS, ORDER_DETAILS]
    stream_state = jobs.load_silver(warehouse, Run(TODAY), entities)

    source_rows = {
        e.name: [row for target, rows in micro_batches if target is e for row in rows]
        for e in entities
    }
    batch_state = run_full_load(
        make_sources(spark, **source_rows), jobs.LoadScope(entities, gold=())
    )
    assert listed(stream_state.read(ORDER_DETAILS.bronze), "order_id") == [
        (1,),
        (1,),
        (1,),
        (2,),
    ]
    for table in (
        table for entity in entities for table in (entity.silver, entity.rejects)
    ):
        assert listed(stream_state.read(table)) == listed(batch_state.read(table))
