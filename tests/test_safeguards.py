"""Tests for warehouse safeguards: strict loads, run dates, null keys and scan counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from starmill.analytics import kpis
from starmill.analytics.sales import StoredSales
from starmill.model import star
from starmill.model.entities import ORDER_DETAILS, ORDERS
from starmill.model.layers import RUNS
from starmill.model.run import OutOfOrder, Run
from starmill.operators.totals import update_totals
from starmill.plans import jobs, report
from starmill.runtime.staging import new_staging_path
from starmill.sources.warehouse import Warehouse
from tests.support.rows import (
    make_customer,
    day,
    make_df,
    line,
    listed,
    make_master_data,
    order,
    make_product,
    make_sources,
)

FIRST = day("2024-03-15")
SECOND = day("2024-03-16")
UPDATED = {"last_update": "2024-03-15"}
RECEIVED = {"received_date": "2024-03-15"}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def scans():
    return Counter()


@pytest.fixture(scope="module")
def reported(spark, scans):
    """Return a warehouse after two runs, each followed by a report.

    The second run renames a product, changes a customer's city and updates order 3 to an unknown
    shipper, so its fact row still references the closed product and customer versions.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    source_rows = make_master_data(
        customers=[
            make_customer("C1"),
            make_customer("C1", city="Nice", **UPDATED),
            make_customer("C2"),
        ],
        products=[
            make_product(1),
            make_product(1, product_name="Green", **UPDATED),
            make_product(2),
        ],
        orders=[
            order(1, order_date="2024-02-01"),
            order(
                2, customer_id="C2", order_date="2023-03-16", shipped_date="2024-03-31"
            ),
            order(3),
            order(3, ship_via=9, **RECEIVED),
        ],
        order_details=[
            line(1, 1, "10.00"),
            line(1, 1, "20.00", **RECEIVED),
            line(2, 2, "100.00"),
            line(3, 1, "5.00"),
        ],
    )
    sources = make_sources(session, **source_rows)
    warehouse = Warehouse(session, new_staging_path(session, "warehouse"))
    initial_state = jobs.run_initial_load(
        sources.received_before(FIRST), warehouse, FIRST
    )
    report.run_report(warehouse, FIRST)

    large_tables = (ORDERS.silver, ORDER_DETAILS.silver, star.ORDERS_FACT)
    initial_files = {
        table: set(initial_state.current(table).inputFiles()) for table in large_tables
    }
    original_write = DataFrameWriter.parquet

    def count_scans_and_write(writer, *args, **kwargs):
        scans.update(
            t.name
            for t in large_tables
            if initial_files[t] & set(writer._df.inputFiles())
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_scans_and_write)
        jobs.run_daily_load(sources, warehouse, SECOND, since=day("2024-02-01"))
    report.run_report(warehouse, SECOND)
    report.run_report(warehouse, SECOND)
    return warehouse


def test_kpi_history_excludes_closed_rows_and_versions(reported):
    kpi_values = {}
    for run_date, kpi, member, value in listed(
        reported.latest().read(report.KPI_HISTORY)
    ):
        kpi_values.setdefault((kpi, member), []).append((int(run_date[-2:]), value))
    assert kpi_values == {
        ("average_order_value", None): [(15, "38.33"), (16, "41.67")],
        ("on_time_delivery_rate", None): [(15, "67.00"), (16, "67.00")],
        ("average_delivery_delay", None): [(15, "3.00"), (16, "3.00")],
        ("monthly_growth_rate", None): [(15, "-50.00"), (16, "-75.00")],
        ("yearly_growth_rate", None): [(15, "-85.00"), (16, "-75.00")],
        ("churn_rate", None): [(15, "0.00"), (16, "50.00")],
        ("customer_lifetime_value", "C1"): [(15, "15.00"), (16, "25.00")],
        ("customer_lifetime_value", "C2"): [(15, "100.00"), (16, "100.00")],
        ("revenue_by_country", "France"): [(15, "115.00"), (16, "125.00")],
        ("revenue_by_product", "Tea 1"): [(15, "15.00")],
        ("revenue_by_product", "Green"): [(16, "20.00")],
        ("revenue_by_product", "Tea 2"): [(15, "100.00"), (16, "100.00")],
        ("revenue_by_segment", "Other"): [(15, "15.00"), (16, "20.00")],
        ("revenue_by_segment", "Dormant Customers"): [(15, "100.00"), (16, "100.00")],
    }


def test_each_run_is_recorded(reported):
    runs_df = reported.latest().read(RUNS).filter("seconds > 0")
    assert listed(
        runs_df, "run_date", "since", "extracted_rows", "closed_versions"
    ) == [
        ("2024-03-15", None, 14, 0),
        ("2024-03-16", "2024-02-01", 9, 7),
    ]


def test_daily_load_scans_fact_once_to_compare_and_once_to_overwrite(reported, scans):
    assert scans["orders_fact"] == 2


def test_current_rows_use_plain_scan_and_revenue_kpis_prune_order_id(reported):
    state = reported.latest()
    assert state.read(star.ORDERS_FACT).filter("NOT is_valid").count() == 1
    plan = get_physical_plan(state.current(star.ORDERS_FACT))
    assert "Join" not in plan and "Exchange" not in plan
    for kpi in (kpis.revenue_by_country, kpis.revenue_by_product, kpis.yearly_revenue):
        assert "order_id" not in get_physical_plan(kpi(StoredSales(state, SECOND)))


def test_report_dated_before_latest_run_is_rejected(reported):
    state_before = reported.latest()
    with pytest.raises(OutOfOrder, match="the warehouse is at 2024-03-16"):
        report.run_report(reported, FIRST)
    assert reported.latest() == state_before


def test_extract_excludes_rows_not_yet_received(spark, warehouse):
    today, tomorrow = (
        {"received_date": f"2024-03-{day_of_month}"} for day_of_month in (15, 16)
    )
    sources = make_sources(
        spark,
        orders=[
            order(n, order_date="2024-03-15", **received)
            for n, received in ((1, today), (2, tomorrow))
        ],
        order_details=[
            line(1, 1, **today),
            line(1, 2, **tomorrow),
            line(2, 3, **today),
        ],
    )
    state = jobs.load_bronze(
        sources, warehouse, Run.daily(SECOND), [ORDERS, ORDER_DETAILS]
    )
    assert listed(state.read(ORDERS.bronze), "order_id") == [(1,)]
    assert listed(state.read(ORDER_DETAILS.bronze), "product_id") == [(1,)]


@pytest.mark.parametrize("others", [1, 40_000])
def test_null_keys_are_logged_replayed_and_versioned_like_other_keys(
    spark, warehouse, others
):
    def load_orders(*null_key_rows):
        rows = [*null_key_rows, *map(order, range(others))]
        jobs.load_bronze(
            make_sources(spark, orders=rows), warehouse, Run(FIRST), [ORDERS]
        )
        return jobs.load_silver(warehouse, Run(FIRST), [ORDERS])

    for _ in range(2):
        state = load_orders(order(None), order(None))
        assert state.read(ORDERS.silver).count() == others + 1
        assert listed(state.read(ORDERS.rejects), "order_id") == [(None,)]
    versions_df = (
        load_orders(order(None, freight="9.00"))
        .read(ORDERS.silver)
        .filter("order_id IS NULL")
    )
    assert listed(versions_df, "freight", "valid_flag") == [
        ("5.00", False),
        ("9.00", True),
    ]


def test_update_totals_rescans_table_only_for_retracted_maximum(spark):
    totals_df = make_df(
        spark, "k int, at int, n bigint", [(1, 5, 2), (2, 5, 2), (3, 5, 1), (4, 5, 2)]
    )
    changes_df = make_df(
        spark,
        "k int, at int, _closed boolean",
        [
            (1, 5, True),
            (2, 5, True),
            (2, 5, False),
            (3, 5, True),
            (4, 3, True),
            (5, 9, False),
        ],
    )
    # Only key 1 should be looked up; the other keys have deliberately wrong values.
    live_df = make_df(spark, "k int, at int", [(1, 3), (2, 99), (4, 99), (5, 99)])
    updated_df = update_totals(
        totals_df, changes_df, lambda: live_df, key="k", latest="at", count="n"
    )
    assert listed(updated_df) == [(1, 3, 1), (2, 5, 2), (4, 5, 1), (5, 9, 1)]
