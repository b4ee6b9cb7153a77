"""End-to-end tests of seven orders over three runs, with hand-calculated expected results."""

from __future__ import annotations

import pytest

from starmill.analytics import kpis, rfm
from starmill.analytics.sales import SourceSales, StoredSales
from starmill.audits.logs import rejects
from starmill.model.entities import CUSTOMERS, ORDERS
from starmill.model.layers import LAYERS
from starmill.model.star import (
    COUNTRY_DIM,
    CUSTOMERS_DIM,
    CUSTSEGMENT_DIM,
    ORDERS_FACT,
    PRODUCTS_DIM,
)
from starmill.plans import report
from starmill.plans.jobs import run_daily_load, run_initial_load
from starmill.runtime.staging import new_staging_path
from starmill.sources.warehouse import Warehouse
from tests.support.rows import (
    make_customer,
    day,
    make_employee,
    line,
    listed,
    make_master_data,
    order,
    make_product,
    make_sources,
)

FIRST = day("2024-03-15")
SECOND = day("2024-03-16")
THIRD = day("2024-03-18")

ORDER_COLUMNS = (
    "customer_id",
    "employee_id",
    "order_date",
    "required_date",
    "shipped_date",
    "ship_country",
)
ORDER_HEADERS = {
    1: ("C1", 1, "2024-03-01", "2024-03-10", "2024-03-10", "France"),
    2: ("C2", 2, "2024-02-01", "2024-02-10", "2024-02-13", "Spain"),
    3: ("C1", None, "2024-03-14", "2024-03-28", None, "France"),
    4: ("C3", 1, "2023-03-15", "2023-03-30", "2023-03-20", "France"),
    5: ("C2", 1, "2024-04-01", "2024-04-10", None, "Spain"),
    6: ("C2", 1, "2024-02-20", "2024-02-28", "2024-02-21", "Spain"),
    7: ("C9", 1, "2024-03-02", "2024-03-09", "2024-03-05", "France"),
}


@pytest.fixture(scope="module")
def sources(spark):
    c1_fields = {"phone": "01.23 45"}
    c2_fields = {"country": "Spain", "region": "IncorrectRegion"}
    source_rows = make_master_data(
        customers=[
            make_customer("C1", **c1_fields),
            make_customer("C1", **c1_fields),
            make_customer("C2", **c2_fields),
            make_customer("C3"),
            make_customer("C4", country="Italy"),
            make_customer("C1", **c1_fields, city="Nice", last_update="2024-03-15"),
            make_customer("C2", **c2_fields, last_update="2024-03-15"),
            make_customer(
                "C1",
                **c1_fields,
                city="Nice",
                contact_title=None,
                last_update="2024-03-17",
            ),
        ],
        employees=[make_employee(1), make_employee(2, reports_to=1)],
        products=[
            make_product(1, product_name="Green"),
            make_product(2, product_name="Black", category_id=99),
        ],
        orders=[
            order(order_id, **dict(zip(ORDER_COLUMNS, ORDER_HEADERS[order_id])))
            for order_id in (1, *ORDER_HEADERS)
        ],
        order_details=[
            line(1, 1, "10.00", 10),
            line(2, 1, "10.00", 5, discount="0.10"),
            line(2, 2, "2.01", 1, discount="0.50"),
            line(3, 2, "20.00", 1, discount=None),
            line(4, 1, "8.00", 10),
            line(5),
            line(7),
        ],
    )
    return make_sources(spark, **source_rows)


@pytest.fixture(scope="module")
def states(spark, sources):
    """Return snapshots after the first run and its report, the second, its rerun and the third."""
    warehouse = Warehouse(spark, new_staging_path(spark, "warehouse"))
    run_initial_load(sources.received_before(FIRST), warehouse, FIRST)
    initial_state = report.run_report(warehouse, FIRST)
    return [
        initial_state,
        *(
            run_daily_load(sources, warehouse, run_date)
            for run_date in (SECOND, SECOND, THIRD)
        ),
    ]


@pytest.fixture(params=["stored", "from sources"])
def sales(request, sources, states):
    if request.param == "stored":
        return StoredSales(states[0], FIRST)
    return SourceSales(sources.received_before(FIRST), FIRST)


def test_rejects(states):
    assert listed(rejects(states[0], ORDERS), "order_id", "rejection_reason") == [
        (1, "Duplicated Order"),
        (3, "Uncompleted Order"),
        (5, "Invalid future date"),
    ]
    assert listed(
        rejects(states[0], ORDERS, reason="Uncompleted Order"), "order_id"
    ) == [(3,)]
    assert listed(rejects(states[0], ORDERS, key=[5]), "order_date") == [
        ("2024-04-01",)
    ]


def test_silver(states):
    assert listed(states[0].read(ORDERS.silver), "order_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (6,),
        (7,),
    ]
    assert listed(states[0].read(CUSTOMERS.silver), "customer_id", "region", "phone")[
        :2
    ] == [
        ("C1", "NA", "01-23-45"),
        ("C2", "NA", "NA"),
    ]


def test_gold(states):
    state = states[0]
    assert state.read(COUNTRY_DIM).count() == 5
    assert listed(
        state.read(PRODUCTS_DIM),
        "product_id",
        "product_name",
        "category_id",
        "category_name",
    ) == [
        (0, "NP", None, None),
        (1, "Green", 1, "Teas"),
        (2, "Black", 0, "No Category"),
    ]
    assert listed(
        state.read(ORDERS_FACT),
        "order_id",
        "source_product_id",
        "revenue",
        "delivery_status",
    ) == [
        (1, 1, "100.00", "On Time"),
        (2, 1, "45.00", "Delayed"),
        (2, 2, "1.01", "Delayed"),
        (3, 2, "20.00", "Not Delivered"),
        (4, 1, "80.00", "On Time"),
        (6, None, "0.00", "On Time"),
    ]
    assert listed(
        state.read(ORDERS_FACT).filter("order_id = 3"), "employee_id", "shipped_date"
    ) == [(0, 59535)]


@pytest.mark.parametrize(
    ("kpi", "expected"),
    [
        (kpis.average_order_value, [("246.01", 5, "49.20")]),
        (
            kpis.customer_lifetime_value,
            [("C1", "120.00", 1), ("C2", "46.01", 3), ("C3", "80.00", 2)],
        ),
        (kpis.on_time_delivery_rate, [(3, 4, "75.00")]),
        (kpis.average_delivery_delay, [(1, "6.00", "3.00")]),
        (kpis.revenue_by_country, [("France", "200.00"), ("Spain", "46.01")]),
        (kpis.revenue_by_product, [("Black", "21.01"), ("Green", "225.00")]),
        (kpis.monthly_growth_rate, [("120.00", "46.01", "160.81%")]),
        (kpis.yearly_growth_rate, [(2024, 2023, "166.01", "80.00", "107.51%")]),
        (kpis.churn_rate, [(1, 4, "25.00%")]),
        (
            rfm.segments,
            [
                ("C1", 1, 2, "120.00", 131, 2, 83, "Loyal Top Spenders"),
                ("C2", 24, 3, "46.01", 131, 2, 83, "Other"),
                ("C3", 366, 1, "80.00", 131, 2, 83, "Occasional Buyers"),
            ],
        ),
    ],
)
def test_kpis(sales, kpi, expected):
    assert listed(kpi(sales)) == expected


def test_report(states):
    state = states[0]
    assert listed(state.read(report.HEADLINE)) == [
        ("2024-03-15", "49.20", "75.00", "6.00", "160.81%", "107.51%", "25.00%")
    ]
    assert listed(state.read(report.LIFETIME_VALUE), "position", "customer_id") == [
        (1, "C1"),
        (2, "C3"),
        (3, "C2"),
    ]
    assert listed(state.read(report.BY_COUNTRY)) == [
        ("France", "200.00"),
        ("Spain", "46.01"),
    ]
    assert listed(state.read(report.BY_PRODUCT)) == [
        ("Black", "21.01"),
        ("Green", "225.00"),
    ]
    assert listed(state.read(report.BY_SEGMENT)) == [
        ("Loyal Top Spenders", "120.00"),
        ("Occasional Buyers", "80.00"),
        ("Other", "46.01"),
    ]


def test_silver_versions_every_update_but_gold_only_attribute_changes(states):
    assert listed(
        states[1].read(CUSTOMERS.silver),
        "customer_id",
        "valid_from",
        "valid_to",
        "region",
    )[:4] == [
        ("C1", "1937-01-01", "2024-03-14", "NA"),
        ("C1", "2024-03-15", "2099-12-31", "NA"),
        ("C2", "1937-01-01", "2024-03-14", "NA"),
        ("C2", "2024-03-15", "2099-12-31", "NA"),
    ]
    changed_df = (
        states[1].read(CUSTOMERS_DIM).filter("NOT valid_flag OR dwh_cust_key > 4")
    )
    assert listed(changed_df, "customer_id", "valid_from", "valid_to") == [
        ("C1", "1937-01-01", "2024-03-15"),
        ("C1", "2024-03-16", "2099-12-31"),
    ]


def test_closed_rows_are_counted_only_with_include_history(states):
    assert listed(kpis.yearly_revenue(StoredSales(states[1], SECOND)))[-1] == (
        2024,
        "166.01",
    )
    sales_with_history = StoredSales(states[1], SECOND, include_history=True)
    assert listed(kpis.yearly_revenue(sales_with_history))[-1] == (2024, "286.01")


@pytest.mark.parametrize("layer", ["rejects", "silver", "gold"])
def test_rerun_is_idempotent(states, layer):
    for table in LAYERS[layer]:
        assert listed(states[2].read(table)) == listed(
            states[1].read(table)
        ), table.path


def test_update_to_null_creates_version_and_preserves_closed_rows_and_keys(states):
    before, after = states[1], states[3]
    assert (
        after.read(CUSTOMERS.silver).count(),
        after.read(CUSTOMERS_DIM).count(),
    ) == (7, 6)
    for table in (CUSTOMERS.silver, CUSTOMERS_DIM, ORDERS_FACT):
        assert set(listed(before.read(table).filter(f"NOT {table.flag}"))) < set(
            listed(after.read(table))
        )
    segment_keys = [
        listed(
            state.read(CUSTSEGMENT_DIM), "dwh_custseg_key", "customerid", "first_run"
        )
        for state in states
    ]
    assert segment_keys[0] == segment_keys[3]
