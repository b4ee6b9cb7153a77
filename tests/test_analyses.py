"""Test analyses of a few synthetic orders against hand-calculated results."""

from __future__ import annotations

import pytest

from starmill.queries import analyses
from tests.support.rows import (
    make_customer,
    line,
    listed,
    make_master_data,
    order,
    make_product,
    write_sources,
)

LATE = {"received_date": "2025-07-10"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the source tables and return their directory.

    After all updates, C1 has orders 1 (30.00), 2 (no lines) and 4 (7.00),
    and C2 has order 3 (50.00).
    """
    rows = make_master_data(
        customers=[make_customer("C1"), make_customer("C2")],
        products=[
            make_product(1, units_in_stock=3),
            make_product(
                1, units_in_stock=5, unit_price="2.00", last_update="2024-02-29", **LATE
            ),
            make_product(
                2, units_in_stock=-1, category_id=None, last_update="2024-03-01"
            ),
            make_product(
                3, units_in_stock=4, unit_price=None, last_update="2024-03-31"
            ),
        ],
        orders=[
            order(
                1,
                order_date="2023-01-30",
                required_date="2023-01-31",
                shipped_date="2023-02-02",
            ),
            order(2, order_date="2023-03-31", ship_country=None),
            order(
                3, customer_id="C2", order_date="2023-01-31", shipped_date="2023-02-01"
            ),
            order(
                4,
                order_date="2024-05-01",
                required_date="2025-07-30",
                shipped_date=None,
                **LATE,
            ),
            order(5, order_date="2023-03-01"),
            order(5, order_date="2023-03-01", customer_id="NONE", **LATE),
        ],
        order_details=[
            line(1, 1, "10.00"),
            line(1, 99, "20.00"),
            line(3, 1, "40.00"),
            line(3, 1, "50.00", **LATE),
            line(4, 1, "7.00"),
            line(5, 1, "3.00"),
        ],
    )
    return write_sources(tmp_path_factory.mktemp("by_hand"), **rows)


def test_revenue_cube_distinguishes_null_country_from_subtotal(spark, folder):
    cube = listed(analyses.revenue_cube(spark, folder))
    assert len(cube) == 4 + 3 + 3 + 2 + 3 + 2 + 2 + 1
    assert [row for row in cube if row[0] in (0, 5, 6, 7)] == [
        (0, 2023, None, "No Category", "0.00", 1, 1),
        (0, 2023, "France", "No Category", "20.00", 1, 1),
        (0, 2023, "France", "Teas", "60.00", 2, 2),
        (0, 2024, "France", "Teas", "7.00", 1, 1),
        (5, None, None, None, "0.00", 1, 1),
        (5, None, "France", None, "87.00", 3, 2),
        (6, None, None, "No Category", "20.00", 2, 1),
        (6, None, None, "Teas", "67.00", 3, 2),
        (7, None, None, None, "87.00", 4, 2),
    ]


def test_cohort_retention_computes_cumulative_revenue(spark, folder):
    assert listed(analyses.cohort_retention(spark, folder)) == [
        ("2023-01-01", 0, 2, 2, "80.00", "80.00"),
        ("2023-01-01", 2, 2, 1, "0.00", "80.00"),
        ("2023-01-01", 16, 2, 1, "7.00", "87.00"),
    ]


def test_customers_churn_after_twelve_months_and_can_reactivate(spark, folder):
    trend = listed(analyses.monthly_churn_trend(spark, folder))
    assert len(trend) == 43 and trend[0] == ("2022-01-31", 0, 0, 0, 0)
    assert [
        row for previous, row in zip(trend, trend[1:]) if row[1:] != previous[1:]
    ] == [
        ("2023-01-31", 2, 0, 0, 0),
        ("2024-01-31", 2, 1, 1, 0),
        ("2024-02-29", 2, 1, 0, 0),
        ("2024-03-31", 2, 2, 1, 0),
        ("2024-04-30", 2, 2, 0, 0),
        ("2024-05-31", 2, 1, 0, 1),
        ("2024-06-30", 2, 1, 0, 0),
        ("2025-05-31", 2, 2, 1, 0),
        ("2025-06-30", 2, 2, 0, 0),
    ]


def test_late_arriving_rows_restate_reported_revenue(spark, folder):
    assert listed(analyses.revenue_restatement(spark, folder)) == [
        ("2023-01-01", "70.00", "80.00", 0, 0, 1),
        ("2023-03-01", "3.00", "0.00", 0, 1, 0),
        ("2024-05-01", "0.00", "7.00", 1, 0, 0),
    ]


def test_stock_is_valued_as_of_each_month_end(spark, folder):
    stock = listed(analyses.month_end_stock_value(spark, folder))
    assert [row for row in stock if "2024-01" < row[0] < "2024-04"] == [
        ("2024-01-31", 1, 1, 3, "30.00"),
        ("2024-02-29", 1, 1, 5, "10.00"),
        ("2024-03-31", 0, 1, -1, "-10.00"),
        ("2024-03-31", 1, 2, 9, "10.00"),
    ]


def test_order_is_open_until_shipped_date(spark, folder):
    backlog = listed(analyses.open_order_backlog(spark, folder))
    assert backlog[0] == ("2022-01-01", 0, "0.00", 0)
    assert [
        row for previous, row in zip(backlog, backlog[1:]) if row[1:] != previous[1:]
    ] == [
        ("2023-01-30", 1, "30.00", 0),
        ("2023-01-31", 2, "80.00", 0),
        ("2023-02-01", 1, "30.00", 1),
        ("2023-02-02", 0, "0.00", 0),
        ("2024-05-01", 1, "7.00", 0),
        ("2025-07-31", 1, "7.00", 1),
    ]
