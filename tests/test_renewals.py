"""Large fact tables pick up new dimension versions without recomputing rows from silver."""

from __future__ import annotations

import pytest

from starmill.model.star import ORDERS_FACT
from starmill.plans import fact, jobs
from starmill.queries.scenario import FACT_MART, create_warehouse
from tests.support.rows import (
    make_customer,
    day,
    make_employee,
    line,
    listed,
    make_master_data,
    order,
    make_product,
    make_shipper,
    make_sources,
)

FIRST = day("2024-03-15")
SECOND = day("2024-03-16")
THIRD = day("2024-03-17")
CORRECTED = {"received_date": "2024-03-15"}
UPDATED = {"last_update": "2024-03-16"}


@pytest.fixture(scope="module")
def before_the_fact(spark):
    """Return a warehouse whose dimensions each have a new version, one load ahead of the fact table.

    Order 1 is the base case, 2 has no lines, 3 has a late-arriving customer and 4 a late-arriving
    employee. The second load corrected 5 to an unknown shipper, 6 to a null required date and 7 to
    a shipped date outside the calendar range.
    """
    source_rows = make_master_data(
        customers=[
            make_customer(),
            make_customer(city="Nice", **UPDATED),
            make_customer("C2", **UPDATED),
        ],
        employees=[
            make_employee(),
            make_employee(title="Head", **UPDATED),
            make_employee(2, **UPDATED),
        ],
        shippers=[make_shipper(), make_shipper(phone="1", **UPDATED)],
        products=[
            make_product(),
            make_product(product_name="Green", **UPDATED),
            make_product(2, **UPDATED),
        ],
        orders=[
            *map(order, (1, 2, 5, 6)),
            order(3, customer_id="C2"),
            order(4, employee_id=2),
            order(7, shipped_date=None),
            order(5, ship_via=9, **CORRECTED),
            order(6, required_date=None, **CORRECTED),
            order(7, shipped_date="1900-01-01", **CORRECTED),
        ],
        order_details=[*map(line, (1, 3, 4, 5, 6, 7)), line(1, 2), line(1, 3)],
    )
    sources = make_sources(spark, **source_rows)
    warehouse = create_warehouse(spark)
    jobs.run_initial_load(
        sources.received_before(FIRST), warehouse, FIRST, scope=FACT_MART
    )
    jobs.run_daily_load(
        sources, warehouse, SECOND, since=day("2024-02-01"), scope=FACT_MART
    )
    dimension_scope = jobs.LoadScope(
        gold=[table for table in FACT_MART.gold if table is not ORDERS_FACT]
    )
    jobs.run_daily_load(sources, warehouse, THIRD, scope=dimension_scope)
    return warehouse


def test_copied_rows_match_recomputed_rows(before_the_fact, monkeypatch):
    recomputed_order_ids = []
    original_snapshot = fact.snapshot

    def snapshot_spy(state, orders_df, *args):
        recomputed_order_ids.append(
            [order_id for (order_id,) in listed(orders_df, "order_id")]
        )
        return original_snapshot(state, orders_df, *args)

    def load_fact(is_large):
        monkeypatch.setattr(fact, "are_many", lambda _: is_large)
        draft = before_the_fact.begin()
        fact.load(draft, THIRD)
        return draft.read(ORDERS_FACT)

    monkeypatch.setattr(fact, "snapshot", snapshot_spy)
    recomputed_df = load_fact(False)
    copied_df = load_fact(True)
    surrogate_key = ORDERS_FACT.surrogate
    assert listed(copied_df.drop(surrogate_key)) == listed(
        recomputed_df.drop(surrogate_key)
    )
    assert listed(copied_df, surrogate_key) == [(key,) for key in range(1, 16)]
    assert recomputed_order_ids == [[1, 2, 3, 4, 5, 6, 7], [3, 4, 5, 6, 7]]
