"""Test that a full fact table build stages only the columns that cannot be derived later."""

from __future__ import annotations

from starmill.model.star import ORDERS_FACT
from starmill.queries.scenario import FACT_MART, run_full_load
from tests.support.rows import line, listed, make_master_data, order, make_sources
from tests.support.writes import recorded_writes


def test_revenue_and_product_keys_are_added_after_surrogate_key_assignment(spark):
    rows = make_master_data(
        orders=[order(1), order(2)], order_details=[line(1), line(1, 9, "2.50", 3)]
    )
    with recorded_writes(lambda df, _: set(df.columns)) as written_columns:
        state = run_full_load(make_sources(spark, **rows), FACT_MART)
    (staged_columns,) = (
        columns
        for columns in written_columns
        if {ORDERS_FACT.surrogate, "_slot"} <= columns
    )
    assert not staged_columns & {"revenue", "product_id"}
    assert listed(state.read(ORDERS_FACT), "order_id", "product_id", "revenue") == [
        (1, 0, "7.50"),
        (1, 1, "10.00"),
        (2, 0, "0.00"),
    ]
