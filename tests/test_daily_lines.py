"""Test that the daily extract does not shuffle order lines from other days."""

from __future__ import annotations

from starmill.model.entities import ORDER_DETAILS
from starmill.model.run import Run
from starmill.plans import bronze
from tests.support.plans import session_without_auto_broadcast, get_explain_output
from tests.support.rows import day, line, listed, order, make_sources


def test_order_date_update_does_not_shuffle_all_lines(spark):
    orders = [order(1), order(2), order(1, order_date="2024-03-15")]
    sources = make_sources(
        session_without_auto_broadcast(spark),
        orders=orders,
        order_details=[line(1), line(2)],
    )
    lines_df = bronze.extract(sources, ORDER_DETAILS, Run.daily(day("2024-03-16")))
    assert "SortMergeJoin" not in get_explain_output(lines_df)
    assert listed(lines_df, "order_id", "order_date") == [(1, "2024-03-15")]
