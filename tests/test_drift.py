"""Test that the drift audit checks every order but only diffs mismatched ones by column."""

from __future__ import annotations

from starmill.audits import drift
from starmill.plans.jobs import run_initial_load
from starmill.queries.scenario import FACT_MART, TODAY
from tests.support.rows import line, listed, make_master_data, order, make_sources


def test_only_drifted_orders_are_compared_line_by_line(spark, warehouse, monkeypatch):
    initial_rows = make_master_data(
        orders=list(map(order, range(1, 7))),
        order_details=[line(1), line(1, 9), line(2), line(3), line(3, 2), line(4)],
    )
    current_rows = make_master_data(
        orders=[
            order(1, ship_country="FRANCE"),
            order(2, freight=None),
            *map(order, (3, 5, 6)),
        ],
        order_details=[
            line(1),
            line(1, 9),
            line(2),
            line(3),
            line(3, 2, quantity=2),
            line(5),
        ],
    )
    run_initial_load(
        make_sources(spark, **initial_rows), warehouse, TODAY, scope=FACT_MART
    )
    compared_ids = {}
    original_diff = drift._disagreements

    def spy_diff(**dfs):
        compared_ids.update(
            {side: set(listed(df, "order_id")) for side, df in dfs.items()}
        )
        return original_diff(**dfs)

    monkeypatch.setattr(drift, "_disagreements", spy_diff)
    assert listed(
        drift.detect_fact_drift(make_sources(spark, **current_rows), warehouse)
    ) == [
        (2, 1, "stale", "shipping_cost", "10.00", "10.00"),
        (3, 2, "stale", "quantity,revenue", "10.00", "20.00"),
        (4, 1, "surplus", None, "10.00", None),
        (5, None, "surplus", None, "0.00", None),
        (5, 1, "missing", None, None, "10.00"),
    ]
    assert compared_ids == {
        "stored": {(2,), (3,), (4,), (5,)},
        "expected": {(2,), (3,), (5,)},
    }
