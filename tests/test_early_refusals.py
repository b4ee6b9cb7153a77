"""Test that a strict load fails before writing the large tables of a layer with violations."""

from __future__ import annotations

import pytest

from starmill.plans import gates, jobs
from starmill.queries.scenario import TODAY
from tests.support.rows import (
    make_customer,
    line,
    make_master_data,
    order,
    make_sources,
)
from tests.support.writes import recorded_writes


@pytest.mark.parametrize(
    ("fault", "breach", "spared"),
    [
        ({"city": "x" * 16}, ("bronze", "customers", "city", 1, 16), "/bronze/"),
        (
            {"contact_name": None},
            ("gold", "customers_dim", "customer_name", 1, None),
            "_fact/",
        ),
    ],
)
def test_strict_load_fails_fast_on_constraint_violation(
    spark, warehouse, fault, breach, spared
):
    rows = make_master_data(
        customers=[make_customer(**fault)], orders=[order(1)], order_details=[line(1)]
    )
    with (
        recorded_writes(lambda _, path: path) as written_paths,
        pytest.raises(gates.Breached) as exc_info,
    ):
        jobs.run_initial_load(
            make_sources(spark, **rows), warehouse, TODAY, strict=True
        )
    assert [
        (*violation[1:4], *violation[5:]) for violation in exc_info.value.breaches
    ] == [breach]
    assert not any(spared in path or "/rejects/" in path for path in written_paths)
    assert warehouse.latest().load == 0
