"""Test that products affected by a daily load are found without shuffling the products table."""

from __future__ import annotations

from starmill.model.entities import CATEGORIES, PRODUCTS, SUPPLIERS
from starmill.plans import dimensions, jobs
from starmill.queries.scenario import create_warehouse
from tests.support.plans import session_without_auto_broadcast, get_explain_output
from tests.support.rows import day, listed, make_master_data, make_product, make_sources


def test_find_affected_products_broadcasts_changed_ids(spark):
    session = session_without_auto_broadcast(spark)
    initial_load_date = day("2024-03-15")
    updated_product = make_product(
        2, category_id=None, product_name="Green", last_update="2024-03-15"
    )
    products = [
        make_product(1, category_id=None),
        make_product(2, category_id=None),
        updated_product,
        make_product(3),
    ]
    sources = make_sources(session, **make_master_data(products=products))
    warehouse = create_warehouse(session)
    scope = jobs.LoadScope([CATEGORIES, PRODUCTS, SUPPLIERS], [])
    jobs.run_initial_load(
        sources.received_before(initial_load_date),
        warehouse,
        initial_load_date,
        scope=scope,
    )
    state = jobs.run_daily_load(sources, warehouse, day("2024-03-16"), scope=scope)
    affected_df = dimensions.find_affected_products(state, since=1)
    assert "SortMergeJoin" not in get_explain_output(affected_df)
    assert listed(affected_df, "product_id") == [(2,), (3,)]
