"""Tests for daily loads with late-arriving data, minor updates and failures."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from starmill.audits import checks
from starmill.model import star
from starmill.model.entities import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_DETAILS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starmill.model.layers import BREACHES, LAYERS
from starmill.model.run import Run
from starmill.plans import dimensions, fact, gates, jobs, marts
from starmill.runtime.staging import new_staging_path
from starmill.sources.warehouse import Warehouse
from tests.support.rows import (
    make_category,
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
    make_supplier,
)

FIRST = day("2024-03-15")
SECOND = day("2024-03-16")
UPDATED = {"last_update": "2024-03-15"}
RECEIVED = {"received_date": "2024-03-15"}
CUSTOMER_MART = jobs.LoadScope([CUSTOMERS], [star.COUNTRY_DIM, star.CUSTOMERS_DIM])


@pytest.fixture(scope="module")
def loaded(spark):
    """Run an initial load, then a catch-up load for March. Each order covers one scenario."""
    source_rows = make_master_data(
        customers=[
            make_customer("C1"),
            make_customer("C1", country="FRANCE", **UPDATED),
            make_customer("C2"),
            make_customer("C2", country=None, **UPDATED),
            make_customer(
                "LATE", country="peru", contact_name=None, city="x" * 16, **UPDATED
            ),
        ],
        employees=[
            make_employee(1),
            make_employee(2, **UPDATED),
            make_employee(3, birth_date="1900-01-01"),
        ],
        suppliers=[
            make_supplier(1),
            make_supplier(1, region="North", **UPDATED),
            make_supplier(2, country="Peru", **UPDATED),
        ],
        products=[
            make_product(1),
            make_product(2, supplier_id=2),
            make_product(3, category_id=2),
        ],
        categories=[
            make_category(1),
            make_category(2),
            make_category(2, category_name="Herbs", **RECEIVED),
        ],
        shippers=[make_shipper(1), make_shipper(2, **UPDATED)],
        orders=[
            order(1),
            order(2),
            order(3, customer_id="LATE"),
            order(4, employee_id=2),
            order(5, ship_via=2),
            order(6),
            order(7),
            order(7, ship_country="Japan", **RECEIVED),
            order(8),
            order(8, customer_id="NONE", **RECEIVED),
            order(9, customer_id="C2"),
            order(10),
        ],
        order_details=[
            *(line(order_id) for order_id in (1, 3, 4, 5, 6, 7, 9, 10)),
            line(2, **RECEIVED),
            *(line(6, product_id) for product_id in (2, 3, 98, 99)),
            line(8, **RECEIVED),
            line(10, 99),
            line(10, 99, quantity=2, **RECEIVED),
        ],
    )
    sources = make_sources(spark, **source_rows)
    warehouse = Warehouse(spark, new_staging_path(spark, "warehouse"))
    jobs.run_initial_load(sources.received_before(FIRST), warehouse, FIRST)
    marts.refresh_monthly_revenue(warehouse)
    jobs.run_daily_load(sources, warehouse, SECOND, since=day("2024-03-01"))
    return marts.refresh_monthly_revenue(warehouse)


def get_order_versions(state, order_id, *columns):
    versions_df = fact.resolve_natural_values(
        state.read(star.ORDERS_FACT).filter(col("order_id") == order_id), state
    )
    return listed(versions_df, *columns, "is_valid")


def test_case_change_or_supplier_update_creates_no_fact_version(loaded):
    assert get_order_versions(loaded, 1, "valid_from") == [("2024-03-01", True)]


def test_placeholder_row_expires_when_order_lines_arrive(loaded):
    assert get_order_versions(
        loaded, 2, "source_product_id", "valid_from", "valid_to"
    ) == [
        (None, "2024-03-01", "2024-03-15", False),
        (1, "2024-03-01", "2099-12-31", True),
    ]


def test_late_arriving_dimensions_load_or_resolve_earlier_orders(loaded):
    assert get_order_versions(loaded, 3, "customer_id", "valid_from") == [
        ("LATE", "2024-03-01", True)
    ]
    assert get_order_versions(loaded, 4, "employee_id", "valid_from") == [
        (0, "2024-03-01", False),
        (2, "2024-03-16", True),
    ]
    assert get_order_versions(loaded, 5, "shipper_id") == [(2, True)]


def test_supplier_and_category_changes_propagate_and_unknown_products_stay_distinct(
    loaded,
):
    assert get_order_versions(loaded, 6, "source_product_id", "product_id") == [
        (1, 1, True),
        (2, 0, False),
        (2, 2, True),
        (3, 3, False),
        (3, 3, True),
        (98, 0, True),
        (99, 0, True),
    ]


def test_change_detection_is_limited_to_affected_products(spark, warehouse):
    sources = make_sources(
        spark,
        suppliers=[make_supplier(1), make_supplier(2, **UPDATED)],
        categories=[
            make_category(1),
            make_category(2),
            make_category(2, category_name="Herbs", **RECEIVED),
            make_category(3, **RECEIVED),
        ],
        products=[
            make_product(1),
            make_product(2, supplier_id=2),
            make_product(3, category_id=2),
            make_product(4, category_id=3),
            make_product(5, **UPDATED),
            make_product(6, category_id=None),
        ],
    )
    gold_tables = [star.COUNTRY_DIM, star.SUPPLIERS_DIM, star.PRODUCTS_DIM]
    scope = jobs.LoadScope([SUPPLIERS, CATEGORIES, PRODUCTS], gold_tables)
    initial_state = jobs.run_initial_load(
        sources.received_before(FIRST), warehouse, FIRST, scope=scope
    )
    state = jobs.run_daily_load(
        sources, warehouse, SECOND, scope=jobs.LoadScope(scope.entities, ())
    )
    affected_df = dimensions.find_affected_products(state, initial_state.load)
    assert listed(affected_df, "product_id") == [(2,), (3,), (4,), (5,)]


def test_ship_country_change_creates_new_fact_version(loaded):
    assert get_order_versions(loaded, 7, "country_name") == [
        ("France", False),
        ("Japan", True),
    ]


def test_fact_rows_are_unchanged_when_correction_fails_lookup(loaded):
    assert get_order_versions(loaded, 8, "source_product_id", "customer_id") == [
        (None, "C1", True)
    ]
    assert get_order_versions(loaded, 9, "customer_id") == [("C2", True)]


def test_line_correction_does_not_affect_other_order_lines(loaded):
    assert get_order_versions(loaded, 10, "source_product_id", "quantity") == [
        (1, 1, True),
        (99, 1, False),
        (99, 2, True),
    ]
    assert loaded.read(ORDER_DETAILS.silver).filter("order_id = 10").count() == 3


def test_dimensions(loaded):
    assert listed(loaded.read(star.COUNTRY_DIM).filter("country_dim_key > 3")) == [
        (4, "Peru", "2024-03-16")
    ]
    suppliers_df = loaded.read(star.SUPPLIERS_DIM).filter("supplier_id = 1")
    assert listed(suppliers_df, "region", "supplier_name", "supplier_company") == [
        ("NA", "B. Grower", "Leaf Works"),
        ("North", "B. Grower", "Leaf Works"),
    ]
    assert listed(
        loaded.read(star.EMPLOYEES_DIM),
        "dwh_emp_key",
        "employee_id",
        "emp_name",
        "manager",
    ) == [
        (0, 0, "NE", None),
        (1, 1, "Sam Seller", 0),
        (2, 2, "Sam Seller", 0),
    ]
    assert checks.gold_primary_keys(loaded).filter("NOT passed").isEmpty()
    assert checks.gold_foreign_keys(loaded).filter("orphan_rows > 0").isEmpty()


def test_surrogate_keys_increase_across_loads(loaded):
    first_part, second_part = loaded.parts(star.ORDERS_FACT)
    new_keys = listed(
        loaded.added(star.ORDERS_FACT, since=first_part.load), "dwh_order_key"
    )
    assert new_keys == [
        (first_part.added + offset,) for offset in range(1, second_part.added + 1)
    ]


def test_constraint_violations_are_loaded_and_reported(loaded):
    assert listed(loaded.read(BREACHES)) == [
        ("2024-03-16", "bronze", "customers", "city", "at most 15 characters", 1, 16),
        ("2024-03-16", "gold", "customers_dim", "city", "at most 15 characters", 1, 16),
        ("2024-03-16", "gold", "customers_dim", "customer_name", "not null", 1, None),
        ("2024-03-16", "silver", "customers", "city", "at most 15 characters", 1, 16),
    ]


def test_monthly_revenue_refresh_is_idempotent_and_handles_gold_rebuild(spark, loaded):
    warehouse = Warehouse(spark, loaded.root)
    expected = [("2024-03-16", "2024-03-01", "90.00", "50.00", "150.00")]
    assert listed(loaded.read(marts.MONTHLY_REVENUE)) == expected
    assert (
        listed(marts.refresh_monthly_revenue(warehouse).read(marts.MONTHLY_REVENUE))
        == expected
    )

    assert jobs.reset_layer(warehouse, "gold").read(star.ORDERS_FACT).isEmpty()
    rebuilt = jobs.load_gold(warehouse, Run(SECOND))
    assert all(
        rebuilt.parts(t) == loaded.parts(t)
        for layer in ("bronze", "rejects", "silver")
        for t in LAYERS[layer]
    )
    summary_df = marts.refresh_monthly_revenue(warehouse).read(marts.MONTHLY_REVENUE)
    assert listed(summary_df) == [
        ("2024-03-16", "2024-03-01", "140.00", "0.00", "140.00")
    ]


@pytest.fixture
def moving_customer(spark, warehouse):
    updated_customer = make_customer(country="Peru", **UPDATED)
    sources = make_sources(
        spark, customers=[make_customer(), updated_customer, updated_customer]
    )
    jobs.run_initial_load(
        sources.received_before(FIRST), warehouse, FIRST, scope=CUSTOMER_MART
    )
    return sources


def test_stopped_run_is_not_committed_and_reruns_log_rejects_once(
    moving_customer, warehouse
):
    initial_state = warehouse.latest()
    with pytest.raises(jobs.RunStoppedError):
        jobs.run_daily_load(
            moving_customer,
            warehouse,
            SECOND,
            scope=CUSTOMER_MART,
            stop_before_gold=True,
        )
    assert warehouse.latest() == initial_state

    for hour in (6, 7):
        started_at = datetime(2024, 3, 16, hour)
        state = jobs.run_daily_load(
            moving_customer, warehouse, SECOND, started=started_at, scope=CUSTOMER_MART
        )
    assert listed(state.read(CUSTOMERS.rejects), "rejection_timestamp") == [
        ("2024-03-16 07:00:00",)
    ]
    assert listed(state.read(star.CUSTOMERS_DIM), "dwh_cust_key", "valid_flag") == [
        (1, False),
        (2, True),
    ]


@pytest.mark.parametrize(
    ("column", "value"),
    [("dwh_cust_key", 1), ("dwh_cust_key", None), ("country_id", 77)],
)
def test_gold_with_invalid_key_is_not_published(
    moving_customer, warehouse, monkeypatch, column, value
):
    def assign_invalid_keys(df, *args):
        return original_assign_keys(df, *args).withColumn(column, lit(value))

    original_assign_keys = dimensions.assign_keys
    initial_state = warehouse.latest()
    monkeypatch.setattr(dimensions, "assign_keys", assign_invalid_keys)
    with pytest.raises(gates.BrokenKeys, match=f"customers_dim.{column} has 1 bad"):
        jobs.run_daily_load(moving_customer, warehouse, SECOND, scope=CUSTOMER_MART)
    assert warehouse.latest() == initial_state


def test_duplicate_surrogate_keys_within_one_load_are_rejected(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        dimensions, "assign_keys", lambda df, key, *_: df.withColumn(key, lit(1))
    )
    sources = make_sources(spark, customers=[make_customer("C1"), make_customer("C2")])
    with pytest.raises(gates.BrokenKeys, match="customers_dim.dwh_cust_key"):
        jobs.run_initial_load(sources, warehouse, FIRST, scope=CUSTOMER_MART)
    assert warehouse.latest().load == 0


def test_rejects_backdated_run_and_empty_extract_window(moving_customer, warehouse):
    with pytest.raises(ValueError, match="the warehouse is at 2024-03-15"):
        jobs.run_daily_load(moving_customer, warehouse, day("2024-03-14"))
    with pytest.raises(ValueError, match="cannot extract"):
        jobs.run_daily_load(moving_customer, warehouse, SECOND, since=SECOND)


def test_strict_bronze_load_leaves_rejected_table_unchanged(spark, warehouse):
    entities = [CUSTOMERS, SHIPPERS]
    jobs.load_bronze_strictly(
        make_sources(spark, **make_master_data()), warehouse, Run(FIRST), entities
    )
    dirty_sources = make_sources(
        spark,
        customers=[make_customer("C2"), make_customer("TOO LONG")],
        shippers=[make_shipper(2)],
    )
    validation_results = jobs.load_bronze_strictly(
        dirty_sources, warehouse, Run(SECOND), entities
    )

    state = warehouse.latest()
    assert [validation_results[entity].bad_rows for entity in entities] == [1, 0]
    assert listed(state.read(CUSTOMERS.bronze), "customer_id") == [("C1",)]
    assert listed(state.read(SHIPPERS.bronze), "shipper_id") == [(2,)]
    assert listed(state.read(BREACHES), "table_name", "column_name") == [
        ("customers", "customer_id")
    ]
