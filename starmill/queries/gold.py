"""Gold layer queries: dimensions, the fact table and supporting marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.model import star
from starmill.model.entities import (
    CATEGORIES,
    ORDER_DETAILS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starmill.model.table import Table
from starmill.operators.frames import union_all
from starmill.plans import fact, marts, segments
from starmill.plans.dimensions import COUNTRY_COLUMNS
from starmill.plans.jobs import LoadScope, loading
from starmill.queries.scenario import (
    FACT_MART,
    HALF_YEAR_AGO,
    MONTH_START,
    TODAY,
    state_after_three_runs,
    run_full_load,
    create_warehouse,
    iter_three_runs,
    build_segment_snapshots,
)
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Snapshot


def country_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed dimension of customer, employee, supplier and destination countries."""
    scope = LoadScope(list(COUNTRY_COLUMNS), [star.COUNTRY_DIM])
    return state_after_three_runs(spark, data_dir, scope).read(star.COUNTRY_DIM)


def _dimension_with_country(
    spark: SparkSession, data_dir: str, table: Table, *dependencies: Table
) -> DataFrame:
    """Return all row versions of a dimension, with `country_name` added after `country_id`."""
    scope = LoadScope(list(COUNTRY_COLUMNS), [star.COUNTRY_DIM, *dependencies, table])
    snapshot = state_after_three_runs(spark, data_dir, scope)
    columns = table.columns
    columns.insert(columns.index("country_id") + 1, "country_name")
    return fact.with_country_name(snapshot.read(table), snapshot).select(*columns)


def customers_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 customer dimension, versioned on changes to tracked attributes."""
    return _dimension_with_country(spark, data_dir, star.CUSTOMERS_DIM)


def employees_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee dimension, with date dimension keys and an unknown member."""
    return _dimension_with_country(spark, data_dir, star.EMPLOYEES_DIM, star.DATE_DIM)


def suppliers_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 supplier dimension, versioned on changes to tracked attributes."""
    return _dimension_with_country(spark, data_dir, star.SUPPLIERS_DIM)


def products_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with denormalized categories and an unknown member."""
    tables = [star.COUNTRY_DIM, star.SUPPLIERS_DIM, star.PRODUCTS_DIM]
    scope = LoadScope([PRODUCTS, SUPPLIERS, CATEGORIES], tables)
    return state_after_three_runs(spark, data_dir, scope).read(star.PRODUCTS_DIM)


def shippers_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 shipper dimension, versioned on changes to name or phone number."""
    scope = LoadScope([SHIPPERS], [star.SHIPPERS_DIM])
    return state_after_three_runs(spark, data_dir, scope).read(star.SHIPPERS_DIM)


def _fact_with_natural_values(snapshot: Snapshot) -> DataFrame:
    columns = [
        name.replace("country_id", "country_name") for name in star.ORDERS_FACT.columns
    ]
    return fact.resolve_natural_values(
        snapshot.read(star.ORDERS_FACT), snapshot
    ).select(*columns)


def orders_fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a full load, with surrogate keys resolved to natural values."""
    snapshot = run_full_load(Sources.from_folder(spark, data_dir), FACT_MART)
    return _fact_with_natural_values(snapshot).drop(
        "dwh_order_key", "valid_from", "valid_to", "is_valid"
    )


def orders_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fact row versions after three runs, with keys resolved to natural values."""
    return _fact_with_natural_values(state_after_three_runs(spark, data_dir, FACT_MART))


def custsegment_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment dimension after upserting segments as of six months ago and today."""
    warehouse = create_warehouse(spark)
    for as_of, segments_df in zip(
        (HALF_YEAR_AGO, TODAY), build_segment_snapshots(spark, data_dir)
    ):
        with loading(warehouse, as_of) as txn:
            segments.upsert_segments(txn, segments_df, as_of)
    return warehouse.latest().read(star.CUSTSEGMENT_DIM)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to order lines received before this month, then to the rest."""
    lines_df = Sources.from_folder(spark, data_dir)[ORDER_DETAILS]
    warehouse = create_warehouse(spark)
    is_first_batch = col("received_date") < MONTH_START
    marts.assign_line_keys(lines_df.filter(is_first_batch), warehouse, batch=1)
    return marts.assign_line_keys(
        lines_df.filter(~is_first_batch), warehouse, batch=2
    ).added(marts.LINE_KEYS)


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refreshed monthly revenue summary and its changes after each of three runs."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    return union_all(
        marts.refresh_monthly_revenue(warehouse).read(marts.MONTHLY_REVENUE)
        for _ in iter_three_runs(sources, FACT_MART, warehouse)
    )
