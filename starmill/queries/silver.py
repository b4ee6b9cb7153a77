"""Queries over the rejection logs, and the silver tables after one initial and two daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.audits.logs import duplicated_keys
from starmill.model import entities
from starmill.model.entities import Entity
from starmill.model.run import Run
from starmill.operators.frames import prepend_literal_columns, union_all
from starmill.plans.jobs import LoadScope, log_extract_rejects
from starmill.queries.scenario import (
    TODAY,
    state_after_three_runs,
    create_warehouse,
    iter_three_runs,
)
from starmill.sources.raw import Sources


def reject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each source's duplicates (all but one row per key) and count the rejects per key."""
    sources = Sources.from_folder(spark, data_dir)
    return duplicated_keys(
        log_extract_rejects(sources, create_warehouse(spark), Run(TODAY))
    )


def order_rejection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rejection log of duplicate, future-dated and unshipped orders."""
    orders = entities.ORDERS
    sources = Sources.from_folder(spark, data_dir)
    snapshot = log_extract_rejects(
        sources, create_warehouse(spark), Run(TODAY), [orders]
    )
    return snapshot.read(orders.rejects).select(
        *orders.logged, "rejection_reason", "rejection_timestamp"
    )


def _load_silver_versions(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    return state_after_three_runs(spark, data_dir, LoadScope([entity], gold=())).read(
        entity.silver
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order versions, excluding undated and future-dated orders."""
    return _load_silver_versions(spark, data_dir, entities.ORDERS)


def silver_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order line versions, with missing discounts defaulted to 0."""
    return _load_silver_versions(spark, data_dir, entities.ORDER_DETAILS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer versions, with region, postal code and phone numbers cleansed."""
    return _load_silver_versions(spark, data_dir, entities.CUSTOMERS)


def silver_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employee versions. Undated versions are valid from the hire date."""
    return _load_silver_versions(spark, data_dir, entities.EMPLOYEES)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions."""
    return _load_silver_versions(spark, data_dir, entities.PRODUCTS)


def silver_shippers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shipper versions."""
    return _load_silver_versions(spark, data_dir, entities.SHIPPERS)


def silver_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all supplier versions, with region, phone numbers and homepage cleansed."""
    return _load_silver_versions(spark, data_dir, entities.SUPPLIERS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories stored after each run. Updates overwrite in place (SCD Type 1)."""
    categories = entities.CATEGORIES
    snapshots = iter_three_runs(
        Sources.from_folder(spark, data_dir), LoadScope([categories], gold=())
    )
    return union_all(
        prepend_literal_columns(s.read(categories.silver), run_date=s.run_date)
        for s in snapshots
    )
