"""Queries that inspect individual load steps: ingestion, logging, merges, resets and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from starmill.analytics import kpis
from starmill.analytics.sales import StoredSales
from starmill.audits.counts import table_counts
from starmill.audits.logs import rejects
from starmill.functions.dates import month_start
from starmill.functions.money import total
from starmill.functions.status import FUTURE_ORDER, UNCOMPLETED_ORDER
from starmill.model import star
from starmill.model.entities import (
    BRONZE_ROW,
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    LAST_UPDATE,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    SUPPLIERS,
    Entity,
)
from starmill.model.layers import BREACHES
from starmill.model.run import Run
from starmill.model.table import Table
from starmill.operators.frames import conform_to_schema, union_all
from starmill.operators.joins import lookup, broadcast_labels_if_small
from starmill.operators.merge import CLOSED, upsert
from starmill.plans import bronze, fact, silver
from starmill.plans.jobs import (
    LoadScope,
    load_bronze,
    reset_layer,
    run_initial_load,
    log_extract_rejects,
)
from starmill.queries.scenario import (
    FACT_MART,
    MONTH_START,
    THREE_RUNS,
    TODAY,
    state_after_three_runs,
    run_full_load,
    create_warehouse,
)
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Snapshot


def _land_and_read_bronze(sources: Sources, run: Run, entity: Entity) -> DataFrame:
    snapshot = load_bronze(sources, create_warehouse(sources.spark), run, [entity])
    return snapshot.read(entity.bronze).drop(BRONZE_ROW.name)


def _compare_states(before: Snapshot, after: Snapshot, entity: Entity) -> DataFrame:
    tables = [entity.bronze, entity.rejects, entity.silver]
    before_counts_df, after_counts_df = (
        table_counts(snapshot, tables).selectExpr("layer", f"row_count AS {alias}")
        for snapshot, alias in ((before, "rows_before"), (after, "rows_after"))
    )
    return before_counts_df.join(after_counts_df, "layer")


def _rejection_log_orders(sources: Sources, reason: str) -> DataFrame:
    snapshot = run_full_load(sources, LoadScope([ORDERS], gold=()))
    silver_df = snapshot.read(ORDERS.silver).select("order_id", "valid_flag")
    log_df = lookup(rejects(snapshot, ORDERS, reason), silver_df, "order_id", "left")
    return log_df.selectExpr(
        "order_id", "order_date", "valid_flag IS NOT NULL AS in_silver"
    )


def _latest_changes(snapshot: Snapshot, table: Table, natural_key: str) -> DataFrame:
    changes_df = snapshot.changes(table, since=snapshot.load - 1)
    return changes_df.select(
        natural_key, "valid_from", "valid_to", col(CLOSED).alias("closed")
    )


def stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entire silver orders table after a full load."""
    snapshot = run_full_load(
        Sources.from_folder(spark, data_dir), LoadScope([ORDERS], gold=())
    )
    return snapshot.read(ORDERS.silver)


def landed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze customers after a full extract, including duplicates."""
    return _land_and_read_bronze(
        Sources.from_folder(spark, data_dir), Run(TODAY), CUSTOMERS
    )


def yesterdays_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines in today's incremental extract (orders dated yesterday)."""
    sources = Sources.from_folder(spark, data_dir)
    return _land_and_read_bronze(sources, Run.daily(TODAY), ORDER_DETAILS)


def yesterdays_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master data rows in today's incremental extract (last updated yesterday)."""
    sources = Sources.from_folder(spark, data_dir)
    master_entities = [
        entity for entity in ENTITIES if entity.change_date == LAST_UPDATE.name
    ]
    snapshot = load_bronze(
        sources, create_warehouse(spark), Run.daily(TODAY), master_entities
    )
    return union_all(
        snapshot.read(entity.bronze).selectExpr(
            f"'{entity.name}' AS entity",
            f"string({entity.key[0]}) AS key_text",
            "received_date",
        )
        for entity in master_entities
    )


def daily_catalogue_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze categories with their product change counts after three runs.

    Bronze contains one full extract of the categories, but only the changed products.
    """
    sources = Sources.from_folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    for run in THREE_RUNS:
        load_bronze(
            sources.received_before(run.day), warehouse, run, [CATEGORIES, PRODUCTS]
        )
    snapshot = warehouse.latest()
    change_counts_df = snapshot.read(PRODUCTS.bronze).groupBy("category_id").count()
    return lookup(
        snapshot.read(CATEGORIES.bronze), change_counts_df, "category_id", "left"
    ).selectExpr(
        "category_id",
        "category_name",
        "received_date",
        "coalesce(count, 0) AS product_changes",
    )


def lines_before_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source order lines conformed to the bronze schema, with the order date still null."""
    lines_df = Sources.from_folder(spark, data_dir)[ORDER_DETAILS]
    return conform_to_schema(lines_df, ORDER_DETAILS.bronze, fill=True).drop(
        BRONZE_ROW.name
    )


def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines with and without a backfilled order date, by month received."""
    sources = Sources.from_folder(spark, data_dir)
    backfilled_df = bronze.with_order_dates(sources[ORDER_DETAILS], sources[ORDERS])
    return backfilled_df.groupBy(
        month_start("received_date").alias("received_month")
    ).agg(
        count("order_date").alias("dated_lines"),
        count_if(col("order_date").isNull()).alias("undated_lines"),
    )


def tables_after_second_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the customer tables before and after a second initial load recreates them."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    scope = LoadScope([CUSTOMERS], gold=())
    first_snapshot = run_initial_load(
        sources.received_before(MONTH_START), warehouse, MONTH_START, scope=scope
    )
    return _compare_states(
        first_snapshot,
        run_initial_load(sources, warehouse, TODAY, scope=scope),
        CUSTOMERS,
    )


def tables_after_emptying_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the product tables before and after truncating the rejection logs."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    snapshot = run_initial_load(
        sources, warehouse, TODAY, scope=LoadScope([PRODUCTS], gold=())
    )
    return _compare_states(snapshot, reset_layer(warehouse, "rejects"), PRODUCTS)


def product_log_of_three_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries appended to the product rejection log over three runs."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    for run in THREE_RUNS:
        log_extract_rejects(
            sources.received_before(run.day), warehouse, run, [PRODUCTS]
        )
    log_df = rejects(warehouse.latest(), PRODUCTS)
    return log_df.select("run_date", *PRODUCTS.logged, "rejection_reason")


def logged_future_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders logged as future-dated, with an `in_silver` flag. None reach silver."""
    return _rejection_log_orders(Sources.from_folder(spark, data_dir), FUTURE_ORDER)


def logged_unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders logged as unshipped, with an `in_silver` flag.

    Those with an order date are still loaded into silver.
    """
    return _rejection_log_orders(
        Sources.from_folder(spark, data_dir), UNCOMPLETED_ORDER
    )


def destinations_by_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination country and its first load date, which later runs do not update."""
    snapshot = state_after_three_runs(
        spark, data_dir, LoadScope([ORDERS], [star.COUNTRY_DIM])
    )
    return snapshot.read(star.COUNTRY_DIM).select("country_name", "added_on")


def price_list_overwritten_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start-of-month price list after upserting the product rows received since."""
    products_df = Sources.from_folder(spark, data_dir)[PRODUCTS]
    is_first_batch = col("received_date") < MONTH_START
    target_df, updates_df = (
        silver.accepted_rows(
            products_df.filter(predicate),
            PRODUCTS,
            TODAY,
            ["product_name", "unit_price"],
        )
        for predicate in (is_first_batch, ~is_first_batch)
    )
    return upsert(target_df, updates_df, PRODUCTS.key)


def todays_silver_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customer versions inserted or closed by today's run."""
    snapshot = state_after_three_runs(spark, data_dir, LoadScope([CUSTOMERS], gold=()))
    return _latest_changes(snapshot, CUSTOMERS.silver, "customer_id")


def todays_customer_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold customer versions inserted or closed by today's run.

    Updates that change no tracked attribute do not create a version.
    """
    scope = LoadScope([CUSTOMERS], [star.COUNTRY_DIM, star.CUSTOMERS_DIM])
    snapshot = state_after_three_runs(spark, data_dir, scope)
    return _latest_changes(snapshot, star.CUSTOMERS_DIM, "customer_id")


def employee_names_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee dimension names after three runs, including exactly one unknown member."""
    scope = LoadScope(
        [EMPLOYEES], [star.COUNTRY_DIM, star.DATE_DIM, star.EMPLOYEES_DIM]
    )
    employees_df = state_after_three_runs(spark, data_dir, scope).live(
        star.EMPLOYEES_DIM
    )
    return employees_df.select("employee_id", "emp_name", "valid_flag")


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock level from each product's current silver version after three runs."""
    snapshot = state_after_three_runs(spark, data_dir, LoadScope([PRODUCTS], gold=()))
    return snapshot.current(PRODUCTS.silver).select(
        "product_id", "units_in_stock", "valid_from"
    )


def products_with_current_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current silver products with the current supplier name, or null if unmatched."""
    snapshot = state_after_three_runs(
        spark, data_dir, LoadScope([PRODUCTS, SUPPLIERS], gold=())
    )
    products_df = snapshot.current(PRODUCTS.silver).select("product_id", "supplier_id")
    suppliers_df = snapshot.current(SUPPLIERS.silver).select(
        "supplier_id", "company_name"
    )
    return lookup(products_df, suppliers_df, "supplier_id", "left")


def revenue_through_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table revenue by one attribute of each dimension, joined on surrogate keys."""
    snapshot = run_full_load(Sources.from_folder(spark, data_dir), FACT_MART)
    dimension_joins = (
        ("order_date", star.DATE_DIM, "year"),
        ("customer_id", star.CUSTOMERS_DIM, "customer_title"),
        ("employee_id", star.EMPLOYEES_DIM, "title"),
        ("shipper_id", star.SHIPPERS_DIM, "company_name"),
        ("product_id", star.PRODUCTS_DIM, "category_name"),
    )
    fact_df = fact.with_country_name(snapshot.current(star.ORDERS_FACT), snapshot)
    for foreign_key, table, attribute in dimension_joins:
        dim_df = broadcast_labels_if_small(
            snapshot.read(table).select(*table.key, attribute), attribute
        )
        fact_df = lookup(fact_df, dim_df, {foreign_key: table.key[0]})
    attributes = [attribute for _, _, attribute in dimension_joins]
    return fact_df.groupBy("country_name", *attributes).agg(
        total("revenue").alias("revenue")
    )


def initial_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null and max-length violations reported by an initial load in any layer."""
    return (
        run_full_load(Sources.from_folder(spark, data_dir))
        .read(BREACHES)
        .drop("run_date")
    )


def yearly_revenue_after_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly fact table revenue after three runs, counting updated order lines once."""
    snapshot = state_after_three_runs(spark, data_dir)
    return kpis.yearly_revenue(StoredSales(snapshot, TODAY))
