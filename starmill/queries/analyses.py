"""Analytical queries on customers, revenue, products, delivery, staff and history, as of today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics import (
    customers,
    delivery,
    estimates,
    history,
    organisation,
    products,
    revenue,
    rfm,
)
from starmill.analytics.sales import SourceSales
from starmill.model.entities import CUSTOMERS, EMPLOYEES, ORDER_DETAILS, PRODUCTS
from starmill.plans import marts
from starmill.queries.scenario import (
    MONTH_START,
    TODAY,
    TRACKING_START,
    TRADING_START,
    create_warehouse,
    sales_as_of,
    sales_today,
    build_segment_snapshots,
)
from starmill.sources.raw import Sources


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer migration between RFM segments over the last six months."""
    return rfm.compute_segment_migration(*build_segment_snapshots(spark, data_dir))


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn and win-backs at each month end since trading began."""
    return customers.churn_trend(sales_today(spark, data_dir), TRADING_START)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and cumulative revenue by first-order month cohort."""
    return customers.cohort_retention(sales_today(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share across customers, ranked by descending revenue."""
    return customers.revenue_concentration(sales_today(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of customer IDs that refer to the same company."""
    sources = Sources.from_folder(spark, data_dir)
    customers_df = sources.survivors(CUSTOMERS, "company_name", "address", "phone")
    return customers.find_duplicate_customers(customers_df)


def customer_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer history table from all source rows in a single batch."""
    sources = Sources.from_folder(spark, data_dir)
    snapshot = marts.rebuild_customer_history(sources, create_warehouse(spark))
    return snapshot.read(marts.CUSTOMER_HISTORY)


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer attribute change with its date, old value and new value."""
    sources = Sources.from_folder(spark, data_dir)
    return history.get_customer_changes(
        history.build_customer_history(sources[CUSTOMERS])
    )


def revenue_by_country_as_was(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by the customer's country as of the order date and their current country."""
    sources = Sources.from_folder(spark, data_dir)
    return history.revenue_by_historical_country(
        SourceSales(sources, TODAY), sources[CUSTOMERS]
    )


def sold_versus_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's revenue to its list-price value as of each order date."""
    sources = Sources.from_folder(spark, data_dir)
    return history.compare_revenue_to_list_price(
        SourceSales(sources, TODAY), sources[PRODUCTS]
    )


def month_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end stock levels and value per category since change tracking began."""
    sources = Sources.from_folder(spark, data_dir)
    return history.compute_month_end_stock(sources[PRODUCTS], TRACKING_START, TODAY)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of late-arriving and corrected rows on revenue reported at month start."""
    sources = Sources.from_folder(spark, data_dir)
    return revenue.compute_restatement(
        sales_as_of(sources, MONTH_START), SourceSales(sources, TODAY)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and customers by year, country and category, with all subtotals."""
    return revenue.cube(sales_today(spark, data_dir))


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-on-month and year-on-year growth per destination country."""
    return revenue.country_monthly_growth(sales_today(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and year."""
    return products.best_sellers(sales_today(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders."""
    return products.bought_together(sales_today(spark, data_dir))


def shipper_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery performance and freight per shipper and quarter."""
    return delivery.shipper_scorecard(sales_today(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped orders since trading began."""
    return delivery.compute_daily_backlog(sales_today(spark, data_dir), TRADING_START)


def employee_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager, flagging broken reporting chains and cycles."""
    sources = Sources.from_folder(spark, data_dir)
    return organisation.resolve_reporting_chains(
        sources.survivors(EMPLOYEES, "reports_to")
    )


def team_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's individual revenue and total team revenue."""
    sources = Sources.from_folder(spark, data_dir)
    employees_df = sources.survivors(EMPLOYEES, "reports_to")
    return organisation.compute_team_revenue(SourceSales(sources, TODAY), employees_df)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing twelve-month active customers from stored monthly sketches."""
    snapshot = marts.store_customer_sketches(
        sales_today(spark, data_dir), create_warehouse(spark)
    )
    return estimates.estimate_active_customers(snapshot.read(marts.CUSTOMER_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per country and year."""
    return estimates.order_value_quantiles(sales_today(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products (heavy hitters) in the raw order lines."""
    return estimates.find_frequent_products(
        Sources.from_folder(spark, data_dir)[ORDER_DETAILS]
    )
