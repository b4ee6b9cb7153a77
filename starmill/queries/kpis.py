"""KPI queries computed directly from the sources, matching the results of a full load today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics import kpis, rfm
from starmill.plans import report
from starmill.queries.scenario import create_warehouse, sales_today


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count and average order value."""
    return kpis.average_order_value(sales_today(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total revenue and rank by descending revenue."""
    return kpis.customer_lifetime_value(sales_today(spark, data_dir))


def on_time_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of delivered orders that were shipped by their required date."""
    return kpis.on_time_delivery_rate(sales_today(spark, data_dir))


def average_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of days by which delayed orders missed their required date."""
    return kpis.average_delivery_delay(sales_today(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per destination country."""
    return kpis.revenue_by_country(sales_today(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per current product name."""
    return kpis.revenue_by_product(sales_today(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order month, with months ranked from the most recent."""
    return kpis.monthly_revenue(sales_today(spark, data_dir))


def monthly_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue growth from the second most recent month to the current month."""
    return kpis.monthly_growth_rate(sales_today(spark, data_dir))


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order year."""
    return kpis.yearly_revenue(sales_today(spark, data_dir))


def yearly_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue growth between the two most recent years with orders."""
    return kpis.yearly_growth_rate(sales_today(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value for each customer with orders."""
    return rfm.compute_scores(sales_today(spark, data_dir))


def rfm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment thresholds: the mean RFM scores, rounded up."""
    return rfm.compute_thresholds(rfm.compute_scores(sales_today(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM segment and the thresholds used to assign it."""
    segments_df = rfm.segments(sales_today(spark, data_dir))
    return segments_df.select(
        "customer_id", "segment_name", "avg_days", "avg_freq", "avg_money"
    )


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer segment, using the stored segment dimension."""
    txn = create_warehouse(spark).begin()
    revenue_df = report.revenue_by_fresh_segments(txn, sales_today(spark, data_dir))
    txn.publish()
    return revenue_df


def last_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest order date."""
    return kpis.last_order_date(sales_today(spark, data_dir))


def churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest order date and churn status (no orders for twelve months)."""
    return kpis.churn_status(sales_today(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned customers as a percentage of all current customers."""
    return kpis.churn_rate(sales_today(spark, data_dir))
