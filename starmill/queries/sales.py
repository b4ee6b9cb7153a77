"""Common reporting queries over orders and order lines, based on a full load as of today."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_first,
    floor,
    greatest,
    least,
    lit,
    row_number,
    year,
    zeroifnull,
)

from starmill.analytics import kpis
from starmill.analytics.sales import Sales
from starmill.functions import dates
from starmill.functions.money import (
    format_percent,
    mean_rounded_up,
    rounded_ratio,
    safe_divide,
    total,
)
from starmill.functions.status import NOT_DELIVERED
from starmill.operators.joins import lookup
from starmill.operators.numbering import assign_keys
from starmill.operators.periods import days
from starmill.plans.dimensions import build_calendar
from starmill.plans.fact import DATES, MEASURES
from starmill.queries.scenario import TODAY, TRADING_START, sales_today
from starmill.runtime.staging import stage


def _revenue_by(
    sales: Sales, period_fn: Callable[[Column], Column], period_col: str
) -> DataFrame:
    by_period = sales.orders("order_date", "revenue").groupBy(
        period_fn(col("order_date")).alias(period_col)
    )
    return by_period.agg(
        count("*").alias("order_count"), total("revenue").alias("revenue")
    )


def _with_order_counts(date_spine: DataFrame, sales: Sales) -> DataFrame:
    counts = sales.orders("order_date").groupBy("order_date").count()
    joined = lookup(date_spine, counts, {"full_date": "order_date"}, "left")
    return joined.select(*date_spine.columns, zeroifnull("count").alias("order_count"))


def priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with revenue: price times quantity less discount, rounded to cents."""
    return sales_today(spark, data_dir).lines(
        "order_id", "source_product_id", *MEASURES
    )


def order_delivery_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery status: on time, late or unshipped."""
    return sales_today(spark, data_dir).orders("order_id", *DATES, "delivery_status")


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten orders by revenue, breaking ties by lowest order ID."""
    orders = sales_today(spark, data_dir).orders("order_id", "customer_id", "revenue")
    return orders.orderBy(desc("revenue"), "order_id").limit(10)


def freight_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders for freight review by descending shipping cost, nulls first."""
    orders = sales_today(spark, data_dir).orders("order_id", "shipping_cost")
    return assign_keys(
        orders, "position", order=[desc_nulls_first("shipping_cost"), "order_id"]
    )


def orders_of_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders placed on the latest order date."""
    orders = sales_today(spark, data_dir).orders(
        "order_id", "customer_id", "order_date"
    )
    return orders.filter(col("order_date") == orders.agg(F.max("order_date")).scalar())


def unusually_large_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders worth more than five times the customer's average order value."""
    orders = stage(
        sales_today(spark, data_dir).orders("order_id", "customer_id", "revenue")
    )
    customer_totals = orders.groupBy("customer_id").agg(
        count("*").alias("orders"), total("revenue").alias("spent")
    )
    outliers = lookup(orders, customer_totals, "customer_id").filter(
        "revenue * orders > 5 * spent"
    )
    return outliers.select(*orders.columns)


def days_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipped orders by the number of days from order to shipment."""
    orders = sales_today(spark, data_dir).orders("order_date", "shipped_date")
    shipped = orders.filter(col("shipped_date") != dates.OPEN_END_DATE)
    by_lead_time = shipped.groupBy(datediff("shipped_date", "order_date").alias("days"))
    return by_lead_time.agg(count("*").alias("order_count"))


def age_of_unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age in days of each unshipped order."""
    orders = sales_today(spark, data_dir).orders(
        "order_id", "order_date", "delivery_status"
    )
    unshipped = orders.filter(col("delivery_status") == NOT_DELIVERED)
    return unshipped.select(
        "order_id", datediff(lit(TODAY), "order_date").alias("days_waiting")
    )


def statuses_by_promised_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by promised lead time in whole weeks and by delivery status."""
    orders = sales_today(spark, data_dir).orders(
        "order_date", "required_date", "delivery_status"
    )
    weeks = floor(datediff("required_date", "order_date") / 7).alias("promised_weeks")
    return orders.groupBy(weeks, "delivery_status").agg(count("*").alias("order_count"))


def orders_by_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipped orders by order, required and shipped weekday, using the calendar dimension."""
    orders = (
        sales_today(spark, data_dir)
        .orders(*DATES)
        .filter(col("shipped_date") != dates.OPEN_END_DATE)
    )
    weekdays = build_calendar(spark).select("full_date", "week_day")
    weekday_cols = {date_col: date_col.replace("_date", "_day") for date_col in DATES}
    for date_col, weekday_col in weekday_cols.items():
        orders = orders.join(broadcast(weekdays.toDF(date_col, weekday_col)), date_col)
    return orders.groupBy(*weekday_cols.values()).agg(count("*").alias("order_count"))


def calendar_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full calendar dimension with daily order counts."""
    return _with_order_counts(build_calendar(spark), sales_today(spark, data_dir))


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day since trading began, including days with no orders."""
    return _with_order_counts(
        days(spark, TRADING_START, TODAY, "full_date"), sales_today(spark, data_dir)
    )


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue by the weekday of the order date."""
    return _revenue_by(sales_today(spark, data_dir), dates.weekday_name, "week_day")


def revenue_by_week_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue by week of the month, across all months."""
    return _revenue_by(
        sales_today(spark, data_dir), dates.week_of_month, "week_of_month"
    )


def revenue_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue by month name, across all years."""
    return _revenue_by(sales_today(spark, data_dir), dates.month_name, "month")


def revenue_by_quarter_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue by quarter, across all years."""
    return _revenue_by(sales_today(spark, data_dir), dates.quarter_label, "quarter")


def country_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination country's share of total revenue across all destinations."""
    countries = stage(kpis.revenue_by_country(sales_today(spark, data_dir)))
    total_revenue = countries.agg(total("revenue")).scalar()
    return countries.withColumn("share", safe_divide(col("revenue"), total_revenue))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per current customer, with 0 for customers who have never ordered."""
    sales = sales_today(spark, data_dir)
    counts = sales.orders("customer_id").groupBy("customer_id").count()
    all_customers = sales.customers().join(counts, "customer_id", "left")
    return all_customers.select("customer_id", zeroifnull("count").alias("order_count"))


def customer_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct order dates."""
    return sales_today(spark, data_dir).orders("customer_id", "order_date").distinct()


def customer_visit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's distinct order dates chronologically."""
    window = Window.partitionBy("customer_id").orderBy("order_date")
    return customer_order_days(spark, data_dir).withColumn(
        "visit", row_number().over(window)
    )


def new_customers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by the year of their first order."""
    orders = sales_today(spark, data_dir).orders("customer_id", "order_date")
    first_order_years = orders.groupBy("customer_id").agg(
        year(F.min("order_date")).alias("year")
    )
    return first_order_years.groupBy("year").agg(count("*").alias("new_customers"))


def repeat_buyers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per year, and how many ordered more than once in that year."""
    orders = sales_today(spark, data_dir).orders("customer_id", "order_date")
    yearly_counts = orders.groupBy(
        year("order_date").alias("year"), "customer_id"
    ).count()
    return yearly_counts.groupBy("year").agg(
        count("*").alias("buyers"), count_if(col("count") > 1).alias("repeat_buyers")
    )


def average_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean line count and days since last order across customers with orders."""
    return (
        sales_today(spark, data_dir)
        .customer_totals()
        .agg(
            avg("fact_rows").alias("mean_lines"),
            avg(datediff(lit(TODAY), "order_date")).alias("mean_days_silent"),
        )
    )


def recent_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders placed in the last five calendar months, grouped by customer."""
    orders = sales_today(spark, data_dir).orders("customer_id", "order_date")
    recent_orders = orders.filter(col("order_date") > add_months(lit(TODAY), -5))
    return recent_orders.groupBy("customer_id").agg(count("*").alias("order_count"))


def latest_sale_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order date for each known employee."""
    orders = sales_today(spark, data_dir).orders("employee_id", "order_date").dropna()
    return orders.groupBy("employee_id").agg(F.max("order_date").alias("latest_sale"))


def busiest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by descending order count, breaking ties by most recent month."""
    orders = sales_today(spark, data_dir).orders("order_date")
    by_month = orders.groupBy(dates.month_start("order_date").alias("order_month"))
    window = Window.orderBy(desc("order_count"), desc("order_month"))
    monthly_counts = by_month.agg(count("*").alias("order_count"))
    return monthly_counts.withColumn("position", row_number().over(window))


def units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold and units returned per product."""
    lines = sales_today(spark, data_dir).lines("source_product_id", "quantity")
    return lines.groupBy("source_product_id").agg(
        F.sum(greatest("quantity", lit(0))).alias("units_sold"),
        (-F.sum(least("quantity", lit(0)))).alias("units_returned"),
    )


def customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer count and total revenue per product."""
    lines = sales_today(spark, data_dir).lines(
        "source_product_id", "customer_id", "revenue"
    )
    return lines.groupBy("source_product_id").agg(
        count_distinct("customer_id").alias("customers"),
        total("revenue").alias("revenue"),
    )


def discount_given_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's total discount, as an amount and as a share of its gross revenue."""
    lines = sales_today(spark, data_dir).lines("source_product_id", *MEASURES)
    gross = col("unit_price") * col("quantity")
    total_discount = total(gross - col("revenue"))
    return lines.groupBy("source_product_id").agg(
        total_discount.alias("discount_given"),
        safe_divide(total_discount, total(gross)).alias("discount_share"),
    )


def discounted_lines_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of discounted lines per product, formatted for reporting."""
    lines = sales_today(spark, data_dir).lines("source_product_id", "discount")
    discounted_pct = format_percent(count_if(col("discount") > 0), count("*"))
    return lines.groupBy("source_product_id").agg(
        discounted_pct.alias("discounted_lines")
    )


def average_line_revenue_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean revenue per line, rounded to cents (half away from zero)."""
    lines = sales_today(spark, data_dir).lines("source_product_id", "revenue")
    mean_revenue = rounded_ratio(total("revenue"), count("*"))
    return lines.groupBy("source_product_id").agg(
        mean_revenue.alias("revenue_per_line")
    )


def average_quantity_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean quantity per line, rounded up to a whole unit."""
    lines = sales_today(spark, data_dir).lines("source_product_id", "quantity")
    return lines.groupBy("source_product_id").agg(
        mean_rounded_up("quantity").alias("usual_quantity")
    )
