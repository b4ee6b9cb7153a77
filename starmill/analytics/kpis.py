"""Core business KPIs and standard revenue breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    first,
    max_by,
    min_by,
    row_number,
    when,
    year,
    zeroifnull,
)

from starmill.analytics.sales import Sales
from starmill.functions.dates import month_name, month_number, month_start
from starmill.functions.money import format_percent, rounded_ratio, total
from starmill.functions.status import (
    CHURN_MONTHS,
    CHURNED,
    DELAYED,
    NOT_DELIVERED,
    ON_TIME,
    churn_label,
)
from starmill.operators.numbering import rank_descending

_DELAY_COLUMNS = ("delivery_status", "shipped_date", "required_date", "fact_rows")


def average_order_value(sales: Sales) -> DataFrame:
    """Return average revenue per order, including orders without lines and excluding freight."""
    return sales.orders("revenue").agg(*_order_value_metrics())


def _weighted_order_count(weight: str, condition: Column | None = None) -> Column:
    """Count orders by summing the SQL expression `weight`, optionally filtered by `condition`."""
    return zeroifnull(
        F.sum(expr(weight) if condition is None else when(condition, expr(weight)))
    )


def _order_value_metrics(weight: str = "1") -> list[Column]:
    revenue = total("revenue")
    order_count = _weighted_order_count(weight)
    return [
        revenue.alias("revenue"),
        order_count.alias("order_count"),
        rounded_ratio(revenue, order_count).alias("average_order_value"),
    ]


def customer_lifetime_value(sales: Sales) -> DataFrame:
    """Rank customers by descending lifetime revenue. Ties share the same `position`."""
    lifetime_values = sales.customer_totals().selectExpr(
        "customer_id", "revenue AS lifetime_value"
    )
    return rank_descending(lifetime_values, "lifetime_value", "position")


def on_time_delivery_rate(sales: Sales) -> DataFrame:
    """Return the share of delivered orders that shipped on time, as a whole percentage."""
    return sales.orders("delivery_status").agg(*_on_time_metrics())


def _on_time_metrics(weight: str = "1") -> list[Column]:
    status = col("delivery_status")
    on_time_count = _weighted_order_count(weight, status == ON_TIME)
    delivered_count = _weighted_order_count(weight, status != NOT_DELIVERED)
    rate = rounded_ratio(on_time_count, delivered_count) * 100
    return [
        on_time_count.alias("on_time_orders"),
        delivered_count.alias("delivered_orders"),
        rate.cast("decimal(5,2)").alias("on_time_delivery_rate"),
    ]


def average_delivery_delay(sales: Sales) -> DataFrame:
    """Return the average delay in days per delayed order.

    `average_delivery_delay` counts an order's delay once per line, so large orders carry more
    weight. `per_order_delay` counts it once per order. Both divide by the delayed order count.
    """
    return (
        sales.orders(*_DELAY_COLUMNS)
        .filter(col("delivery_status") == DELAYED)
        .agg(*_delay_metrics())
    )


def _delay_metrics(weight: str = "1") -> list[Column]:
    is_delayed = col("delivery_status") == DELAYED
    delay_days = when(is_delayed, datediff("shipped_date", "required_date"))
    delayed_count = _weighted_order_count(weight, is_delayed)
    total_line_delay = F.sum(delay_days * col("fact_rows"))
    return [
        delayed_count.alias("delayed_orders"),
        rounded_ratio(total_line_delay, delayed_count).alias("average_delivery_delay"),
        rounded_ratio(F.sum(delay_days * expr(weight)), delayed_count).alias(
            "per_order_delay"
        ),
    ]


def order_figures(sales: Sales) -> DataFrame:
    """Return order value, on-time and delay metrics as one row, computed in a single pass."""
    metrics = (
        *_order_value_metrics("orders"),
        *_on_time_metrics("orders"),
        *_delay_metrics("orders"),
    )
    return sales.deliveries().agg(*metrics)


def revenue_by_country(sales: Sales) -> DataFrame:
    """Return revenue per destination country, excluding orders with no country."""
    country_revenue = sales.revenue("country_name").filter("country_name IS NOT NULL")
    return country_revenue.groupBy("country_name").agg(
        total("revenue").alias("revenue")
    )


def revenue_by_product(sales: Sales) -> DataFrame:
    """Return revenue per current product name.

    Products with the same name are combined, and unknown products are excluded.
    """
    product_revenue = sales.product_revenue("product_name")
    return product_revenue.groupBy("product_name").agg(
        total("revenue").alias("revenue")
    )


def _aggregate_revenue_by_period(sales: Sales, period: Column) -> DataFrame:
    """Sum revenue per calendar period. The result is small enough for an unpartitioned window."""
    return (
        sales.revenue("order_date")
        .groupBy(period)
        .agg(total("revenue").alias("revenue"))
    )


def monthly_revenue(sales: Sales) -> DataFrame:
    """Return revenue for each month with orders, with `row_num` starting at the latest month."""
    month = col("month")
    return _aggregate_revenue_by_period(
        sales, month_start("order_date").alias("month")
    ).select(
        year(month).alias("year"),
        month_number(month).alias("month_number"),
        month_name(month).alias("month_name"),
        "revenue",
        row_number().over(Window.orderBy(month.desc())).alias("row_num"),
    )


def monthly_growth_rate(sales: Sales) -> DataFrame:
    """Return revenue growth from the second-latest month with orders to the current month.

    The current month is the month of `sales.as_of` in the latest year with orders. The result is
    empty if either month is missing. The two months may be non-consecutive or even the same.
    """
    months = monthly_revenue(sales).withColumn(
        "newest_year", first("year").over(Window.orderBy("row_num"))
    )
    is_current = expr("year = newest_year") & (
        col("month_number") == f"{sales.as_of:%m}"
    )
    comparison = months.agg(
        F.max(when(is_current, col("revenue"))).alias("current_revenue"),
        F.max(when(col("row_num") == 2, col("revenue"))).alias("previous_revenue"),
    )
    return comparison.dropna().withColumn(
        "monthly_growth_rate", _revenue_growth_percent()
    )


def yearly_revenue(sales: Sales) -> DataFrame:
    return _aggregate_revenue_by_period(sales, year("order_date").alias("year"))


def yearly_growth_rate(sales: Sales) -> DataFrame:
    """Return revenue growth between the two latest years with orders.

    Partial years are not annualised. The result is empty if fewer than two years have orders.
    """
    latest_two_years = yearly_revenue(sales).orderBy(desc("year")).limit(2)
    comparison = latest_two_years.agg(
        F.max("year").alias("current_year"),
        F.min("year").alias("previous_year"),
        max_by("revenue", "year").alias("current_revenue"),
        min_by("revenue", "year").alias("previous_revenue"),
    )
    return comparison.filter("previous_year < current_year").withColumn(
        "yearly_growth_rate", _revenue_growth_percent()
    )


def _revenue_growth_percent() -> Column:
    previous = col("previous_revenue")
    return format_percent(col("current_revenue") - previous, previous)


def last_order_date(sales: Sales) -> DataFrame:
    return sales.last_orders().withColumnRenamed("order_date", "last_order")


def churn_status(sales: Sales, months: int = CHURN_MONTHS) -> DataFrame:
    """Label whether each customer with orders has been inactive for `months` calendar months."""
    status = churn_label(col("last_order"), sales.as_of, months)
    return last_order_date(sales).withColumn("churn_status", status)


def churn_rate(sales: Sales, months: int = CHURN_MONTHS) -> DataFrame:
    """Return churned customers as a percentage of all current customers.

    Customers with no orders are never counted as churned.
    """
    churned_count = churn_status(sales, months).agg(
        count_if(col("churn_status") == CHURNED).alias("churned_customers")
    )
    customer_count = sales.customers().agg(count("*")).scalar()
    counts = churned_count.withColumn("current_customers", customer_count)
    rate = format_percent(col("churned_customers"), col("current_customers"))
    return counts.withColumn("churn_rate_percentage", rate)
