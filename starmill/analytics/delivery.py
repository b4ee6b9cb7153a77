"""Shipper performance and order backlog reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    quarter,
    when,
    year,
)

from starmill.analytics.sales import Sales
from starmill.functions.money import total, total_or_zero
from starmill.functions.status import DELAYED, NOT_DELIVERED, ON_TIME
from starmill.model.table import TOTAL
from starmill.operators.periods import days, cumulative_balances


def shipper_scorecard(sales: Sales) -> DataFrame:
    """Return timeliness, freight and revenue per shipper and quarter, counting each order once."""
    orders = sales.orders(
        "shipper_id",
        "order_date",
        "required_date",
        "shipped_date",
        "delivery_status",
        "shipping_cost",
        "revenue",
    )
    status = col("delivery_status")
    delay_days = when(status == DELAYED, datediff("shipped_date", "required_date"))
    return orders.groupBy(
        "shipper_id",
        year("order_date").alias("year"),
        quarter("order_date").alias("quarter"),
    ).agg(
        count("*").alias("order_count"),
        count_if(status == ON_TIME).alias("on_time_orders"),
        count_if(status == DELAYED).alias("delayed_orders"),
        count_if(status == NOT_DELIVERED).alias("undelivered_orders"),
        avg(delay_days).alias("average_delay"),
        total_or_zero("shipping_cost").alias("freight"),
        total("revenue").alias("revenue"),
    )


def compute_daily_backlog(sales: Sales, start_date: date) -> DataFrame:
    """Return the open order count, open revenue and overdue count for each day from `start_date`.

    An order is open from its order date (inclusive) to its shipped date (exclusive). Balances are
    running sums of opening and closing deltas, which avoids exploding orders into one row per day.
    """
    backlog_orders = (
        sales.orders("order_date", "required_date", "shipped_date", "revenue")
        .filter("order_date < shipped_date")
        .withColumn("late_from", greatest("order_date", date_add("required_date", 1)))
        .withColumn("late", expr("int(late_from < shipped_date)"))
    )
    deltas = backlog_orders.selectExpr("""stack(3,
            order_date,    1,  revenue, 0,
            late_from,     0,  NULL,    late,
            shipped_date, -1, -revenue, -late
        ) AS (full_date, open_orders, open_revenue, overdue_orders)""")
    date_spine = days(sales.spark, start_date, sales.as_of, "full_date")
    balances = cumulative_balances(
        deltas, date_spine, ["open_orders", "open_revenue", "overdue_orders"]
    )
    return balances.withColumn("open_revenue", col("open_revenue").cast(TOTAL))
