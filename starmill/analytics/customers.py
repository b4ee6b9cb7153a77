"""Customer analytics: churn, cohort retention, revenue concentration and entity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    col,
    count,
    date_add,
    desc,
    first,
    inline,
    lag,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from starmill.analytics.sales import Sales
from starmill.functions.dates import month_start, calendar_months_between
from starmill.functions.money import safe_divide, total
from starmill.functions.status import CHURN_MONTHS, has_churned
from starmill.functions.text import name_match_key, phone_match_key
from starmill.model.table import TOTAL
from starmill.operators.graph import connected_components
from starmill.operators.joins import lookup
from starmill.operators.numbering import running_totals
from starmill.operators.periods import cumulative_balances, month_ends
from starmill.runtime.staging import stage


def churn_trend(
    sales: Sales, start_date: date, months: int = CHURN_MONTHS
) -> DataFrame:
    """Count total, churned, newly churned and reactivated buyers per month end from `start_date`.

    To avoid a row per customer per calendar month, each active month emits at most three events:
    acquisition, churn (if followed by a long enough period of inactivity) and reactivation.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("active")
    last_order = col("last_order")
    cutoff_month_end = last_day(add_months(last_order, months))
    event_dates = (
        sales.orders("customer_id", "order_date")
        .groupBy("customer_id", last_day("order_date").alias("active"))
        .agg(F.max("order_date").alias("last_order"))
        .select(
            when(lag("active").over(customer_window).isNull(), col("active")).alias(
                "joins"
            ),
            when(has_churned(last_order, cutoff_month_end, months), cutoff_month_end)
            .otherwise(last_day(date_add(cutoff_month_end, 1)))
            .alias("churns"),
            lead("active").over(customer_window).alias("returns"),
        )
    )
    deltas = event_dates.selectExpr("""stack(3,
            joins,                                1,  0, 0, 0,
            if(returns <= churns, NULL, churns),  0,  1, 1, 0,
            if(returns > churns, returns, NULL),  0, -1, 0, 1
        ) AS (month_end, buyers, churned, newly_churned, won_back)""").filter(
        "month_end IS NOT NULL"
    )
    date_spine = month_ends(sales.spark, start_date, sales.as_of, "month_end")
    return cumulative_balances(deltas, date_spine, levels=["buyers", "churned"])


def cohort_retention(sales: Sales) -> DataFrame:
    """Return active customers and revenue by cohort (first order month) and months elapsed."""
    customer_months = (
        sales.orders("customer_id", "order_date", "revenue")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(total("revenue").alias("revenue"))
    )
    cohorts = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohorts.select(
        "cohort_month",
        "months_since",
        first("active_customers").over(cohort_window).alias("cohort_size"),
        "active_customers",
        "revenue",
        F.sum("revenue").over(cohort_window).cast(TOTAL).alias("cumulative_revenue"),
    )


def revenue_concentration(sales: Sales) -> DataFrame:
    """Rank customers by descending revenue and compute their cumulative share of total revenue."""
    customer_revenue = stage(sales.customer_totals().select("customer_id", "revenue"))
    ranked = running_totals(
        customer_revenue,
        [desc("revenue"), asc("customer_id")],
        position=lit(1),
        cumulative_revenue=col("revenue"),
    )
    cumulative_revenue = col("cumulative_revenue")
    return ranked.select(
        "customer_id",
        "revenue",
        "position",
        cumulative_revenue.cast(TOTAL),
        safe_divide(
            cumulative_revenue, customer_revenue.agg(total("revenue")).scalar()
        ).alias("cumulative_share"),
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Group customer IDs that match on phone or on name and address, directly or transitively.

    `customers` must have one row per `customer_id`. Each customer is linked only to the smallest ID
    with the same match key, so the edge count for a common key is linear rather than quadratic.
    """
    name_key = name_match_key(col("company_name"))
    address_key = name_match_key(col("address"))
    match_keys = array(
        struct(phone_match_key(col("phone")).alias("first"), lit("").alias("second")),
        struct(name_key.alias("first"), address_key.alias("second")),
    )
    customers = stage(customers.select("customer_id", match_keys.alias("traits")))
    customer_keys = customers.select("customer_id", inline("traits")).dropna()
    duplicate_keys = (
        customer_keys.groupBy("first", "second")
        .agg(F.min("customer_id").alias("smallest_id"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup(customer_keys, duplicate_keys, ["first", "second"]).select(
        "customer_id", "smallest_id"
    )

    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    customer_groups = customers.join(
        non_root_members, "customer_id", "left"
    ).selectExpr("customer_id", "coalesce(group_id, customer_id) AS group_id")
    non_root_counts = non_root_members.groupBy("group_id").agg(
        count("*").alias("followers")
    )
    return lookup(customer_groups, non_root_counts, "group_id", "left").selectExpr(
        "customer_id", "group_id", "1 + coalesce(followers, 0) AS group_size"
    )
