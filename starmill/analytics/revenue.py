"""Revenue aggregates for dashboards and restatements of previously reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    year,
)

from starmill.analytics.sales import Sales
from starmill.functions.dates import month_range, month_start
from starmill.functions.money import safe_divide, subtotal, total, total_or_zero
from starmill.model.star import NO_CATEGORY
from starmill.model.table import TOTAL
from starmill.operators.joins import lookup


def cube(sales: Sales) -> DataFrame:
    """Build a cube of revenue and exact order and customer counts by year, country and category.

    `grouping_level` is a bitmask of rolled-up dimensions: 4 for year, 2 for country and 1 for
    category. Pre-aggregating by order and then by customer turns both distinct counts into sums;
    a plain cube would expand every line into 24 rows.
    """
    columns = (
        "order_id",
        "customer_id",
        "order_date",
        "country_name",
        "source_product_id",
        "revenue",
    )
    lines = lookup(
        sales.lines(*columns, empty_orders=True),
        sales.products("category_name"),
        {"source_product_id": "product_id"},
        "left",
    )
    category_levels = array(coalesce("category_name", lit(NO_CATEGORY)), lit(None))
    partition_keys = ["customer_id", "category_name"]
    group_keys = [*partition_keys, "year", "country_name"]
    per_order = (
        lines.withColumns(
            {"year": year("order_date"), "category_name": explode(category_levels)}
        )
        .groupBy("order_id", *group_keys)
        .agg(subtotal("revenue").alias("revenue"))
    )

    # Once aggregated, each (customer, category) key has at most one row per year and country, so
    # its rows fit in a single task.
    per_customer = (
        per_order.groupBy(*group_keys)
        .agg(total("revenue").alias("revenue"), count("*").alias("orders"))
        .repartition(*partition_keys)
        .selectExpr(
            *partition_keys,
            "revenue",
            "orders",
            """stack(4,
                0, year, country_name,
                2, year, NULL,
                4, NULL, country_name,
                6, NULL, NULL
            ) AS (left_out, year, country_name)""",
        )
        .groupBy(
            *group_keys,
            expr("left_out + int(category_name IS NULL)").alias("grouping_level"),
        )
        .agg(total("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )
    return per_customer.groupBy(
        "grouping_level", "year", "country_name", "category_name"
    ).agg(
        total("revenue").alias("revenue"),
        F.sum("orders").alias("order_count"),
        count("*").alias("customer_count"),
    )


def country_monthly_growth(sales: Sales) -> DataFrame:
    """Return monthly revenue per country with month-over-month and year-over-year growth.

    Each series starts at the country's first order month. Months without orders are zero-filled.
    """
    country_window = Window.partitionBy("country_name").orderBy("order_month")
    monthly_revenue = (
        sales.orders("country_name", "order_date", "revenue")
        .filter("country_name IS NOT NULL")
        .groupBy("country_name", month_start("order_date").alias("order_month"))
        .agg(total("revenue").alias("revenue"))
    )
    fill_end_date = coalesce(
        date_sub(lead("order_month").over(country_window), 1), lit(sales.as_of)
    )
    gap_filled = (
        monthly_revenue.withColumn(
            "months", month_range(col("order_month"), fill_end_date)
        )
        .select(
            "country_name", "revenue", posexplode("months").alias("gap", "order_month")
        )
        .selectExpr(
            "country_name",
            "order_month",
            f"CAST(if(gap = 0, revenue, 0) AS {TOTAL}) revenue",
        )
    )
    revenue = col("revenue")
    baselines = {"monthly_growth": lag(revenue, 1), "yearly_growth": lag(revenue, 12)}
    return gap_filled.withColumns(
        {
            name: safe_divide(
                revenue - baseline.over(country_window), baseline.over(country_window)
            )
            for name, baseline in baselines.items()
        }
    )


def compute_restatement(reported: Sales, restated: Sales) -> DataFrame:
    """Summarise how late-arriving and corrected rows changed each month closed at report time."""

    def get_closed_month_lines(sales: Sales, revenue_alias: str) -> DataFrame:
        lines = sales.lines(
            "order_date", "order_id", "source_product_id", "revenue", empty_orders=True
        )
        closed_month_lines = lines.filter(
            col("order_date") < reported.as_of.replace(day=1)
        )
        return closed_month_lines.withColumnRenamed("revenue", revenue_alias)

    combined_lines = get_closed_month_lines(reported, "was").unionByName(
        get_closed_month_lines(restated, "now"), allowMissingColumns=True
    )
    comparison = combined_lines.groupBy(
        month_start("order_date").alias("order_month"), "order_id", "source_product_id"
    ).agg(F.max("was").alias("was"), F.max("now").alias("now"))
    return comparison.groupBy("order_month").agg(
        total_or_zero("was").alias("reported_revenue"),
        total_or_zero("now").alias("restated_revenue"),
        expr("count_if(was IS NULL) AS added_rows"),
        expr("count_if(now IS NULL) AS removed_rows"),
        expr("count_if(was != now) AS changed_rows"),
    )
