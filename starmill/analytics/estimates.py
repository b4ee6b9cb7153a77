"""Distinct counts, quantiles and heavy hitters computed with bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    pmod,
    xxhash64,
    year,
)

from starmill.analytics.sales import Sales
from starmill.functions.dates import month_start
from starmill.runtime.staging import stage

# 2**14 registers: at most 16 KB per monthly sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most 1/QUANTILE_ACCURACY of the group's order count.
QUANTILE_ACCURACY = 2000

# Hash bucket count: small enough to fit in each task's memory, and large enough that most buckets
# stay below the heavy-hitter threshold.
PRODUCT_COUNTERS = 2**15


def build_customer_sketches(sales: Sales) -> DataFrame:
    """Return the fact row count and a HyperLogLog sketch of active customers for each month."""
    orders = sales.orders("order_date", "customer_id", "fact_rows")
    return orders.groupBy(month_start("order_date").alias("order_month")).agg(
        F.sum("fact_rows").alias("fact_rows"),
        hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("customers"),
    )


def estimate_active_customers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct customers for each month and the trailing `months` months including it."""
    month_index = year("order_month") * 12 + month("order_month")
    trailing_window = Window.orderBy(month_index).rangeBetween(1 - months, 0)
    merged_sketch = hll_union_agg("customers").over(trailing_window)
    return sketches.select(
        "order_month",
        "fact_rows",
        hll_sketch_estimate("customers").alias("monthly_customers"),
        hll_sketch_estimate(merged_sketch).alias("trailing_customers"),
    )


def order_value_quantiles(sales: Sales) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per country and year."""
    quantiles = percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sales.orders("country_name", "order_date", "revenue")
        .groupBy("country_name", year("order_date").alias("year"))
        .agg(count("*").alias("order_count"), quantiles.alias("q"))
        .selectExpr(
            "country_name", "year", "order_count", "q[0] p50", "q[1] p90", "q[2] p99"
        )
    )


def find_frequent_products(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the products that account for at least `min_share` of the rows (heavy hitters).

    The first pass counts rows in a fixed number of hash buckets. At most 1/`min_share` buckets can
    reach the threshold, and the second pass counts only the products in those buckets. This avoids
    shuffling the long tail while keeping the reported counts exact.
    """
    hashed = lines.select(
        "product_id", pmod(xxhash64("product_id"), PRODUCT_COUNTERS).alias("slot")
    )
    bucket_counts = stage(hashed.groupBy("slot").agg(count("*").alias("rows")))
    total_rows = bucket_counts.agg(F.sum("rows")).first()[0] or 0
    meets_min_share = col("rows") / max(total_rows, 1) >= min_share
    candidate_counts = (
        hashed.join(broadcast(bucket_counts.filter(meets_min_share)), "slot", "semi")
        .groupBy("product_id")
        .agg(count("*").alias("rows"))
    )
    return candidate_counts.filter(meets_min_share).selectExpr(
        "product_id", "rows AS estimated_rows", f"{total_rows}L AS total_rows"
    )
