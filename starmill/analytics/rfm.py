"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, expr, lit, zeroifnull

from starmill.analytics.sales import Sales
from starmill.functions.money import mean_rounded_up, total
from starmill.functions.status import classify_segment
from starmill.runtime.staging import stage


def compute_scores(sales: Sales) -> DataFrame:
    """Return days since last order, fact row count and revenue for each customer with orders.

    Frequency counts lines, not orders; an order without lines counts as one.
    """
    return sales.current_customer_totals().select(
        "customer_id",
        datediff(lit(sales.as_of), "order_date").alias("recency"),
        col("fact_rows").alias("frequency"),
        col("revenue").alias("monetary"),
    )


def compute_thresholds(customer_scores: DataFrame) -> DataFrame:
    """Return one row with the mean of each score, rounded up."""
    return customer_scores.agg(
        mean_rounded_up("recency").alias("avg_days"),
        mean_rounded_up("frequency").alias("avg_freq"),
        mean_rounded_up("monetary").alias("avg_money"),
    )


def segments(sales: Sales) -> DataFrame:
    """Return each customer's RFM scores, the thresholds and the resulting `segment_name`."""
    scores = stage(compute_scores(sales))
    thresholds = compute_thresholds(scores).first().asDict()
    scores_with_thresholds = scores.withColumns(
        {name: lit(mean).cast("bigint") for name, mean in thresholds.items()}
    )
    segment = classify_segment(
        recent=expr("recency <= avg_days"),
        frequent=expr("frequency >= avg_freq"),
        big=expr("monetary >= avg_money"),
    )
    return scores_with_thresholds.withColumn("segment_name", segment)


def revenue_by_segment(customer_scores: DataFrame, segment_dim: DataFrame) -> DataFrame:
    """Sum customer revenue by the segment stored in `segment_dim`."""
    customer_segments = segment_dim.selectExpr(
        "customerid AS customer_id", "segmentname AS segment_name"
    )
    joined = customer_scores.select("customer_id", "monetary").join(
        customer_segments, "customer_id"
    )
    return joined.groupBy("segment_name").agg(total("monetary").alias("revenue"))


def compute_segment_migration(
    old_segments: DataFrame, new_segments: DataFrame
) -> DataFrame:
    """Return the customer count and change in monetary value for each segment transition.

    `from_segment` or `to_segment` is null if the customer is missing from the corresponding input.
    """
    before = old_segments.selectExpr(
        "customer_id", "segment_name AS from_segment", "monetary AS was"
    )
    after = new_segments.selectExpr(
        "customer_id", "segment_name AS to_segment", "monetary AS now"
    )
    return (
        before.join(after, "customer_id", "full")
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("customers"),
            total(zeroifnull("now") - zeroifnull("was")).alias("monetary_change"),
        )
    )
