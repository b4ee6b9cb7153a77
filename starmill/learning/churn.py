"""Predict customer churn, defined as placing no order in the next twelve months."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, lit, when

from starmill.analytics.sales import Sales
from starmill.functions.status import CHURN_MONTHS
from starmill.learning.classifier import with_probability
from starmill.runtime.staging import stage

# Inactivity is a stronger signal for customers who used to order often: `missed` estimates the
# number of orders expected since the last one, based on their historical order rate.
_FEATURES = {
    "silence": "ln(1 + recency)",
    "age": "ln(1 + tenure)",
    "volume": "ln(orders)",
    "year_volume": "ln(1 + orders_in_year)",
    "quarter_volume": "ln(1 + orders_in_quarter)",
    "missed": "ln(1 + recency * orders / (tenure - recency + 90))",
}


def _build_customer_features(sales: Sales, cutoff_date: date) -> DataFrame:
    """Build customer features and labels as of `cutoff_date`, and a year earlier for `training`."""
    as_of = add_months(
        lit(cutoff_date), when(col("training"), -CHURN_MONTHS).otherwise(0)
    )
    order_date = col("order_date")
    orders = (
        sales.orders("customer_id", "order_date")
        .withColumn("training", F.expr("explode(array(true, false))"))
        .filter(order_date <= add_months(as_of, CHURN_MONTHS))
        .withColumn("days_ago", when(order_date <= as_of, datediff(as_of, order_date)))
    )
    stats = orders.groupBy("training", "customer_id").agg(
        F.expr("min(days_ago) AS recency"),
        F.expr("max(days_ago) AS tenure"),
        F.expr("count(days_ago) AS orders"),
        F.expr("count_if(days_ago < 365) AS orders_in_year"),
        F.expr("count_if(days_ago < 91) AS orders_in_quarter"),
        F.expr("count(days_ago) = count(*) AS churned"),
    )
    features = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return stats.filter("orders > 0").selectExpr(
        "training", "customer_id", "churned", *features
    )


def predict_churn(sales: Sales, cutoff_date: date) -> DataFrame:
    """Score customers who ordered by `cutoff_date`. `churned` is the true label; null until known.

    The model is trained on a snapshot from a year earlier, whose labels were known by
    `cutoff_date`, so later orders cannot leak into the predictions.
    """
    features_df = stage(_build_customer_features(sales, cutoff_date))
    train_df = features_df.filter("training").selectExpr(
        *_FEATURES, "churned AS outcome", "1 AS weight"
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    inference_df = features_df.filter("NOT training")
    scored_df = with_probability(inference_df, train_df, assembler, "churn_probability")
    is_known = ~col("churned") | (
        add_months(lit(cutoff_date), CHURN_MONTHS) <= sales.as_of
    )
    label = when(is_known, col("churned")).alias("churned")
    return scored_df.select("customer_id", label, "churn_probability")
