"""Predict at order time whether an order will ship late."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest

from starmill.analytics.sales import Sales
from starmill.functions.dates import OPEN_END_DATE
from starmill.functions.status import DELAYED
from starmill.learning.classifier import with_probability
from starmill.plans.fact import DATES
from starmill.runtime.staging import stage

# Categorical features are hashed, so null or unseen values need no handling and have no effect.
_FEATURES = {
    "allowance": "ln(1 + least(greatest(datediff(required_date, order_date), 0), 365))",
    "shipper": "string(shipper_id)",
    "country": "destination",
    "season": "string(month(order_date))",
}
_HASHED_FEATURES = 2**14


def predict_lateness(sales: Sales, start: date) -> DataFrame:
    """Score orders placed on or after `start`. `delayed` is the true label; null until shipped.

    The model is trained on orders placed and shipped before `start`. Orders with the same features
    and label are aggregated into one weighted row, so the training set stays small at any volume.
    """
    orders = sales.orders(
        "order_id", "shipper_id", "destination", *DATES, "delivery_status"
    )
    features_df = stage(
        orders.selectExpr(
            "order_id",
            "order_date",
            "shipped_date",
            f"if(shipped_date = '{OPEN_END_DATE}', NULL, delivery_status = '{DELAYED}') AS delayed",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
    train_df = (
        features_df.filter(greatest("order_date", "shipped_date") < start)
        .groupBy(*_FEATURES, col("delayed").alias("outcome"))
        .agg(count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    inference_df = features_df.filter(col("order_date") >= start)
    scored_df = with_probability(inference_df, train_df, hasher, "delay_probability")
    return scored_df.select("order_id", "delayed", "delay_probability")
