"""Business rules for classifying orders and customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, lit, when

from starmill.functions.dates import OPEN_END_DATE

# Reasons for logging an order, besides being a duplicate.
FUTURE_ORDER = "Invalid future date"
UNCOMPLETED_ORDER = "Uncompleted Order"

# Delivery statuses. Reports on the fact table depend on these exact spellings.
ON_TIME = "On Time"
NOT_DELIVERED = "Not Delivered"
INVALID = "Unvalid"
DELAYED = "Delayed"

# Churn statuses, and the churn threshold in months since the last order.
CHURNED = "Churned"
ACTIVE = "Active"
CHURN_MONTHS = 12


def screening_reason(order_date: Column, shipped: Column, as_of: date) -> Column:
    """Return the reason to log an order, or null. A future order date takes precedence."""
    return when(order_date > as_of, FUTURE_ORDER).when(
        shipped.isNull(), UNCOMPLETED_ORDER
    )


def delivery_status(order_date: Column, required: Column, shipped: Column) -> Column:
    """Return an order's delivery status. Unshipped orders have `OPEN_END_DATE` as the ship date."""
    return (
        when(shipped <= required, ON_TIME)
        .when(shipped == OPEN_END_DATE, NOT_DELIVERED)
        .when(order_date == OPEN_END_DATE, INVALID)
        .otherwise(DELAYED)
    )


def has_churned(
    last_order_date: Column, as_of: Column, months: int = CHURN_MONTHS
) -> Column:
    return last_order_date <= add_months(as_of, -months)


def churn_label(
    last_order_date: Column, as_of: date, months: int = CHURN_MONTHS
) -> Column:
    return when(has_churned(last_order_date, lit(as_of), months), CHURNED).otherwise(
        ACTIVE
    )


def classify_segment(recent: Column, frequent: Column, big: Column) -> Column:
    """Assign one of five segments from RFM flags that compare a customer with the average."""
    lapsed_segment = (
        when(big, "Dormant Customers")
        .when(frequent, "Frequent Buyers")
        .otherwise("Occasional Buyers")
    )
    return (
        when(~recent, lapsed_segment)
        .when(frequent & big, "Loyal Top Spenders")
        .otherwise("Other")
    )
