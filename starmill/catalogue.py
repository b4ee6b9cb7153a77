"""Registries of the analyses, models and audits available from the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from starmill.analytics import (
    customers,
    delivery,
    estimates,
    kpis,
    products,
    revenue,
    rfm,
)
from starmill.analytics.sales import Sales
from starmill.audits import checks, counts, logs, losses
from starmill.learning.churn import predict_churn
from starmill.learning.clusters import cluster_customers
from starmill.learning.forecast import forecast_revenue
from starmill.learning.lateness import predict_lateness
from starmill.learning.recommend import recommend
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Snapshot

_YEAR = timedelta(days=365)
_MONTH = timedelta(days=30)

ANALYSES: dict[str, Callable[[Sales], DataFrame]] = {
    "average_order_value": kpis.average_order_value,
    "customer_lifetime_value": kpis.customer_lifetime_value,
    "on_time_delivery_rate": kpis.on_time_delivery_rate,
    "average_delivery_delay": kpis.average_delivery_delay,
    "revenue_by_country": kpis.revenue_by_country,
    "revenue_by_product": kpis.revenue_by_product,
    "monthly_revenue": kpis.monthly_revenue,
    "monthly_growth_rate": kpis.monthly_growth_rate,
    "yearly_revenue": kpis.yearly_revenue,
    "yearly_growth_rate": kpis.yearly_growth_rate,
    "churn_status": kpis.churn_status,
    "churn_rate": kpis.churn_rate,
    "rfm_segments": rfm.segments,
    "cohort_retention": customers.cohort_retention,
    "revenue_concentration": customers.revenue_concentration,
    "revenue_cube": revenue.cube,
    "country_monthly_growth": revenue.country_monthly_growth,
    "best_sellers": products.best_sellers,
    "bought_together": products.bought_together,
    "shipper_scorecard": delivery.shipper_scorecard,
    "order_value_quantiles": estimates.order_value_quantiles,
    "churn_trend": lambda sales: customers.churn_trend(sales, sales.as_of - _YEAR),
    "backlog": lambda sales: delivery.compute_daily_backlog(sales, sales.as_of - _YEAR),
}

MODELS: dict[str, Callable[[Sales], DataFrame]] = {
    "clusters": lambda sales: cluster_customers(rfm.compute_scores(sales)),
    "churn": lambda sales: predict_churn(sales, sales.as_of),
    "lateness": lambda sales: predict_lateness(sales, sales.as_of - _MONTH),
    "revenue": lambda sales: forecast_revenue(sales, sales.as_of),
    "products": lambda sales: recommend(
        sales, sales.products("category_id"), sales.as_of
    ),
}

WAREHOUSE_AUDITS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "counts": lambda snapshot: counts.table_counts(snapshot).orderBy(
        "layer", "table_name"
    ),
    "bronze": counts.bronze_profile,
    "reconciliation": counts.reconciliation,
    "reject_counts": logs.reject_counts,
    "duplicated_keys": logs.duplicated_keys,
    "rejected_lines": logs.rejected_lines,
    "primary_keys": checks.gold_primary_keys,
    "foreign_keys": checks.gold_foreign_keys,
}

SOURCE_CHECKS: dict[str, Callable[[Sources], DataFrame]] = {
    "nulls": checks.nulls,
    "widths": checks.widths,
    "primary_keys": checks.source_primary_keys,
    "foreign_keys": checks.source_foreign_keys,
    "missed_rows": losses.missed_rows,
}
