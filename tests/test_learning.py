"""Tests for the ML models on holdout periods and with insufficient training data."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from starmill.analytics.sales import SourceSales
from starmill.learning.clusters import cluster_customers
from starmill.learning.forecast import _forecast_next_year, forecast_revenue
from starmill.queries import sql
from starmill.queries.scenario import TODAY, YEAR_START
from tests.support.comparison import connect
from tests.support.rows import (
    make_customer,
    make_df,
    line,
    listed,
    make_master_data,
    order,
    make_sources,
)


def run_reference_query(source_dir, query_name):
    return connect(source_dir).sql(sql.build_statement(query_name)).df()


@pytest.fixture(scope="module")
def fact(data_dir):
    fact_pdf = run_reference_query(data_dir, "orders_fact_snapshot")
    return fact_pdf.assign(
        order_date=pd.to_datetime(fact_pdf.order_date).dt.date,
        revenue=fact_pdf.revenue.astype(float),
    )


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("customers", [0, 3])
def test_identical_customers_form_one_cluster(spark, customers):
    ddl = "customer_id string, recency int, frequency bigint, monetary decimal(28,2)"
    rfm_df = make_df(spark, ddl, [(str(i), 7, 3, "-0.10") for i in range(customers)])
    assert listed(cluster_customers(rfm_df)) == [
        (str(i), 0.0, 0.0, 0.0, 1) for i in range(customers)
    ]


def test_short_history_gives_flat_non_negative_forecast(spark):
    source_rows = make_master_data(
        orders=[
            order(1, order_date="2024-11-05"),
            order(2, order_date="2024-12-05", ship_country="Peru"),
        ],
        order_details=[line(1, price="50.00"), line(2, quantity=-1)],
    )
    result = forecast_revenue(
        SourceSales(make_sources(spark, **source_rows), TODAY), YEAR_START, months=1
    )
    assert listed(result) == [
        ("France", "2025-01-01", "0.00", 20.0),
        ("Peru", "2025-01-01", "0.00", 0.0),
    ]


def test_forecast_uses_full_history_despite_missing_month():
    history = {month: 300.0 if month % 12 < 2 else 200.0 for month in range(-36, 0)}
    assert _forecast_next_year(history) == pytest.approx([300] * 2 + [200] * 10)

    with_gap = {month: revenue for month, revenue in history.items() if month != -3}
    forecast = _forecast_next_year(with_gap)
    assert forecast[0] == pytest.approx(1.5 * forecast[2]) and forecast[9] < forecast[8]
    for older_month in (-20, -36, -40):
        assert _forecast_next_year(with_gap | {older_month: 900.0}) != pytest.approx(
            forecast
        )


def _split_purchases(fact):
    """Return each customer's purchased product IDs before ``YEAR_START`` and on or after it."""
    before, since = defaultdict(set), defaultdict(set)
    for row in fact[fact.product_id != 0].itertuples():
        purchases = (
            before if pd.Timestamp(row.order_date).date() < YEAR_START else since
        )
        purchases[row.customer_id].add(row.product_id)
    return before, since
