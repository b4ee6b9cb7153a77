"""Order KPIs on the stored fact table use aggregated counts instead of one row per order."""

from __future__ import annotations

from starmill.analytics import kpis
from starmill.analytics.sales import StoredSales
from starmill.queries.scenario import FACT_MART, TODAY, run_full_load
from tests.support.rows import line, listed, make_master_data, order, make_sources


def test_kpis_from_aggregated_orders_match_individual_kpis(spark):
    late_orders = [order(n, shipped_date=f"2024-04-0{1 + n % 2}") for n in (21, 22, 23)]
    orders = [*map(order, range(1, 20)), order(20, shipped_date=None), *late_orders]
    lines = [line(n, product_id) for n in range(1, 24) for product_id in range(n % 4)]
    sources = make_sources(
        spark, **make_master_data(orders=orders, order_details=lines)
    )
    sales = StoredSales(run_full_load(sources, FACT_MART), TODAY)
    kpi_functions = (
        kpis.average_order_value,
        kpis.on_time_delivery_rate,
        kpis.average_delivery_delay,
    )
    assert listed(sales.deliveries(), "orders") == [(1,), (1,), (2,), (19,)]
    assert listed(kpis.order_figures(sales)) == [
        sum((listed(kpi(sales))[0] for kpi in kpi_functions), ())
    ]
