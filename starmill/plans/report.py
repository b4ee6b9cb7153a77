"""The KPI report: headline metrics and revenue breakdowns from a single warehouse snapshot."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmill.analytics import kpis, rfm
from starmill.analytics.sales import Sales, StoredSales
from starmill.model.star import CUSTSEGMENT_DIM
from starmill.model.table import REVENUE, TOTAL, ColumnSpec, Table
from starmill.operators.frames import (
    prepend_literal_columns,
    conform_to_schema,
    union_all,
)
from starmill.plans import segments
from starmill.runtime.parallel import run_in_parallel
from starmill.runtime.staging import staging_scope
from starmill.sources.warehouse import Transaction, Snapshot, Warehouse

HEADLINE = Table(
    "reports",
    "headline",
    (
        ColumnSpec("as_of", "date"),
        ColumnSpec("average_order_value", REVENUE),
        ColumnSpec("on_time_delivery_rate", "decimal(5,2)"),
        ColumnSpec("average_delivery_delay", REVENUE),
        ColumnSpec("monthly_growth_rate"),
        ColumnSpec("yearly_growth_rate"),
        ColumnSpec("churn_rate_percentage"),
    ),
)
LIFETIME_VALUE = Table(
    "reports",
    "customer_lifetime_value",
    (
        ColumnSpec("customer_id"),
        ColumnSpec("lifetime_value", TOTAL),
        ColumnSpec("position", "bigint"),
    ),
)
_REVENUE = ColumnSpec("revenue", TOTAL)
BY_COUNTRY = Table(
    "reports", "revenue_by_country", (ColumnSpec("country_name"), _REVENUE)
)
BY_PRODUCT = Table(
    "reports", "revenue_by_product", (ColumnSpec("product_name"), _REVENUE)
)
BY_SEGMENT = Table(
    "reports", "revenue_by_segment", (ColumnSpec("segment_name"), _REVENUE)
)

# Numeric KPI values from every report run. `member` is null for headline metrics.
KPI_HISTORY = Table(
    "reports",
    "kpi_history",
    (
        ColumnSpec("run_date", "date"),
        ColumnSpec("kpi"),
        ColumnSpec("member"),
        ColumnSpec("value", TOTAL),
    ),
)

_BREAKDOWNS = (LIFETIME_VALUE, BY_COUNTRY, BY_PRODUCT, BY_SEGMENT)
REPORT_TABLES = (HEADLINE, *_BREAKDOWNS, KPI_HISTORY)

_HEADLINE_KPIS = (
    kpis.order_figures,
    kpis.monthly_growth_rate,
    kpis.yearly_growth_rate,
    kpis.churn_rate,
)


def headline(sales: Sales) -> DataFrame:
    """Return one row with all six headline metrics. A metric that cannot be computed is null."""
    kpi_rows = union_all(
        conform_to_schema(compute(sales), HEADLINE, fill=True)
        for compute in _HEADLINE_KPIS
    )
    metrics = (F.max(name).alias(name) for name in HEADLINE.columns[1:])
    return kpi_rows.agg(lit(sales.as_of).alias("as_of"), *metrics)


def run_report(warehouse: Warehouse, as_of: date) -> Snapshot:
    """Update the customer segments, write the five report tables, and append to the KPI history.

    Rerunning a day's report replaces only that day's history. Raises `OutOfOrder` if
    `as_of` is before the warehouse's latest run.
    """
    txn = warehouse.begin()
    sales = StoredSales(txn, as_of)

    def write_table(table: Table, compute: Callable[[Sales], DataFrame]) -> None:
        txn.replace(table, compute(sales))

    table_builders = {
        HEADLINE: headline,
        LIFETIME_VALUE: kpis.customer_lifetime_value,
        BY_COUNTRY: kpis.revenue_by_country,
        BY_PRODUCT: kpis.revenue_by_product,
        BY_SEGMENT: partial(revenue_by_fresh_segments, txn),
    }
    with staging_scope(warehouse.spark):
        run_in_parallel(
            warehouse.spark,
            [partial(write_table, *item) for item in table_builders.items()],
        )
    txn.create([KPI_HISTORY])
    txn.append(
        KPI_HISTORY,
        prepend_literal_columns(_unpivot_report(txn), run_date=as_of),
        label=str(as_of),
    )
    return txn.publish()


def _unpivot_report(state: Snapshot) -> DataFrame:
    """Unpivot the stored report tables into rows of `kpi`, `member` and `value`."""
    map_entries = ", ".join(
        f"'{name.removesuffix('_percentage')}', try_cast(replace(string({name}), '%') AS {TOTAL})"
        for name in HEADLINE.columns[1:]
    )
    headlines = state.read(HEADLINE).selectExpr(
        f"explode(map({map_entries})) AS (kpi, value)", "string(NULL) AS member"
    )
    breakdowns = (
        prepend_literal_columns(
            state.read(t).select(*t.columns[:2]).toDF("member", "value"), kpi=t.name
        )
        for t in _BREAKDOWNS
    )
    return union_all([headlines, *breakdowns])


def revenue_by_fresh_segments(txn: Transaction, sales: Sales) -> DataFrame:
    """Upsert the latest segments, then aggregate revenue using the updated segment dimension."""
    customer_segments = rfm.segments(sales)
    segments.upsert_segments(txn, customer_segments, sales.as_of)
    return rfm.revenue_by_segment(customer_segments, txn.read(CUSTSEGMENT_DIM))
