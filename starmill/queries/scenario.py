"""Reference dates and load helpers shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics import rfm
from starmill.analytics.sales import Sales, SourceSales
from starmill.model.run import Run
from starmill.model.star import CUSTSEGMENT_DIM, GOLD_TABLES
from starmill.plans.jobs import FULL_SCOPE, LoadScope, run_daily_load, run_initial_load
from starmill.runtime.parallel import run_in_parallel
from starmill.runtime.staging import new_staging_path
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Snapshot, Warehouse

TRADING_START = date(2022, 1, 1)
TRACKING_START = date(2023, 1, 1)
YEAR_AGO = date(2024, 7, 31)
YEAR_START = date(2025, 1, 1)
HALF_YEAR_AGO = date(2025, 1, 31)
LAST_MONTH_START = date(2025, 6, 1)
MONTH_START = date(2025, 7, 1)
FIRST_RUN = date(2025, 7, 29)
YESTERDAY = date(2025, 7, 30)
TODAY = date(2025, 7, 31)

THREE_RUNS = (Run(FIRST_RUN), Run.daily(YESTERDAY), Run.daily(TODAY))

# The fact table and the dimensions it references.
FACT_MART = LoadScope(
    gold=[table for table in GOLD_TABLES if table is not CUSTSEGMENT_DIM]
)


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_staging_path(spark, "warehouse"))


def sales_today(spark: SparkSession, data_dir: str) -> Sales:
    """Return the sales fact for a full load of all source rows as of today."""
    return SourceSales(Sources.from_folder(spark, data_dir), TODAY)


def sales_as_of(sources: Sources, as_of_date: date) -> Sales:
    """Return the sales fact for a full load on `as_of_date`, using only rows received by then."""
    return SourceSales(sources.received_before(as_of_date), as_of_date)


def build_segment_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Build point-in-time customer segment snapshots for six months ago and for today."""
    sources = Sources.from_folder(spark, data_dir)
    sales_views = (sales_as_of(sources, HALF_YEAR_AGO), SourceSales(sources, TODAY))
    return run_in_parallel(
        spark, [partial(rfm.segments, sales) for sales in sales_views]
    )


def run_full_load(sources: Sources, scope: LoadScope = FULL_SCOPE) -> Snapshot:
    """Load all source rows into a new warehouse as of today and return its snapshot."""
    return run_initial_load(
        sources, create_warehouse(sources.spark), TODAY, scope=scope
    )


def iter_daily_runs(
    sources: Sources,
    warehouse: Warehouse,
    start_date: date,
    scope: LoadScope = FULL_SCOPE,
) -> Iterator[Snapshot]:
    """Run an initial load on `start_date` and daily loads through today, yielding each snapshot."""
    yield run_initial_load(
        sources.received_before(start_date), warehouse, start_date, scope=scope
    )
    for day_offset in range(1, (TODAY - start_date).days + 1):
        yield run_daily_load(
            sources, warehouse, start_date + timedelta(day_offset), scope=scope
        )


def iter_three_runs(
    sources: Sources, scope: LoadScope = FULL_SCOPE, warehouse: Warehouse | None = None
) -> Iterator[Snapshot]:
    """Iterate over the snapshots from `iter_daily_runs`, starting two days ago."""
    return iter_daily_runs(
        sources, warehouse or create_warehouse(sources.spark), FIRST_RUN, scope
    )


def state_after_three_runs(
    spark: SparkSession, data_dir: str, scope: LoadScope = FULL_SCOPE
) -> Snapshot:
    *_, last_snapshot = iter_three_runs(Sources.from_folder(spark, data_dir), scope)
    return last_snapshot
