"""Check a series of incremental loads with irregular extract windows against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from starmill.model.star import CUSTOMER_TOTALS, ORDERS_FACT
from starmill.plans import jobs, marts
from starmill.queries import sql
from starmill.runtime.staging import new_staging_path
from starmill.sources import warehouse as store
from starmill.sources.raw import Sources
from tests.support.comparison import assert_same_rows, connect
from tests.support.messy import make_messy_rows, with_skewed_order
from tests.support.rows import day, listed, write_sources

INITIAL_RUN_DATE = "2025-01-31"

# Maps each incremental run date to the earliest change date it extracts.
INCREMENTAL_RUNS = {
    "2025-07-02": "2025-01-01",
    "2025-07-29": "2025-07-28",
    "2025-07-30": "2022-01-01",
    "2025-08-02": "2025-07-29",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("messy"), **with_skewed_order(make_messy_rows(seed=8))
    )


@pytest.fixture(scope="module")
def states(spark, folder):
    sources = Sources.from_folder(spark, folder)
    warehouse = store.Warehouse(spark, new_staging_path(spark, "warehouse"))
    jobs.run_initial_load(
        sources.received_before(day(INITIAL_RUN_DATE)), warehouse, day(INITIAL_RUN_DATE)
    )
    snapshots = [marts.refresh_monthly_revenue(warehouse)]
    for run_date, since in INCREMENTAL_RUNS.items():
        jobs.run_daily_load(sources, warehouse, day(run_date), since=day(since))
        snapshots.append(marts.refresh_monthly_revenue(warehouse))
    return snapshots


def assert_matches_reference(result, folder, query_name):
    dates = [
        (INITIAL_RUN_DATE, "NULL"),
        *(
            (run_date, f"DATE '{since}'")
            for run_date, since in INCREMENTAL_RUNS.items()
        ),
    ]
    values_sql = ", ".join(
        f"({run_number}, DATE '{run_date}', {since}, DATE '{run_date}')"
        for run_number, (run_date, since) in enumerate(dates, start=1)
    )
    runs_sql = f"SELECT * FROM (VALUES {values_sql}) AS runs(run, run_date, since, seen_before)"
    assert_same_rows(
        connect(folder),
        result.toArrow(),
        sql.build_statement(query_name, runs=runs_sql),
    )


def test_customer_totals_match_fact_after_each_load(states):
    for state in states:
        by_customer = state.current(ORDERS_FACT).groupBy("customer_id")
        expected = by_customer.agg(F.max("order_date"), count("*"), F.sum("revenue"))
        assert listed(state.read(CUSTOMER_TOTALS)) == listed(expected)
