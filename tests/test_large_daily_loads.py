"""Test the query plans for daily loads of a large warehouse, using small messy tables."""

from __future__ import annotations

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from starmill.model.star import ORDERS_FACT
from starmill.operators import skew
from starmill.plans import fact
from starmill.queries import sql
from starmill.queries.scenario import iter_three_runs
from starmill.sources import warehouse as store
from starmill.sources.raw import Sources
from tests.support.comparison import connect
from tests.support.messy import make_messy_rows
from tests.support.rows import write_sources


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("messy"), **make_messy_rows(seed=8))


@pytest.fixture(scope="module")
def plans():
    """Hold the physical plans of writes that copy full rows from the stored fact table."""
    return []


@pytest.fixture(scope="module")
def states(spark, folder, plans):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def spy_write(writer, *args, **kwargs):
        df = writer._df
        reads_fact = any(ORDERS_FACT.path in path for path in df.inputFiles())
        if reads_fact and ORDERS_FACT.surrogate in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(skew, "MANY_ROWS", 1)
        monkeypatch.setattr(store, "MAX_BROADCAST_KEY_BYTES", 0)
        monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
        return list(iter_three_runs(Sources.from_folder(session, folder)))


def test_fact_lookup_and_overwrite_do_not_shuffle_stored_rows(states, plans):
    assert len(plans) == 4
    assert not any("SortMergeJoin" in plan or "REBALANCE" in plan for plan in plans)
