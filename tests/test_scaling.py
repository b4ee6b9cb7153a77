"""Tests for physical plan properties that matter on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starmill.analytics import kpis
from starmill.analytics.sales import SourceSales
from starmill.catalogue import ANALYSES
from starmill.model.entities import ORDER_DETAILS, ORDERS, PRODUCTS
from starmill.model.run import Run
from starmill.operators.joins import lookup
from starmill.operators.skew import KeyDistribution
from starmill.operators.survivors import mark_duplicates, survivors
from starmill.plans import bronze
from starmill.plans.jobs import LoadScope
from starmill.queries.scenario import TODAY, iter_three_runs
from starmill.sources.raw import Sources
from tests.support.rows import listed


@pytest.fixture
def sources(spark, data_dir):
    return Sources.from_folder(spark, data_dir)


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame with a third of its rows on one key, with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id div 4) AS k", "hash(id) AS v", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(hot_rows, plan, how):
    lookup_df = hot_rows.groupBy("k").agg(F.max("id").alias("last"))
    joined_df = lookup(hot_rows, lookup_df, "k", how)
    result_df = joined_df.groupBy("k").agg(*map(F.max, joined_df.columns))
    result_df.collect()
    assert "skew=true" in plan(result_df, "simple")


def test_mark_duplicates_distributes_hot_key_across_tasks(hot_rows):
    marked_df = mark_duplicates(hot_rows, ["k"], ["v"], "id").withColumn(
        "task", spark_partition_id()
    )
    task_counts = (
        marked_df.where("k = -1 AND is_duplicate")
        .groupBy("task")
        .agg(F.count("v"))
        .collect()
    )
    assert sum(count for _, count in task_counts) == 29_999 and len(task_counts) >= 4


def largest_partition_share(df):
    partition_counts_df = (
        df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count(df.columns[-1]))
    )
    counts = [count for _, count in partition_counts_df.collect()]
    return max(counts) / sum(counts)


def test_detected_hot_key_is_distributed_without_aqe(hot_rows):
    hot_rows.sparkSession.conf.set("spark.sql.adaptive.enabled", False)
    lookup_df = hot_rows.where("k % 5 != 0").groupBy("k").agg(F.max("id").alias("last"))
    distribution = KeyDistribution(hot_rows, "k")

    joined_df = distribution.join(hot_rows, lookup_df, "left")
    assert listed(joined_df) == listed(hot_rows.join(lookup_df, "k", "left"))
    assert largest_partition_share(joined_df) < 0.1

    grouped_df = distribution.apply(
        lambda df: df.groupBy("k", "v").agg(F.max("id").alias("last"))
    )
    assert grouped_df.count() == 90_000 and largest_partition_share(grouped_df) < 0.1


def test_order_totals_shuffle_unskewed_lines_once(sources, plan):
    plan_text = plan(SourceSales(sources, TODAY).orders("revenue"), "simple")
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan_text)) == len(
        [ORDERS, ORDER_DETAILS]
    )


def test_deduplication_partially_aggregates_before_shuffle(hot_rows, plan):
    assert re.search(
        r"Exchange hash.*partial_max",
        plan(survivors(hot_rows, ["k"], ["v"]), "simple"),
        re.DOTALL,
    )


@pytest.mark.parametrize(
    ("entity", "column"),
    [(ORDERS, "order_date"), (ORDER_DETAILS, "order_date"), (PRODUCTS, "last_update")],
)
def test_daily_date_filters_are_pushed_down(sources, plan, entity, column):
    plan_text = plan(
        bronze.extract(sources.received_before(TODAY), entity, Run.daily(TODAY))
    )
    assert f"GreaterThanOrEqual({column},2025-07-30)" in plan_text
    assert "LessThan(received_date,2025-07-31)" in plan_text


def test_daily_min_order_id_is_pushed_down_to_order_lines_scan(sources, plan):
    lines_df = bronze.extract(sources, ORDER_DETAILS, Run.daily(TODAY))
    assert "GreaterThanOrEqual(order_id,ScalarSubquery" in plan(lines_df)


def test_kpi_reads_only_required_tables_and_columns(sources, plan):
    plan_text = plan(kpis.on_time_delivery_rate(SourceSales(sources, TODAY)))
    assert set(re.findall(r"src_(\w+)\.parquet", plan_text)) == {
        "orders",
        "customers",
        "shippers",
    }
    assert "ship_address" not in plan_text and "fax" not in plan_text


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_python_udfs_and_cartesian_joins(sources, plan, name):
    plan_text = plan(ANALYSES[name](SourceSales(sources, TODAY)), "simple")
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_text)
    per_period_analyses = (
        "monthly_revenue",
        "monthly_growth_rate",
        "churn_trend",
        "backlog",
    )
    if name not in per_period_analyses:
        assert not re.search(
            r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan_text
        )


def test_daily_change_set_contains_only_changed_rows(sources):
    *_, state = iter_three_runs(sources, LoadScope([ORDER_DETAILS], gold=()))
    initial_part, *daily_parts = state.parts(ORDER_DETAILS.silver)
    assert all(
        0 < part.added + part.closed < initial_part.added / 50 for part in daily_parts
    )
