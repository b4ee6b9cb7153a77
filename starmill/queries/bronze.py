"""Queries that ingest the source tables into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmill.audits.counts import bronze_counts, bronze_profile
from starmill.model.entities import BRONZE_ROW, ORDER_DETAILS
from starmill.model.run import Run
from starmill.operators.frames import prepend_literal_columns, union_all
from starmill.plans.jobs import load_bronze, load_bronze_strictly
from starmill.queries.scenario import THREE_RUNS, TODAY, create_warehouse
from starmill.sources.raw import Sources


def backfill_line_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines with the order date backfilled, so they can be extracted by day."""
    sources = Sources.from_folder(spark, data_dir)
    snapshot = load_bronze(
        sources, create_warehouse(spark), Run(TODAY), [ORDER_DETAILS]
    )
    return snapshot.read(ORDER_DETAILS.bronze).drop(BRONZE_ROW.name)


def bronze_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of all eight sources and profile the resulting bronze tables."""
    sources = Sources.from_folder(spark, data_dir)
    return bronze_profile(load_bronze(sources, create_warehouse(spark), Run(TODAY)))


def bronze_daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite bronze with each run's extract and return row and key counts per run."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    snapshots = (
        load_bronze(sources.received_before(run.day), warehouse, run)
        for run in THREE_RUNS
    )
    return union_all(
        prepend_literal_columns(bronze_counts(s), run_date=s.run_date)
        for s in snapshots
    )


def bronze_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the sources that satisfy all constraints and report each validation result."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    validation_results = load_bronze_strictly(sources, warehouse, Run(TODAY))
    snapshot = warehouse.latest()
    return union_all(
        snapshot.read(entity.bronze).agg(
            lit(entity.name).alias("entity"),
            lit(result.rows).cast("bigint").alias("source_rows"),
            lit(result.bad_rows).cast("bigint").alias("bad_rows"),
            lit(result.clean).alias("published"),
            count("*").alias("stored_rows"),
        )
        for entity, result in validation_results.items()
    )
