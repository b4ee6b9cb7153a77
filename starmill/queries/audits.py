"""Data quality audits of the source tables and the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.audits import checks
from starmill.audits.counts import reconciliation
from starmill.audits.logs import reject_counts, rejected_lines
from starmill.audits.losses import (
    find_dropped_orders,
    find_future_orders,
    missed_rows,
    find_resolvable_products,
)
from starmill.model.entities import ENTITIES, ORDER_DETAILS, ORDERS, SHIPPERS
from starmill.model.run import Run
from starmill.model.star import GOLD_FOREIGN_KEYS
from starmill.plans.jobs import LoadScope, log_extract_rejects
from starmill.queries.scenario import (
    FACT_MART,
    THREE_RUNS,
    TODAY,
    run_full_load,
    create_warehouse,
)
from starmill.sources.raw import Sources


def audit_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source order rows dated after today."""
    return find_future_orders(Sources.from_folder(spark, data_dir)[ORDERS], TODAY)


def audit_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries in the eight rejection logs after three runs, by run, entity and reason."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    for run in THREE_RUNS:
        log_extract_rejects(sources.received_before(run.day), warehouse, run)
    return reject_counts(warehouse.latest())


def audit_reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected order lines alongside the values retained by deduplication."""
    sources = Sources.from_folder(spark, data_dir)
    snapshot = log_extract_rejects(
        sources, create_warehouse(spark), Run(TODAY), [ORDER_DETAILS]
    )
    return rejected_lines(snapshot)


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze, rejection log, silver and gold row counts to locate dropped rows."""
    sources = Sources.from_folder(spark, data_dir)
    return reconciliation(run_full_load(sources, LoadScope(gold=FACT_MART.gold)))


def audit_resolvable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have both a known category and a current supplier."""
    return find_resolvable_products(Sources.from_folder(spark, data_dir))


def audit_dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders excluded from the fact table, with the cause and the lost revenue."""
    return find_dropped_orders(Sources.from_folder(spark, data_dir), TODAY)


def audit_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and undated source rows that a daily extract misses."""
    return missed_rows(Sources.from_folder(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in source columns required by bronze or a downstream layer."""
    return checks.nulls(Sources.from_folder(spark, data_dir))


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for source strings that exceed their column's declared maximum length."""
    return checks.widths(Sources.from_folder(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that source natural keys and gold surrogate keys are non-null and unique."""
    sources = Sources.from_folder(spark, data_dir)
    gold_checks_df = checks.gold_primary_keys(run_full_load(sources))
    return checks.source_primary_keys(sources).union(gold_checks_df)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of non-null foreign keys in the sources and gold dimensions."""
    sources = Sources.from_folder(spark, data_dir)
    scope = LoadScope(
        [entity for entity in ENTITIES if entity not in (ORDER_DETAILS, SHIPPERS)],
        [table for fk in GOLD_FOREIGN_KEYS for table in (fk.child, fk.parent)],
    )
    gold_checks_df = checks.gold_foreign_keys(run_full_load(sources, scope))
    return checks.source_foreign_keys(sources).union(gold_checks_df)
