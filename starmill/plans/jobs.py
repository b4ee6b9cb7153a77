"""Entry points for loading a warehouse. Each job publishes its writes atomically.

A job that fails for any reason can simply be rerun. Jobs are also idempotent: rerunning a completed
one logs no duplicates and changes no version or surrogate key.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from starmill.model.entities import ENTITIES, ORDER_DETAILS, Entity
from starmill.model.layers import BREACHES, LAYERS, RUNS, WAREHOUSE_TABLES
from starmill.model.run import OutOfOrder, Run
from starmill.model.star import CUSTOMER_TOTALS, GOLD_TABLES
from starmill.model.table import Table
from starmill.operators.frames import create_literal_df
from starmill.plans import bronze, gates, gold, silver
from starmill.runtime.parallel import Step, run_in_parallel, run_steps
from starmill.runtime.staging import staging_scope
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Transaction, NotLoaded, Snapshot, Warehouse


class RunStoppedError(RuntimeError):
    """A run was stopped early on request, and was not published."""


@dataclass(frozen=True)
class LoadScope:
    """The entities and gold tables that a job loads, for marts that need only a subset."""

    entities: Sequence[Entity] = ENTITIES
    gold: Sequence[Table] = GOLD_TABLES


FULL_SCOPE = LoadScope()

_TABLES = (*WAREHOUSE_TABLES, CUSTOMER_TOTALS, BREACHES, RUNS)


def run_initial_load(
    sources: Sources,
    warehouse: Warehouse,
    run_date: date,
    *,
    started: datetime | None = None,
    scope: LoadScope = FULL_SCOPE,
    strict: bool = False,
) -> Snapshot:
    """Create or reset every table and load all the given source rows through every layer.

    If `strict`, a null in a required column or a string over the length limit in any layer raises
    `gates.Breached`.
    """
    run = Run(run_date, started=started)
    if strict:
        gates.validate_sources(sources, run, scope.entities)
    with loading(warehouse, run_date, reset=True) as txn:
        _run_layers(
            txn, run, _build_layer_steps(txn, sources, run, scope, strict), strict
        )
    return warehouse.at(txn.load)


def run_daily_load(
    sources: Sources,
    warehouse: Warehouse,
    run_date: date,
    *,
    since: date | None = None,
    started: datetime | None = None,
    scope: LoadScope = FULL_SCOPE,
    strict: bool = False,
    stop_before_gold: bool = False,
) -> Snapshot:
    """Incrementally load the previous day's changes into the warehouse, preserving history.

    `since` widens the extract window to backfill missed days and late-arriving rows. Rows received
    on or after `run_date` are excluded. See `run_initial_load` for `strict`. `stop_before_gold`
    simulates a crash for recovery testing: the run writes bronze, the rejection logs and silver,
    then raises `RunStoppedError`.
    """
    if warehouse.latest().run_date is None:
        raise NotLoaded(f"{warehouse.root} has had no initial load")
    run = Run.daily(run_date, since, started)
    with loading(warehouse, run_date) as txn:
        layers = _build_layer_steps(txn, sources, run, scope, strict)
        if stop_before_gold:
            _run_layers(txn, run, layers[:-1], strict)
            raise RunStoppedError(f"the run of {run_date} stopped before gold")
        _run_layers(txn, run, layers, strict)
    return warehouse.at(txn.load)


def reset_layer(warehouse: Warehouse, layer: str) -> Snapshot:
    """Truncate the tables of one layer, keeping their schemas. Other layers are unchanged."""
    txn = warehouse.begin()
    txn.reset([*LAYERS[layer], CUSTOMER_TOTALS] if layer == "gold" else LAYERS[layer])
    return txn.publish()


def load_bronze(
    sources: Sources,
    warehouse: Warehouse,
    run: Run,
    entities: Sequence[Entity] = ENTITIES,
) -> Snapshot:
    """Ingest one extract into bronze without loading downstream layers."""
    with loading(warehouse, run.day) as txn:
        _run(txn, run, bronze.build_steps(txn, sources, run, entities))
    return warehouse.at(txn.load)


def load_bronze_strictly(
    sources: Sources,
    warehouse: Warehouse,
    run: Run,
    entities: Sequence[Entity] = ENTITIES,
) -> dict[Entity, bronze.ValidationResult]:
    """Ingest only the extracts that satisfy every constraint, and report all violations."""
    with loading(warehouse, run.day) as txn:
        ingest_tasks = [
            partial(bronze.land_if_clean, txn, sources, run, e) for e in entities
        ]
        results = dict(zip(entities, run_in_parallel(txn.spark, ingest_tasks)))
        violations = gates.collect_violations(
            run, {e.bronze: result for e, result in results.items()}
        )
        gates.store_violations(txn, run, "bronze", violations)
    return results


def log_extract_rejects(
    sources: Sources,
    warehouse: Warehouse,
    run: Run,
    entities: Sequence[Entity] = ENTITIES,
) -> Snapshot:
    """Ingest one extract and log its rejected rows for inspection, without merging into silver."""
    with loading(warehouse, run.day) as txn:
        bronze_steps = bronze.build_steps(txn, sources, run, entities)
        _run(
            txn,
            run,
            bronze_steps + silver.build_rejection_log_steps(txn, run, entities),
        )
    return warehouse.at(txn.load)


def load_silver(
    warehouse: Warehouse, run: Run, entities: Sequence[Entity] = ENTITIES
) -> Snapshot:
    """Load silver and the rejection logs from stored bronze."""
    with loading(warehouse, run.day) as txn:
        _run(txn, run, _build_steps_from_bronze(txn, run, entities))
    return warehouse.at(txn.load)


def load_from_bronze(warehouse: Warehouse, run: Run) -> Snapshot:
    """Load the rejection logs, silver and the star schema from bronze in one transaction."""
    with loading(warehouse, run.day) as txn:
        _run(
            txn,
            run,
            _build_steps_from_bronze(txn, run, ENTITIES) + gold.steps(txn, run),
        )
    return warehouse.at(txn.load)


def load_gold(warehouse: Warehouse, run: Run) -> Snapshot:
    """Load the star schema from stored silver. After `reset_layer`, this is a full rebuild."""
    with loading(warehouse, run.day) as txn:
        _run(txn, run, gold.steps(txn, run))
    return warehouse.at(txn.load)


@contextmanager
def loading(
    warehouse: Warehouse, run_date: date, *, reset: bool = False
) -> Iterator[Transaction]:
    """Yield a transaction with all tables created, and publish it if the block succeeds."""
    txn = warehouse.begin()
    if reset:
        txn.reset(_TABLES)
    elif txn.run_date and run_date < txn.run_date:
        raise OutOfOrder(
            f"cannot run on {run_date}: the warehouse is at {txn.run_date}"
        )
    txn.create(_TABLES)
    txn.run_date = run_date
    with staging_scope(warehouse.spark):
        yield txn
    txn.publish()


def _build_layer_steps(
    txn: Transaction, sources: Sources, run: Run, scope: LoadScope, strict: bool
) -> list[list[Step]]:
    """Build each layer's steps. If `strict`, rejection logs wait for dimension validation."""
    silver_steps = silver.steps(txn, run, scope.entities)
    log_steps = [
        step for step in silver_steps if strict and step.makes in LAYERS["rejects"]
    ]
    deferred_log_steps = [
        replace(step, after=[gold.DIMENSION_GATE]) for step in log_steps
    ]
    return [
        bronze.build_steps(txn, sources, run, scope.entities),
        [step for step in silver_steps if step not in log_steps],
        gold.steps(txn, run, scope.gold, strict) + deferred_log_steps,
    ]


def _build_steps_from_bronze(
    txn: Transaction, run: Run, entities: Sequence[Entity]
) -> list[Step]:
    """Backfill dates in streamed bronze tables, validate them in full, then build silver steps."""
    streamed_tables = [
        e.bronze for e in entities if bronze.stream_name(e) in txn.batches
    ]
    if ORDER_DETAILS.bronze in streamed_tables:
        bronze.backfill_streamed_line_dates(txn)
    if streamed_tables:
        checks = [
            partial(bronze.verdict_on, txn.read(table), table)
            for table in streamed_tables
        ]
        results = dict(zip(streamed_tables, run_in_parallel(txn.spark, checks)))
        gates.store_violations(
            txn, run, "bronze", gates.collect_violations(run, results)
        )
    return silver.steps(txn, run, entities)


def _run_layers(
    txn: Transaction, run: Run, layers: list[list[Step]], strict: bool
) -> None:
    """Run a load and record its metrics.

    Layers run concurrently unless `strict`, where each must pass validation before the next starts.
    """
    start_time = time.monotonic()
    for steps in layers if strict else [[step for layer in layers for step in layer]]:
        _run(txn, run, steps, strict)

    written_parts = [
        (t, part) for t in WAREHOUSE_TABLES for part in txn.parts(t, txn.load - 1)
    ]
    run_metrics = (
        run.day,
        run.since,
        round(time.monotonic() - start_time, 3),
        sum(part.added for table, part in written_parts if table.layer == "bronze"),
        sum(part.added for table, part in written_parts if table.flag),
        sum(part.closed for table, part in written_parts if table.flag),
    )
    txn.append(RUNS, create_literal_df(txn.spark, RUNS, [run_metrics]), run.label)


def _run(txn: Transaction, run: Run, steps: list[Step], strict: bool = False) -> None:
    """Run the steps, and report constraint violations in their bronze, silver and gold output."""
    report_steps: list[Step] = []
    for layer in ("bronze", "silver", "gold"):
        if any(step.makes in LAYERS[layer] for step in steps):
            dependencies = [*LAYERS[layer], *(report.makes for report in report_steps)]
            report = partial(gates.report_breaches, txn, run, layer, strict)
            report_steps.append(Step(layer, report, dependencies))
    written_tables = [step.makes for step in steps if step.makes in _TABLES]
    overwrite_steps = [
        Step((table, "live"), partial(txn.apply, table), [table])
        for table in written_tables
    ]
    run_steps(txn.spark, steps + overwrite_steps + report_steps)
