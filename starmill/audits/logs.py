"""Queries over the rejection logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from starmill.model.entities import ENTITIES, ORDER_DETAILS, Entity
from starmill.operators.frames import union_all
from starmill.operators.joins import lookup
from starmill.operators.survivors import survivors
from starmill.sources.warehouse import Snapshot


def rejects(
    snapshot: Snapshot,
    entity: Entity,
    reason: str | None = None,
    key: Sequence[object] = (),
) -> DataFrame:
    """Return an entity's rejected rows, optionally filtered by reason and by key or key prefix."""
    entries = snapshot.read(entity.rejects)
    if reason is not None:
        entries = entries.filter(col("rejection_reason") == reason)
    for name, value in zip(entity.key, key):
        entries = entries.filter(col(name) == value)
    return entries


def reject_counts(snapshot: Snapshot, reason: str | None = None) -> DataFrame:
    """Count rejected rows by run date, entity and reason."""
    entries = union_all(
        rejects(snapshot, entity, reason).selectExpr(
            "run_date", f"'{entity.name}' AS entity", "rejection_reason"
        )
        for entity in ENTITIES
    )
    return entries.groupBy(*entries.columns).agg(count("*").alias("rejected_rows"))


def duplicated_keys(snapshot: Snapshot) -> DataFrame:
    """Count the rejected duplicates per key, and how many conflict with the retained record."""
    entries = union_all(
        rejects(snapshot, entity, entity.duplicate_reason).selectExpr(
            f"'{entity.name}' AS entity",
            f"concat_ws('/', {', '.join(entity.key)}) AS key_text",
            "rejection_reason",
            "conflicts_with_kept",
        )
        for entity in ENTITIES
    )
    counts = entries.groupBy("entity", "key_text", "rejection_reason").agg(
        count("*").alias("rejected_rows"),
        count_if("conflicts_with_kept").alias("conflicting_rows"),
    )
    return counts.select(
        "entity", "key_text", "rejected_rows", "conflicting_rows", "rejection_reason"
    )


def rejected_lines(
    snapshot: Snapshot, reason: str | None = None, key: Sequence[object] = ()
) -> DataFrame:
    """Return the latest run's rejected order lines, joined to the retained records' raw values."""
    entity = ORDER_DETAILS
    value_columns = ORDER_DETAILS.attributes
    entries = rejects(snapshot, entity, reason, key).filter(
        col("run_date") == snapshot.run_date
    )
    deduplicated = survivors(
        snapshot.read(entity.bronze), entity.key, entity.ranking, value_columns
    )
    return lookup(
        entries.select(*entity.logged, "rejection_reason"),
        deduplicated.withColumnsRenamed(
            {name: f"kept_{name}" for name in value_columns}
        ),
        entity.key,
    )
