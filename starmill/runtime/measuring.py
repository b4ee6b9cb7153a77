"""Collect aggregate metrics while writing a table, avoiding a second scan."""

from __future__ import annotations

from collections.abc import Sequence
from threading import Thread
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from starmill.runtime.files import write_parquet

# Timeout for observed metrics. They arrive as listener events, which may be dropped under load.
PATIENCE_SECONDS = 60.0


def write_with_metrics(
    rows: DataFrame,
    path: str,
    aggregates: Sequence[str],
    partition_by: Sequence[str] = (),
) -> dict[str, Any]:
    """Write `rows` to a new directory and return the values of the named SQL `aggregates`.

    If the observed metrics time out, fall back to computing them from the written files.
    """
    observation, metrics = Observation(), {}
    write_parquet(rows.observe(observation, *map(expr, aggregates)), path, partition_by)
    metrics_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(PATIENCE_SECONDS)
    if metrics:
        return metrics
    written_rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_rows.selectExpr(*aggregates).first().asDict()
