"""Per-key aggregates, maintained incrementally from a table's change sets without a rescan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starmill.operators.joins import broadcast_ids_if_small, lookup
from starmill.operators.merge import CLOSED, signed_amount
from starmill.runtime.staging import stage


def update_totals(
    totals: DataFrame,
    changes: DataFrame,
    read_live_rows: Callable[[], DataFrame],
    *,
    key: str,
    latest: str,
    count: str,
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Return each key's maximum `latest`, row `count` and sums of `amounts` after `changes`.

    Counts and sums are adjusted by the signed changes. A maximum cannot be retracted that way, so
    if a key has lost rows at its maximum, it is recomputed from `read_live_rows`, which returns the
    table after the changes. Rows added by `changes` must be live, so an added row at the maximum
    confirms it. Each task thus shuffles one row per key, however many of its rows were updated.
    """
    deltas = changes.select(
        key,
        expr(f"if({CLOSED}, NULL, {latest}) AS _added"),
        expr(f"if({CLOSED}, {latest}, NULL) AS _withdrawn"),
        signed_amount(lit(1)).alias(count),
        *(signed_amount(col(name)).alias(name) for name in amounts),
    )
    is_max_retracted = f"max(_withdrawn) >= max({latest})"
    is_max_replaced = "coalesce(max(_added) >= max(_withdrawn), false)"
    updated_totals = stage(
        totals.select(key, latest, count, *amounts)
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            expr(
                f"coalesce({is_max_retracted} AND NOT {is_max_replaced}, false) AS _in_doubt"
            ),
            expr(f"greatest(max({latest}), max(_added)) AS {latest}"),
            *(F.sum(name).alias(name) for name in (count, *amounts)),
        )
        .filter(f"{count} > 0")
    )
    is_stale = col("_in_doubt")
    valid, stale = (
        updated_totals.filter(cond).drop("_in_doubt") for cond in (~is_stale, is_stale)
    )
    if not (stale_count := stale.count()):
        return valid
    stale_keys = broadcast_ids_if_small(stale.select(key), stale_count)
    recomputed = (
        lookup(read_live_rows(), stale_keys, key, "semi")
        .groupBy(key)
        .agg(F.max(latest).alias(latest))
    )
    return valid.unionByName(stale.drop(latest).join(recomputed, key))
