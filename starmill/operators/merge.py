"""Operators that merge a batch into a table. Keys must be unique within a batch.

Merges into large tables return a *change set*, so that a load writes only what changed. It has the
table's columns and a boolean `_closed`: false on rows to insert, true on stored rows that they
supersede. An old version and its successor are thus written atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmill.functions.dates import OPEN_END_DATE

CLOSED = "_closed"

_IS_NEW = "_old IS NULL"


def signed_amount(amount: Column) -> Column:
    """Return a change set row's delta to a sum over live rows: `amount`, negated if closed."""
    return when(col(CLOSED), -amount).otherwise(amount)


def to_insert_changes(rows: DataFrame) -> DataFrame:
    """Return an insert-only change set for these rows."""
    return rows.selectExpr("*", f"false AS {CLOSED}")


def differs_from(struct_col: str, columns: Sequence[str]) -> Column:
    """Check whether any column differs from its field in `struct_col`, using null-safe equality."""
    return F.expr(
        f"NOT ({' AND '.join(f'{name} <=> {struct_col}.{name}' for name in columns)})"
    )


def find_new_rows(
    stored: DataFrame, batch: DataFrame, key_exprs: Sequence[Column]
) -> DataFrame:
    """Return the batch rows that match no stored row on `key_exprs`, for an insert-only merge."""
    aliases = [f"_known_{position}" for position in range(len(key_exprs))]
    stored_keys = stored.select(*key_exprs).toDF(*aliases)
    return batch.join(
        stored_keys,
        [expr == col(name) for expr, name in zip(key_exprs, aliases)],
        "anti",
    )


def upsert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the full table after updating matched rows and inserting unmatched ones.

    Nulls in the batch also overwrite. A matched row retains its stored value in the `keep` columns.
    """
    joined = _join_stored_rows(
        batch.withColumn("_sent", lit(True)), stored, keys, "full"
    )
    return joined.selectExpr(
        *(
            f"if({_IS_NEW if name in keep else '_sent'}, {name}, _old.{name}) AS {name}"
            for name in stored.columns
        )
    )


def upsert_by_rank(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    """Return an upsert change set in which a row replaces the stored one only if it ranks higher.

    The merge is idempotent and independent of the order in which batches arrive.
    """
    batch_rank = ", ".join(ranking)
    stored_rank = ", ".join(f"_old.{name}" for name in ranking)
    joined = _join_stored_rows(batch, stored, keys)
    return _build_change_set(
        joined.filter(f"{_IS_NEW} OR struct({batch_rank}) > struct({stored_rank})"),
        stored.columns,
    )


def compute_change_set(stored: DataFrame, desired: DataFrame) -> DataFrame:
    """Return the change set that turns `stored` into `desired`. Neither may have duplicate rows."""
    signed_rows = stored.selectExpr("*", "-1 AS _vote").unionByName(
        desired.selectExpr("*", "1 AS _vote")
    )
    net_counts = signed_rows.groupBy(*stored.columns).agg(F.sum("_vote").alias("_vote"))
    return net_counts.filter("_vote != 0").selectExpr(
        *stored.columns, f"_vote < 0 AS {CLOSED}"
    )


def merge_scd2_by_effective_date(
    current: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return an SCD Type 2 change set in which each row starts a version on its own `valid_from`.

    The previous version ends the day before. A row is ignored if it equals the current version,
    date included, or is dated before it; a null date sorts first.
    """
    compare_cols = [name for name in batch.columns if name not in keys]
    is_in_order = F.expr("_old.valid_from IS NULL OR valid_from >= _old.valid_from")
    joined = _join_stored_rows(batch, current, keys)
    return _build_change_set(
        joined.filter(
            F.expr(_IS_NEW) | (is_in_order & differs_from("_old", compare_cols))
        ),
        current.columns,
        added={"valid_to": f"DATE '{OPEN_END_DATE}'", "valid_flag": "true"},
        closed={"valid_to": "date_sub(valid_from, 1)", "valid_flag": "false"},
    )


def merge_scd2_on_change(
    current: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    as_of: date,
    *,
    surrogate: str,
    flag: str = "valid_flag",
    mixed: bool = False,
) -> DataFrame:
    """Return an SCD Type 2 change set for keys that are new or differ in any of `tracked_cols`.

    A new key starts on the snapshot's `valid_from`. A changed one ends the day before `as_of` and
    gets a new version from `as_of`. Added rows have a null `surrogate`, for `assign_keys` to fill.
    A `mixed` snapshot also contains the current rows, as returned by `pack_stored_rows`. If it is
    partitioned by any of the keys, the two are matched without another shuffle.
    """
    joined = (
        _pair_packed_rows(snapshot, keys)
        if mixed
        else _join_stored_rows(snapshot, current, keys)
    )
    return _build_change_set(
        joined.filter(F.expr(_IS_NEW) | differs_from("_old", tracked_cols)),
        current.columns,
        added={
            surrogate: "NULL",
            "valid_from": f"if({_IS_NEW}, valid_from, DATE '{as_of}')",
            "valid_to": f"DATE '{OPEN_END_DATE}'",
            flag: "true",
        },
        closed=_close_version_exprs(as_of, flag),
    )


def supersede_versions(
    current: DataFrame,
    columns: Sequence[str],
    update_exprs: Mapping[str, str],
    as_of: date,
    flag: str = "valid_flag",
) -> DataFrame:
    """Return a change set that supersedes each of these versions from `as_of`, without a join.

    `update_exprs` gives SQL for those of the table's `columns` that differ in the new version.
    """
    with_old = current.selectExpr("*", f"struct({', '.join(columns)}) AS _old")
    added = {**update_exprs, "valid_from": f"DATE '{as_of}'"}
    return _build_change_set(
        with_old, columns, added, _close_version_exprs(as_of, flag)
    )


def pack_stored_rows(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each stored row as its keys and an `_old` struct, ready to union with a batch."""
    return stored.selectExpr(*keys, "struct(*) AS _old")


def close_versions(
    current: DataFrame, as_of: date, flag: str = "valid_flag"
) -> DataFrame:
    """Return a change set that closes these versions the day before `as_of`, without successors."""
    close_exprs = {**_close_version_exprs(as_of, flag), CLOSED: "true"}
    return current.withColumns(
        {name: F.expr(expr) for name, expr in close_exprs.items()}
    )


def _close_version_exprs(as_of: date, flag: str) -> dict[str, str]:
    return {"valid_to": f"date_sub(DATE '{as_of}', 1)", flag: "false"}


def _join_stored_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each key's stored row to the batch as the struct `_old`. The join is null-safe."""
    join_condition = " AND ".join(f"{name} <=> _old.{name}" for name in keys)
    return batch.join(
        stored.selectExpr("struct(*) AS _old"), F.expr(join_condition), how
    )


def _pair_packed_rows(mixed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match rows like `_join_stored_rows`, given a batch unioned with `pack_stored_rows` output."""
    stored_row_expr = (
        f"first(_old, true) OVER (PARTITION BY {', '.join(keys)}) AS _found"
    )
    batch = mixed.selectExpr("*", stored_row_expr).filter("_old IS NULL").drop("_old")
    return batch.withColumnRenamed("_found", "_old")


def _build_change_set(
    joined: DataFrame,
    columns: Sequence[str],
    added: Mapping[str, str] | None = None,
    closed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Emit an added row per input row, plus a closed row if `_old` is not null, in one pass.

    `added` and `closed` give SQL for the columns that are not simply copied.
    """
    added, closed = added or {}, closed or {}
    closed_flag_expr = (
        f"explode(if({_IS_NEW}, array(false), array(false, true))) AS {CLOSED}"
    )
    column_exprs = (
        f"if({CLOSED}, {closed.get(name, f'_old.{name}')}, {added.get(name, name)}) AS {name}"
        for name in columns
    )
    return joined.selectExpr("*", closed_flag_expr).selectExpr(*column_exprs, CLOSED)
