"""Tests for warehouse storage: snapshot isolation, appends, merges and partitioning."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from starmill.model.table import (
    ColumnSpec,
    PartitionSpec,
    Table,
    partition_by_id_range,
    validity_columns,
)
from starmill.operators.merge import (
    to_insert_changes,
    compute_change_set,
    merge_scd2_by_effective_date,
)
from starmill.runtime.parallel import run_in_parallel
from starmill.sources import warehouse as store
from tests.support.rows import make_df, listed

FIELDS = (ColumnSpec("k", "int"), ColumnSpec("v", "int"))
APPEND_TABLE = Table("test", "log", FIELDS)
KEYED_TABLE = Table("test", "latest", FIELDS, ("k",))
SLICED_TABLE = Table(
    "test", "sliced", FIELDS, ("k",), slicing=partition_by_id_range("k")
)
HISTORY_TABLE = Table(
    "test", "history", (*FIELDS, *validity_columns()), ("k",), "valid_flag"
)


def test_readers_see_only_published_loads_and_can_time_travel(spark, warehouse):
    for value in range(1, 6):
        txn = warehouse.begin()
        txn.replace(APPEND_TABLE, make_df(spark, "v int, k int", [(value, 0)]))
        if value != 3:
            txn.publish()
    assert [
        listed(warehouse.at(load_id).read(APPEND_TABLE)) for load_id in (1, 2, 3)
    ] == [
        [(0, 1)],
        [(0, 2)],
        [(0, 4)],
    ]
    assert (warehouse.latest().load, listed(warehouse.latest().read(APPEND_TABLE))) == (
        4,
        [(0, 5)],
    )


def test_second_concurrent_load_is_rejected(warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.create([APPEND_TABLE])
    first_txn.publish()
    with pytest.raises(store.ConcurrentLoad):
        second_txn.publish()
    assert warehouse.latest().has(APPEND_TABLE)


def test_labeled_append_replaces_only_rows_with_same_label(spark, warehouse):
    txn = warehouse.begin()
    txn.create([APPEND_TABLE])
    for value, label in enumerate(["monday", "tuesday", "monday", None, None]):
        txn.append(APPEND_TABLE, make_df(spark, APPEND_TABLE.ddl, [(0, value)]), label)
    assert listed(txn.read(APPEND_TABLE), "v") == [(1,), (2,), (3,), (4,)]


def test_frequent_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_APPENDS", 3)
    for value in range(8):
        txn = warehouse.begin()
        txn.create([APPEND_TABLE])
        txn.append(APPEND_TABLE, make_df(spark, APPEND_TABLE.ddl, [(0, value)]))
        assert listed(txn.written(APPEND_TABLE), "v") == [(value,)]
        state = txn.publish()
    assert len(state.locations(APPEND_TABLE)) <= 3 and listed(
        state.read(APPEND_TABLE), "v"
    ) == [(value,) for value in range(8)]


def test_added_column_is_null_in_existing_rows(spark, warehouse):
    evolved_table = Table("test", "log", (*FIELDS, ColumnSpec("noted", "date")))
    txn = warehouse.begin()
    txn.replace(APPEND_TABLE, make_df(spark, APPEND_TABLE.ddl, [(1, 1)]))
    txn.append(evolved_table, make_df(spark, evolved_table.ddl, [(2, 2, "2024-03-01")]))
    assert listed(txn.publish().read(evolved_table)) == [
        (1, 1, None),
        (2, 2, "2024-03-01"),
    ]


def test_unused_folders_include_replaced_tables_and_aborted_loads(spark, warehouse):
    assert warehouse.unused_folders() == []
    for should_publish in (True, True, False):
        txn = warehouse.begin()
        txn.replace(APPEND_TABLE, make_df(spark, APPEND_TABLE.ddl, [(0, 0)]))
        if should_publish:
            txn.publish()
    load_ids = [
        [path.rsplit("/", 1)[1][:6] for path in warehouse.unused_folders(retention)]
        for retention in (1, 5)
    ]
    assert load_ids == [["000001", "000003"], ["000003"]]


def test_changes_are_readable_before_partitions_are_overwritten_once(
    spark, warehouse, monkeypatch
):
    def merge(rows):
        txn = warehouse.begin()
        batch_df = make_df(spark, "k int, v int, valid_from date", rows)
        txn.create([HISTORY_TABLE])
        txn.merge(
            HISTORY_TABLE,
            merge_scd2_by_effective_date(txn.live(HISTORY_TABLE), batch_df, ["k"]),
        )
        return txn

    merge([(1, 0, "2024-01-01"), (2, 0, "2024-01-01")]).publish()
    write_spy = Mock(wraps=store.files.write_parquet)
    monkeypatch.setattr(store.files, "write_parquet", write_spy)
    txn = merge([(1, 1, "2024-01-02")])
    assert listed(txn.current(HISTORY_TABLE, since=1), "k", "v") == [(1, 1)]
    assert write_spy.call_count == 0

    results = run_in_parallel(
        spark, [lambda: listed(txn.current(HISTORY_TABLE), "k", "v")] * 3
    )
    assert results == [[(1, 1), (2, 0)]] * 3
    assert txn.publish().read(HISTORY_TABLE).count() == 3
    assert write_spy.call_count == 1


def test_late_update_reads_and_overwrites_only_affected_partition(spark, warehouse):
    def merge(rows):
        txn = warehouse.begin()
        batch_df = make_df(spark, SLICED_TABLE.ddl, rows)
        txn.create([SLICED_TABLE])
        existing_df = txn.among(SLICED_TABLE, batch_df.select("k"))
        txn.merge(SLICED_TABLE, compute_change_set(existing_df, batch_df))
        return existing_df.inputFiles(), txn.publish().read(SLICED_TABLE)

    _, before_df = merge([(k, 0) for k in (None, -5, 1, 40_000, 40_001, 2_000_000_000)])
    scanned_files, after_df = merge([(40_000, 1)])
    touched_files = {
        *scanned_files,
        *(set(before_df.inputFiles()) ^ set(after_df.inputFiles())),
    }
    assert scanned_files and all("/_slice=32768/" in path for path in touched_files)
    assert listed(merge([(None, 2), (-5, 3)])[1]) == [
        (None, 2),
        (-5, 3),
        (1, 0),
        (40_000, 1),
        (40_001, 0),
        (2_000_000_000, 0),
    ]


def test_insert_only_merge_keeps_existing_files_until_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(store, "MAX_APPENDS", 3)
    folders = []
    for k in range(4):
        txn = warehouse.begin()
        txn.create([SLICED_TABLE])
        txn.merge(
            SLICED_TABLE, to_insert_changes(make_df(spark, SLICED_TABLE.ddl, [(k, 0)]))
        )
        folders.append(set(txn.publish().locations(SLICED_TABLE)))
    assert folders[0] < folders[1] < folders[2] and len(folders[3]) == 2
    assert listed(warehouse.latest().read(SLICED_TABLE)) == [(k, 0) for k in range(4)]


@pytest.mark.parametrize(("key", "shuffles"), [("short", False), ("long" * 50, True)])
def test_partition_rewrite_shuffles_only_when_closed_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch, key, shuffles
):
    table = Table(
        "test",
        "named",
        (ColumnSpec("k"), ColumnSpec("v", "int")),
        ("k",),
        slicing=PartitionSpec("'0'"),
    )
    txn = warehouse.begin()
    txn.replace(table, make_df(spark, table.ddl, [(key, 0), (None, 0), ("other", 0)]))
    txn.publish()

    plans = []
    original_write = store.files.write_parquet

    def record_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(df, *args)

    monkeypatch.setattr(store, "MAX_BROADCAST_KEY_BYTES", 100)
    monkeypatch.setattr(store.files, "write_parquet", record_plan_and_write)
    expected_df = make_df(spark, table.ddl, [(key, 1), (None, 1), ("other", 0)])
    txn = warehouse.begin()
    txn.merge(table, compute_change_set(txn.live(table), expected_df))
    assert listed(txn.publish().read(table)) == listed(expected_df)
    (plan,) = plans
    assert ("Exchange hashpartitioning" in plan, "Broadcast" in plan) == (
        shuffles,
        not shuffles,
    )


@pytest.mark.parametrize("origin", [0, 300_000, -7])
def test_partition_count_is_bounded_for_sparse_ids(spark, origin):
    ids_df = spark.range(200_000).selectExpr(
        "shiftright(xxhash64(id), int(id % 64)) AS k"
    )
    assert (
        1000
        < ids_df.selectExpr(partition_by_id_range("k").counted_from(origin))
        .distinct()
        .count()
        < 6000
    )


@pytest.mark.parametrize("first", [0, 5 << 30, -(2**63), 2**63 - 2**17])
def test_partition_granularity_is_independent_of_starting_id(spark, warehouse, first):
    fields = (ColumnSpec("k", "bigint"), ColumnSpec("v", "int"))
    table = Table("test", "high", fields, ("k",), slicing=partition_by_id_range("k"))

    def merge(rows):
        txn = warehouse.begin()
        batch_df = make_df(spark, table.ddl, rows)
        txn.create([table])
        existing_df = txn.among(table, batch_df.select("k"))
        txn.merge(table, compute_change_set(existing_df, batch_df))
        return existing_df.inputFiles(), txn.publish()

    merge([(None, 0)])
    rows = [(-1, 0), *((first + offset, 0) for offset in range(0, 2**17, 2**8))]
    assert len(merge(rows)[1].locations(table)) == 10
    scanned_files, state = merge([(first + 2**16, 1)])
    assert spark.read.parquet(*scanned_files).count() == 64
    assert state.read(table).count() == len(rows) + 1
    assert listed(merge([(None, 2)])[1].read(table).filter("v > 0 OR k IS NULL")) == [
        (None, 2),
        (first + 2**16, 1),
    ]
