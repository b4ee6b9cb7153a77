"""Query plans for a large initial load return the same rows with less shuffle and write volume."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starmill.model.entities import ORDER_DETAILS, ORDERS
from starmill.model.star import ORDERS_FACT, SHIPPERS_DIM
from starmill.operators import skew
from starmill.operators.bitmaps import (
    MAX_BROADCAST_CHUNKS,
    build_bitmap,
    flag_in_bitmap,
)
from starmill.operators.frames import conform_to_schema
from starmill.operators.survivors import mark_duplicates, split_duplicate_candidates
from starmill.plans import gates
from starmill.queries.scenario import FACT_MART, run_full_load
from starmill.sources import warehouse as store
from tests.support.rows import (
    make_df,
    line,
    listed,
    make_master_data,
    order,
    make_sources,
)


@pytest.fixture
def all_large(monkeypatch):
    monkeypatch.setattr(skew, "MANY_ROWS", 1)


@pytest.mark.parametrize("runs", [1, MAX_BROADCAST_CHUNKS + 1])
def test_bitmap_membership_is_exact(spark, runs):
    present_ids = [-(2**63), -513, -1, 0, 63, 64, 511, 512, 2**63 - 1]
    absent_ids = [None, -512, -2, 1, 62, 65, 127, 513, 2**63 - 2]
    bitmap = build_bitmap(
        make_df(spark, "k bigint", [(k,) for k in (*present_ids, None, 0)]), "k"
    )
    df = make_df(spark, "k bigint", [(k,) for k in present_ids + absent_ids])
    membership = dict(listed(flag_in_bitmap(df, "k", bitmap, runs, "found")))
    assert membership == {k: k in present_ids for k in present_ids + absent_ids}


def test_duplicate_candidates_include_all_duplicates_with_few_false_positives(spark):
    df = spark.range(2000).selectExpr(
        "nullif(if(id < 100, id div 2, id), 0) AS k", "id"
    )
    unique_ids, candidate_ids = (
        listed(split_df, "id")
        for split_df in split_duplicate_candidates(df, ["k"], 2000)
    )
    assert sorted(unique_ids + candidate_ids) == [(n,) for n in range(2000)]
    assert (
        candidate_ids[:100] == [(n,) for n in range(100)] and len(candidate_ids) < 150
    )


def test_mark_duplicates_window_strategy_matches_join_strategy(spark):
    df = spark.range(50).selectExpr(
        "nullif(id % 30, 0) AS k", "nullif(id % 4, 1) AS v", "id"
    )
    by_join, by_window = (
        mark_duplicates(df, ["k"], ["v"], "id", even=e) for e in (False, True)
    )
    assert by_window.orderBy("id").collect() == by_join.orderBy("id").collect()


@pytest.mark.parametrize("how", ["left", "right"])
def test_range_partitioned_join_matches_regular_join(spark, how):
    left_df = make_df(
        spark, "k int, v int", [(None, 1), (None, 2), (1, 3), (1, 3), (2, 4), (4, None)]
    )
    right_df = make_df(
        spark, "k int, m int", [(None, 5), (1, 6), (3, 7), (4, None), (5, None)]
    )
    joined_df = skew.range_partitioned_join(left_df, right_df, "k", how)
    assert listed(joined_df) == listed(left_df.join(right_df, "k", how))


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None], [-1, 1]])
def test_detects_invalid_key_in_large_table(spark, warehouse, all_large, keys):
    draft = warehouse.begin()
    df = make_df(spark, "dwh_ship_key bigint", [(key,) for key in keys])
    draft.replace(SHIPPERS_DIM, conform_to_schema(df, SHIPPERS_DIM, fill=True))
    with pytest.raises(gates.BrokenKeys, match="has 1 bad values"):
        gates.require_sound_keys(draft, [SHIPPERS_DIM])


def test_large_tables_are_written_with_zstd_and_no_shuffle(
    spark, all_large, monkeypatch
):
    shuffle_flags, original_sliced = [], store._sliced

    def sliced_spy(df, name, gather=True):
        if name and "_load" in df.columns:
            shuffle_flags.append(gather)
        return original_sliced(df, name, gather)

    monkeypatch.setattr(store, "_sliced", sliced_spy)
    orders = [order(1), order(1), order(2)]
    lines = [line(1, 1, "10.00"), line(1, 1, "10.00")]
    state = run_full_load(
        make_sources(spark, **make_master_data(orders=orders, order_details=lines)),
        FACT_MART,
    )

    assert shuffle_flags == [False] * 3
    assert listed(state.read(ORDERS_FACT), "order_id", "revenue") == [
        (1, "10.00"),
        (2, "0.00"),
    ]
    assert [
        state.read(entity.rejects).count() for entity in (ORDERS, ORDER_DETAILS)
    ] == [1, 1]
    metadata = pq.read_metadata(urlparse(state.read(ORDERS_FACT).inputFiles()[0]).path)
    assert metadata.row_group(0).column(0).compression == "ZSTD"
