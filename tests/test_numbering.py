"""Distributed numbering returns the same results as an unpartitioned window."""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from starmill.operators.numbering import assign_keys, rank_descending, running_totals
from tests.support.rows import make_df, listed


@pytest.fixture(params=[1, 7, 40])
def sliced(request, spark):
    """Return a session with a fixed shuffle partition count that AQE will not coalesce."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_ordered_keys_do_not_depend_on_partitioning(sliced):
    df = sliced.range(100).selectExpr("id * 37 % 100 AS n")
    assert listed(assign_keys(df, "key", after=10, order=["n"])) == [
        (n, n + 11) for n in range(100)
    ]


@pytest.mark.parametrize("compiled", [True, False])
def test_assigns_consecutive_keys_only_where_null(sliced, compiled):
    sliced.conf.set("spark.sql.codegen.wholeStage", compiled)
    df = (
        sliced.range(90)
        .repartition("id")
        .selectExpr("id", "if(id % 3 = 0, -id, NULL) AS key")
    )
    keyed_rows = listed(assign_keys(df, "key", after=5))
    assert [key for n, key in keyed_rows if n % 3 == 0] == [-n for n in range(0, 90, 3)]
    assert sorted(key for n, key in keyed_rows if n % 3) == list(range(6, 66))


def test_running_totals_are_exact_across_partitions(sliced):
    amounts = [Decimal(n % 7 - 3) / 100 for n in range(30)]
    df = make_df(sliced, "n int, amount decimal(28,2)", enumerate(amounts))
    totals_df = running_totals(df, [col("n")], so_far=col("amount"))
    assert [row.so_far for row in totals_df.orderBy("n").collect()] == list(
        accumulate(amounts)
    )


def test_ties_share_a_rank(sliced):
    amounts = [0] * 20 + [5, 5, -1, 9]
    ranked_df = rank_descending(
        make_df(sliced, "v int", [(v,) for v in amounts]), "v", "rank"
    )
    assert listed(ranked_df) == [
        (v, 1 + sum(other > v for other in amounts)) for v in sorted(amounts)
    ]


def test_empty_input(spark):
    empty_df = spark.range(0)
    assert listed(assign_keys(empty_df, "key", order=["id"])) == []
    assert listed(rank_descending(empty_df, "id", "rank")) == []
