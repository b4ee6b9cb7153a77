"""Dimension labels are broadcast based on their measured size, not the dimension's file size."""

from __future__ import annotations

import pytest

from starmill.operators import joins
from tests.support.plans import session_without_auto_broadcast, get_explain_output
from tests.support.rows import make_df, listed


@pytest.mark.parametrize(
    ("length", "join"), [(5, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_labels_are_broadcast_only_when_small(spark, monkeypatch, length, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 10)
    session = session_without_auto_broadcast(spark)
    label = "x" * length
    dim_df = make_df(session, "id bigint, label string", [(1, label), (2, None)])
    joined_df = joins.lookup(
        session.range(3), joins.broadcast_labels_if_small(dim_df, "label"), "id"
    )
    assert join in get_explain_output(joined_df)
    assert listed(joined_df) == [(1, label), (2, None)]
