"""Tests that a retracted maximum is recomputed without shuffling the table."""

from __future__ import annotations

from starmill.operators.totals import update_totals
from tests.support.plans import session_without_auto_broadcast, get_explain_output
from tests.support.rows import make_df, listed


def test_keys_with_retracted_maximum_are_broadcast(spark):
    session = session_without_auto_broadcast(spark)
    totals_df = make_df(session, "k int, at int, n bigint", [(1, 5, 2), (2, 5, 1)])
    changes_df = make_df(session, "k int, at int, _closed boolean", [(1, 5, True)])
    live_df = make_df(session, "k int, at int", [(1, 3), (2, 5)])
    updated_df = update_totals(
        totals_df, changes_df, lambda: live_df, key="k", latest="at", count="n"
    )
    assert "SortMergeJoin" not in "".join(
        plan_line
        for plan_line in get_explain_output(updated_df).splitlines()
        if "LeftSemi" in plan_line
    )
    assert listed(updated_df) == [(1, 3, 1), (2, 5, 1)]
