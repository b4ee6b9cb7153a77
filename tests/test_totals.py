"""Tests that totals are updated from a change set in a single shuffle."""

from __future__ import annotations

from starmill.operators.totals import update_totals
from tests.support.plans import get_explain_output
from tests.support.rows import make_df, listed
from tests.support.writes import recorded_writes


def test_reinserted_rows_are_shuffled_only_as_per_key_aggregates(spark):
    totals_df = make_df(
        spark, "k int, at int, n bigint, v bigint", [(1, 5, 5, 50), (2, 5, 1, 10)]
    )
    reinserted_rows = [
        (1, at, 10, closed) for at in range(1, 6) for closed in (False, True)
    ]
    changed_rows = [(2, 5, 10, True), (2, 6, 7, False), (3, None, None, False)]
    changes_df = make_df(
        spark,
        "k int, at int, v bigint, _closed boolean",
        reinserted_rows + changed_rows,
    )
    with recorded_writes(
        lambda df, _: get_explain_output(df).count("Exchange")
    ) as shuffle_counts:
        updated_df = update_totals(
            totals_df,
            changes_df,
            lambda: None,
            key="k",
            latest="at",
            count="n",
            amounts=["v"],
        )
    assert listed(updated_df) == [(1, 5, 5, 50), (2, 6, 1, 7), (3, None, 1, None)]
    assert shuffle_counts == [1]
