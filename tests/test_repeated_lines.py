"""A prefilter rules out duplicate lines for most orders before any line keys are shuffled."""

from __future__ import annotations

from starmill.operators.survivors import (
    find_duplicate_candidate_groups,
    split_duplicate_candidates,
)
from tests.support.rows import make_df, listed


def test_flags_all_orders_with_duplicate_lines_with_few_false_positives(spark):
    unique_lines = [
        (order_id, product_id) for order_id in range(1000) for product_id in range(3)
    ]
    large_order_lines = [(2000, product_id) for product_id in range(200)]
    duplicate_lines = [(None, 1), (5, None), (7, 9), (2000, 300)]
    df = make_df(
        spark,
        "a bigint, b bigint",
        unique_lines + large_order_lines + duplicate_lines * 2,
    )
    candidate_ids = {
        order_id
        for (order_id,) in listed(find_duplicate_candidate_groups(df, ["a", "b"]))
    }
    assert {None, 5, 7, 2000} <= candidate_ids and len(candidate_ids) < 100

    unique_rows, candidate_rows = map(
        listed, split_duplicate_candidates(df, ["a", "b"], df.count())
    )
    assert all(candidate_rows.count(key) == 2 for key in duplicate_lines)
    assert (
        len(unique_rows) + len(candidate_rows) == df.count()
        and len(candidate_rows) < 20
    )
