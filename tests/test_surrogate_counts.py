"""Tests that bitmap-based key violation counts match per-key counts."""

from __future__ import annotations

import pytest

from starmill.operators.constraints import (
    count_key_violations,
    count_surrogate_key_violations,
)
from tests.support.rows import make_df, listed


@pytest.mark.parametrize(
    "keys", [[], [*range(-70, 200), -(2**63), 2**63 - 1], [1, 65, 65, 65], [1, None]]
)
def test_bitmap_counts_are_exact_for_valid_and_invalid_keys(spark, keys):
    df = make_df(spark, "k bigint", [(key,) for key in keys])
    actual_df = count_surrogate_key_violations(df, "k")
    expected_df = count_key_violations(df, ["k"])
    assert actual_df.dtypes == expected_df.dtypes and listed(actual_df) == listed(
        expected_df
    )
