"""Tests for version history, as-of joins and cumulative balances."""

from __future__ import annotations

from starmill.operators.history import (
    with_valid_to,
    drop_unchanged_versions,
    join_as_of,
)
from starmill.operators.periods import cumulative_balances, month_ends
from tests.support.rows import day, make_df, listed

STATE_SCHEMA = "k int, valid_from date, v string"


def test_drops_unchanged_versions_and_keeps_reverted_values(spark):
    updates = [
        (1, f"2024-01-0{n}", v)
        for n, v in enumerate([None, None, "a", "a", None], start=1)
    ]
    versions_df = with_valid_to(
        drop_unchanged_versions(make_df(spark, STATE_SCHEMA, updates), ["k"], ["v"]),
        ["k"],
    )
    assert listed(versions_df) == [
        (1, "2024-01-01", None, "2024-01-02", False),
        (1, "2024-01-03", "a", "2024-01-04", False),
        (1, "2024-01-05", None, "2099-12-31", True),
    ]


def test_as_of_join_uses_effective_version_even_if_value_is_null(spark):
    versions = [
        (1, None, "always"),
        (1, "2024-01-10", "new"),
        (1, "2024-01-20", None),
        (2, "2024-01-10", "b"),
    ]
    left_rows = [
        (1, "1900-01-01"),
        (1, "2024-01-10"),
        (1, "2024-01-21"),
        (2, "2024-01-09"),
        (3, "2024-01-10"),
    ]
    joined_df = join_as_of(
        make_df(spark, "k int, on date", left_rows),
        make_df(spark, STATE_SCHEMA, versions),
        ["k"],
        "on",
    )
    assert [value for *_, value in listed(joined_df)] == [
        "always",
        "new",
        None,
        None,
        None,
    ]


def test_balances_carry_forward_but_flows_do_not(spark):
    movements = [
        ("2020-01-31", 5, 5),
        ("2024-02-29", -2, 1),
        ("2024-02-29", 1, 1),
        ("2030-01-31", 9, 9),
    ]
    month_ends_df = month_ends(spark, day("2024-01-01"), day("2024-04-29"), "d")
    balances_df = cumulative_balances(
        make_df(spark, "d date, level int, flow int", movements),
        month_ends_df,
        ["level"],
    )
    assert listed(balances_df) == [
        ("2024-01-31", 5, 0),
        ("2024-02-29", 4, 2),
        ("2024-03-31", 4, 0),
    ]
