"""Tests for constraint violation counts."""

from __future__ import annotations

from starmill.model.table import ColumnSpec, Table
from starmill.operators import constraints
from tests.support.rows import make_df, listed


def test_length_check_counts_characters_not_bytes(spark):
    df = make_df(
        spark, "a string, b string", [("äöü", None), ("😀😀😀 ", None), (None, None)]
    )
    assert listed(constraints.count_length_violations(df, {"a": 3, "b": 1})) == [
        ("a", 3, 1, 4),
        ("b", 1, 0, None),
    ]


def test_blank_strings_are_not_counted_as_null(spark):
    df = make_df(spark, "a string", [("",), (" ",), (None,)])
    assert listed(constraints.count_nulls(df, ["a"])) == [("a", 3, 1)]
    assert listed(constraints.count_nulls(df.limit(0), ["a"])) == [("a", 0, 0)]


def test_row_with_multiple_violations_is_counted_once(spark):
    table = Table(
        "test", "t", (ColumnSpec("a", required=True), ColumnSpec("b", width=1))
    )
    df = make_df(spark, table.ddl, [(None, "xx"), ("a", None), ("a", "xx")])
    assert tuple(constraints.count_violations(df, table).first()) == (
        3,
        2,
        [1, 2],
        [None, 2],
    )


def test_partially_null_keys_are_not_counted_as_duplicates(spark):
    df = make_df(
        spark, "a int, b int", [(1, 1), (1, 1), (1, 1), (1, 2), (1, None), (1, None)]
    )
    assert listed(constraints.count_key_violations(df, ["a", "b"])) == [
        (6, 2, 1, 2, False)
    ]
    assert listed(constraints.count_key_violations(df.limit(0), ["a"])) == [
        (0, 0, 0, 0, True)
    ]


def test_orphan_count_ignores_nulls_and_duplicate_parent_keys(spark):
    child_df = make_df(spark, "c string", [("a",), ("A",), ("A",), ("a ",), (None,)])
    parent_df = make_df(spark, "p string", [("a",), ("a",), ("unused",), (None,)])
    assert listed(constraints.count_orphans(child_df, "c", parent_df, "p")) == [
        (4, 3, 2)
    ]
