"""Tests for each merge strategy with new, changed, unchanged, absent and late-arriving keys."""

from __future__ import annotations

from pyspark.sql.functions import upper

from starmill.operators import merge
from tests.support.rows import day, make_df, listed

VERSION_SCHEMA = "k int, v string, valid_from date, valid_to date, valid_flag boolean"
OPEN_END_DATE = "2099-12-31"


def test_insert_only_matches_on_expressions(spark):
    target_df = make_df(spark, "name string", [("France",)])
    source_df = make_df(spark, "name string", [("FRANCE",), ("France ",)])
    assert listed(merge.find_new_rows(target_df, source_df, [upper("name")])) == [
        ("France ",)
    ]


def test_upsert_overwrites_with_null_and_preserves_keep_columns(spark):
    ddl = "k int, v string, first int"
    target_df = make_df(spark, ddl, [(1, "old", 1), (2, "absent", 1)])
    source_df = make_df(spark, ddl, [(1, None, 2), (3, "new", 2)])
    assert listed(merge.upsert(target_df, source_df, ["k"], keep=["first"])) == [
        (1, None, 1),
        (2, "absent", 1),
        (3, "new", 2),
    ]


def test_upsert_by_rank_ignores_lower_or_equal_ranked_rows(spark):
    ddl = "k int, v int"
    target_df = make_df(spark, ddl, [(1, 5), (2, 5), (3, 5), (4, None)])
    source_df = make_df(spark, ddl, [(1, None), (2, 5), (3, 6), (4, 0), (5, None)])
    assert listed(merge.upsert_by_rank(target_df, source_df, ["k"], ["v"])) == [
        (3, 5, True),
        (3, 6, False),
        (4, None, True),
        (4, 0, False),
        (5, None, False),
    ]


def test_change_set_excludes_unchanged_rows(spark):
    target_df = make_df(spark, "k int, v int", [(1, None), (2, 1), (3, 1)])
    source_df = make_df(spark, "k int, v int", [(1, None), (2, 2)])
    assert listed(merge.compute_change_set(target_df, source_df)) == [
        (2, 1, True),
        (2, 2, False),
        (3, 1, True),
    ]


def test_scd2_by_effective_date(spark):
    target_rows = [
        (k, "a", "2024-03-10", OPEN_END_DATE, True) for k in (1, 2, 3, 4, 5, 6)
    ] + [(7, "a", None, OPEN_END_DATE, True)]
    source_rows = [
        (1, "a", "2024-03-10"),
        (2, "a", "2024-03-12"),
        (3, "b", "2024-03-10"),
        (4, "b", "2024-03-09"),
        (5, "b", None),
        (7, "a", "1900-01-02"),
        (8, "new", None),
    ]
    changes_df = merge.merge_scd2_by_effective_date(
        make_df(spark, VERSION_SCHEMA, target_rows),
        make_df(spark, "k int, v string, valid_from date", source_rows),
        ["k"],
    )
    assert listed(changes_df) == [
        (2, "a", "2024-03-10", "2024-03-11", False, True),
        (2, "a", "2024-03-12", OPEN_END_DATE, True, False),
        (3, "a", "2024-03-10", "2024-03-09", False, True),
        (3, "b", "2024-03-10", OPEN_END_DATE, True, False),
        (7, "a", None, "1900-01-01", False, True),
        (7, "a", "1900-01-02", OPEN_END_DATE, True, False),
        (8, "new", None, OPEN_END_DATE, True, False),
    ]


def test_scd2_on_change_is_null_safe_for_values_and_keys(spark):
    target_rows = [
        (10 + n, k, v, "2020-01-01", OPEN_END_DATE, True)
        for n, (k, v) in enumerate([(None, "a"), (1, None), (2, "a")])
    ]
    source_rows = [
        (None, "a", "2021-01-01"),
        (1, None, "2021-01-01"),
        (2, None, "2021-01-01"),
        (3, "c", "2021-01-01"),
    ]
    changes_df = merge.merge_scd2_on_change(
        make_df(spark, f"id bigint, {VERSION_SCHEMA}", target_rows),
        make_df(spark, "k int, v string, valid_from date", source_rows),
        ["k"],
        ["v"],
        day("2024-03-01"),
        surrogate="id",
    )
    assert listed(changes_df) == [
        (None, 2, None, "2024-03-01", OPEN_END_DATE, True, False),
        (None, 3, "c", "2021-01-01", OPEN_END_DATE, True, False),
        (12, 2, "a", "2020-01-01", "2024-02-29", False, True),
    ]
