"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starmill.functions import dates, money, status, text
from starmill.plans.dimensions import build_calendar
from tests.support.rows import day, make_df, listed

amounts = st.decimals(min_value=-(10**13), max_value=10**13, places=2)


def values(spark, ddl, rows, column_fn):
    input_df = make_df(spark, ddl, rows)
    return [
        row[0]
        for row in input_df.select(column_fn(*map(col, input_df.columns))).collect()
    ]


def test_line_revenue_rounds_half_cents_away_from_zero(spark):
    lines = [
        ("2.01", 1, "0.5"),
        ("2.01", -1, "0.5"),
        ("10.00", 3, "1.5"),
        (None, 1, "0"),
    ]
    revenue = values(
        spark, "p decimal(12,2), q int, d decimal(5,4)", lines, money.line_revenue
    )
    assert list(map(str, revenue)) == ["1.01", "-1.01", "-15.00", "0.00"]


@given(st.lists(st.tuples(amounts, amounts), min_size=1, max_size=40))
@example(
    [
        (Decimal("4999999999.99"), Decimal("1000000000000.00")),
        (Decimal(-1), Decimal(8)),
        (Decimal(1), Decimal(0)),
    ]
)
def test_rounded_ratio_avoids_double_rounding(spark, pairs):
    def compute_expected(numerator, denominator):
        if not denominator:
            return None
        ratio = Fraction(numerator) / Fraction(denominator)
        cents = math.floor(abs(ratio) * 100 + Fraction(1, 2))
        return Decimal(cents if ratio > 0 else -cents) / 100

    ratios = values(
        spark, "a decimal(28,2), b decimal(28,2)", pairs, money.rounded_ratio
    )
    assert ratios == [compute_expected(*pair) for pair in pairs]


def test_format_percent(spark):
    pairs = [(-1, 200), (1, 3), (-1, 1000000), (12345, 1), (5, 0)]
    percentages = values(spark, "a bigint, b bigint", pairs, money.format_percent)
    assert percentages == ["-0.50%", "33.33%", "0.00%", "1234500.00%", "%"]


def test_positive_and_negative_means_round_up(spark):
    rows = [(1, "0.01"), (1, "2.00"), (2, "-1.50"), (3, "4.00"), (3, "2.00"), (4, None)]
    means_df = (
        make_df(spark, "k int, v decimal(28,2)", rows)
        .groupBy("k")
        .agg(money.mean_rounded_up("v"))
    )
    assert listed(means_df) == [(1, 2), (2, -1), (3, 3), (4, None)]


def test_normalize_phone_replaces_only_dots_and_ascii_spaces(spark):
    phones = [("01.23  45",), ("1\t2 3",), ("",), (None,)]
    assert values(spark, "p string", phones, text.normalize_phone) == [
        "01-23--45",
        "1\t2 3",
        "",
        "NA",
    ]


def test_clean_region_requires_exact_sentinel_match(spark):
    regions = [("IncorrectRegion",), ("incorrectregion",), ("",), (None,)]
    assert values(spark, "r string", regions, text.clean_region) == [
        "NA",
        "incorrectregion",
        "",
        "NA",
    ]


def test_full_name_treats_null_part_as_empty(spark):
    assert values(
        spark, "a string, b string", [("Sam", "Lee"), (None, "Lee")], text.full_name
    ) == [
        "Sam Lee",
        " Lee",
    ]


def test_delivery_status_uses_first_matching_condition(spark):
    orders = [
        ("2024-01-01", "2024-01-10", "2024-01-10"),
        ("2024-01-01", "2024-01-10", "2024-01-11"),
        ("2024-01-01", "2024-01-10", "2099-12-31"),
        ("2024-01-01", "2099-12-31", "2099-12-31"),
        ("2099-12-31", "2024-01-10", "2024-01-11"),
    ]
    statuses = values(spark, "o date, r date, s date", orders, status.delivery_status)
    assert statuses == ["On Time", "Delayed", "Not Delivered", "On Time", "Unvalid"]


def test_churn_cutoff_for_leap_day_is_february_28(spark):
    last_order_dates = [("2023-02-28",), ("2023-03-01",)]
    labels = values(
        spark,
        "d date",
        last_order_dates,
        lambda column: status.churn_label(column, day("2024-02-29")),
    )
    assert labels == ["Churned", "Active"]


def test_build_calendar(spark):
    calendar_df = build_calendar(spark)
    assert calendar_df.count() == 59536
    assert calendar_df.filter(
        dates.from_date_key(col("dwh_date_key")) != col("full_date")
    ).isEmpty()
    assert listed(
        calendar_df.filter(
            "full_date IN ('1937-01-01', '2024-02-29', '2024-04-07', '2099-12-31')"
        )
    ) == [
        (1, "1937-01-01", "Friday   ", 1, "January  ", "1", 1937),
        (31836, "2024-02-29", "Thursday ", 5, "February ", "1", 2024),
        (31874, "2024-04-07", "Sunday   ", 1, "April    ", "2", 2024),
        (59535, "2099-12-31", "Thursday ", 5, "December ", "4", 2099),
    ]
