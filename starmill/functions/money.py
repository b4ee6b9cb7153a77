"""Exact decimal arithmetic for monetary amounts.

Spark chooses the result scale of a decimal division and rounds to it, so rounding again could be
off by one in the last digit. Ratios here use integer division to avoid double rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    expr,
    lit,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)

from starmill.model.table import REVENUE, TOTAL

# Wide enough for a total times 100, and within the 38-digit limit when scaled for rounding.
_WIDE_DECIMAL = "decimal(33,2)"


def line_revenue(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Return order line revenue rounded to cents (half away from zero); 0 if any input is null."""
    return zeroifnull(F.round(unit_price * quantity * (1 - discount), 2)).cast(REVENUE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount column."""
    return F.sum(amount).cast(TOTAL)


def subtotal(column: str) -> Column:
    """Return the exact sum of an amount, optimized for many small groups such as an order's lines.

    Summing integer cents is far cheaper than summing 28-digit decimals.
    """
    return expr(f"CAST(sum(bigint({column} * 100)) * 0.01 AS {TOTAL})")


def total_or_zero(amount: Column | str) -> Column:
    return zeroifnull(F.sum(amount)).cast(TOTAL)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round to two decimals (half away from zero); null if the denominator is 0."""
    num = F.abs(numerator).cast(_WIDE_DECIMAL)
    denom = F.abs(denominator).cast(_WIDE_DECIMAL)
    hundredths = call_function("div", num * 200 + denom, nullifzero(denom * 2))
    signed = when((numerator < 0) == (denominator < 0), hundredths).otherwise(
        -hundredths
    )
    return (signed * lit(Decimal("0.01"))).cast(REVENUE)


def format_percent(part: Column, whole: Column) -> Column:
    """Format `part / whole` as a percentage such as '-0.50%'; just '%' if `whole` is 0."""
    return concat_ws("", rounded_ratio(part * 100, whole).cast("string"), lit("%"))


def mean_rounded_up(amount: Column | str) -> Column:
    """Return the mean of an amount column, rounded up to an integer."""
    amount_sum = F.sum(amount)
    count = nullifzero(F.count(amount))
    return call_function("div", amount_sum, count) + (amount_sum % count > 0).cast(
        "int"
    )


def safe_divide(part: Column, whole: Column) -> Column:
    """Return `part / whole` as an unrounded double, or null if `whole` is 0."""
    return try_divide(part.cast("double"), whole.cast("double"))
