"""Daily and monthly time series. Their size depends on the date range, not on the data volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, last_day, lit, zeroifnull


def days(spark: SparkSession, start: date, end: date, date_col: str) -> DataFrame:
    """Return one row per day from `start` to `end`, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, 1, 1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias(date_col))


def month_ends(spark: SparkSession, start: date, end: date, date_col: str) -> DataFrame:
    """Return one row per month-end date from `start` to `end`, inclusive."""
    return days(spark, start, end, date_col).filter(col(date_col) == last_day(date_col))


def cumulative_balances(
    deltas: DataFrame, periods: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Return one row per period from dated deltas, such as +1 for an opening and -1 for a closing.

    `periods` has one date column, which `deltas` shares. The `levels` columns are running totals
    through the period's date; the other columns are summed for that date only. Deltas are
    aggregated by date first, so the running sum processes one row per date.
    """
    (date_col,) = periods.columns
    amount_cols = [name for name in deltas.columns if name != date_col]
    daily_totals = (
        deltas.unionByName(
            periods.withColumn("_reported", lit(True)), allowMissingColumns=True
        )
        .groupBy(date_col)
        .agg(
            F.max("_reported").alias("_reported"),
            *(zeroifnull(F.sum(name)).alias(name) for name in amount_cols),
        )
    )
    window = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    balances = daily_totals.withColumns(
        {name: F.sum(name).over(window) for name in levels}
    )
    return balances.filter("_reported").drop("_reported")
