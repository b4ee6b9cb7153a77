"""Forecast monthly revenue per destination country for up to a year ahead."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from starmill.analytics.sales import Sales
from starmill.functions.dates import month_start, calendar_months_between
from starmill.functions.money import total
from starmill.model.table import TOTAL
from starmill.runtime.staging import stage

# Exponential decay factor per year, used to weight the trend and each country's revenue share.
_YEARLY_DECAY = 0.3


def forecast_revenue(sales: Sales, start: date, months: int = 6) -> DataFrame:
    """Return forecast and actual revenue from the month of `start`, fitting on earlier months.

    Per-country series are too noisy to estimate seasonality or trend, so both are estimated across
    all countries, and the total forecast is allocated by each country's recent revenue share.
    """
    if not 1 <= months <= 12:
        raise ValueError("the forecast covers 1 to 12 months")
    monthly = stage(
        sales.revenue("country_name", "order_date")
        .filter("country_name IS NOT NULL")
        .groupBy(
            "country_name",
            calendar_months_between("order_date", lit(start)).alias("month"),
        )
        .agg(total("revenue").alias("revenue"))
    )
    history = monthly.filter("month < 0").withColumn(
        "revenue", col("revenue").cast("double")
    )
    totals = dict(history.groupBy("month").agg(F.sum("revenue")).collect())

    weighted_revenue = col("revenue") * F.pow(
        lit(_YEARLY_DECAY), expr("(-month - 1) div 12")
    )
    weights = history.groupBy("country_name").agg(
        greatest(F.sum(weighted_revenue), lit(0.0)).alias("weight")
    )
    share = zeroifnull(try_divide("weight", weights.agg(F.sum("weight")).scalar()))
    forecast = weights.select(
        "country_name",
        share.alias("share"),
        posexplode(lit(_forecast_next_year(totals)[:months])).alias(
            "month", "expected"
        ),
    )
    return forecast.join(monthly, ["country_name", "month"], "left").select(
        "country_name",
        add_months(month_start(lit(start)), col("month")).alias("order_month"),
        zeroifnull("revenue").cast(TOTAL).alias("actual_revenue"),
        (col("share") * col("expected")).alias("forecast_revenue"),
    )


def _forecast_next_year(totals: dict[int, float]) -> list[float]:
    """Forecast twelve monthly totals from past `totals` keyed by month offset (-1 is the latest).

    Missing months after the first are filled with 0. The level is the mean of the last twelve
    months. The trend is the weighted mean year-over-year change, and the seasonal index is each
    calendar month's revenue relative to the level of the years in which it was observed. With less
    than a year of history, no trend or seasonality is applied.
    """
    month_offsets = range(min(totals, default=-1), 0)
    newest_first = np.array(
        [totals.get(offset, 0.0) for offset in reversed(month_offsets)]
    )
    level = newest_first[:12].mean()
    if len(newest_first) < 12:
        return [max(float(level), 0.0)] * 12
    years_ago, month = np.divmod(np.arange(len(newest_first)), 12)

    yoy_changes = newest_first[:-12] - newest_first[12:]
    weights = _YEARLY_DECAY ** years_ago[: len(yoy_changes)]
    trend = np.average(yoy_changes, weights=weights) if len(yoy_changes) else 0.0

    # If the oldest year is incomplete, use the mean of the oldest twelve months as its level.
    levels = [newest_first[: 12 * (year + 1)][-12:].mean() for year in years_ago]
    actual, baseline = (
        np.bincount(month, np.maximum(values, 0)) for values in (newest_first, levels)
    )
    seasonal_index = np.divide(actual, baseline, out=np.ones(12), where=baseline > 0)
    return (max(level + trend, 0.0) * seasonal_index[::-1]).tolist()
