"""Version history rebuilt from the full source data, and point-in-time reports based on it.

Daily loads see only the rows in each extract. These functions read all source rows at once, so
late-arriving rows are applied on their effective date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    lit,
    max_by,
    zeroifnull,
)

from starmill.analytics.sales import Sales
from starmill.functions.dates import month_range, month_start
from starmill.functions.money import total, total_or_zero
from starmill.functions.text import country_match_key
from starmill.model.entities import CUSTOMERS, PRODUCTS, Entity
from starmill.model.star import UNKNOWN_KEY
from starmill.operators.history import (
    with_valid_to,
    drop_unchanged_versions,
    join_as_of,
    with_previous_version,
)
from starmill.operators.joins import lookup
from starmill.operators.survivors import survivors
from starmill.plans.silver import cleanse, effective_date
from starmill.runtime.staging import stage


def get_daily_versions(
    df: DataFrame, entity: Entity, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate to one row per key and effective date, storing that date as `valid_from`."""
    versions = df.withColumn("valid_from", effective_date(entity))
    return survivors(versions, [*entity.key, "valid_from"], entity.ranking, columns)


def build_customer_history(customers: DataFrame) -> DataFrame:
    """Build a cleansed SCD Type 2 customer history with no gaps or unchanged versions."""
    tracked_columns = CUSTOMERS.attributes
    cleansed = cleanse(
        get_daily_versions(customers, CUSTOMERS, tracked_columns), CUSTOMERS
    )
    versions = with_valid_to(
        drop_unchanged_versions(cleansed, CUSTOMERS.key, tracked_columns), CUSTOMERS.key
    )
    return versions.select(*CUSTOMERS.silver.columns)


def get_customer_changes(history: DataFrame) -> DataFrame:
    """Return one row per attribute changed since the previous version, with old and new values."""
    tracked_columns = CUSTOMERS.attributes
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in tracked_columns
    )
    return (
        with_previous_version(history, CUSTOMERS.key, tracked_columns)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "customer_id",
            "valid_from AS changed_on",
            f"stack({len(tracked_columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def revenue_by_historical_country(sales: Sales, customers: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by the customer's country at order date and current country."""
    country_history = get_daily_versions(customers, CUSTOMERS, ["country"])
    country_history = country_history.withColumn(
        "country", country_match_key("country")
    )
    daily_totals = (
        sales.orders("customer_id", "order_date", "revenue")
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"), total("revenue").alias("revenue"))
    )
    totals_with_country = join_as_of(
        daily_totals, country_history, CUSTOMERS.key, "order_date"
    )
    current_countries = country_history.groupBy("customer_id").agg(
        max_by("country", "valid_from").alias("country_now")
    )
    return (
        totals_with_country.join(current_countries, "customer_id", "left")
        .groupBy(col("country").alias("country_then"), "country_now")
        .agg(F.sum("orders").alias("order_count"), total("revenue").alias("revenue"))
    )


def compare_revenue_to_list_price(sales: Sales, products: DataFrame) -> DataFrame:
    """Compare each product's revenue with its value at the list price as of the order date.

    Lines with no list price on their order date are excluded. A price with no date is treated as
    effective from the start of the history.
    """
    join_keys = ["source_product_id", "order_date"]
    price_history = survivors(
        products, ["product_id", "last_update"], PRODUCTS.ranking, ["unit_price"]
    )
    lines = stage(sales.lines(*join_keys, "unit_price", "quantity", "revenue"))
    list_prices = join_as_of(
        lines.select(*join_keys).distinct(),
        price_history.toDF("source_product_id", "valid_from", "list_price"),
        ["source_product_id"],
        "order_date",
    )
    return (
        lookup(lines, list_prices.filter("list_price IS NOT NULL"), join_keys)
        .groupBy("source_product_id")
        .agg(
            count("*").alias("line_count"),
            expr("count_if(unit_price < list_price) AS below_list_lines"),
            total(expr("list_price * quantity")).alias("list_value"),
            total("revenue").alias("revenue"),
        )
    )


def compute_month_end_stock(
    products: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return product count, units and stock value per category at each month end in the range.

    Product versions are aggregated by validity interval before the intervals are exploded into
    months, which avoids a row per product per month.
    """
    last_month = month_start(lit(end_date))
    versions = products.withColumn(
        "since", month_start(greatest("last_update", lit(start_date)))
    )
    monthly_versions = survivors(
        versions.filter(col("since") <= last_month),
        ["product_id", "since"],
        PRODUCTS.ranking,
        ["category_id", "unit_price", "units_in_stock"],
    )
    next_change = lead("since").over(Window.partitionBy("product_id").orderBy("since"))
    interval_totals = (
        monthly_versions.withColumn(
            "until", coalesce(add_months(next_change, -1), last_month)
        )
        .groupBy(
            coalesce("category_id", lit(UNKNOWN_KEY)).alias("category_id"),
            "since",
            "until",
        )
        .agg(
            count("*").alias("products"),
            zeroifnull(F.sum("units_in_stock")).alias("units"),
            total_or_zero(expr("units_in_stock * unit_price")).alias("stock_value"),
        )
    )
    return (
        interval_totals.withColumn(
            "month", explode(month_range(col("since"), col("until")))
        )
        .groupBy(last_day("month").alias("month_end"), "category_id")
        .agg(
            F.sum("products").alias("products"),
            F.sum("units").alias("units"),
            total("stock_value").alias("stock_value"),
        )
    )
