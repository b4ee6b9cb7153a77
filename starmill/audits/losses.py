"""Find rows that loads drop or never extract, using only the source data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, expr, lit, when

from starmill.functions.dates import CALENDAR_START, in_calendar, month_start
from starmill.functions.money import total
from starmill.model.entities import (
    CATEGORIES,
    CUSTOMERS,
    ENTITIES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
    Entity,
)
from starmill.model.table import TOTAL
from starmill.operators.frames import prepend_literal_columns, union_all
from starmill.operators.joins import lookup
from starmill.plans import bronze, dimensions, fact, silver
from starmill.runtime.staging import stage
from starmill.sources.raw import Sources


def find_future_orders(orders: DataFrame, as_of: date) -> DataFrame:
    """Return all source order rows dated after `as_of`."""
    return orders.filter(col("order_date") > as_of).select("order_id", "order_date")


def find_resolvable_products(sources: Sources) -> DataFrame:
    """Return products with a known category and a supplier eligible for the supplier dimension."""
    products = sources.survivors(PRODUCTS, "product_name", "category_id", "supplier_id")
    suppliers = sources.survivors(SUPPLIERS, "country").filter(dimensions.has_country())
    products_with_supplier = dimensions.filter_products_with_supplier(
        products, suppliers
    )
    return lookup(products_with_supplier, sources.survivors(CATEGORIES), "category_id")


def find_dropped_orders(sources: Sources, as_of: date) -> DataFrame:
    """Return the orders a full load excludes from the fact table, with reason and lost revenue."""
    orders = sources.survivors(
        ORDERS, "order_date", "required_date", "customer_id", "ship_via"
    )
    customers = sources.survivors(CUSTOMERS, "country").withColumn(
        "placed", dimensions.has_country()
    )
    shippers = sources.survivors(SHIPPERS).withColumn("carried", lit(True))
    order_date = col("order_date")
    reason = (
        when(order_date.isNull(), "no order date")
        .when(order_date > as_of, "future order date")
        .when(order_date < CALENDAR_START, "order date before calendar")
        .when(~in_calendar(col("required_date")).eqNullSafe(True), "bad required date")
        .when(col("placed").isNull(), "unknown customer")
        .when(~col("placed"), "customer without country")
        .when(col("carried").isNull(), "unknown shipper")
    )
    resolved = lookup(orders, customers, "customer_id", "left")
    resolved = lookup(resolved, shippers, {"ship_via": "shipper_id"}, "left")
    dropped_orders = stage(
        resolved.select("order_id", reason.alias("reason")).filter("reason IS NOT NULL")
    )

    dropped_lines = lookup(sources[ORDER_DETAILS], dropped_orders, "order_id", "semi")
    accepted = silver.accepted_rows(
        dropped_lines, ORDER_DETAILS, as_of, ORDER_DETAILS.attributes
    )
    lines_by_order = fact.prepare_order_lines(accepted).groupBy("order_id")
    totals = lines_by_order.agg(
        count("*").alias("lines"), total("revenue").alias("revenue")
    )
    return dropped_orders.join(totals, "order_id", "left").selectExpr(
        "order_id",
        "reason",
        "coalesce(lines, 0) AS line_count",
        f"CAST(coalesce(revenue, 0) AS {TOTAL}) AS lost_revenue",
    )


def missed_rows(sources: Sources) -> DataFrame:
    """Count the rows a previous-day incremental extract misses, by entity and month received.

    A row is missed if its change date is null or it arrived after that date.
    """

    def compute_arrival_lag(entity: Entity) -> DataFrame:
        df = sources[entity].withColumn("count", lit(1))
        if entity is ORDER_DETAILS:
            line_counts = df.groupBy("order_id", "received_date").count()
            df = lookup(
                line_counts,
                bronze.latest_order_dates(sources[ORDERS]),
                "order_id",
                "left",
            )
        received_month = month_start("received_date").alias("received_month")
        lag_days = datediff("received_date", bronze.change_date(entity)).alias("gap")
        return prepend_literal_columns(
            df.select(received_month, lag_days, "count"), entity=entity.name
        )

    incremental_entities = [entity for entity in ENTITIES if entity is not CATEGORIES]
    sources.open(incremental_entities)
    grouped = union_all(map(compute_arrival_lag, incremental_entities)).groupBy(
        "entity", "received_month"
    )
    return grouped.agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(gap IS NULL, count, 0)) AS undated_rows"),
        expr("sum(if(gap > 0, count, 0)) AS late_rows"),
        expr("max(if(gap > 0, gap, NULL)) AS max_days_late"),
    )
