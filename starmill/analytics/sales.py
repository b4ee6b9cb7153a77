"""Reporting views of the current fact table, with surrogate keys resolved to natural values.

Order columns: order_id, customer_id, employee_id, shipper_id, country_name, order_date,
required_date, shipped_date, shipping_cost and delivery_status. An unknown employee is null.
`destination` is the upper-cased country name, for case-insensitive matching.

Line columns: source_product_id, unit_price, quantity, discount and revenue.

Reports request the columns they need, and only the tables required for those columns are read.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from starmill.functions.dates import from_date_key
from starmill.functions.money import subtotal, total
from starmill.functions.status import DELAYED
from starmill.functions.text import country_match_key
from starmill.model.entities import (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starmill.model.run import OutOfOrder
from starmill.model.star import (
    CUSTOMER_TOTALS,
    CUSTOMERS_DIM,
    ORDERS_FACT,
    PRODUCTS_DIM,
    UNKNOWN_KEY,
)
from starmill.operators.bitmaps import partial_distinct_counts
from starmill.operators.joins import lookup
from starmill.operators.skew import KeyDistribution
from starmill.operators.survivors import split_duplicate_candidates
from starmill.plans import dimensions, fact, silver
from starmill.runtime.parallel import run_in_parallel
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Snapshot

_COUNTRY_COLUMNS = ("country_name", "destination")
_DELIVERY_COLUMNS = ("delivery_status", "shipped_date", "required_date")
_ORDER_TOTAL_COLUMNS = ("fact_rows", "revenue")


class Sales(ABC):
    """Interface for querying sales data as of the date `as_of`."""

    def __init__(self, spark: SparkSession, as_of: date) -> None:
        self.spark = spark
        self.as_of = as_of

    @abstractmethod
    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order. Supports any order column, `revenue` and `fact_rows`."""

    @abstractmethod
    def lines(self, *columns: str, empty_orders: bool = False) -> DataFrame:
        """Return one row per order line. Supports any line or order column.

        With `empty_orders`, an order without lines has one row of zeros with a null product.
        """

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return the `customer_id` of every current customer, with or without orders."""

    @abstractmethod
    def products(self, *columns: str) -> DataFrame:
        """Return the `product_id` and requested dimension attributes of every current product."""

    def customer_totals(self) -> DataFrame:
        """Return the latest `order_date` and total `fact_rows` and `revenue` per customer with orders."""
        return _aggregate_by_customer(
            self.orders("customer_id", "order_date", *_ORDER_TOTAL_COLUMNS)
        )

    def current_customer_totals(self) -> DataFrame:
        """Return `customer_totals`, excluding rows that reference an expired customer version."""
        return self.customer_totals()

    def last_orders(self) -> DataFrame:
        """Return the latest `order_date` per `customer_id`, as in `current_customer_totals`."""
        orders = self.orders("customer_id", "order_date")
        return orders.groupBy("customer_id").agg(
            F.max("order_date").alias("order_date")
        )

    def deliveries(self) -> DataFrame:
        """Return partial aggregates of `orders`, `fact_rows` and `revenue` by `delivery_status`.

        Rows for delayed orders also include `required_date` and `shipped_date`.
        """
        return self.orders(*_DELIVERY_COLUMNS, *_ORDER_TOTAL_COLUMNS).withColumn(
            "orders", lit(1)
        )

    def revenue(self, *columns: str) -> DataFrame:
        """Return the requested order columns and `revenue` at the cheapest grain to aggregate."""
        return self.orders(*columns, "revenue")

    def product_revenue(self, *columns: str) -> DataFrame:
        """Return the requested attributes and total `revenue` of each current product with sales."""
        lines = self.lines("source_product_id", "revenue").toDF("product_id", "revenue")
        return _aggregate_revenue(lines, ["product_id"]).join(
            self.products(*columns), "product_id"
        )


class SourceSales(Sales):
    """Sales computed directly from the sources, matching a full load without persisting it.

    Applies the same rules as the loads, but skips surrogate keys, history and rejection logs,
    which reports do not need. With `split_orders`, an extra pass over the order ids lets orders
    without duplicates skip the deduplication shuffle.
    """

    def __init__(
        self, sources: Sources, as_of: date, *, split_orders: bool = False
    ) -> None:
        super().__init__(sources.spark, as_of)
        self._sources = sources
        self._split_orders = split_orders

    def orders(self, *columns: str) -> DataFrame:
        if not set(columns) & set(_ORDER_TOTAL_COLUMNS):
            return self._resolved(self._headers(columns), columns).select(*columns)
        headers, distribution = self._headers_and_lines(columns)

        # Aggregate lines first so the join is one-to-one, with both sides partitioned by the join key.
        totals = distribution.apply(
            lambda lines: _aggregate_by_order(self._priced(lines), ["order_id"])
        )
        orders_with_totals = headers.join(totals, "order_id", "left").withColumns(
            {
                "fact_rows": expr("coalesce(fact_rows, 1)"),
                "revenue": expr("coalesce(revenue, 0)"),
            }
        )
        return self._resolved(orders_with_totals, columns).select(*columns)

    def lines(self, *columns: str, empty_orders: bool = False) -> DataFrame:
        headers, distribution = self._headers_and_lines(columns)
        headers = self._resolved(headers, columns)
        lines = distribution.apply(self._priced)
        if empty_orders:
            return fact.join_order_lines(headers, lines, distribution).select(*columns)
        return distribution.join(lines, headers).select(*columns)

    def all_lines(self) -> DataFrame:
        """Return `order_id` and the line columns for every line, even if its order is not accepted."""
        return KeyDistribution(self._sources[ORDER_DETAILS], "order_id").apply(
            self._priced
        )

    def customers(self) -> DataFrame:
        customers = self._sources.survivors(CUSTOMERS, "country")
        return customers.filter(dimensions.has_country()).select("customer_id")

    def products(self, *columns: str) -> DataFrame:
        product_columns = {"supplier_id", "category_id", *columns} - {"category_name"}
        suppliers = self._sources.survivors(SUPPLIERS, "country").filter(
            dimensions.has_country()
        )
        products = dimensions.filter_products_with_supplier(
            self._sources.survivors(PRODUCTS, *sorted(product_columns)), suppliers
        )
        if {"category_id", "category_name"} & set(columns):
            categories = self._sources.survivors(CATEGORIES, "category_name")
            products = dimensions.with_category(products, categories)
        return products.select("product_id", *columns)

    def _headers_and_lines(
        self, columns: Sequence[str]
    ) -> tuple[DataFrame, KeyDistribution]:
        def compute_line_distribution() -> KeyDistribution:
            return KeyDistribution(self._sources[ORDER_DETAILS], "order_id")

        return tuple(
            run_in_parallel(
                self.spark, [partial(self._headers, columns), compute_line_distribution]
            )
        )

    def _priced(self, lines: DataFrame) -> DataFrame:
        accepted = silver.accepted_rows(
            lines, ORDER_DETAILS, self.as_of, ORDER_DETAILS.attributes
        )
        return fact.prepare_order_lines(accepted)

    def _accepted_orders(self, columns: Sequence[str]) -> DataFrame:
        required_columns = [
            "customer_id",
            "employee_id",
            *fact.DATES,
            "ship_via",
            "freight",
        ]
        if set(columns) & set(_COUNTRY_COLUMNS):
            required_columns.append("ship_country")
        orders = self._sources[ORDERS]
        if not self._split_orders:
            return silver.accepted_rows(orders, ORDERS, self.as_of, required_columns)
        unique_orders, duplicate_candidates = split_duplicate_candidates(
            orders, ORDERS.key, orders.count()
        )
        deduplicated = silver.accepted_rows(
            duplicate_candidates, ORDERS, self.as_of, required_columns
        )
        cleansed = silver.cleanse(
            silver.drop_invalid_order_dates(unique_orders, ORDERS, self.as_of), ORDERS
        )
        return cleansed.select(*deduplicated.columns).union(deduplicated)

    def _headers(self, columns: Sequence[str]) -> DataFrame:
        country_entities = (
            dimensions.COUNTRY_COLUMNS if "country_name" in columns else ()
        )
        self._sources.open({ORDERS, CUSTOMERS, SHIPPERS, *country_entities})
        return fact.prepare_order_headers(self._accepted_orders(columns))

    def _resolved(self, headers: DataFrame, columns: Sequence[str]) -> DataFrame:
        df = lookup(headers, self.customers(), "customer_id")
        df = lookup(df, self._sources.survivors(SHIPPERS), "shipper_id")
        if "employee_id" in columns:
            employees = self._sources.survivors(
                EMPLOYEES, "country", "birth_date", "hire_date"
            )
            employee_validity = employees.select(
                "employee_id", dimensions.has_country_and_dates().alias("known")
            )
            df = lookup(df, employee_validity, "employee_id", "left")
            df = df.withColumn("employee_id", expr("if(known, employee_id, NULL)"))
        if "country_name" in columns:
            df = dimensions.with_country(df, "ship_country", self._countries())
        if "destination" in columns:
            df = df.withColumn("destination", country_match_key("ship_country"))
        return df

    def _countries(self) -> DataFrame:
        master_entities = (CUSTOMERS, EMPLOYEES, SUPPLIERS)
        country_dfs = [
            self._sources.survivors(e, "country").select("country")
            for e in master_entities
        ]
        destinations = self._accepted_orders(["country_name"]).select("ship_country")
        return dimensions.deduplicate_countries([*country_dfs, destinations])


class StoredSales(Sales):
    """Sales read from the current rows of a stored star schema.

    With `include_history`, expired fact rows are included, so updated lines count once per version.
    The data reflects the latest run, so an earlier `as_of` raises `OutOfOrder`; use an
    earlier warehouse snapshot instead.
    """

    def __init__(
        self, snapshot: Snapshot, as_of: date, *, include_history: bool = False
    ) -> None:
        if snapshot.run_date and as_of < snapshot.run_date:
            raise OutOfOrder(
                f"cannot report on {as_of}: the warehouse is at {snapshot.run_date}"
            )
        super().__init__(snapshot.spark, as_of)
        self._state = snapshot
        self._include_history = include_history
        fact_df = (
            snapshot.read(ORDERS_FACT)
            if include_history
            else snapshot.current(ORDERS_FACT)
        )
        self._fact = fact_df.withColumn(
            "employee_id", expr(f"nullif(employee_id, {UNKNOWN_KEY})")
        )

    def orders(self, *columns: str) -> DataFrame:
        header_columns = [
            name
            for name in _resolve_stored_columns(["order_id", *columns])
            if name not in _ORDER_TOTAL_COLUMNS
        ]
        return self._natural(_aggregate_by_order(self._fact, header_columns), columns)

    def lines(self, *columns: str, empty_orders: bool = False) -> DataFrame:
        df = (
            self._fact
            if empty_orders
            else self._fact.filter("source_product_id IS NOT NULL")
        )
        return self._natural(df.select(*_resolve_stored_columns(columns)), columns)

    def customers(self) -> DataFrame:
        return self._state.current(CUSTOMERS_DIM).select("customer_id")

    def products(self, *columns: str) -> DataFrame:
        return self._state.current(PRODUCTS_DIM).select("product_id", *columns)

    def customer_totals(self) -> DataFrame:
        return _aggregate_by_customer(
            fact.resolve_natural_values(self._per_customer_version(), self._state)
        )

    def current_customer_totals(self) -> DataFrame:
        totals_by_version = self._per_customer_version().withColumnRenamed(
            "customer_id", "dwh_cust_key"
        )
        current_customers = self._state.current(CUSTOMERS_DIM).select(
            "dwh_cust_key", "customer_id"
        )
        return totals_by_version.join(current_customers, "dwh_cust_key").select(
            "customer_id",
            from_date_key(col("order_date")).alias("order_date"),
            *_ORDER_TOTAL_COLUMNS,
        )

    def last_orders(self) -> DataFrame:
        return self.current_customer_totals().select("customer_id", "order_date")

    def deliveries(self) -> DataFrame:
        """Count distinct orders with bitmaps, since an order's current rows share the same dates."""
        if self._include_history:
            return super().deliveries()
        is_delayed = col("delivery_status") == DELAYED
        df = self._fact.withColumns(
            {n: when(is_delayed, col(n)) for n in _DELIVERY_COLUMNS[1:]}
        )
        aggregates = expr("count(*) AS fact_rows"), total("revenue").alias("revenue")
        partial_totals = partial_distinct_counts(
            df, "order_id", *aggregates, by=_DELIVERY_COLUMNS
        ).withColumnRenamed("ids", "orders")
        return self._natural(partial_totals, partial_totals.columns)

    def revenue(self, *columns: str) -> DataFrame:
        """Pre-aggregate revenue by the stored keys so only the totals are shuffled and joined."""
        totals = _aggregate_revenue(self._fact, _resolve_stored_columns(columns))
        return self._natural(totals, [*columns, "revenue"])

    def product_revenue(self, *columns: str) -> DataFrame:
        totals = _aggregate_revenue(self._fact, ["product_id"]).toDF(
            "dwh_pro_key", "revenue"
        )
        current_products = self._state.current(PRODUCTS_DIM).select(
            "dwh_pro_key", "product_id", *columns
        )
        return totals.join(current_products, "dwh_pro_key").drop("dwh_pro_key")

    def _per_customer_version(self) -> DataFrame:
        if self._include_history:
            return _aggregate_by_customer(self._fact.withColumn("fact_rows", lit(1)))
        return self._state.read(CUSTOMER_TOTALS)

    def _natural(self, keyed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        df = fact.resolve_natural_values(keyed_df, self._state)
        if "destination" in columns:
            df = df.withColumn("destination", country_match_key("country_name"))
        return df.select(*columns)


def _resolve_stored_columns(columns: Sequence[str]) -> list[str]:
    names = ("country_id" if name in _COUNTRY_COLUMNS else name for name in columns)
    return list(dict.fromkeys(names))


def _aggregate_revenue(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(total("revenue").alias("revenue"))


def _aggregate_by_order(lines: DataFrame, header_columns: Sequence[str]) -> DataFrame:
    return lines.groupBy(*header_columns).agg(
        expr("count(*) AS fact_rows"), subtotal("revenue").alias("revenue")
    )


def _aggregate_by_customer(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.max("order_date").alias("order_date"),
        F.sum("fact_rows").alias("fact_rows"),
        total("revenue").alias("revenue"),
    )
