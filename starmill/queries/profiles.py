"""Data quality profiling queries over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from starmill.analytics.history import get_daily_versions
from starmill.functions.dates import month_number, month_start
from starmill.functions.text import BAD_REGION, country_match_key, full_name
from starmill.model.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    RECEIVED_DATE,
    SUPPLIERS,
)
from starmill.operators.frames import union_all
from starmill.operators.history import with_valid_to, with_previous_version
from starmill.operators.joins import lookup
from starmill.operators.merge import differs_from, find_new_rows
from starmill.plans import dimensions, silver
from starmill.queries.scenario import MONTH_START, TODAY
from starmill.sources.raw import Sources


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days since each source last received a row."""
    sources = Sources.from_folder(spark, data_dir)
    last_received_date = F.max(RECEIVED_DATE.name)
    return union_all(
        sources[entity].agg(
            lit(entity.name).alias("entity"),
            lit(TODAY).alias("as_of"),
            datediff(lit(TODAY), last_received_date).alias("days_stale"),
        )
        for entity in ENTITIES
    )


def distinct_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source order rows, ignoring the received date."""
    return (
        Sources.from_folder(spark, data_dir)[ORDERS].drop(RECEIVED_DATE.name).distinct()
    )


def order_rows_per_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source order rows per shipper, both in total and with a shipped date."""
    by_shipper = Sources.from_folder(spark, data_dir)[ORDERS].groupBy("ship_via")
    return by_shipper.agg(
        count("*").alias("order_rows"), count("shipped_date").alias("shipped")
    )


def orders_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted orders with defaults applied to missing shipped dates and regions."""
    orders = Sources.from_folder(spark, data_dir)[ORDERS]
    return silver.accepted_rows(
        orders, ORDERS, TODAY, ["order_date", "shipped_date", "ship_region"]
    )


def freight_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast orders to portable export types: string ID, timestamp and freight in integer cents."""
    return (
        Sources.from_folder(spark, data_dir)
        .survivors(ORDERS, "order_date", "freight")
        .select(
            col("order_id").cast("string"),
            col("order_date").cast("timestamp_ntz").alias("ordered_at"),
            (col("freight") * 100).cast("bigint").alias("freight_cents"),
        )
    )


def lines_corrected_this_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose quantity has been corrected since the start of the month."""
    sources = Sources.from_folder(spark, data_dir)
    previous = sources.received_before(MONTH_START).survivors(ORDER_DETAILS, "quantity")
    current = sources.survivors(ORDER_DETAILS, "quantity")
    joined = previous.withColumnRenamed("quantity", "former_quantity").join(
        current, list(ORDER_DETAILS.key)
    )
    return joined.filter("former_quantity != quantity")


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union customer and supplier contacts into a common schema."""
    sources = Sources.from_folder(spark, data_dir)
    return union_all(
        sources.survivors(entity, "company_name", "contact_name").select(
            lit(entity.name).alias("entity"),
            col(entity.key[0]).cast("string").alias("key_text"),
            col("company_name").alias("company"),
            col("contact_name").alias("contact"),
        )
        for entity in (CUSTOMERS, SUPPLIERS)
    )


def customers_without_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose region is null or marked as invalid."""
    customers = Sources.from_folder(spark, data_dir).survivors(
        CUSTOMERS, "region", "country"
    )
    return customers.filter(col("region").isNull() | (col("region") == BAD_REGION))


def customer_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's phone and fax numbers after silver-layer cleansing."""
    customers = Sources.from_folder(spark, data_dir)[CUSTOMERS]
    return silver.accepted_rows(customers, CUSTOMERS, TODAY, ["phone", "fax"])


def customer_edits_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer updates per month, and how many changed a tracked column."""
    tracked_cols = CUSTOMERS.attributes
    versions = get_daily_versions(
        Sources.from_folder(spark, data_dir)[CUSTOMERS], CUSTOMERS, tracked_cols
    )
    updates = with_previous_version(versions, CUSTOMERS.key, tracked_cols).filter(
        "previous IS NOT NULL"
    )
    return updates.groupBy(month_start("valid_from").alias("month")).agg(
        count("*").alias("edits"),
        count_if(differs_from("previous", tracked_cols)).alias("changes"),
    )


def supplier_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's city history. A version is valid until the day before the next."""
    versions = get_daily_versions(
        Sources.from_folder(spark, data_dir)[SUPPLIERS], SUPPLIERS, ["city"]
    )
    return with_valid_to(versions, SUPPLIERS.key).select(
        "supplier_id", "city", "valid_from", "valid_to"
    )


def distinct_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country spellings across all sources."""
    sources = Sources.from_folder(spark, data_dir)
    columns = dimensions.COUNTRY_COLUMNS.items()
    spellings = union_all(
        sources[entity].selectExpr(f"{name} AS spelling") for entity, name in columns
    )
    return spellings.dropna().distinct()


def spellings_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the case variants and order rows of each destination country."""
    orders = Sources.from_folder(spark, data_dir)[ORDERS].filter(
        "ship_country IS NOT NULL"
    )
    return orders.groupBy(country_match_key("ship_country").alias("destination")).agg(
        count_distinct("ship_country").alias("spellings"),
        count("*").alias("order_rows"),
    )


def destinations_without_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return destination countries with no supplier, matching names case-insensitively."""
    sources = Sources.from_folder(spark, data_dir)
    destinations = dimensions.deduplicate_countries(
        [sources[ORDERS].select("ship_country")]
    )
    supplier_countries = dimensions.deduplicate_countries(
        [sources.survivors(SUPPLIERS, "country").select("country")]
    )
    return find_new_rows(
        supplier_countries, destinations, [country_match_key("country_name")]
    )


def employee_salutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each employee's salutation, omitting the title of courtesy if it is null."""
    sources = Sources.from_folder(spark, data_dir)
    employees = sources.survivors(
        EMPLOYEES, "first_name", "last_name", "title_of_courtesy"
    )
    name = full_name(col("first_name"), col("last_name"))
    salutation = concat_ws(" ", "title_of_courtesy", name)
    return employees.select(
        "employee_id", name.alias("emp_name"), salutation.alias("salutation")
    )


def work_anniversaries_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees hired in each month of the year."""
    employees = (
        Sources.from_folder(spark, data_dir).survivors(EMPLOYEES, "hire_date").dropna()
    )
    by_month = employees.groupBy(month_number(col("hire_date")).alias("month_number"))
    return by_month.agg(count("*").alias("employees"))


def products_to_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products with stock at or below the reorder level and no units on order."""
    stock_cols = ["units_in_stock", "units_on_order", "reorder_level", "discontinued"]
    products = Sources.from_folder(spark, data_dir).survivors(PRODUCTS, *stock_cols)
    low_stock = products.filter(
        "discontinued != 1 AND units_on_order = 0 AND units_in_stock <= reorder_level"
    )
    return low_stock.select("product_id", "units_in_stock", "reorder_level")


def product_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as discontinued, in stock, on order or sold out; null if unknown."""
    stock_cols = ["units_in_stock", "units_on_order", "discontinued"]
    availability = (
        when(col("discontinued") == 1, "discontinued")
        .when(col("units_in_stock") > 0, "in stock")
        .when(col("units_on_order") > 0, "on order")
        .when(col("units_in_stock") <= 0, "sold out")
    )
    products = Sources.from_folder(spark, data_dir).survivors(PRODUCTS, *stock_cols)
    return products.select("product_id", availability.alias("availability"))


def product_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier company and country for each product with a matching supplier."""
    sources = Sources.from_folder(spark, data_dir)
    suppliers = sources.survivors(SUPPLIERS, "company_name", "country")
    return lookup(sources.survivors(PRODUCTS, "supplier_id"), suppliers, "supplier_id")
