"""Load the date, country and five SCD Type 2 dimensions, using the current silver data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, when, year

from starmill.functions import dates
from starmill.functions.text import country_match_key, full_name
from starmill.model.entities import (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
    Entity,
)
from starmill.model.star import (
    COUNTRY_DIM,
    CUSTOMERS_DIM,
    DATE_DIM,
    EMPLOYEES_DIM,
    NO_CATEGORY,
    PRODUCTS_DIM,
    SHIPPERS_DIM,
    SUPPLIERS_DIM,
    UNKNOWN_KEY,
)
from starmill.model.table import Table
from starmill.operators.frames import create_single_row_df, union_all
from starmill.operators.joins import (
    MAX_BROADCAST_IDS,
    broadcast_ids_if_small,
    lookup,
    semi_join_any,
)
from starmill.operators.merge import (
    to_insert_changes,
    find_new_rows,
    merge_scd2_on_change,
)
from starmill.operators.numbering import assign_keys
from starmill.operators.periods import days
from starmill.runtime.staging import stage
from starmill.sources.warehouse import Transaction, Snapshot

# The source columns that populate the country dimension.
COUNTRY_COLUMNS = {
    CUSTOMERS: "country",
    EMPLOYEES: "country",
    SUPPLIERS: "country",
    ORDERS: "ship_country",
}


def build_calendar(
    spark: SparkSession,
    first: date = dates.CALENDAR_START,
    last: date = dates.CALENDAR_END,
) -> DataFrame:
    """Build the date dimension: one row per day, with its date key and calendar attributes."""
    day = col("full_date")
    return days(spark, first, last, "full_date").select(
        dates.to_date_key(day).alias("dwh_date_key"),
        day,
        dates.weekday_name(day).alias("week_day"),
        dates.week_of_month(day).alias("week_of_month"),
        dates.month_name(day).alias("month"),
        dates.quarter_label(day).alias("quarter"),
        year(day).alias("year"),
    )


def load_calendar(txn: Transaction) -> None:
    """Populate the date dimension if it is empty. It never changes afterwards."""
    if not txn.last_load(DATE_DIM):
        txn.replace(DATE_DIM, build_calendar(txn.spark))


def deduplicate_countries(name_dfs: Iterable[DataFrame]) -> DataFrame:
    """Deduplicate countries across one-column DataFrames, keeping the spelling that sorts first."""
    names = union_all(df.toDF("name") for df in name_dfs).filter("name IS NOT NULL")
    deduplicated = names.groupBy(country_match_key("name")).agg(
        F.min("name").alias("country_name")
    )
    return deduplicated.select("country_name")


def load_countries(txn: Transaction, as_of: date) -> None:
    """Insert new countries. Only silver rows added since the last load can contain any."""
    since = txn.last_load(COUNTRY_DIM)
    countries = deduplicate_countries(
        txn.current(entity.silver, since=since).select(column)
        for entity, column in COUNTRY_COLUMNS.items()
    )
    new_countries = find_new_rows(
        txn.added(COUNTRY_DIM), countries, [country_match_key("country_name")]
    )
    inserts = to_insert_changes(new_countries.withColumn("added_on", lit(as_of)))
    last_key = txn.last_key(COUNTRY_DIM)
    txn.merge(
        COUNTRY_DIM,
        assign_keys(inserts, COUNTRY_DIM.surrogate, last_key, ["country_name"]),
    )


def with_country(rows: DataFrame, column: str, countries: DataFrame) -> DataFrame:
    """Left join `countries` on the country name in `column`, ignoring case."""
    keyed_countries = countries.withColumn(
        "_country", country_match_key("country_name")
    )
    keyed_rows = rows.withColumn("_country", country_match_key(column))
    return lookup(keyed_rows, keyed_countries, "_country", "left").drop("_country")


def with_country_id(rows: DataFrame, column: str, snapshot: Snapshot) -> DataFrame:
    countries = snapshot.added(COUNTRY_DIM).selectExpr(
        "country_name", "country_dim_key AS country_id"
    )
    return with_country(rows, column, countries).drop("country_name")


def has_country() -> Column:
    """Return the eligibility filter for the customer and supplier dimensions."""
    return col("country").isNotNull()


def has_country_and_dates() -> Column:
    """Return the eligibility filter for the employee dimension."""
    birth_date = col("birth_date")
    hire_date = col("hire_date")
    return has_country() & dates.in_calendar(birth_date) & dates.in_calendar(hire_date)


def filter_products_with_supplier(
    products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the eligible products: those whose supplier is in the supplier dimension."""
    return lookup(products, suppliers.select("supplier_id"), "supplier_id", "semi")


def with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Denormalize the category into each product, defaulting to 'No Category' if unmatched."""
    category_lookup = categories.selectExpr(
        "category_id", "category_name", "true AS _known"
    )
    is_matched = col("_known")
    denormalized = lookup(products, category_lookup, "category_id", "left").withColumns(
        {
            "category_id": when(is_matched, col("category_id")).otherwise(UNKNOWN_KEY),
            "category_name": when(is_matched, col("category_name")).otherwise(
                NO_CATEGORY
            ),
        }
    )
    return denormalized.drop("_known")


def _prepare_companies(snapshot: Snapshot, silver: DataFrame, prefix: str) -> DataFrame:
    renamed = silver.filter(has_country()).withColumnsRenamed(
        {
            "contact_name": f"{prefix}_name",
            "contact_title": f"{prefix}_title",
            "company_name": f"{prefix}_company",
        }
    )
    return with_country_id(renamed, "country", snapshot)


def _prepare_customers(snapshot: Snapshot, since: int) -> DataFrame:
    return _prepare_companies(
        snapshot, snapshot.current(CUSTOMERS.silver, since=since), "customer"
    )


def _prepare_suppliers(snapshot: Snapshot, since: int) -> DataFrame:
    return _prepare_companies(
        snapshot, snapshot.current(SUPPLIERS.silver, since=since), "supplier"
    )


def _prepare_employees(snapshot: Snapshot, since: int) -> DataFrame:
    eligible = snapshot.current(EMPLOYEES.silver, since=since).filter(
        has_country_and_dates()
    )
    return with_country_id(eligible, "country", snapshot).withColumns(
        {
            "emp_name": full_name(col("first_name"), col("last_name")),
            "birth_date": dates.to_date_key(col("birth_date")),
            "hire_date": dates.to_date_key(col("hire_date")),
            "phone": col("home_phone"),
            "manager": coalesce("reports_to", lit(UNKNOWN_KEY)),
        }
    )


def _prepare_products(snapshot: Snapshot, since: int) -> DataFrame:
    """Prepare products of loaded or eligible suppliers, so both dimensions can load in parallel."""
    products = (
        stage(find_affected_products(snapshot, since))
        if since
        else snapshot.current(PRODUCTS.silver)
    )
    eligible = snapshot.current(SUPPLIERS.silver).filter(has_country())
    suppliers = (
        rows.select("supplier_id") for rows in (snapshot.added(SUPPLIERS_DIM), eligible)
    )
    return with_category(
        filter_products_with_supplier(products, union_all(suppliers)),
        snapshot.read(CATEGORIES.silver),
    )


def find_affected_products(snapshot: Snapshot, since: int) -> DataFrame:
    """Return the current silver products whose dimension row may have changed after load `since`.

    Either the product or its supplier changed, or its category name is missing or different in the
    dimension.
    """
    stored_names = (
        snapshot.current(PRODUCTS_DIM)
        .groupBy("category_id")
        .agg(collect_set(array("category_name")).alias("names"))
    )
    categories = lookup(
        snapshot.read(CATEGORIES.silver), stored_names, "category_id", "left"
    )
    renamed = categories.filter("NOT names <=> array(array(category_name))").select(
        "category_id"
    )

    def get_changed_ids(entity: Entity) -> DataFrame:
        ids = snapshot.current(entity.silver, since=since).select(*entity.key)
        return broadcast_ids_if_small(ids, snapshot.added_rows(entity.silver, since))

    changed_ids = {
        "product_id": get_changed_ids(PRODUCTS),
        "supplier_id": get_changed_ids(SUPPLIERS),
        "category_id": broadcast_ids_if_small(
            renamed, snapshot.added_rows(CATEGORIES.silver)
        ),
    }
    return semi_join_any(snapshot.current(PRODUCTS.silver), changed_ids)


def _prepare_shippers(snapshot: Snapshot, since: int) -> DataFrame:
    return snapshot.current(SHIPPERS.silver, since=since)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension for one entity.

    `members` returns the desired current rows, at least for the ids whose silver row changed after
    a given load. `unknown_member` holds the attributes of the row for missing ids, if any.
    """

    table: Table
    entity: Entity
    natural_id: str
    members: Callable[[Snapshot, int], DataFrame]
    unknown_member: Mapping[str, str] = field(default_factory=dict)

    @property
    def tracked(self) -> list[str]:
        untracked = (
            self.table.surrogate,
            self.natural_id,
            "valid_from",
            "valid_to",
            "valid_flag",
        )
        return [name for name in self.table.columns if name not in untracked]


CUSTOMER = Dimension(CUSTOMERS_DIM, CUSTOMERS, "customer_id", _prepare_customers)
EMPLOYEE = Dimension(
    EMPLOYEES_DIM, EMPLOYEES, "employee_id", _prepare_employees, {"emp_name": "NE"}
)
SUPPLIER = Dimension(SUPPLIERS_DIM, SUPPLIERS, "supplier_id", _prepare_suppliers)
PRODUCT = Dimension(
    PRODUCTS_DIM, PRODUCTS, "product_id", _prepare_products, {"product_name": "NP"}
)
SHIPPER = Dimension(SHIPPERS_DIM, SHIPPERS, "shipper_id", _prepare_shippers)


def load_dimension(txn: Transaction, as_of: date, dimension: Dimension) -> None:
    """Add a version for each new or changed id. Ids missing from the source are left unchanged."""
    table = dimension.table
    natural_id = dimension.natural_id
    members = dimension.members(txn, txn.last_load(table))
    # Semi join first: an outer join would shuffle the whole dimension, even for a few members.
    ids = members.select(natural_id)
    max_id_count = txn.added_rows(dimension.entity.silver)
    if max_id_count > MAX_BROADCAST_IDS and txn.added_rows(table):
        max_id_count = ids.count()
    ids = broadcast_ids_if_small(ids, max_id_count)
    current = lookup(txn.current(table), ids, natural_id, "semi", null_safe=True)
    changes = merge_scd2_on_change(
        current,
        members,
        [natural_id],
        dimension.tracked,
        as_of,
        surrogate=table.surrogate,
    )
    keyed_changes = assign_keys(changes, table.surrogate, txn.last_key(table))
    if dimension.unknown_member and not txn.last_load(table):
        ids = {table.surrogate: UNKNOWN_KEY, natural_id: UNKNOWN_KEY}
        unknown_member = create_single_row_df(
            txn.spark, table, **ids, **dimension.unknown_member
        )
        keyed_changes = keyed_changes.unionByName(to_insert_changes(unknown_member))
    txn.merge(table, keyed_changes)
