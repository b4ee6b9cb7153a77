"""The star schema: eight dimensions and a versioned fact table at order-line grain."""

from __future__ import annotations

from dataclasses import dataclass, replace

from starmill.model.table import (
    ORDER_ID_PARTITIONING,
    FRACTION,
    PRICE_TYPE,
    REVENUE,
    TOTAL,
    ColumnSpec,
    PartitionSpec,
    Table,
    validity_columns,
)

# The surrogate key and natural key of a dimension's unknown member.
UNKNOWN_KEY = 0
NO_CATEGORY = "No Category"


def _define_gold_table(
    name: str, surrogate_key: str, *fields: ColumnSpec, key_type: str = "bigint"
) -> Table:
    key_field = ColumnSpec(surrogate_key, key_type, required=True)
    return Table(
        "gold", name, (key_field, *fields), (surrogate_key,), surrogate=surrogate_key
    )


def _define_scd2_table(
    name: str,
    surrogate_key: str,
    *fields: ColumnSpec,
    flag: str = "valid_flag",
    slicing: PartitionSpec | None = None,
) -> Table:
    return replace(
        _define_gold_table(name, surrogate_key, *fields, *validity_columns(flag)),
        flag=flag,
        slicing=slicing,
    )


COUNTRY_DIM = _define_gold_table(
    "country_dim",
    "country_dim_key",
    ColumnSpec("country_name", width=40, required=True),
    ColumnSpec("added_on", "date"),
)

DATE_DIM = _define_gold_table(
    "date_dim",
    "dwh_date_key",
    ColumnSpec("full_date", "date", required=True),
    ColumnSpec("week_day", width=10, required=True),
    ColumnSpec("week_of_month", "int", required=True),
    ColumnSpec("month", width=10, required=True),
    ColumnSpec("quarter", width=10, required=True),
    ColumnSpec("year", "int", required=True),
    key_type="int",
)

CUSTOMERS_DIM = _define_scd2_table(
    "customers_dim",
    "dwh_cust_key",
    ColumnSpec("customer_id", width=5, required=True),
    ColumnSpec("customer_name", width=40, required=True),
    ColumnSpec("customer_title", width=40),
    ColumnSpec("customer_company", width=40),
    ColumnSpec("address", width=60),
    ColumnSpec("city", width=15),
    ColumnSpec("country_id", "bigint"),
    ColumnSpec("region", width=15),
    ColumnSpec("phone", width=24),
    ColumnSpec("fax", width=24),
    ColumnSpec("postal_code", width=10),
)

# birth_date and hire_date are foreign keys to the date dimension.
EMPLOYEES_DIM = _define_scd2_table(
    "employees_dim",
    "dwh_emp_key",
    ColumnSpec("employee_id", "bigint", required=True),
    ColumnSpec("emp_name", width=50, required=True),
    ColumnSpec("title", width=30),
    ColumnSpec("birth_date", "int"),
    ColumnSpec("hire_date", "int"),
    ColumnSpec("address", width=60),
    ColumnSpec("city", width=15),
    ColumnSpec("country_id", "bigint"),
    ColumnSpec("region", width=15),
    ColumnSpec("postal_code", width=10),
    ColumnSpec("phone", width=24),
    ColumnSpec("extension", width=4),
    ColumnSpec("manager", "bigint"),
)

SUPPLIERS_DIM = _define_scd2_table(
    "suppliers_dim",
    "dwh_sup_key",
    ColumnSpec("supplier_id", "bigint", required=True),
    ColumnSpec("supplier_name", width=40, required=True),
    ColumnSpec("supplier_company", width=40),
    ColumnSpec("supplier_title", width=40),
    ColumnSpec("address", width=60),
    ColumnSpec("city", width=15),
    ColumnSpec("region", width=15),
    ColumnSpec("country_id", "bigint"),
    ColumnSpec("postal_code", width=10),
    ColumnSpec("phone", width=24),
    ColumnSpec("fax", width=24),
)

# supplier_id is a natural key, so a new supplier version does not create new product versions.
PRODUCTS_DIM = _define_scd2_table(
    "products_dim",
    "dwh_pro_key",
    ColumnSpec("product_id", "bigint", required=True),
    ColumnSpec("product_name", width=40, required=True),
    ColumnSpec("supplier_id", "bigint"),
    ColumnSpec("quantity_per_unit", width=20),
    ColumnSpec("unit_price", PRICE_TYPE),
    ColumnSpec("units_in_stock", "int"),
    ColumnSpec("units_on_order", "int"),
    ColumnSpec("reorder_level", "int"),
    ColumnSpec("discontinued", "int"),
    ColumnSpec("category_id", "bigint"),
    ColumnSpec("category_name", width=15),
)

SHIPPERS_DIM = _define_scd2_table(
    "shippers_dim",
    "dwh_ship_key",
    ColumnSpec("shipper_id", "bigint", required=True),
    ColumnSpec("company_name", width=40, required=True),
    ColumnSpec("phone", width=24),
)

CUSTSEGMENT_DIM = _define_gold_table(
    "custsegment_dim",
    "dwh_custseg_key",
    ColumnSpec("customerid", width=10),
    ColumnSpec("segmentname", width=50),
    ColumnSpec("first_run", "date"),
    ColumnSpec("last_run", "date"),
)

# order_id and source_product_id are natural keys. All other ids and the order's three dates
# are surrogate keys. shipping_cost repeats the whole order's freight on each line.
ORDERS_FACT = _define_scd2_table(
    "orders_fact",
    "dwh_order_key",
    ColumnSpec("order_id", "bigint", required=True),
    ColumnSpec("source_product_id", "bigint"),
    ColumnSpec("customer_id", "bigint", required=True),
    ColumnSpec("employee_id", "bigint"),
    ColumnSpec("shipper_id", "bigint"),
    ColumnSpec("product_id", "bigint"),
    ColumnSpec("country_id", "bigint"),
    ColumnSpec("order_date", "int", required=True),
    ColumnSpec("required_date", "int"),
    ColumnSpec("shipped_date", "int"),
    ColumnSpec("shipping_cost", PRICE_TYPE),
    ColumnSpec("unit_price", PRICE_TYPE),
    ColumnSpec("quantity", "int"),
    ColumnSpec("discount", FRACTION),
    ColumnSpec("revenue", REVENUE),
    ColumnSpec("delivery_status", width=15, required=True),
    flag="is_valid",
    slicing=ORDER_ID_PARTITIONING,
)

# Current fact rows aggregated per customer version, with the date key of the latest order.
CUSTOMER_TOTALS = Table(
    "marts",
    "customer_totals",
    (
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("order_date", "int"),
        ColumnSpec("fact_rows", "bigint"),
        ColumnSpec("revenue", TOTAL),
    ),
)

GOLD_TABLES = (
    COUNTRY_DIM,
    DATE_DIM,
    CUSTOMERS_DIM,
    EMPLOYEES_DIM,
    SUPPLIERS_DIM,
    PRODUCTS_DIM,
    SHIPPERS_DIM,
    CUSTSEGMENT_DIM,
    ORDERS_FACT,
)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null `child.column` value exists in `parent.parent_column`."""

    child: Table
    column: str
    parent: Table
    parent_column: str


GOLD_FOREIGN_KEYS = (
    ForeignKey(CUSTOMERS_DIM, "country_id", COUNTRY_DIM, "country_dim_key"),
    ForeignKey(EMPLOYEES_DIM, "country_id", COUNTRY_DIM, "country_dim_key"),
    ForeignKey(SUPPLIERS_DIM, "country_id", COUNTRY_DIM, "country_dim_key"),
    ForeignKey(EMPLOYEES_DIM, "birth_date", DATE_DIM, "dwh_date_key"),
    ForeignKey(EMPLOYEES_DIM, "hire_date", DATE_DIM, "dwh_date_key"),
    ForeignKey(PRODUCTS_DIM, "supplier_id", SUPPLIERS_DIM, "supplier_id"),
)
