"""The eight source entities and their bronze, rejects and silver table definitions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from starmill.model.table import (
    ORDER_ID_PARTITIONING,
    FRACTION,
    PRICE_TYPE,
    ColumnSpec,
    Table,
    validity_columns,
)

LAST_UPDATE = ColumnSpec("last_update", "date")
RECEIVED_DATE = ColumnSpec("received_date", "date")

# Surrogate key that distinguishes otherwise identical bronze rows.
BRONZE_ROW = ColumnSpec("bronze_row", "bigint")

_LOG_FIELDS = (
    ColumnSpec("rejection_reason", width=255),
    ColumnSpec("rejection_timestamp", "timestamp_ntz"),
    ColumnSpec("run_date", "date"),
    ColumnSpec("conflicts_with_kept", "boolean"),
)


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """Definition of a business entity.

    `change_date` is the source column holding a row's change date, if any. `derived` lists the
    columns added in bronze. `logged` lists the columns that identify a row in the rejection log.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[ColumnSpec, ...]
    change_date: str | None
    duplicate_reason: str
    logged: tuple[str, ...]
    derived: tuple[ColumnSpec, ...] = ()
    versioned: bool = True

    def __repr__(self) -> str:
        return self.name

    @property
    def attributes(self) -> list[str]:
        """The non-key business columns."""
        return [field.name for field in self.fields if field.name not in self.key]

    @property
    def ranking(self) -> list[str]:
        """The columns, in priority order, that decide which row deduplication keeps for a key."""
        date_columns = [name for name in (self.change_date, RECEIVED_DATE.name) if name]
        return date_columns + [
            name for name in self.attributes if name not in date_columns
        ]

    @cached_property
    def source(self) -> Table:
        tracking_fields = (LAST_UPDATE,) if self.change_date == LAST_UPDATE.name else ()
        return Table(
            "source",
            f"src_{self.name}",
            (*self.fields, *tracking_fields, RECEIVED_DATE),
        )

    @cached_property
    def bronze(self) -> Table:
        fields = (*self.source.fields, *self.derived, BRONZE_ROW)
        return Table("bronze", self.name, fields, surrogate=BRONZE_ROW.name)

    @cached_property
    def rejects(self) -> Table:
        return Table(
            "rejects", self.name, (*self.bronze.pick(*self.logged), *_LOG_FIELDS)
        )

    @cached_property
    def silver(self) -> Table:
        fields = (*self.fields, *self.derived)
        if not self.versioned:
            return Table("silver", self.name, fields, self.key)
        fields = (*fields, *validity_columns())
        partition_spec = ORDER_ID_PARTITIONING if "order_id" in self.key else None
        return Table(
            "silver", self.name, fields, self.key, "valid_flag", slicing=partition_spec
        )


_COMPANY_FIELDS = (
    ColumnSpec("company_name", width=40, required=True),
    ColumnSpec("contact_name", width=30),
    ColumnSpec("contact_title", width=30),
)
_ADDRESS_FIELDS = (
    ColumnSpec("address", width=60),
    ColumnSpec("city", width=15),
    ColumnSpec("region", width=15),
    ColumnSpec("postal_code", width=10),
    ColumnSpec("country", width=15),
)
_PHONE_FIELDS = (ColumnSpec("phone", width=24), ColumnSpec("fax", width=24))

ORDERS = Entity(
    name="orders",
    key=("order_id",),
    fields=(
        ColumnSpec("order_id", "bigint", required=True),
        ColumnSpec("customer_id", width=5),
        ColumnSpec("employee_id", "bigint"),
        ColumnSpec("order_date", "date"),
        ColumnSpec("required_date", "date"),
        ColumnSpec("shipped_date", "date"),
        ColumnSpec("ship_via", "bigint"),
        ColumnSpec("freight", PRICE_TYPE),
        ColumnSpec("ship_name", width=40),
        ColumnSpec("ship_address", width=60),
        ColumnSpec("ship_city", width=15),
        ColumnSpec("ship_region", width=15),
        ColumnSpec("ship_postal_code", width=10),
        ColumnSpec("ship_country", width=15),
    ),
    change_date="order_date",
    duplicate_reason="Duplicated Order",
    logged=("order_id", "customer_id", "employee_id", "order_date", "shipped_date"),
)

ORDER_DETAILS = Entity(
    name="order_details",
    key=("order_id", "product_id"),
    fields=(
        ColumnSpec("order_id", "bigint", required=True),
        ColumnSpec("product_id", "bigint", required=True),
        ColumnSpec("unit_price", PRICE_TYPE, required=True),
        ColumnSpec("quantity", "int", required=True),
        ColumnSpec("discount", FRACTION),
    ),
    change_date=None,
    duplicate_reason="Duplicated Order",
    logged=(
        "order_id",
        "product_id",
        "unit_price",
        "quantity",
        "discount",
        "order_date",
    ),
    derived=(ColumnSpec("order_date", "date"),),
)

CUSTOMERS = Entity(
    name="customers",
    key=("customer_id",),
    fields=(
        ColumnSpec("customer_id", width=5, required=True),
        *_COMPANY_FIELDS,
        *_ADDRESS_FIELDS,
        *_PHONE_FIELDS,
    ),
    change_date="last_update",
    duplicate_reason="Duplicated Customer",
    logged=("customer_id", "company_name", "contact_name", "phone", "country"),
)

EMPLOYEES = Entity(
    name="employees",
    key=("employee_id",),
    fields=(
        ColumnSpec("employee_id", "bigint", required=True),
        ColumnSpec("last_name", width=20, required=True),
        ColumnSpec("first_name", width=10, required=True),
        ColumnSpec("title", width=30),
        ColumnSpec("title_of_courtesy", width=25),
        ColumnSpec("birth_date", "date"),
        ColumnSpec("hire_date", "date"),
        *_ADDRESS_FIELDS,
        ColumnSpec("home_phone", width=24),
        ColumnSpec("extension", width=4),
        ColumnSpec("photo", "binary"),
        ColumnSpec("notes"),
        ColumnSpec("reports_to", "bigint"),
        ColumnSpec("photo_path", width=255),
    ),
    change_date="last_update",
    duplicate_reason="Duplicated Employee",
    logged=(
        "employee_id",
        "last_name",
        "first_name",
        "title",
        "hire_date",
        "country",
        "home_phone",
    ),
)

PRODUCTS = Entity(
    name="products",
    key=("product_id",),
    fields=(
        ColumnSpec("product_id", "bigint", required=True),
        ColumnSpec("product_name", width=40, required=True),
        ColumnSpec("supplier_id", "bigint"),
        ColumnSpec("category_id", "bigint"),
        ColumnSpec("quantity_per_unit", width=20),
        ColumnSpec("unit_price", PRICE_TYPE),
        ColumnSpec("units_in_stock", "int"),
        ColumnSpec("units_on_order", "int"),
        ColumnSpec("reorder_level", "int"),
        ColumnSpec("discontinued", "int", required=True),
    ),
    change_date="last_update",
    duplicate_reason="Duplicated Product",
    logged=("product_id", "product_name", "supplier_id", "category_id"),
)

SUPPLIERS = Entity(
    name="suppliers",
    key=("supplier_id",),
    fields=(
        ColumnSpec("supplier_id", "bigint", required=True),
        *_COMPANY_FIELDS,
        *_ADDRESS_FIELDS,
        *_PHONE_FIELDS,
        ColumnSpec("homepage"),
    ),
    change_date="last_update",
    duplicate_reason="Duplicated Supplier",
    logged=(
        "supplier_id",
        "company_name",
        "contact_name",
        "contact_title",
        "postal_code",
        "phone",
    ),
)

SHIPPERS = Entity(
    name="shippers",
    key=("shipper_id",),
    fields=(
        ColumnSpec("shipper_id", "bigint", required=True),
        ColumnSpec("company_name", width=40, required=True),
        ColumnSpec("phone", width=24),
    ),
    change_date="last_update",
    duplicate_reason="Duplicated Shipper",
    logged=("shipper_id", "company_name", "phone"),
)

CATEGORIES = Entity(
    name="categories",
    key=("category_id",),
    fields=(
        ColumnSpec("category_id", "bigint", required=True),
        ColumnSpec("category_name", width=15, required=True),
        ColumnSpec("description"),
        ColumnSpec("picture", "binary"),
    ),
    change_date=None,
    duplicate_reason="Duplicated Category",
    logged=("category_id", "category_name", "description"),
    versioned=False,
)

ENTITIES = (
    ORDERS,
    ORDER_DETAILS,
    CUSTOMERS,
    EMPLOYEES,
    PRODUCTS,
    SUPPLIERS,
    SHIPPERS,
    CATEGORIES,
)
