"""Builders for small test source tables. All names, numbers and places are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.model.entities import ENTITIES
from starmill.sources.raw import Sources

day = date.fromisoformat

Row = dict[str, object]


def _make_arrow_table(
    ddl: str, rows: Iterable[Mapping[str, object] | Sequence[object]]
) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Dates and decimals may be given as strings."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def cast_value(field: pa.Field, value: object) -> object:
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        return (
            day(value)
            if isinstance(value, str) and pa.types.is_date(field.type)
            else value
        )

    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return pa.Table.from_pylist(
        [{f.name: cast_value(f, row.get(f.name)) for f in schema} for row in row_dicts],
        schema,
    )


def make_df(
    spark: SparkSession,
    ddl: str,
    rows: Iterable[Mapping[str, object] | Sequence[object]],
) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(ddl, rows))


def make_sources(spark: SparkSession, **rows: Sequence[Row]) -> Sources:
    """Build `Sources` from rows keyed by entity name. Omitted tables are empty."""
    return Sources(
        spark,
        lambda entity: make_df(spark, entity.source.ddl, rows.get(entity.name, [])),
    )


def write_sources(output_dir: Path, **rows: Sequence[Row]) -> str:
    for entity in ENTITIES:
        table = _make_arrow_table(entity.source.ddl, rows.get(entity.name, []))
        pq.write_table(table, output_dir / f"{entity.source.name}.parquet")
    return str(output_dir)


def listed(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), converting dates and decimals to strings."""

    def normalize_value(value: object) -> object:
        return str(value) if isinstance(value, date | Decimal) else value

    collected = (
        tuple(map(normalize_value, row))
        for row in rows.select(*columns or ["*"]).collect()
    )
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def order(order_id: int, **overrides: object) -> Row:
    order_date = overrides.get("order_date") or "2024-03-01"
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "employee_id": 1,
        "order_date": order_date,
        "required_date": "2024-03-28",
        "shipped_date": order_date,
        "ship_via": 1,
        "freight": "5.00",
        "ship_country": "France",
        "received_date": "2024-01-01",
    } | overrides


def line(
    order_id: int,
    product_id: int = 1,
    price: str = "10.00",
    quantity: int = 1,
    **overrides: object,
) -> Row:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "unit_price": price,
        "quantity": quantity,
        "discount": "0",
        "received_date": "2024-01-01",
    } | overrides


def _make_master_row(defaults: Row, overrides: Row) -> Row:
    return (
        defaults
        | {"received_date": overrides.get("last_update") or "2024-01-01"}
        | overrides
    )


def make_customer(customer_id: str = "C1", **overrides: object) -> Row:
    defaults = {
        "company_name": f"Firm {customer_id}",
        "contact_name": "A. Buyer",
        "contact_title": "Owner",
    }
    return _make_master_row(
        {"customer_id": customer_id, **defaults, "city": "Lyon", "country": "France"},
        overrides,
    )


def make_employee(employee_id: int = 1, **overrides: object) -> Row:
    defaults = {"first_name": "Sam", "last_name": "Seller", "birth_date": "1980-05-05"}
    return _make_master_row(
        {
            "employee_id": employee_id,
            **defaults,
            "hire_date": "2010-01-04",
            "country": "UK",
        },
        overrides,
    )


def make_product(product_id: int = 1, **overrides: object) -> Row:
    defaults = {
        "product_name": f"Tea {product_id}",
        "unit_price": "10.00",
        "discontinued": 0,
    }
    return _make_master_row(
        {"product_id": product_id, **defaults, "supplier_id": 1, "category_id": 1},
        overrides,
    )


def make_supplier(supplier_id: int = 1, **overrides: object) -> Row:
    defaults = {"company_name": "Leaf Works", "contact_name": "B. Grower"}
    return _make_master_row(
        {"supplier_id": supplier_id, **defaults, "country": "Japan"}, overrides
    )


def make_shipper(shipper_id: int = 1, **overrides: object) -> Row:
    return _make_master_row(
        {"shipper_id": shipper_id, "company_name": "Swift Carts"}, overrides
    )


def make_category(category_id: int = 1, **overrides: object) -> Row:
    return _make_master_row(
        {"category_id": category_id, "category_name": "Teas"}, overrides
    )


def make_master_data(**rows: Sequence[Row]) -> dict[str, Sequence[Row]]:
    """Return one row per master table, enough to load a default order into the fact table.

    Tables passed in `rows` are added to the result, replacing any default of the same name.
    """
    return {
        "customers": [make_customer()],
        "employees": [make_employee()],
        "products": [make_product()],
        "suppliers": [make_supplier()],
        "shippers": [make_shipper()],
        "categories": [make_category()],
    } | rows
