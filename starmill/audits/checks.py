"""Full-table constraint checks. Reports also include tables with no violations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.model.entities import (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starmill.model.star import GOLD_FOREIGN_KEYS, GOLD_TABLES
from starmill.model.table import Table
from starmill.operators.constraints import (
    count_key_violations,
    count_nulls,
    count_orphans,
    count_surrogate_key_violations,
    count_length_violations,
)
from starmill.operators.frames import prepend_literal_columns, union_all
from starmill.operators.skew import are_many
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Snapshot

# Source columns that are nullable in bronze but required by a downstream layer.
DOWNSTREAM_REQUIRED_COLUMNS = {
    ORDERS: ["customer_id", "order_date"],
    ORDER_DETAILS: ["discount"],
    CUSTOMERS: ["contact_name"],
    SUPPLIERS: ["contact_name"],
}

# Source foreign keys, as (child entity, column, parent entity).
SOURCE_FOREIGN_KEYS = (
    (ORDERS, "customer_id", CUSTOMERS),
    (ORDERS, "employee_id", EMPLOYEES),
    (ORDERS, "ship_via", SHIPPERS),
    (ORDER_DETAILS, "order_id", ORDERS),
    (ORDER_DETAILS, "product_id", PRODUCTS),
    (PRODUCTS, "supplier_id", SUPPLIERS),
    (PRODUCTS, "category_id", CATEGORIES),
    (EMPLOYEES, "reports_to", EMPLOYEES),
)


def nulls(sources: Sources) -> DataFrame:
    """Count nulls in each source column that is required by any layer."""
    sources.open(ENTITIES)
    return union_all(
        prepend_literal_columns(
            count_nulls(
                sources[e], e.source.required + DOWNSTREAM_REQUIRED_COLUMNS.get(e, [])
            ),
            entity=e.name,
        )
        for e in ENTITIES
    )


def widths(sources: Sources) -> DataFrame:
    """Count source strings that exceed their column's declared maximum length."""
    constrained_entities = [entity for entity in ENTITIES if entity.source.widths]
    sources.open(constrained_entities)
    return union_all(
        prepend_literal_columns(
            count_length_violations(sources[entity], entity.source.widths),
            entity=entity.name,
        )
        for entity in constrained_entities
    )


def source_primary_keys(sources: Sources) -> DataFrame:
    """Count null and duplicate natural keys in each source."""
    sources.open(ENTITIES)
    return union_all(
        prepend_literal_columns(
            count_key_violations(sources[entity], entity.key),
            table_name=entity.source.name,
        )
        for entity in ENTITIES
    )


def gold_primary_keys(snapshot: Snapshot) -> DataFrame:
    """Count null and duplicate surrogate keys across all stored row versions."""

    def count_violations(table: Table) -> DataFrame:
        if table.key == (table.surrogate,) and are_many(snapshot.added_rows(table)):
            return count_surrogate_key_violations(snapshot.read(table), table.surrogate)
        return count_key_violations(snapshot.read(table), table.key)

    return union_all(
        prepend_literal_columns(count_violations(table), table_name=table.name)
        for table in GOLD_TABLES
    )


def source_foreign_keys(sources: Sources) -> DataFrame:
    """Count orphaned source rows, whose foreign key matches no row in the parent source."""
    sources.open(ENTITIES)
    return union_all(
        prepend_literal_columns(
            count_orphans(sources[child], column, sources[parent], parent.key[0]),
            table_name=child.source.name,
            column_name=column,
        )
        for child, column, parent in SOURCE_FOREIGN_KEYS
    )


def gold_foreign_keys(snapshot: Snapshot) -> DataFrame:
    """Count orphaned dimension rows for each gold foreign key."""
    return union_all(
        prepend_literal_columns(
            count_orphans(
                snapshot.read(fk.child),
                fk.column,
                snapshot.read(fk.parent),
                fk.parent_column,
            ),
            table_name=fk.child.name,
            column_name=fk.column,
        )
        for fk in GOLD_FOREIGN_KEYS
    )
