"""The tables in each warehouse layer."""

from starmill.model.entities import ENTITIES
from starmill.model.star import GOLD_TABLES
from starmill.model.table import ColumnSpec, Table

LAYERS = {
    "bronze": tuple(entity.bronze for entity in ENTITIES),
    "rejects": tuple(entity.rejects for entity in ENTITIES),
    "silver": tuple(entity.silver for entity in ENTITIES),
    "gold": GOLD_TABLES,
}

WAREHOUSE_TABLES = tuple(table for tables in LAYERS.values() for table in tables)

# One row per run and violated constraint (not null or maximum length).
BREACHES = Table(
    "audit",
    "breaches",
    (
        ColumnSpec("run_date", "date"),
        ColumnSpec("layer"),
        ColumnSpec("table_name"),
        ColumnSpec("column_name"),
        ColumnSpec("rule"),
        ColumnSpec("breaching_rows", "bigint"),
        ColumnSpec("longest", "int"),
    ),
)

# One row per initial or daily run, with its duration and row counts.
RUNS = Table(
    "audit",
    "runs",
    (
        ColumnSpec("run_date", "date"),
        ColumnSpec("since", "date"),
        ColumnSpec("seconds", "double"),
        ColumnSpec("extracted_rows", "bigint"),
        ColumnSpec("added_versions", "bigint"),
        ColumnSpec("closed_versions", "bigint"),
    ),
)
