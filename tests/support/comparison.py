"""Compare Spark results with SQL run by DuckDB on the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa

from starmill.model.entities import ENTITIES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for entity in ENTITIES:
        name = entity.source.name
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection


def assert_same_rows(
    connection: duckdb.DuckDBPyConnection, actual: pa.Table, reference_sql: str
) -> None:
    """Assert equal schemas and rows, ignoring row order and rounding doubles to nine decimals."""
    connection.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {reference_sql}")
    connection.register("actual", actual)
    schemas = [
        [
            (name, data_type)
            for name, data_type, *_ in connection.sql(f"DESCRIBE {table}").fetchall()
        ]
        for table in ("actual", "expected")
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas[0]} and {schemas[1]}"

    columns = ", ".join(
        f'round("{name}", 9)' if data_type == "DOUBLE" else f'"{name}"'
        for name, data_type in schemas[0]
    )
    unexpected, missing = (
        connection.sql(
            f"SELECT {columns} FROM {a} EXCEPT ALL SELECT {columns} FROM {b}"
        ).fetchall()
        for a, b in (("actual", "expected"), ("expected", "actual"))
    )
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=str)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )
