"""Read-only access to the eight raw source tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unbase64

from starmill.model.entities import LAST_UPDATE, RECEIVED_DATE, Entity
from starmill.model.table import Table
from starmill.operators.survivors import survivors
from starmill.runtime.parallel import run_in_parallel

FILE_FORMATS = ("parquet", "orc", "json", "csv")

# Options for CSV database exports. With a null marker that never occurs in the data, an unquoted
# empty field is still read as null, while a quoted one stays an empty string.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": "\0",
    "mode": "FAILFAST",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


class Sources:
    """Lazily opened source tables, conformed to their declared schemas.

    `reader` may use any Spark data source, including JDBC.
    """

    def __init__(
        self, spark: SparkSession, reader: Callable[[Entity], DataFrame]
    ) -> None:
        self.spark = spark
        self._open = cache(
            lambda entity: conform_to_schema(reader(entity), entity.source)
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, base_path: str, file_format: str = "parquet"
    ) -> Sources:
        """Read tables from files or directories named like `<base_path>/src_orders.parquet`."""
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"unknown format {file_format!r}; choose from {FILE_FORMATS}"
            )
        return cls(
            spark,
            lambda entity: _read_files(spark, base_path, entity.source, file_format),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read catalog tables or views named like `<database>.src_orders`."""
        return cls(
            spark, lambda entity: spark.table(f"{database}.{entity.source.name}")
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dfs: Mapping[Entity, DataFrame]
    ) -> Sources:
        return cls(spark, dfs.__getitem__)

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._open(entity)

    def open(self, entities: Iterable[Entity]) -> None:
        """Eagerly open several tables in parallel, since each requires a file listing."""
        run_in_parallel(
            self.spark, [partial(self._open, entity) for entity in entities]
        )

    def received_before(self, cutoff_date: date) -> Sources:
        """Return the sources filtered to rows received before `cutoff_date`."""
        return Sources(
            self.spark, lambda e: self[e].filter(col(RECEIVED_DATE.name) < cutoff_date)
        )

    def survivors(self, entity: Entity, *columns: str) -> DataFrame:
        """Deduplicate by key, returning the key and given raw columns of each top-ranked row."""
        return survivors(self[entity], entity.key, entity.ranking, columns)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Validate and select the declared columns, filling a missing `last_update` with nulls."""
    actual_dtypes = df.dtypes
    expected_dtypes = [(field.name, field.type) for field in table.fields]
    if actual_dtypes == expected_dtypes:
        return df
    if LAST_UPDATE in table.fields and LAST_UPDATE.name not in df.columns:
        return conform_to_schema(
            df.withColumn(LAST_UPDATE.name, lit(None).cast(LAST_UPDATE.type)), table
        )
    type_by_column = dict(actual_dtypes)
    mismatches = [
        f"{name} should be {data_type} but is {type_by_column.get(name, 'missing')}"
        for name, data_type in expected_dtypes
        if type_by_column.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")
    return df.select(*table.columns)


def _read_files(
    spark: SparkSession, base_path: str, table: Table, file_format: str
) -> DataFrame:
    path = f"{base_path}/{table.name}.{file_format}"
    if file_format == "json":
        return spark.read.json(path, schema=table.ddl, mode="FAILFAST")
    if file_format == "csv":
        return _parse_string_columns(
            spark.read.options(**_CSV_OPTIONS).csv(path), table
        )
    return spark.read.format(file_format).load(path)


def _parse_string_columns(df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to their declared types, decoding binary columns from Base64."""
    target_types = {
        field.name: field.type for field in table.fields if field.name in df.columns
    }
    return df.withColumns(
        {
            name: unbase64(name) if data_type == "binary" else df[name].cast(data_type)
            for name, data_type in target_types.items()
        }
    )
