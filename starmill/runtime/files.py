"""File I/O for any file system Spark supports: HDFS, object storage or local disk."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmill.runtime.session import default_setting

# Only low-cardinality columns are dictionary-encoded. Parquet v2 delta-encodes the rest, which is
# very compact for increasing IDs.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 24 << 10,
}
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": False}

# With a single writer, a task must first sort its rows by partition, which spills on large inputs.
# With concurrent writers, it only sorts the rows that remain after reaching this many partitions.
_MAX_FILE_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", 128)

# Above this many directories, Spark launches a listing job with one task per directory. A large
# table has about a hundred partitions, and a load reads them several times.
_PARTITION_DISCOVERY_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold",
    256,
)


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically. Raise `FileExistsError` instead of overwriting an existing file."""
    file_system, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        file_system.delete(temp_path, False)
        raise FileExistsError(location)


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Recursively read all Parquet files under `paths`, without inferring partition columns."""
    with default_setting(spark, *_PARTITION_DISCOVERY_SETTING):
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    compact: bool = True,
) -> None:
    """Write a new directory. It needs no _SUCCESS marker, as its path is published afterwards."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        **(_COMPACT_PARQUET_OPTIONS if compact else _NO_DICTIONARY_OPTIONS),
    }
    with default_setting(rows.sparkSession, *_MAX_FILE_WRITERS_SETTING):
        rows.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )


class TempFolder:
    """A temporary directory whose unique random name makes it safe to delete after use."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self._location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"

    @property
    def location(self) -> str:
        return self._location

    def remove(self) -> None:
        file_system, path = _resolve_path(self._spark, self._location)
        file_system.delete(path, True)
