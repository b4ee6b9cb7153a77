"""Helpers for running this package's Python code on executors in bounded-size batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmill.runtime.files import create_file
from starmill.runtime.staging import new_staging_path

CHUNK_BYTES = 1 << 20
_ROW_BATCH_SIZE = 256

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors once per SparkContext, so it need not be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, module in _iter_modules(files("starmill"), "starmill"):
            archive.writestr(name, module.read_bytes())
    zip_path = f"{new_staging_path(spark, 'library')}.zip"
    create_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_library.add(spark.sparkContext)


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def release_memory() -> None:
    """Release this process's unused memory to the operating system.

    Spark keeps idle Python workers alive and reuses them in rotation. Each would otherwise retain
    its peak allocation, and those peaks add up over the stages of a job.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_with_memory_release(batches: Iterator[Any]) -> Iterator[Any]:
    """Yield each batch and call `release_memory` after it has been processed."""
    for batch in batches:
        yield batch
        del batch
        release_memory()


def chunk_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Yield row slices whose `sizes` sum to at most `limit`. An oversized row gets its own slice."""
    cumulative_sizes = np.concatenate(
        [[0], np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts), limit)


def make_text_udf(
    spark: SparkSession, func: Callable[[str], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to each text, treating null as an empty string."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            for chunk in chunk_texts(texts):
                yield pa.array(
                    [func(text) for text in texts[chunk].to_pylist()], arrow_type
                )

    return lambda text: apply(sanitize_text(text))


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` per row, passing Arrow scalars as keyword arguments."""

    def map_rows(**columns: pa.Array) -> list[Any]:
        return [func(**dict(zip(columns, row))) for row in zip(*columns.values())]

    return make_batch_udf(map_rows, return_type)


def make_batch_udf(
    func: Callable[..., list[Any]], return_type: str
) -> Callable[..., Column]:
    """Like `make_row_udf`, but `func` takes small Arrow arrays and returns one result per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            names = [field.name for field in batch.type]
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                columns = batch[start : start + _ROW_BATCH_SIZE].flatten()
                yield pa.array(func(**dict(zip(names, columns))), arrow_type)

    return lambda **columns: apply(
        struct(*(c.alias(name) for name, c in columns.items()))
    )


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))
