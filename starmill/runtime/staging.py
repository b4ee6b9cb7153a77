"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A staged table survives executor loss and truncates lineage. It also gives Spark an accurate size
estimate, so later joins broadcast it only if it really is small. Staged tables are written without
dictionary encoding, which halves the write time and avoids underestimating their size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmill.runtime.files import TempFolder, write_parquet

_staging_scope: ContextVar[TempFolder | None] = ContextVar(
    "staging_scope", default=None
)


def get_staging_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
    return context.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the staging root."""
    return TempFolder(spark, get_staging_root(spark), prefix).location


def stage(
    rows: DataFrame, reader: SparkSession | None = None, *, compact: bool = False
) -> DataFrame:
    """Materialize `rows` as Parquet in the staging directory and read them back.

    The read uses the `reader` session if given, or the DataFrame's own. `compact` files are much
    smaller, but cause Spark to underestimate the table size by a factor of two or three.
    """
    spark = reader or rows.sparkSession
    scope = _staging_scope.get()
    path = TempFolder(
        spark, scope.location if scope else get_staging_root(spark), "stage"
    ).location
    write_parquet(rows, path, compact=compact)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged in this scope on exit. DataFrames that read them must not outlive it."""
    staging_dir = TempFolder(spark, get_staging_root(spark), "staging")
    token = _staging_scope.set(staging_dir)
    try:
        yield
    finally:
        _staging_scope.reset(token)
        staging_dir.remove()
