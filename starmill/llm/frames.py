"""Helpers for adding operator results to a DataFrame while preserving its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, transform

from starmill.runtime.staging import stage, staging_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each query in this context finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared staging directory with shuffle file cleanup enabled."""
    with releasing_shuffles(rows.sparkSession):
        return stage(rows)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate staging and shuffle files."""
    outer_context = copy_context()
    with staging_scope(spark), releasing_shuffles(spark):
        return outer_context.run(settle, compute())


def get_unused_column_name(rows: DataFrame) -> str:
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a column, overwriting any column of the same name."""
    temp_col = get_unused_column_name(rows)
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def get_keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return `text` keyed by (`doc`, `variant`), dropping rows with a null id or text.

    `variant` is a hash of the text, used to distinguish and order rows that share an id.
    """
    doc_id = col(id_col)
    text = col(text_col).cast("string")
    return documents.filter(doc_id.isNotNull() & text.isNotNull()).select(
        doc_id.cast("long").alias("doc"),
        F.hash(text).alias("variant"),
        text.alias("text"),
    )


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    id_col: str,
    text_col: str,
    build_output: Callable[[Column], Column],
) -> DataFrame:
    """Left join `results` to `documents` and add the struct fields returned by `build_output`.

    `build_output` receives the matching result row as a struct, or null if there is no match.

    `results` must be unique on the `get_keyed_texts` key. It grows with the corpus and is far
    larger in memory than on disk, so it is never broadcast. Staging lets Spark split skewed keys.
    """
    temp_col = get_unused_column_name(documents)
    result = col(temp_col)
    packed_df = settle(results).select(struct("*").alias(temp_col)).hint("merge")
    condition = (col(id_col).cast("long") == result["doc"]) & (
        F.hash(col(text_col).cast("string")) == result["variant"]
    )
    return with_struct_fields(
        documents.join(packed_df, condition, "left"), build_output(result)
    ).drop(temp_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it in a loop."""
    return transform(array(value), lambda x: func(x))[0]
