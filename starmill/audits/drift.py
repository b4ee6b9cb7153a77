"""Detect drift between the fact table and its sources when daily extracts miss late-arriving rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from starmill.analytics.sales import SourceSales
from starmill.functions.text import country_match_key
from starmill.model.entities import ORDER_DETAILS, ORDERS, Entity
from starmill.model.star import ORDERS_FACT, UNKNOWN_KEY
from starmill.operators.bitmaps import build_bitmap, flag_in_bitmap
from starmill.plans import fact
from starmill.runtime.staging import stage
from starmill.sources.raw import Sources
from starmill.sources.warehouse import Warehouse

_COMPARED_COLUMNS = [
    *(name.replace("country_id", "country_name") for name in fact.TRACKED_COLUMNS),
    "revenue",
    "delivery_status",
]
_LINE_COLUMNS = ("product_id", *fact.MEASURES)
_HEADER_COLUMNS = [name for name in _COMPARED_COLUMNS if name not in _LINE_COLUMNS]
_SOURCE_HEADER_COLUMNS = [
    name.replace("country_name", "destination") for name in _HEADER_COLUMNS
]

# Adds a `_listed` flag indicating whether the named column's value is in a set of ids.
_MembershipMarker = Callable[[DataFrame, str], DataFrame]


def detect_fact_drift(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Return the order lines that differ between the current fact table and a full source load.

    `drift` is 'missing' if a line is only expected, 'surplus' if it is only stored, and 'stale' if
    it exists on both sides with different natural values. `changed_columns` lists the differences.

    Lines on each side are first aggregated into a 56-bit checksum per order. Only orders with
    mismatched checksums are then shuffled and compared column by column.
    """
    snapshot = warehouse.latest()
    as_of = snapshot.run_date
    stored = snapshot.current(ORDERS_FACT)
    sales = SourceSales(sources, as_of, split_orders=True)
    products = _build_membership_marker(sales.products(), "product_id")

    def normalize_for_comparison(df: DataFrame) -> DataFrame:
        resolved = fact.resolve_natural_values(df, snapshot)
        return resolved.withColumn("country_name", country_match_key("country_name"))

    flag_mismatches = _build_membership_marker(
        _find_checksum_mismatches(normalize_for_comparison(stored), sales, products),
        "order_id",
    )

    def filter_drift_candidates(df: DataFrame) -> DataFrame:
        return (
            flag_mismatches(df, "order_id")
            .filter("_listed OR order_id IS NULL")
            .drop("_listed")
        )

    def read_source(entity: Entity) -> DataFrame:
        return (
            filter_drift_candidates(sources[entity])
            if entity in (ORDERS, ORDER_DETAILS)
            else sources[entity]
        )

    return _disagreements(
        stored=normalize_for_comparison(filter_drift_candidates(stored)),
        expected=_build_expected_lines(
            SourceSales(Sources(sources.spark, read_source), as_of), products
        ),
    )


def _build_membership_marker(ids: DataFrame, name: str) -> _MembershipMarker:
    bitmap = stage(build_bitmap(ids, name))
    bitmap_row_count = bitmap.count()
    return lambda df, column: flag_in_bitmap(
        df, column, bitmap, bitmap_row_count, "_listed"
    )


def _find_checksum_mismatches(
    stored: DataFrame, sales: SourceSales, products: _MembershipMarker
) -> DataFrame:
    """Return the orders whose checksums differ, are missing on one side, or overflow.

    Each row contributes a line hash plus a header hash, avoiding a line-level join of the sources.
    """
    all_zero_sql = " AND ".join(f"{name} <=> 0" for name in _LINE_COLUMNS)
    line_hash = f"if(source_product_id IS NULL AND {all_zero_sql}, 0, {_null_safe_hash_sql('source_product_id', *_LINE_COLUMNS)})"
    header_hash = _null_safe_hash_sql(*_HEADER_COLUMNS)
    stored_checksums = stored.groupBy("order_id").agg(
        expr(f"try_sum({line_hash} + {header_hash}) AS held")
    )
    headers = _align_headers_to_fact(sales.orders("order_id", *_SOURCE_HEADER_COLUMNS))
    lines_by_order = _resolve_product_id(sales.all_lines(), products).groupBy(
        "order_id"
    )
    line_checksums = lines_by_order.agg(
        expr(f"try_sum({line_hash}) AS lines"), expr("count(*) AS line_count")
    )
    expected_checksum = "if(line_count IS NULL, header, try_add(lines, try_multiply(header, line_count)))"
    return (
        headers.selectExpr("order_id", f"{header_hash} AS header")
        .join(line_checksums, "order_id", "left")
        .join(stored_checksums, "order_id", "full")
        .filter(f"coalesce(held != {expected_checksum}, true)")
    )


def _null_safe_hash_sql(*columns: str) -> str:
    """Return SQL for a hash truncated to 56 bits to leave headroom for summing.

    Null indicators are hashed too, because `xxhash64` skips null inputs.
    """
    return f"shiftright(xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)}), 8)"


def _disagreements(**sides: DataFrame) -> DataFrame:
    """Diff stored and expected rows in one line-level aggregation, avoiding skew from large orders."""
    stored, expected = (
        df.select(*fact.GRAIN, struct(*_COMPARED_COLUMNS).alias(side))
        for side, df in sides.items()
    )
    pairs = (
        stored.unionByName(expected, allowMissingColumns=True)
        .groupBy(*fact.GRAIN)
        .agg(*(F.max(side).alias(side) for side in sides))
    )
    changed_columns = concat_ws(
        ",", *(when(_column_differs(name), name) for name in _COMPARED_COLUMNS)
    )
    drift = (
        when(col("stored").isNull(), "missing")
        .when(col("expected").isNull(), "surplus")
        .when(changed_columns != "", "stale")
    )
    return pairs.filter(drift.isNotNull()).select(
        *fact.GRAIN,
        drift.alias("drift"),
        when(drift == "stale", changed_columns).alias("changed_columns"),
        *(col(f"{side}.revenue").alias(f"{side}_revenue") for side in sides),
    )


def _build_expected_lines(sales: SourceSales, products: _MembershipMarker) -> DataFrame:
    lines = sales.lines(
        *fact.GRAIN, *fact.MEASURES, *_SOURCE_HEADER_COLUMNS, empty_orders=True
    )
    return _resolve_product_id(_align_headers_to_fact(lines), products)


def _align_headers_to_fact(headers: DataFrame) -> DataFrame:
    return headers.withColumnRenamed("destination", "country_name").fillna(
        {"employee_id": UNKNOWN_KEY}
    )


def _resolve_product_id(lines: DataFrame, products: _MembershipMarker) -> DataFrame:
    product_id = expr(f"if(_listed, source_product_id, {UNKNOWN_KEY})")
    return products(lines, "source_product_id").withColumn("product_id", product_id)


def _column_differs(name: str) -> Column:
    return ~col(f"stored.{name}").eqNullSafe(col(f"expected.{name}"))
