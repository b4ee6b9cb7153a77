"""The segment dimension: each customer's latest recency, frequency and monetary (RFM) segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmill.analytics import rfm
from starmill.analytics.sales import StoredSales
from starmill.model.star import CUSTSEGMENT_DIM
from starmill.operators.merge import upsert
from starmill.operators.numbering import assign_keys
from starmill.sources.warehouse import Transaction


def upsert_segments(txn: Transaction, segments: DataFrame, as_of: date) -> None:
    """Upsert customer segments into the dimension.

    Existing customers keep their surrogate key. Those missing from `segments` are left unchanged.
    """
    surrogate_key = CUSTSEGMENT_DIM.surrogate
    txn.create([CUSTSEGMENT_DIM])
    batch = segments.select(
        lit(None).cast("bigint").alias(surrogate_key),
        col("customer_id").alias("customerid"),
        col("segment_name").alias("segmentname"),
        lit(as_of).alias("first_run"),
        lit(as_of).alias("last_run"),
    )
    merged = upsert(
        txn.read(CUSTSEGMENT_DIM), batch, ["customerid"], [surrogate_key, "first_run"]
    )
    keyed_segments = assign_keys(merged, surrogate_key, txn.last_key(CUSTSEGMENT_DIM))
    txn.replace(CUSTSEGMENT_DIM, keyed_segments, checked=f"last_run = DATE '{as_of}'")


def load(txn: Transaction, as_of: date) -> None:
    """Compute customer segments from the current fact rows and upsert them."""
    upsert_segments(txn, rfm.segments(StoredSales(txn, as_of)), as_of)
