"""SCD Type 2 product history, maintained from a change stream."""

from __future__ import annotations

from starmill.analytics.history import get_daily_versions
from starmill.model.entities import PRODUCTS
from starmill.model.table import Table, partition_by_id_range, validity_columns
from starmill.operators.history import with_valid_to
from starmill.operators.merge import compute_change_set
from starmill.sources.warehouse import Transaction
from starmill.streaming.job import MicroBatch, StreamJob

# Source date columns are stored too, so later rows for the same day can be ranked against them.
PRODUCT_HISTORY = Table(
    "live",
    "product_history",
    (*PRODUCTS.source.fields, *validity_columns()),
    key=("product_id", "valid_from"),
    slicing=partition_by_id_range("product_id"),
)


class ProductHistory(StreamJob):
    """Maintains one version per product and effective date.

    A late-arriving change shortens the validity interval of the preceding version.
    """

    name = "product_history"
    reads = {PRODUCTS: PRODUCTS.source.columns}
    tables = (PRODUCT_HISTORY,)

    def update(self, txn: Transaction, batch: MicroBatch) -> None:
        incoming_df = batch[PRODUCTS].select(*PRODUCTS.source.columns)
        existing_df = txn.among(PRODUCT_HISTORY, incoming_df.select(*PRODUCTS.key))
        combined_df = existing_df.select(*incoming_df.columns).union(incoming_df)
        versions_df = with_valid_to(
            get_daily_versions(combined_df, PRODUCTS), PRODUCTS.key
        )
        txn.merge(PRODUCT_HISTORY, compute_change_set(existing_df, versions_df))
