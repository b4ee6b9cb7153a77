"""Test that row IDs are assigned during streaming ingestion into bronze."""

from __future__ import annotations

from starmill.model.entities import BRONZE_ROW, ORDER_DETAILS
from starmill.streaming.inbox import Inbox
from starmill.streaming.landing import BronzeIngestion
from tests.support.rows import line, listed, make_sources
from tests.support.writes import recorded_writes


def test_duplicates_get_unique_ids_across_batches_without_staging_write(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, str(tmp_path))
    job = BronzeIngestion(warehouse, ORDER_DETAILS)
    duplicates_df = make_sources(spark, order_details=[line(1)] * 3)[ORDER_DETAILS]
    with recorded_writes(lambda df, _: df.columns) as written_columns:
        for _ in range(2):
            inbox.deliver(ORDER_DETAILS, duplicates_df)
            job.start(inbox).awaitTermination()
    ids = listed(warehouse.latest().read(ORDER_DETAILS.bronze), BRONZE_ROW.name)
    assert len(ids) == len(set(ids)) == 6
    assert not any("_slot" in columns for columns in written_columns)
