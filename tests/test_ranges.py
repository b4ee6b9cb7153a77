"""The number of range partitions scales with the row count to keep rows per task bounded."""

from __future__ import annotations

from starmill.operators import skew
from starmill.plans.bronze import with_order_dates
from tests.support.rows import listed


def test_range_partition_count_exceeds_session_default_for_large_input(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MANY_ROWS", 1)
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 100)
    lines_df = spark.range(2000).selectExpr("id div 4 AS order_id", "id")
    orders_df = spark.range(450).selectExpr(
        "id AS order_id", "date_from_unix_date(id) AS order_date"
    )
    joined_df = with_order_dates(lines_df, orders_df)
    assert listed(joined_df) == listed(lines_df.join(orders_df, "order_id", "left"))
    assert joined_df.rdd.getNumPartitions() == 20
