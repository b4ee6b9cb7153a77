"""Listing a table's partition directories does not trigger a Spark job."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from starmill.runtime.files import read_parquet
from starmill.runtime.parallel import run_in_parallel


def test_listing_100_partitions_triggers_no_spark_job(spark, tmp_path):
    paths = [str(tmp_path / str(i)) for i in range(100)]
    for i, path in enumerate(paths):
        pq.write_to_dataset(pa.table({"id": [i]}), path)

    def read_partitions():
        spark.sparkContext.setJobGroup("listing", "open the slices")
        return read_parquet(spark, "id bigint", paths)

    (df,) = run_in_parallel(spark, [read_partitions])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    assert df.count() == 100
