"""Partitioned writes use concurrent file writers to avoid a sort and the resulting spill."""

from __future__ import annotations

import pytest

from starmill.runtime.files import write_parquet
from starmill.runtime.session import default_setting
from tests.support.rows import listed
from tests.support.writes import recorded_writes

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("partitions", [3, 140])
def test_concurrent_writers_handle_partition_counts_below_and_above_limit(
    spark, tmp_path, partitions
):
    session = spark.newSession()
    path = str(tmp_path / "table")
    df = session.range(0, 420, 1, 1).selectExpr("id", f"int(id % {partitions}) AS part")
    with recorded_writes(
        lambda *_: session.conf.get(MAX_FILE_WRITERS_KEY)
    ) as writer_limits:
        write_parquet(df, path, ["part"])
    assert writer_limits == ["128"] and session.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert listed(
        session.read.option("recursiveFileLookup", True).parquet(path)
    ) == listed(df, "id")


def test_default_setting_lasts_until_outermost_exit_and_respects_explicit_config(spark):
    session = spark.newSession()
    with default_setting(session, MAX_FILE_WRITERS_KEY, 5):
        with default_setting(session, MAX_FILE_WRITERS_KEY, 5):
            pass
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == "5"
    assert session.conf.get(MAX_FILE_WRITERS_KEY, None) is None

    session.conf.set(MAX_FILE_WRITERS_KEY, 0)
    with default_setting(session, MAX_FILE_WRITERS_KEY, 5):
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert session.conf.get(MAX_FILE_WRITERS_KEY, None) == "0"
